"""Tests that the dashboard star schema handles long histories and avoids unnecessary sorting."""

from __future__ import annotations

from datetime import datetime, timedelta
from unittest import mock

from carelake.cleaning import rules, tables
from carelake.incremental import plan_history
from carelake.operators.running import split_hot_keys
from carelake.plans.star_schema import dashboard_star_schema
from tests.made_up import app_log, call, complaint, customer, write_lake
from tests.support import assert_same_table, run_sql_definition, rows


def test_sorts_only_duplicate_keys_and_changed_customers(spark, tmp_path, any_size):
    timestamps = [datetime(2025, 1, 5) + timedelta(hours=i) for i in range(70)]
    changes = [
        {
            "id_cambio": i,
            "fecha_cambio": timestamp,
            "id_cliente": "C1",
            "tipo_plan": ("hogar", "prepago")[i % 2],
            "region": "Valmerí",
        }
        for i, timestamp in enumerate(timestamps)
    ]
    logs = [
        app_log(f"L{i}", timestamp=str(timestamp))
        for i, timestamp in enumerate(timestamps)
    ]
    data_dir = write_lake(
        tmp_path / "in",
        clientes_raw=[customer("C1"), customer("C2"), customer("C3")],
        clientes_cambios=changes,
        logs_app_raw=[*logs, *[app_log("sent twice", id_cliente="C2")] * 2],
        reclamos_raw=[
            complaint("R1"),
            complaint("R1"),
            complaint("R2", id_cliente="C2"),
        ],
        call_center_raw=[
            call("A1", id_cliente="C2"),
            call("A2", id_cliente="stranger"),
        ],
    )
    timeline_customer_ids = set()

    def split_hot_keys_spy(df, *args):
        timeline_customer_ids.update(rows(df.select("id_cliente")))
        return split_hot_keys(df, *args)

    with (
        mock.patch.object(rules, "survivors", wraps=rules.survivors) as survivors_spy,
        mock.patch.object(
            tables, "drop_copies", wraps=tables.drop_copies
        ) as drop_copies_spy,
        mock.patch.object(plan_history, "split_hot_keys", split_hot_keys_spy),
    ):
        report = dashboard_star_schema(spark, data_dir, str(tmp_path / "out")).toArrow()

    assert_same_table(report, run_sql_definition("dashboard_star_schema", data_dir))
    assert set(rows(report.select(["tipo_plan", "app_events", "customers"]))) == {
        ("hogar", 35, 1),
        ("prepago", 36, 2),
        (None, 0, 0),
    }
    assert (
        sum(spy_call.args[0].count() for spy_call in survivors_spy.call_args_list) == 2
    )
    dedup_inputs = {
        spy_call.args[1]: spy_call.args[0]
        for spy_call in drop_copies_spy.call_args_list
    }
    assert dedup_inputs["id_log"].count() == 2
    assert timeline_customer_ids == {("C1",)}
