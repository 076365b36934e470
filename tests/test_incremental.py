"""Tests that incremental jobs produce the same tables regardless of batching, replays or restarts."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from carelake import schemas
from carelake.incremental import queries
from carelake.incremental.complaints import ComplaintKpiStore
from carelake.incremental.merge import split_feed_into_batches
from carelake.incremental.plan_history import PlanHistory
from carelake.lake import Lake
from tests.made_up import complaint, make_dataframe, write_lake
from tests.support import (
    assert_same_table,
    run_sql_definition,
    rows,
    stop_before_commit,
)


def change(id_cambio: int, hour: int, borrado: bool = False, **overrides) -> dict:
    cdc_metadata = {
        "id_cambio": id_cambio,
        "fecha_cambio": datetime(2026, 1, 2, hour),
        "borrado": borrado,
    }
    return complaint(**overrides) | cdc_metadata


def test_handles_out_of_order_and_replayed_batches(spark, awkward_dir, tmp_path):
    lake = Lake(spark, awkward_dir)
    store = ComplaintKpiStore(spark, str(tmp_path), "day")
    history = PlanHistory(spark, str(tmp_path))
    store.load(lake.valid_complaints())
    history.load(lake.customers())

    for target, feed in [(store, "reclamos_cambios"), (history, "clientes_cambios")]:
        (_, earlier), (_, later) = split_feed_into_batches(lake.table(feed), 2)
        for batch_id, changes in [
            ("b", later),
            ("a", earlier),
            ("a", earlier),
            ("b_again", later),
        ]:
            target.apply(changes, batch_id)

    assert_same_table(
        store.complaints(), run_sql_definition("current_complaints", awkward_dir)
    )
    assert_same_table(
        store.daily_kpis(), run_sql_definition("current_daily_kpis", awkward_dir)
    )
    assert_same_table(
        history.versions(), run_sql_definition("customer_plan_history", awkward_dir)
    )
    assert list(store.changes.applied_batches()) == ["b_again", "a", "b"]


@pytest.mark.parametrize(
    "job, definition",
    [
        (queries.kpi_incremental_refresh, "current_daily_kpis"),
        (queries.customer_plan_history, "customer_plan_history"),
    ],
)
def test_job_recovers_from_failure_after_each_commit(
    spark, awkward_dir, tmp_path, job, definition
):
    for _ in range(5):
        with stop_before_commit(2), pytest.raises(OSError, match="stopped"):
            job(spark, awkward_dir, str(tmp_path), batches=2)
    assert_same_table(
        job(spark, awkward_dir, str(tmp_path), batches=2),
        run_sql_definition(definition, awkward_dir),
    )


def test_only_affected_partitions_are_rewritten_and_deletes_survive_late_updates(
    spark, tmp_path
):
    raw = [
        complaint(f"R{month}", fecha_apertura=f"2024-0{month}-01 00:00:00")
        for month in (1, 2, 3)
    ]
    store = ComplaintKpiStore(spark, str(tmp_path))
    store.load(
        Lake(spark, write_lake(tmp_path / "in", reclamos_raw=raw)).valid_complaints()
    )
    march_files = store.daily.read(["2024-03-01"]).inputFiles()

    def apply_batch(batch_id: str, *changes: dict) -> None:
        store.apply(
            make_dataframe(spark, list(changes), schemas.COMPLAINT_CHANGES), batch_id
        )

    apply_batch(
        "move", change(1, hour=1, id_reclamo="R1", fecha_apertura="2024-02-01 09:00:00")
    )
    assert store.daily.changed_by("move") == ["2024-01-01", "2024-02-01"]
    assert store.daily.read(["2024-03-01"]).inputFiles() == march_files
    assert rows(store.daily_kpis().select("complaints", "complaints_before")) == [
        (1, 1),
        (2, 1),
    ]

    apply_batch("delete", change(2, hour=5, id_reclamo="R2", borrado=True))
    apply_batch("late", change(3, hour=4, id_reclamo="R2"))
    assert rows(store.complaints().select("id_reclamo", "last_change")) == [
        ("R1", 1),
        ("R3", None),
    ]


def test_rows_written_per_batch_are_independent_of_table_size(spark, tmp_path):
    feed = [change(n, hour=1, id_reclamo=f"R{n}", csat_score=1.0) for n in range(20)]

    def count_rows_written(size: int) -> int:
        raw = [complaint(f"R{n}") for n in range(size)]
        output_dir = tmp_path / f"out{size}"
        queries.kpi_incremental_refresh(
            spark, write_lake(tmp_path, reclamos_raw=raw), str(output_dir)
        )
        existing_files = set(output_dir.rglob("*.parquet"))
        data_dir = write_lake(tmp_path, reclamos_cambios=feed)
        kpis = queries.kpi_incremental_refresh(
            spark, data_dir, str(output_dir), batches=1
        )
        assert rows(kpis.select("complaints", "csat_avg")) == [
            (size, (4 * size - 60) / size)
        ]
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(output_dir.rglob("*.parquet")) - existing_files
        )

    assert count_rows_written(50) == count_rows_written(500) == len(feed) + 1


def test_outlier_score_is_aggregated_and_corrected_without_precision_loss(
    spark, tmp_path
):
    store = ComplaintKpiStore(spark, str(tmp_path))
    steps = [("R1", 4.1, 4.1), ("R2", 1e30, 5e29), ("R2", 2.1, 3.1)]
    for i, (key, score, expected_mean) in enumerate(steps):
        changes = [change(i, hour=i, id_reclamo=key, csat_score=score)]
        store.apply(make_dataframe(spark, changes, schemas.COMPLAINT_CHANGES), str(i))
        assert rows(store.channel_kpis().select("csat_avg")) == [(expected_mean,)]


def test_rerun_reads_only_new_changes_unless_an_older_id_arrives_late(spark):
    def get_pending_batches(
        ids: list[int], applied: list[str]
    ) -> dict[str, list[tuple]]:
        feed = make_dataframe(
            spark, [(change_id,) for change_id in ids], "id_cambio long"
        )
        return {
            batch_id: rows(changes)
            for batch_id, changes in split_feed_into_batches(feed, 1, applied)
        }

    applied = [*get_pending_batches([1, 3], []), "initial"]

    assert get_pending_batches([1, 3, 3], applied) == {}
    assert list(get_pending_batches([1, 1, 3, 4], applied).values()) == [[(4,)]]
    assert get_pending_batches([1, 2, 3], applied) == {
        "up_to_3_changes_3": [(1,), (2,), (3,)]
    }
