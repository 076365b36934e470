"""Integration tests for the daily pipeline: reruns, restarts, rejected loads and the CLI."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from carelake import cli, schemas
from carelake.analytics.headline import overall_kpis
from carelake.analytics.queries import kpi_summary
from carelake.catalogs import AS_OF, CALL_RESULTS, EARLIEST_TIME
from carelake.cleaning import rules
from carelake.inspection.figures import mean_satisfaction
from carelake.jobs import all_jobs
from carelake.lake import Lake
from carelake.plans import publish, star_schema
from carelake.plans.daily import STAGES, DailyRun, StageError, daily_run
from carelake.plans.transform import recover_rejected_complaints, transform_all
from carelake.plans.validate import quality_report
from carelake.quality.report import QualityError
from carelake.quality.report import DuplicateKeyError
from tests.made_up import (
    NAN,
    app_log,
    complaint,
    make_crm_file,
    customer,
    make_dataframe,
    write_lake,
)
from tests.plain_parsers import read_landed_records
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    executed_plan,
    records,
    rows,
    spark_settings,
)

CLEAN_DEFINITIONS = {
    "clientes": "clean_customers",
    "reclamos": "clean_complaints",
    "logs_app": "clean_app_logs",
    "call_center": "clean_calls",
}


def test_daily_run_builds_serving_tables_and_summary(spark, awkward_dir, tmp_path):
    landed = {
        source: read_landed_records(awkward_dir, source) for source in schemas.SOURCES
    }
    landed_dir = write_lake(
        tmp_path / "expected", **{f"{s}_raw": r for s, r in landed.items()}
    )
    (kpis,) = records(run_sql_definition("overall_kpis", landed_dir))
    statuses = Counter(
        rows(quality_report(spark, landed_dir).select("table_name", "status"))
    )

    first_summary = rows(daily_run(spark, awkward_dir, str(tmp_path)))
    summary = daily_run(spark, awkward_dir, str(tmp_path))

    expected = []
    for source, name in schemas.SERVING_NAMES.items():
        clean = run_sql_definition(CLEAN_DEFINITIONS[source], landed_dir)
        columns = [column for column in clean.column_names if column != "detalle_json"]
        assert_same_table(spark.table(name).select(columns), clean.select(columns))
        passed, warned, failed = (
            statuses[name, status] for status in ("PASS", "WARN", "FAIL")
        )
        counts = (
            len(landed[source]),
            len(clean),
            passed + warned + failed,
            warned,
            failed,
        )
        metrics = kpis["ttr_hours"], kpis["fcr_pct"], kpis["csat_avg"]
        expected.append((name, date(2026, 1, 1), *counts, *metrics, False))
    assert_same_rows(summary, expected)
    assert (
        rows(pq.read_table(tmp_path / "runs/2026-01-01/run_summary.parquet"))
        == first_summary
    )


def test_empty_input_files_report_zero_kpis_and_failure(spark, tmp_path):
    data_dir = write_lake(
        tmp_path, archivos_crm=[make_crm_file(s, []) for s in schemas.SOURCES]
    )
    summary = daily_run(spark, data_dir).select(
        "published_rows", "ttr_hours", "csat_avg", "success"
    )
    assert_same_rows(summary, [(0, 0.0, 0.0, False)] * 4)


@pytest.fixture
def stage_log(monkeypatch):
    """Stub each stage to log its calls and fail the number of times set in `stage_log.failures`."""

    class StageLog(list):
        failures = Counter()

    log = StageLog()

    def run_stage(self, name):
        log.append(name)
        if log.failures[name]:
            log.failures[name] -= 1
            raise OSError("storage is unavailable")

    monkeypatch.setattr(DailyRun, "run_stage", run_stage)
    return log


def test_failed_stage_is_retried_once(spark, tmp_path, stage_log):
    stage_log.failures["extract"] = 1
    DailyRun(spark, "unused", str(tmp_path)).run()
    assert stage_log == ["extract", *STAGES]


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path, stage_log):
    run = DailyRun(spark, "unused", str(tmp_path))
    stage_log.failures["publish"] = 2

    with pytest.raises(StageError, match="publish"):
        run.run()
    assert stage_log == ["extract", "transform", "publish", "publish"]

    stage_log.clear()
    run.run()
    run.run()
    assert stage_log == ["publish", "validate", "summarise", *STAGES]


def test_new_run_date_does_not_resume_failed_run(spark, tmp_path, stage_log):
    run = DailyRun(spark, "unused", str(tmp_path))
    stage_log.failures["publish"] = 2
    with pytest.raises(StageError):
        run.run()

    stage_log.clear()
    replace(run, as_of=datetime(2026, 1, 2)).run()
    assert stage_log == list(STAGES)


def test_missing_input_leaves_outputs_unchanged(spark, awkward_dir, tmp_path):
    serving_dir = str(tmp_path / "serving")
    missing_dir = str(tmp_path / "missing")
    before = rows(publish.publish_serving_tables(spark, awkward_dir, serving_dir))

    with pytest.raises(AnalysisException):
        transform_all(spark, missing_dir, str(tmp_path / "clean"))
    with pytest.raises(AnalysisException):
        publish.publish_clean_zone(spark, missing_dir, serving_dir)

    assert not (tmp_path / "clean").exists()
    assert (
        rows(publish.verify_load(publish.open_serving_tables(spark, serving_dir)))
        == before
    )


def test_duplicate_customer_keys_abort_full_refresh(spark, tmp_path):
    def load(customers: list[dict], score: float):
        columns = "id_reclamo string, canal_ingreso string, region string, fecha_apertura timestamp"
        columns += ", tipo_reclamo string, estado string"
        tables = {
            "clientes": make_dataframe(spark, customers, schemas.CUSTOMERS),
            "reclamos": make_dataframe(
                spark, [{"csat_score": score}], f"{columns}, csat_score double"
            ),
        }
        publish.full_refresh(spark, tables, str(tmp_path))

    load([customer("kept")], NAN)
    with pytest.raises(DuplicateKeyError) as exc_info:
        load([customer("thrice")] * 3, 1.0)

    serving_tables = publish.open_serving_tables(spark, str(tmp_path))
    assert exc_info.value.repeated_keys == 1
    assert rows(serving_tables["clientes"].select("id_cliente")) == [("kept",)]
    assert rows(serving_tables["reclamos"].select("csat_score")) == [(None,)]


def test_complaint_lookup_prunes_partitions_by_channel(spark, awkward_dir, tmp_path):
    complaints = Lake(spark, awkward_dir).valid_complaints()
    table = publish.get_serving_table(spark, str(tmp_path), "reclamos")
    table.replace(complaints)

    for channel, prefix in [("app_movil", "part=app_movil"), (" a/b=c", "part=other")]:
        result = publish.find_complaints(
            table, channel, "Valmerí", EARLIEST_TIME, AS_OF
        )
        assert {
            file.split("/")[-2].partition(".")[0] for file in result.inputFiles()
        } == {prefix}
        assert "PushedFilters: [IsNotNull(canal_ingreso)" in executed_plan(result)
        assert not result.isEmpty()


def test_serving_lookups_prune_partitions(spark, supplied_dir, tmp_path):
    publish.serving_lookups(spark, supplied_dir, str(tmp_path))

    def get_scanned_partitions(name: str, facet: int, **filters) -> set[str]:
        result = publish.query_serving_table(
            publish.get_serving_table(spark, str(tmp_path), name), **filters
        )
        assert not result.isEmpty()
        return {
            re.search("part=(.*)/", file)[1].split(".")[facet]
            for file in result.inputFiles()
        }

    last_week = datetime(2025, 11, 24), datetime(2025, 12, 1)
    assert get_scanned_partitions("logs_app", 0, timestamp=last_week) == {"2025-11-01"}
    assert get_scanned_partitions("reclamos", 1, tipo_reclamo="facturación") == {
        "facturaci_n"
    }
    assert get_scanned_partitions("reclamos", 2, estado="resuelto") == {"resuelto"}
    assert len(get_scanned_partitions("clientes", 0, region="Orquenda")) == 1


def test_star_schema_is_idempotent_and_rejects_orphan_facts(
    spark, awkward_dir, tmp_path
):
    def build_and_read_model() -> dict:
        star_schema.dashboard_star_schema(spark, awkward_dir, str(tmp_path))
        return {path.stem: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}

    first_run = {name: rows(table) for name, table in build_and_read_model().items()}
    model = build_and_read_model()
    assert len(first_run) == 5 and first_run == {
        name: rows(table) for name, table in model.items()
    }
    with pytest.raises(QualityError, match="dim_customer"):
        star_schema.verify_referential_integrity(
            model | {"dim_customer": model["dim_customer"].dropna()}
        )


def test_rejected_complaints_are_repaired_replaced_or_quarantined(spark, tmp_path):
    raw = [
        complaint("fine"),
        complaint("slashes", fecha_apertura=" 05/01/2025 10:00:00"),
        complaint("open", fecha_apertura="2025-01-05T10:00:00", fecha_cierre=None),
        complaint("copied", fecha_apertura=""),
        complaint("copied"),
        *[complaint("day only", fecha_apertura="05/01/2025")] * 2,
    ]
    data_dir = write_lake(tmp_path / "in", reclamos_raw=raw)

    outcomes = recover_rejected_complaints(spark, data_dir, str(tmp_path))

    assert rows(outcomes.select("id_reclamo", "outcome", "duracion_horas")) == [
        ("copied", "other_copy", 2.0),
        ("day only", "lost", None),
        ("open", "mended", None),
        ("slashes", "mended", 2.0),
    ]
    raw_dates = pq.read_table(tmp_path / "reclamos_recovered.parquet")[
        "fecha_apertura_written"
    ]
    assert " 05/01/2025 10:00:00" in raw_dates.to_pylist()
    assert pq.read_table(tmp_path / "reclamos_lost.parquet").to_pylist() == raw[-2:]


def test_csat_average_includes_outlier_scores(spark, tmp_path):
    raw = [complaint("R1", csat_score=4.0), complaint("R2", csat_score=1e12)]
    for job in (kpi_summary, mean_satisfaction):
        metrics = job(spark, write_lake(tmp_path, reclamos_raw=raw))
        assert rows(metrics.select("csat_avg")) == [(500_000_000_002.0,)]


def test_overall_kpis_round_half_up_and_treat_null_flags_as_false(spark):
    schema = (
        "duracion_horas double, resuelto_primer_contacto boolean, csat_score double"
    )
    complaints = make_dataframe(
        spark, [(2.67, True, 1.0), (2.68, False, 1.01), (None, None, None)], schema
    )
    assert records(overall_kpis(complaints)) == [
        {
            "complaints": 3,
            "fcr_count": 1,
            "fcr_pct": 33.33,
            "ttr_hours": 2.68,
            "csat_avg": 1.01,
        }
    ]


def test_cli_end_to_end(spark, tmp_path, capsys):
    input_dir, warehouse, out_dir = (
        str(tmp_path / name) for name in ("in", "warehouse", "saved")
    )

    assert cli.main(["generate", input_dir, "--scale", "0.002"]) == 0
    assert (
        cli.main(["daily", input_dir, warehouse, "--strict"]) == cli.EXIT_CHECKS_FAILED
    )
    assert cli.main(["daily", input_dir, warehouse, "--stage", "validate"]) == 0
    assert (
        cli.main(["run", "landed_row_counts", f"{warehouse}/raw", "--save", out_dir])
        == 0
    )
    assert ("reclamos", 300) in rows(pq.read_table(out_dir))

    capsys.readouterr()
    cli.main(["sql", warehouse, "SELECT count(*) AS n FROM atenciones_callcenter"])
    assert "| 60|" in capsys.readouterr().out
    cli.main(["daily", input_dir, warehouse, "--stage", "publish"])
    capsys.readouterr()
    cli.main(["superseded", f"{warehouse}/serving/atenciones_callcenter"])
    assert len(capsys.readouterr().out.splitlines()) == len(CALL_RESULTS)
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


def test_cli_passes_parameters_to_job(spark, awkward_dir, tmp_path):
    command = [
        "run",
        "backlog_daily",
        awkward_dir,
        "--save",
        str(tmp_path / "saved"),
        "--set",
    ]
    with pytest.raises(SystemExit, match="no parameter days; it has period"):
        cli.main([*command, "days=2"])

    cli.main([*command, "period=2025-10-01,2025-10-02"])

    days = set(pq.read_table(tmp_path / "saved")["report_day"].to_pylist())
    assert days == {date(2025, 10, 1), date(2025, 10, 2)}


def test_docs_list_every_job():
    text = (Path(__file__).parent.parent / "docs/jobs.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(all_jobs())


def test_publish_deduplicates_only_rows_with_duplicate_keys(spark, tmp_path):
    logs = [app_log(f"L{number}") for number in [*range(200), 0, 0, 1]]
    complaints = [complaint(), complaint(id_cliente=None), complaint("R2")]
    data_dir = write_lake(tmp_path / "in", logs_app_raw=logs, reclamos_raw=complaints)

    with mock.patch.object(rules, "survivors", wraps=rules.survivors) as dedup_spy:
        sizes = publish.serving_partition_sizes(spark, data_dir, str(tmp_path / "out"))

    assert rows(sizes.drop("partition_name")) == [("logs_app", 200), ("reclamos", 2)]
    assert sum(call.args[0].count() for call in dedup_spy.call_args_list) == 7


def test_serving_tables_use_zstd_compression(spark, tmp_path):
    data_dir = write_lake(
        tmp_path / "in", logs_app_raw=[app_log()], reclamos_raw=[complaint()]
    )
    publish.publish_serving_tables(spark, data_dir, str(tmp_path / "out"))
    footers = map(pq.read_metadata, (tmp_path / "out").rglob("*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 2


def test_serving_lookups_skip_deduplication_for_unique_keys(spark, tmp_path):
    logs = [
        app_log(key, timestamp="2025-12-29 10:00:00")
        for key in ("L1", "L2", "L2", "L3")
    ]
    data_dir = write_lake(tmp_path / "in", logs_app_raw=logs)

    with mock.patch.object(rules, "survivors", wraps=rules.survivors) as dedup_spy:
        result = publish.serving_lookups(spark, data_dir, str(tmp_path / "out"))

    assert rows(result.select("result_position", "record_id")) == [
        (1, "L1"),
        (2, "L2"),
        (3, "L3"),
    ]
    assert sum(call.args[0].count() for call in dedup_spy.call_args_list) == 2


@pytest.mark.parametrize("large_above, files", [(100, 2), (2**20, 1)])
def test_large_load_writes_logs_and_customers_without_shuffle(
    spark, tmp_path, large_above, files
):
    data_dir = write_lake(
        tmp_path / "100% in+out",
        logs_app_raw=[
            app_log(key, timestamp="2025-12-29 10:00:00") for key in ("L1", "L2", "L2")
        ],
        clientes_raw=[customer(key, region="Orquenda") for key in ("C1", "C2", "C2")],
        reclamos_raw=[
            complaint(key, estado="en_proceso") for key in ("R1", "R2", "R2")
        ],
    )

    with spark_settings(spark, {"spark.carelake.largeWriteBytes": str(large_above)}):
        result = publish.serving_lookups(spark, data_dir, str(tmp_path / "out"))

    assert_same_table(result, run_sql_definition("serving_lookups", data_dir))
    # Unique and duplicate rows are cleaned in separate tasks and only share a file after a shuffle.
    file_counts = Counter(
        path.parents[3].name for path in (tmp_path / "out").rglob("*.parquet")
    )
    assert file_counts == {"logs_app": files, "clientes": files, "reclamos": 1}
