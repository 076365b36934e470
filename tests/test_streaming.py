"""Tests that streaming results are independent of arrival order, batching and restarts."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carelake import schemas
from carelake.lake import TABLE_SCHEMAS, Lake
from carelake.streaming import queries
from carelake.streaming.app_events import AppSessions, CleanAppLogs
from carelake.streaming.calls import CallsAfterFault, CallWaits
from carelake.streaming.complaints import ComplaintFiles, ComplaintKpis, QualityMonitor
from carelake.streaming.faults import FaultAlerts, FaultWindows
from tests.made_up import (
    app_log,
    make_arrow_table,
    call,
    complaint,
    make_crm_file,
    make_dataframe,
    write_lake,
)
from tests.plain_parsers import read_landed_records
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    folders_read_by_batches,
    rows,
    stop_before_commit,
)

JOBS = {
    "app_logs_by_day": (CleanAppLogs, ["logs_app_raw"]),
    "app_sessions": (AppSessions, ["logs_app_raw"]),
    "hourly_faults": (FaultWindows, ["logs_app_raw"]),
    "fault_alerts": (FaultAlerts, ["logs_app_raw"]),
    "call_wait_windows": (CallWaits, ["call_center_raw"]),
    "calls_after_fault": (CallsAfterFault, ["call_center_raw", "logs_app_raw"]),
    "live_channel_kpis": (ComplaintKpis, ["reclamos_cambios"]),
    "daily_feed_quality": (QualityMonitor, ["reclamos_cambios"]),
}

# Fail each job between two commits of a micro-batch, or before the commit if it has only one.
RESTART_CASES = [(name, 1 if name == "app_logs_by_day" else 2) for name in JOBS] + [
    ("fault_alerts", 3)
]


@pytest.mark.parametrize("definition, commit", RESTART_CASES)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, definition, commit
):
    make_job, table_names = JOBS[definition]
    if make_job is FaultWindows:
        make_job = partial(FaultWindows, customers=Lake(spark, awkward_dir).customers())

    def write_input_split(split_index: int) -> None:
        for name in table_names:
            table = pq.read_table(f"{awkward_dir}/{name}.parquet")
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                table[split_index::2], tmp_path / name / f"{split_index}.parquet"
            )

    def run_stream():
        streams = [
            spark.readStream.schema(TABLE_SCHEMAS[n]).parquet(str(tmp_path / n))
            for n in table_names
        ]
        return make_job(spark, str(tmp_path / "job"), grain="day").catch_up(*streams)

    write_input_split(1)
    run_stream()
    write_input_split(0)
    with stop_before_commit(commit), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        run_stream()

    assert_same_table(run_stream(), run_sql_definition(definition, awkward_dir))


def test_complaint_file_stream_returns_valid_complaints_with_occurrence_counts(
    spark, data_dir
):
    landed_records = read_landed_records(data_dir, "reclamos")
    ids = [record["id_reclamo"] for record in landed_records]
    valid_complaints = run_sql_definition(
        "valid_complaints",
        data_dir,
        reclamos_raw=make_arrow_table(landed_records, schemas.COMPLAINTS),
    )
    expected = [(*row, ids.count(row[0])) for row in rows(valid_complaints)]
    assert_same_rows(queries.stream_complaint_files(spark, data_dir), expected)


def test_later_file_can_remove_complaint_and_replay_is_idempotent(spark, tmp_path):
    job = ComplaintFiles(spark, str(tmp_path))

    def apply_batch(batch_id: str, *files: dict) -> list[tuple]:
        job.apply(
            job.prepare(make_dataframe(spark, list(files), schemas.CRM_FILES)), batch_id
        )
        return rows(job.result().select("id_reclamo", "copies"))

    first_file = make_crm_file("reclamos", [complaint("R1"), complaint("R2")])
    second_file = make_crm_file(
        "reclamos", [complaint("R1"), complaint("R2", fecha_apertura="0")], name="2"
    )
    invalid_file = make_crm_file("reclamos", "wrong,header\n", name="3")

    assert apply_batch("a", first_file) == [("R1", 1), ("R2", 1)]
    assert (
        apply_batch("b", second_file, invalid_file)
        == apply_batch("b", second_file, invalid_file)
        == [("R1", 2)]
    )
    assert rows(job.rejected.read().select("ruta", "reason")) == [
        ("reclamos/3", "wrong_header")
    ]


def apply_fault_batch(spark, job, batch_id: str, *event_times: str) -> None:
    logs = [
        app_log(event_time, timestamp=f"2025-{event_time}")
        for event_time in event_times
    ]
    job.apply(job.prepare(make_dataframe(spark, logs, schemas.APP_LOGS)), batch_id)


def test_late_event_merges_sessions_across_month_boundary(spark, tmp_path):
    job = AppSessions(spark, str(tmp_path))

    apply_fault_batch(
        spark, job, "a", "01-31 23:30:00", "02-01 00:30:00", "02-01 01:00:01"
    )
    assert rows(job.result().select("events")) == [(1,), (1,), (1,)]
    apply_fault_batch(spark, job, "b", "02-01 00:00:00")
    assert rows(job.result().select("events")) == [(1,), (3,)]
    apply_fault_batch(spark, job, "c", "02-01 00:45:00", "01-31 23:30:00")
    session_bounds = datetime(2025, 1, 31, 23, 30), datetime(2025, 2, 1, 1, 0, 1)
    assert rows(job.result()) == [("C1", *session_bounds, 5, 5, 0)]


def test_late_fault_report_retracts_and_adds_alerts(spark, tmp_path):
    job = FaultAlerts(spark, str(tmp_path))

    apply_fault_batch(
        spark, job, "a", "01-31 10:00:00", "01-31 11:00:00", "01-31 12:00:00"
    )
    apply_fault_batch(
        spark, job, "b", "02-01 11:00:00", "02-01 11:00:01", "02-01 12:00:00"
    )
    assert rows(job.result().select("id_log")) == [("01-31 12:00:00",)]

    apply_fault_batch(spark, job, "c", "01-31 09:00:00")
    assert rows(job.result().select("id_log")) == [
        ("01-31 11:00:00",),
        ("02-01 11:00:01",),
    ]


def test_new_files_in_landing_dir_are_ingested_on_next_run(spark, tmp_path):
    landing_dir = tmp_path / "logs_app_raw.parquet"
    landing_dir.mkdir()
    for i, ids in enumerate([["L1", "L2"], ["L2", "L3"]]):
        logs = make_arrow_table([app_log(id_log) for id_log in ids], schemas.APP_LOGS)
        pq.write_table(logs, landing_dir / f"{i}.parquet")
        result_df = queries.stream_clean_app_logs(
            spark, str(tmp_path), str(tmp_path / "job")
        )
    assert rows(result_df.select("id_log")) == [("L1",), ("L2",), ("L3",)]


def test_existing_job_dir_keeps_original_partition_grain(spark, tmp_path):
    for grain in ("day", "month"):
        job = CleanAppLogs(spark, str(tmp_path), grain)
        apply_fault_batch(spark, job, grain, "03-15 10:00:00")
    assert job.events.partitions() == ["2025-03-15"] and job.result().count() == 1


def test_resumed_stream_ingests_new_rows_from_single_file_source(spark, tmp_path):
    for row_count in (2, 3, 3):
        data_dir = write_lake(
            tmp_path, call_center_raw=[call(f"A{n}") for n in range(row_count)]
        )
        windows_df = queries.stream_call_wait_sliding(
            spark, data_dir, str(tmp_path / "job")
        )
        assert rows(windows_df.select("calls")) == [(row_count,)] * 4


def test_file_redelivery_is_idempotent(spark, tmp_path):
    landing_dir = tmp_path / "archivos_crm.parquet"
    landing_dir.mkdir()
    files = make_arrow_table(
        [make_crm_file("reclamos", [complaint()])] * 2, schemas.CRM_FILES
    )
    for name in ("first", "again"):
        pq.write_table(files, landing_dir / f"{name}.parquet")
        result_df = queries.stream_complaint_files(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert rows(result_df.select("copies")) == [(1,)]


@pytest.mark.parametrize(
    "job, definition",
    [
        (queries.stream_app_sessions, "app_sessions"),
        (queries.stream_fault_windows, "hourly_faults"),
        (queries.stream_fault_alerts, "fault_alerts"),
    ],
)
def test_late_event_processing_prunes_unaffected_partitions(
    spark, tmp_path, job, definition
):
    event_times = [
        f"2025-03-{day} {time}"
        for day in range(10, 20)
        for time in ("0:5:0", "23:55:0")
    ]
    logs = [
        app_log(time, timestamp=time) for time in [*event_times, "2025-03-17 12:00:00"]
    ]
    job(spark, write_lake(tmp_path, logs_app_raw=logs[:-1]), str(tmp_path / "job"))

    with folders_read_by_batches() as partitions_read:
        result_df = job(
            spark, write_lake(tmp_path, logs_app_raw=logs), str(tmp_path / "job")
        )

    assert_same_table(result_df, run_sql_definition(definition, str(tmp_path)))
    assert (
        min(partition for table, partition in partitions_read if table != "hours")
        >= "2025-03-16"
    )
    assert (
        max(
            partition
            for table, partition in partitions_read
            if table in ("events", "reports")
        )
        <= "2025-03-18"
    )
