"""Entry points that run the streaming jobs over all available data in a folder of raw tables.

When rerun with the same `out_dir`, a job resumes from its checkpoint and processes only new data.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelake.lake import Lake
from carelake.session import unique_scratch_path
from carelake.streaming.app_events import AppSessions, CleanAppLogs
from carelake.streaming.calls import CallsAfterFault, CallWaits
from carelake.streaming.complaints import ComplaintFiles, ComplaintKpis, QualityMonitor
from carelake.streaming.faults import FaultAlerts, FaultWindows
from carelake.streaming.job import PARTITION_GRAIN, StreamJob
from carelake.streaming.replay import replay_table

REPLAY_BATCHES = 3


def _catch_up(
    job_factory: Callable[..., StreamJob],
    lake: Lake,
    out_dir: str | None,
    grain: str,
    *tables: str,
) -> DataFrame:
    folder = out_dir or unique_scratch_path(lake.spark, "stream")
    job = job_factory(lake.spark, folder, grain=grain)
    staging_dir = f"{job.folder}/replay"
    return job.catch_up(
        *[replay_table(lake, name, staging_dir, REPLAY_BATCHES) for name in tables]
    )


def stream_clean_app_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grain: str = PARTITION_GRAIN,
) -> DataFrame:
    """Clean and deduplicate incoming app events, and append them to a date-partitioned table."""
    return _catch_up(
        CleanAppLogs, Lake(spark, data_dir), out_dir, grain, "logs_app_raw"
    )


def stream_app_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grain: str = PARTITION_GRAIN,
) -> DataFrame:
    """Group app events into sessions, and count the faults and support chats in each."""
    return _catch_up(AppSessions, Lake(spark, data_dir), out_dir, grain, "logs_app_raw")


def stream_fault_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grain: str = PARTITION_GRAIN,
) -> DataFrame:
    """Aggregate fault reports by hour and region, updating the results as late reports arrive."""
    lake = Lake(spark, data_dir)
    job_factory = partial(FaultWindows, customers=lake.customers())
    return _catch_up(job_factory, lake, out_dir, grain, "logs_app_raw")


def stream_fault_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grain: str = PARTITION_GRAIN,
) -> DataFrame:
    """Alert when a customer reports three faults within 24 hours, with a 24-hour cooldown."""
    return _catch_up(FaultAlerts, Lake(spark, data_dir), out_dir, grain, "logs_app_raw")


def stream_call_wait_sliding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grain: str = PARTITION_GRAIN,
) -> DataFrame:
    """Aggregate wait times and abandoned calls in one-hour windows that slide every 15 minutes."""
    return _catch_up(
        CallWaits, Lake(spark, data_dir), out_dir, grain, "call_center_raw"
    )


def stream_calls_after_fault(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grain: str = PARTITION_GRAIN,
) -> DataFrame:
    """Match calls to faults that the same customer reported in the app in the preceding hour."""
    lake = Lake(spark, data_dir)
    return _catch_up(
        CallsAfterFault, lake, out_dir, grain, "call_center_raw", "logs_app_raw"
    )


def stream_complaint_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the clean complaint table as CSV files are delivered."""
    return _catch_up(
        ComplaintFiles, Lake(spark, data_dir), out_dir, PARTITION_GRAIN, "archivos_crm"
    )


def stream_complaint_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update service KPIs per channel from the change feed."""
    return _catch_up(
        ComplaintKpis,
        Lake(spark, data_dir),
        out_dir,
        PARTITION_GRAIN,
        "reclamos_cambios",
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grain: str = PARTITION_GRAIN,
) -> DataFrame:
    """Report the daily status of each row-level quality rule on the change feed."""
    return _catch_up(
        QualityMonitor, Lake(spark, data_dir), out_dir, grain, "reclamos_cambios"
    )
