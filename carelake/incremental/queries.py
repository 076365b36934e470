"""Incremental jobs that run on a folder of raw tables and change feeds.

Rerunning a job with the same `out_dir` resumes it, skipping batches that were already applied.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics.app_usage import filter_plausible_timestamps
from carelake.catalogs import AS_OF
from carelake.incremental.complaints import (
    KPI_GRAIN,
    ComplaintKpiStore,
    ComplaintStore,
    preview_changes,
)
from carelake.incremental.lateness import lateness_profile
from carelake.incremental.merge import split_feed_into_batches
from carelake.incremental.plan_history import (
    PlanHistory,
    plan_versions,
    with_plan_at_opening,
)
from carelake.lake import Lake
from carelake.session import unique_scratch_path

FEED_BATCHES = 3


def _apply_complaint_feed(lake: Lake, store: ComplaintStore, batches: int) -> None:
    store.load(lake.valid_complaints())
    feed = lake.table("reclamos_cambios")
    for batch, changes in split_feed_into_batches(
        feed, batches, store.changes.applied_batches()
    ):
        store.apply(changes, batch)


def complaints_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = FEED_BATCHES,
) -> DataFrame:
    """Return the clean complaints after applying the change feed's inserts, updates and deletes."""
    lake = Lake(spark, data_dir)
    store_dir = out_dir or unique_scratch_path(spark, "complaints")
    store = ComplaintStore(spark, store_dir)
    _apply_complaint_feed(lake, store, batches)
    return store.complaints()


def kpi_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = FEED_BATCHES,
    grain: str = KPI_GRAIN,
) -> DataFrame:
    """Refresh the daily KPIs per channel, rewriting only the periods affected by changes."""
    lake = Lake(spark, data_dir)
    store_dir = out_dir or unique_scratch_path(spark, "daily-kpis")
    store = ComplaintKpiStore(spark, store_dir, grain)
    _apply_complaint_feed(lake, store, batches)
    return store.daily_kpis()


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints the change feed would insert, update or delete in the clean table."""
    lake = Lake(spark, data_dir)
    return preview_changes(lake.valid_complaints(), lake.table("reclamos_cambios"))


def customer_plan_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = FEED_BATCHES,
) -> DataFrame:
    """Build each customer's SCD Type 2 plan and region history, handling late-arriving changes."""
    lake = Lake(spark, data_dir)
    history = PlanHistory(spark, out_dir or unique_scratch_path(spark, "plan-history"))
    history.load(lake.customers())
    feed = lake.table("clientes_cambios")
    for batch, changes in split_feed_into_batches(
        feed, batches, history.ledger.applied_batches()
    ):
        history.apply(changes, batch)
    return history.versions()


def complaints_plan_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per complaint, with the customer's plan and region as of its opening."""
    lake = Lake(spark, data_dir)
    versions = plan_versions(lake.customers(), lake.table("clientes_cambios"))
    return with_plan_at_opening(lake.valid_complaints(), versions)


def log_lateness_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count app events by lateness bucket: on time, or up to a minute, hour, day or week late."""
    return lateness_profile(
        filter_plausible_timestamps(Lake(spark, data_dir).app_logs(), as_of)
    )
