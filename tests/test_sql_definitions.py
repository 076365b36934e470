"""Tests that each job with a SQL definition returns exactly the same rows as that definition."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from carelake.jobs import all_jobs
from carelake.sql_definitions import definition_names
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    run_sql_definition,
    executed_plan,
)

JOBS = all_jobs()

# Map jobs to SQL definitions. The names match unless the definition is named after the output.
DEFINITIONS = {name: name for name in JOBS if name in definition_names()} | {
    "transform_all": "transform_counts",
    "publish_serving_tables": "load_verification",
    "customer_unique_gate": "customer_load_attempts",
    "bulk_load_documents": "stored_complaint_documents",
    "export_complaints_csv": "exported_complaints",
    "export_app_logs_json": "app_logs_with_payload_fields",
    "export_calls_csv": "exported_calls",
    "export_customers_json": "clean_customers",
    "bulk_load_collections": "loaded_collections",
    "clean_complaints_once": "complaints_with_clean_customers",
    "publish_customers": "clean_customers",
    "complaints_upsert": "current_complaints",
    "kpi_incremental_refresh": "current_daily_kpis",
    "stream_clean_app_logs": "app_logs_by_day",
    "stream_app_sessions": "app_sessions",
    "stream_fault_windows": "hourly_faults",
    "stream_fault_alerts": "fault_alerts",
    "stream_call_wait_sliding": "call_wait_windows",
    "stream_calls_after_fault": "calls_after_fault",
    "stream_complaint_kpis": "live_channel_kpis",
    "stream_quality_monitor": "daily_feed_quality",
    "publishable_customers": "clean_customers",
    "load_preview": "load_verification",
}

JOBS_THAT_SPLIT_HOT_KEYS = [
    "agent_scorecard",
    "callback_followup",
    "calls_during_complaint",
    "category_domains",
    "channel_region_lookup",
    "complaints_plan_at_opening",
    "contact_transitions",
    "customer_plan_history",
    "customer_timeline",
    "dashboard_star_schema",
    "double_filed_complaints",
    "duplicate_key_report",
    "fault_before_complaint",
    "log_lateness_profile",
    "rejected_rows",
    "repeat_complaint_chains",
    "repeat_complaints",
    "serving_lookups",
    "stream_calls_after_fault",
    "stream_fault_alerts",
    "support_funnel",
    "ttr_percentiles",
]

# Each case is (job name, data directory fixture, Spark session fixture).
CASES = [
    *itertools.product(
        DEFINITIONS, ["supplied_dir", "awkward_dir", "empty_dir"], ["spark"]
    ),
    *itertools.product(
        JOBS_THAT_SPLIT_HOT_KEYS, ["awkward_dir"], ["spark_as_if_large"]
    ),
]


def compare(job: str, data_dir: str, spark: SparkSession) -> None:
    result_df = JOBS[job](spark, data_dir)
    assert_same_table(result_df, run_sql_definition(DEFINITIONS[job], data_dir))
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert unscalable_operator not in executed_plan(result_df)


@pytest.fixture(scope="module")
def spark_as_if_large(spark) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected cases concurrently, since a small job uses only one core."""
    tests = [item for item in request.session.items if item.module is request.module]
    selected_cases = [test.callspec.params["case"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (job, *fixtures): pool.submit(
                compare, job, *map(request.getfixturevalue, fixtures)
            )
            for job, *fixtures in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(comparisons, case):
    comparisons[case].result()
