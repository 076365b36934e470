"""Network coverage, release, payment and retention reports from clean app events.

Events are pre-aggregated per customer before joining to customers, to avoid join skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    months_between,
    split,
    try_divide,
    when,
    zeroifnull,
)

from carelake.catalogs import AS_OF, EARLIEST_TIME, FAULT_EVENT
from carelake.functions import payload
from carelake.functions.numbers import percentage
from carelake.functions.text import normalize_text
from carelake.functions.times import timestamp_literal, month_start
from carelake.operators.rows import with_computed_once

WEAK_SIGNAL_DBM = -110

_RELEASE_VERSION_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z"


def filter_plausible_timestamps(
    app_logs: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Keep events between `EARLIEST_TIME` and `as_of`, since device clocks can be years off."""
    return app_logs.filter(
        col("timestamp").between(
            timestamp_literal(EARLIEST_TIME), timestamp_literal(as_of)
        )
    )


def with_fault_details(fault_reports: DataFrame) -> DataFrame:
    """Extract `fault_type` and `signal_dbm`, then drop the JSON payload, which can be large."""
    parsed = with_computed_once(
        fault_reports, _payload=payload.parse_payload("detalle_json")
    )
    details = col("_payload")
    return parsed.withColumns(
        {
            "fault_type": payload.fault_type(details),
            "signal_dbm": payload.signal_dbm(details),
        }
    ).drop("detalle_json", "_payload")


def fault_hotspots(fault_reports: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate report counts and signal strength by fault type and customer district."""
    signal = col("signal_dbm")
    per_customer = (
        with_fault_details(fault_reports)
        .groupBy("id_cliente", "fault_type")
        .agg(
            count("*").alias("reports"),
            count(signal).alias("measured"),
            F.sum(signal.cast("double")).alias("signal_sum"),
            F.min(signal).alias("min_signal"),
            count_if(signal <= WEAK_SIGNAL_DBM).alias("weak_reports"),
        )
    )
    return (
        per_customer.join(customers, "id_cliente", "left")
        .groupBy("region", "departamento", "fault_type")
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("customers"),
            F.sum("measured").alias("measured"),
            try_divide(F.sum("signal_sum"), F.sum("measured")).alias("avg_signal"),
            F.min("min_signal").alias("min_signal"),
            F.sum("weak_reports").alias("weak_reports"),
        )
    )


def release_health(app_logs: DataFrame) -> DataFrame:
    """Compute the fault report rate per OS and app version, alongside the previous version's.

    Versions are sorted numerically by component. Non-release versions, such as betas, have no
    previous version and are never used as one.
    """
    releases = (
        app_logs.groupBy(normalize_text("sistema_operativo").alias("os"), "version_app")
        .agg(
            count("*").alias("events"),
            count_distinct("id_cliente").alias("customers"),
            count_if(col("evento") == FAULT_EVENT).alias("faults"),
        )
        .withColumn("faults_per_1000", col("faults") * 1000 / col("events"))
    )
    is_release = col("version_app").rlike(_RELEASE_VERSION_PATTERN)
    version_parts = when(is_release, split("version_app", r"\.").cast("array<int>"))
    version_window = Window.partitionBy("os", is_release).orderBy(
        version_parts, "version_app"
    )
    return releases.withColumns(
        {
            "previous_version": when(
                is_release, lag("version_app").over(version_window)
            ),
            "previous_per_1000": when(
                is_release, lag("faults_per_1000").over(version_window)
            ),
        }
    )


def monthly_payments(payment_events: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate bill payments by month and plan. Totals are net of refunds."""
    amount = col("amount")
    per_customer = (
        with_computed_once(
            payment_events, _payload=payload.parse_payload("detalle_json")
        )
        .withColumn("amount", payload.paid_pen(col("_payload")))
        .groupBy("id_cliente", month_start("timestamp").alias("month_start"))
        .agg(
            count("*").alias("payments"),
            lit(1).alias("payers"),
            count_if(amount.isNull()).alias("unreadable"),
            count_if(amount < 0).alias("refunds"),
            zeroifnull(F.sum(amount)).alias("total_pen"),
        )
    )
    return (
        per_customer.join(customers, "id_cliente", "left")
        .groupBy("month_start", "tipo_plan")
        .agg(*[F.sum(name).alias(name) for name in per_customer.columns[2:]])
    )


def retention_cohorts(app_logs: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Compute monthly retention, with customers grouped into cohorts by first active month."""
    active_months = (
        filter_plausible_timestamps(app_logs, as_of)
        .select("id_cliente", month_start("timestamp").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("id_cliente"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention_pct", percentage(col("active"), col("cohort_size")))
    )
