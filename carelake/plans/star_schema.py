"""Dashboard star schema: three fact tables that share calendar and customer dimensions.

The customer dimension tracks plan and region as SCD Type 2, so each fact is reported under the
version in effect at its event time. Surrogate keys derive from the data and are stable on reruns.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    dayofmonth,
    lit,
    month,
    quarter,
    to_date,
    try_divide,
    weekday,
    when,
    year,
    zeroifnull,
)

from carelake.catalogs import REPORT_PERIOD
from carelake.functions.service import (
    sum_kpi_components,
    kpis_from_components,
    row_kpi_components,
)
from carelake.functions.times import explode_date_range, timestamp_literal, month_start
from carelake.incremental.plan_history import plan_versions
from carelake.lake import Lake, table_path
from carelake.operators.joins import anti_join, lookup_join
from carelake.operators.rows import union_all
from carelake.operators.temporal import with_latest_event
from carelake.quality.report import QualityError, enforce_unique
from carelake.session import run_in_parallel, scratch_space, unique_scratch_path
from carelake.sinks.files import overwrite_parquet

UNKNOWN_DAY, UNKNOWN_CUSTOMER = 0, "unknown"

DIMENSION_KEYS = {"dim_calendar": "day_key", "dim_customer": "customer_key"}

StarSchema = Mapping[str, DataFrame]


def _day_key(time_col: str) -> Column:
    yyyymmdd = year(time_col) * 10_000 + month(time_col) * 100 + dayofmonth(time_col)
    return coalesce(yyyymmdd, lit(UNKNOWN_DAY)).alias("day_key")


def build_customer_dimension(versions: DataFrame) -> DataFrame:
    """Add a `customer_key` to each version and append an unknown member with null attributes."""
    key = concat_ws("#", "id_cliente", "version_no").alias("customer_key")
    unknown = versions.sparkSession.range(1).select(
        lit(UNKNOWN_CUSTOMER).alias("customer_key")
    )
    return union_all([versions.select(key, "*"), unknown])


def build_calendar_dimension(facts: StarSchema, period: tuple[date, date]) -> DataFrame:
    """Return one row per `day_key` in the period or the facts, plus an unknown member."""
    fact_days = union_all(
        fact.select(to_date("happened_at").alias("day")) for fact in facts.values()
    )
    one_row = fact_days.sparkSession.range(1)
    days = fact_days.union(one_row.select(explode_date_range(*period))).union(
        one_row.select(lit(None))
    )
    return days.distinct().select(
        _day_key("day"),
        "day",
        (weekday("day") + 1).alias("iso_weekday"),
        month_start("day").alias("month_start"),
        quarter("day").alias("quarter"),
        year("day").alias("year"),
    )


def build_fact_table(
    records: DataFrame, time_col: str, customers: DataFrame
) -> DataFrame:
    """Add each record's day key and the key of the customer version in effect at `time_col`."""
    facts = records.withColumnRenamed(time_col, "happened_at")
    version_cols = ("version_no", "valid_to")
    valid_from = coalesce("valid_from", timestamp_literal(date.min)).alias("since")
    versions = customers.select("id_cliente", valid_from, "customer_key", *version_cols)
    joined = with_latest_event(
        facts,
        versions,
        ["id_cliente"],
        "since",
        col("happened_at"),
        succession=version_cols,
    )
    customer_key = coalesce("event.customer_key", lit(UNKNOWN_CUSTOMER)).alias(
        "customer_key"
    )
    return joined.select(
        _day_key("happened_at"), customer_key, *facts.drop("id_cliente").columns
    )


def verify_referential_integrity(model: StarSchema) -> None:
    """Raise unless every fact references exactly one row of each dimension."""
    facts = [df for name, df in model.items() if name not in DIMENSION_KEYS]
    for name, key in DIMENSION_KEYS.items():
        foreign_keys = union_all(fact.select(key) for fact in facts).distinct()
        if not anti_join(foreign_keys, enforce_unique(model[name], key), key).isEmpty():
            raise QualityError(f"facts refer to rows that {name} does not have")


def monthly_report(model: StarSchema) -> DataFrame:
    """Aggregate complaints, calls and app usage by month, region and plan.

    Facts are pre-aggregated before the join to the customer dimension.
    """
    calendar = model["dim_calendar"].select("day_key", "month_start")

    def select_measures(fact_name: str, **measures: Column) -> DataFrame:
        return (
            model[fact_name]
            .withColumns(measures)
            .select(*DIMENSION_KEYS.values(), *measures)
        )

    wait_seconds = col("tiempo_espera_seg").cast("double")
    facts = union_all(
        [
            select_measures("fact_complaints", **row_kpi_components()),
            select_measures("fact_calls", calls=lit(1), wait_sum=wait_seconds),
            select_measures("fact_app_events", app_events=lit(1)),
        ]
    )
    sums = [
        F.sum(name).alias(name) for name in facts.drop(*DIMENSION_KEYS.values()).columns
    ]
    totals = (
        lookup_join(facts, calendar, "day_key")
        .groupBy("month_start", "customer_key")
        .agg(*sums)
    )
    # Single-version customers have one row per month, so only the others need a distinct count.
    is_only_version = (col("version_no") == 1) & col("is_current")
    customer_count = count_if(is_only_version) + count_distinct(
        when(~is_only_version, col("id_cliente"))
    )
    return (
        lookup_join(totals, model["dim_customer"], "customer_key")
        .groupBy("month_start", "region", "tipo_plan")
        .agg(
            *sum_kpi_components(),
            *[zeroifnull(F.sum(name)).alias(name) for name in ("calls", "app_events")],
            try_divide(F.sum("wait_sum"), F.sum("calls")).alias("avg_wait_sec"),
            customer_count.alias("customers"),
        )
        .select(
            *["month_start", "region", "tipo_plan"],
            *kpis_from_components(),
            *["calls", "avg_wait_sec", "app_events", "customers"],
        )
    )


def dashboard_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: tuple[date, date] = REPORT_PERIOD,
) -> DataFrame:
    """Rebuild and verify the star schema, and return its report by month, region and plan."""
    lake = Lake(spark, data_dir)
    model_dir = out_dir or unique_scratch_path(spark, "dashboard")
    fact_sources = {
        "fact_complaints": (lake.valid_complaints(in_place=True), "fecha_apertura"),
        "fact_calls": (lake.calls(), "fecha_llamada"),
        "fact_app_events": (
            lake.app_logs(in_place=True).drop("detalle_json"),
            "timestamp",
        ),
    }

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return overwrite_parquet(df, table_path(model_dir, name))

    def write_fact_table(name: str) -> DataFrame:
        return write_table(name, build_fact_table(*fact_sources[name], customers))

    with scratch_space(spark):
        versions = plan_versions(
            lake.customers(in_place=True), lake.table("clientes_cambios")
        )
        customers = write_table("dim_customer", build_customer_dimension(versions))
        facts = dict(
            zip(fact_sources, run_in_parallel(spark, write_fact_table, fact_sources))
        )
    calendar = write_table("dim_calendar", build_calendar_dimension(facts, period))
    model = facts | {"dim_customer": customers, "dim_calendar": calendar}
    verify_referential_integrity(model)
    return monthly_report(model)
