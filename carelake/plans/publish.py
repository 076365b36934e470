"""Publish stage: overwrite the serving tables with clean data, using lookup-optimized layouts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    unix_seconds,
    when,
)

from carelake import catalogs
from carelake.functions.numbers import to_decimal, rounded_ratio
from carelake.functions.times import timestamp_literal
from carelake.lake import Lake
from carelake.operators.rows import nan_to_null, union_all
from carelake.operators.running import with_row_numbers
from carelake.plans.transform import clean_path
from carelake.quality.report import DuplicateKeyError, enforce_unique
from carelake.schemas import SERVING_NAMES
from carelake.session import (
    configure,
    run_in_parallel,
    materialize,
    unique_scratch_path,
)
from carelake.sinks.layout import (
    Layout,
    partition_by_category,
    partition_by_hash,
    partition_by_period,
)
from carelake.sinks.stored_table import StoredTable

# Unique key constraints by serving table. A load with duplicate keys is rejected.
UNIQUE_KEYS = {"clientes": "id_cliente"}


def get_serving_layout(name: str) -> Layout:
    """Return the partitioning, sort order and Bloom filters for a table's lookup columns."""
    match name:
        case "reclamos":
            categories = {
                "canal_ingreso": catalogs.CHANNELS,
                "tipo_reclamo": catalogs.COMPLAINT_TYPES,
                "estado": catalogs.COMPLAINT_STATES,
            }
            return Layout(
                {
                    column: partition_by_category(column, values)
                    for column, values in categories.items()
                },
                sort_by=["region", desc("fecha_apertura"), "id_reclamo"],
                bloom_filters=["id_cliente"],
            )
        case "clientes":
            return Layout(
                {"region": partition_by_hash("region")},
                sort_by=["tipo_plan", "id_cliente"],
                few_folders=True,
            )
        case "logs_app":
            return Layout(
                {"timestamp": partition_by_period("timestamp", "month")},
                sort_by=[to_date("timestamp"), "evento", "id_cliente"],
                bloom_filters=["id_cliente"],
                few_folders=True,
            )
        case "atenciones_callcenter":
            return Layout(
                {
                    "resultado": partition_by_category(
                        "resultado", catalogs.CALL_RESULTS
                    )
                },
                sort_by=[desc("fecha_llamada"), "id_atencion"],
                bloom_filters=["id_cliente", "agente"],
                few_folders=True,
            )
    raise ValueError(f"unknown serving table {name}")


def get_serving_table(spark: SparkSession, serving_dir: str, name: str) -> StoredTable:
    """Return a handle to one of the four serving tables, which may not be published yet.

    Every load rewrites the whole table, so zstd is used for its high compression ratio.
    """
    layout = replace(get_serving_layout(name), compression="zstd")
    return StoredTable(spark, f"{serving_dir}/{name}", layout)


def open_serving_tables(spark: SparkSession, serving_dir: str) -> dict[str, DataFrame]:
    """Return the published tables by name and register each as a temp view for `spark.sql`."""
    configure(spark)
    tables = {
        name: get_serving_table(spark, serving_dir, name)
        for name in SERVING_NAMES.values()
    }
    published = {name: table.read() for name, table in tables.items() if table.exists()}
    for name, df in published.items():
        df.createOrReplaceTempView(name)
    return published


def full_refresh(
    spark: SparkSession, tables: Mapping[str, DataFrame], serving_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the given serving tables, then read back and return all published tables.

    `DuplicateKeyError` is raised before anything is written. Readers see the previous version
    of a table until the new version is complete.
    """
    tables = dict(tables)
    for name in tables.keys() & UNIQUE_KEYS.keys():
        tables[name] = enforce_unique(materialize(tables[name]), UNIQUE_KEYS[name])

    def refresh_table(name: str) -> None:
        get_serving_table(spark, serving_dir, name).replace(nan_to_null(tables[name]))

    run_in_parallel(spark, refresh_table, tables)
    return open_serving_tables(spark, serving_dir)


def verify_load(
    tables: Mapping[str, DataFrame],
    min_row_counts: Mapping[str, int] = catalogs.MINIMUM_ROWS,
) -> DataFrame:
    """Return each table's row count and `OK` or `LOW` status, plus a spot check for complaints."""
    hours = col("duracion_horas")
    row_count = count("*")

    def verify_table(name: str) -> DataFrame:
        df, spot_check = tables[name], []
        if name == "reclamos":
            preview = struct("id_reclamo", "tipo_reclamo", hours)
            sample_row = F.min(when(isnotnull("id_reclamo"), preview))
            spot_check = [
                rounded_ratio(F.sum(to_decimal(hours)), count(hours), 2).alias(
                    "ttr_hours"
                ),
                sample_row["id_reclamo"].alias("sample_id"),
                sample_row["tipo_reclamo"].alias("sample_type"),
                sample_row["duracion_horas"].alias("sample_hours"),
            ]
        return df.agg(
            lit(name).alias("table_name"),
            row_count.alias("row_count"),
            lit(min_row_counts[name]).cast("long").alias("minimum"),
            when(row_count >= min_row_counts[name], "OK")
            .otherwise("LOW")
            .alias("status"),
            *spot_check,
        )

    return union_all(map(verify_table, tables))


def publish_clean_zone(
    spark: SparkSession,
    clean_dir: str,
    serving_dir: str,
    min_row_counts: Mapping[str, int] = catalogs.MINIMUM_ROWS,
) -> DataFrame:
    """Publish the output of the transform stage and verify the load.

    A missing clean table raises an error before anything is overwritten.
    """
    configure(spark)
    clean_tables = {
        name: spark.read.parquet(clean_path(clean_dir, source))
        for source, name in SERVING_NAMES.items()
    }
    return verify_load(full_refresh(spark, clean_tables, serving_dir), min_row_counts)


def publish_serving_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw tables directly into the serving zone `out_dir` and verify the load."""
    tables = Lake(spark, data_dir).clean_tables()
    return verify_load(
        full_refresh(spark, tables, out_dir or unique_scratch_path(spark, "serving"))
    )


def publish_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh only the customer serving table, e.g. after a source fix, and read it back."""
    tables = {"clientes": Lake(spark, data_dir).customers()}
    return full_refresh(
        spark, tables, out_dir or unique_scratch_path(spark, "serving")
    )["clientes"]


def serving_partition_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the clean tables and return the row count of each partition."""
    serving_dir = out_dir or unique_scratch_path(spark, "serving")
    published = full_refresh(spark, Lake(spark, data_dir).clean_tables(), serving_dir)
    return union_all(
        df.groupBy(lit(name), get_serving_layout(name).label)
        .count()
        .toDF("table_name", "partition_name", "row_count")
        for name, df in published.items()
    )


def customer_unique_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Try to publish the clean customers, then the raw customers, and report on both loads.

    This shows whether the raw table satisfies the unique key constraint, and that a rejected load
    leaves the serving table unchanged.
    """
    lake = Lake(spark, data_dir)
    serving_dir = out_dir or unique_scratch_path(spark, "serving")

    def attempt_load(attempt: int, customers: DataFrame) -> DataFrame:
        try:
            full_refresh(spark, {"clientes": customers}, serving_dir)
            duplicate_key_count = 0
        except DuplicateKeyError as error:
            duplicate_key_count = error.repeated_keys
        serving_df = get_serving_table(spark, serving_dir, "clientes").read(
            if_new=customers.schema
        )
        return serving_df.agg(
            lit(attempt).alias("attempt"),
            lit(customers.count()).cast("long").alias("offered_rows"),
            lit(duplicate_key_count).cast("long").alias("repeated_keys"),
            lit(duplicate_key_count == 0).alias("accepted"),
            count("*").alias("served_rows"),
        )

    return union_all(
        [attempt_load(1, lake.customers()), attempt_load(2, lake.raw("clientes"))]
    )


def query_serving_table(
    table: StoredTable, **filters: str | tuple[datetime, datetime]
) -> DataFrame:
    """Filter a serving table by exact string values and half-open `[start, end)` time ranges.

    Partitions that cannot match are pruned, and predicates are pushed down to the file scan.
    """
    lower_bounds = []
    upper_bounds = []
    predicate = lit(True)
    for column, value in filters.items():
        if isinstance(value, str):
            low = high = lit(value)
            predicate &= col(column) == value
        else:
            low = timestamp_literal(value[0])
            high = timestamp_literal(value[1] - timedelta(microseconds=1))
            predicate &= col(column).between(low, high)
        lower_bounds.append(low.alias(column))
        upper_bounds.append(high.alias(column))
    bounds = table.spark.tvf.inline(array(struct(*lower_bounds), struct(*upper_bounds)))
    return table.read(table.layout.labels_within(table.partitions(), bounds)).filter(
        predicate
    )


def find_complaints(
    table: StoredTable,
    channel: str,
    region: str,
    opened_from: datetime,
    opened_before: datetime,
) -> DataFrame:
    """Return complaints for a channel, region and period, with a newest-first `recency_rank`.

    The scan reads only the channel's partitions and skips pages outside the region and period.
    """
    period = opened_from, opened_before
    matching = query_serving_table(
        table, canal_ingreso=channel, region=region, fecha_apertura=period
    )
    output_cols = [
        "id_cliente",
        "fecha_apertura",
        "tipo_reclamo",
        "estado",
        "duracion_horas",
    ]
    newest_first = [-unix_seconds("fecha_apertura"), "id_reclamo"]
    ranked = with_row_numbers(
        matching, ["canal_ingreso", "region"], newest_first, "recency_rank"
    )
    return ranked.select("id_reclamo", "recency_rank", *output_cols)


def channel_region_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    channel: str = "call_center",
    region: str = "Valmerí",
    opened_from: datetime = datetime(2025, 10, 1),
    opened_before: datetime = catalogs.AS_OF,
) -> DataFrame:
    """Write the valid complaints in the serving layout and query by channel, region and period."""
    complaints = Lake(spark, data_dir).valid_complaints()
    path = out_dir or unique_scratch_path(spark, "complaint-lookup")
    table = StoredTable(spark, path, get_serving_layout("reclamos"))
    table.replace(complaints)
    return find_complaints(table, channel, region, opened_from, opened_before)


def serving_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    logs_from: datetime = datetime(2025, 12, 29),
    logs_before: datetime = datetime(2025, 12, 30),
    complaint_type: str = "portabilidad",
    state: str = "en_proceso",
    region: str = "Orquenda",
) -> DataFrame:
    """Publish logs, complaints and customers, and run four common lookups, ranked newest first.

    Use `query_serving_table` to rerun any of them against the published tables.
    """
    lookups = {
        "logs_by_time": ("logs_app", {"timestamp": (logs_from, logs_before)}),
        "complaints_by_type": ("reclamos", {"tipo_reclamo": complaint_type}),
        "complaints_by_state": ("reclamos", {"estado": state}),
        "customers_by_region": ("clientes", {"region": region}),
    }
    output_cols = {
        "logs_app": ["id_log", "id_cliente", "timestamp", "evento"],
        "reclamos": ["id_reclamo", "id_cliente", "fecha_apertura", "canal_ingreso"],
        "clientes": [
            "id_cliente",
            "id_cliente",
            lit(None).cast("timestamp"),
            "tipo_plan",
        ],
    }
    clean_tables = Lake(spark, data_dir).clean_tables()
    serving_dir = out_dir or unique_scratch_path(spark, "serving")
    full_refresh(spark, {name: clean_tables[name] for name in output_cols}, serving_dir)
    results = union_all(
        query_serving_table(get_serving_table(spark, serving_dir, table), **filters)
        .select(lit(name), *output_cols[table])
        .toDF("lookup_name", "record_id", "id_cliente", "record_time", "category")
        for name, (table, filters) in lookups.items()
    )
    order_by = [-unix_seconds("record_time"), isnull("record_id"), "record_id"]
    ranked = with_row_numbers(results, ["lookup_name"], order_by, "result_position")
    return ranked.select("lookup_name", "result_position", *results.columns[1:])
