"""The extract stage: land delivered files in the raw zone as typed Parquet tables.

Nothing is cleaned or deduplicated here. Unreadable files and records are quarantined with their
rejection reason under `rejected/`, alongside the raw tables.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    json_object_keys,
    lit,
    size,
)

from carelake import filesystem
from carelake.lake import table_path
from carelake.operators.rows import union_all
from carelake.schemas import SOURCES
from carelake.session import (
    cached,
    run_in_parallel,
    materialize,
    repartition_small_scan,
    unique_scratch_path,
)
from carelake.sinks.files import overwrite_parquet
from carelake.sources import regulator
from carelake.sources.delivery import REGULATOR_SOURCE, Delivery
from carelake.sources.records import (
    FILE_REJECTION_REASONS,
    accepted_records,
    get_rejected_input,
)

log = logging.getLogger(__name__)


class LandingResult(NamedTuple):
    """The result of landing one source. `table` is None if the source was skipped."""

    source: str
    table: DataFrame | None
    files: int
    rejected_files: int
    columns: int


def _landed_path(raw_dir: str, source: str) -> str:
    return table_path(raw_dir, f"{source}_raw")


def _rejected_path(raw_dir: str, source: str) -> str:
    return table_path(f"{raw_dir}/rejected", source)


def land_source(delivery: Delivery, source: str, raw_dir: str) -> LandingResult:
    """Overwrite the raw table of a required source. Raise an error if the source has no files."""
    delivery.require(source)
    with cached(delivery.parsed(source)) as parsed_df:
        table = overwrite_parquet(
            accepted_records(parsed_df), _landed_path(raw_dir, source)
        )
        rejected_df = overwrite_parquet(
            get_rejected_input(parsed_df), _rejected_path(raw_dir, source)
        )
    is_file_error = col("reason").isin(*FILE_REJECTION_REASONS)
    rejected_files, rejected_records = rejected_df.agg(
        count_if(is_file_error), count_if(~is_file_error)
    ).first()
    if rejected_files or rejected_records:
        log.warning(
            "%s: set aside %d files and %d records",
            source,
            rejected_files,
            rejected_records,
        )
    return LandingResult(
        source, table, delivery.file_counts[source], rejected_files, len(table.columns)
    )


def land_regulator_reports(reports: DataFrame, raw_dir: str) -> LandingResult:
    """Overwrite the raw regulator table with the accepted reports, matching columns by name.

    If none are accepted, the table is emptied so that no stale rows from earlier deliveries remain.
    """
    file_count, rejected_files = _count_reports(reports)
    table = overwrite_parquet(
        regulator.combine_reports(reports), _landed_path(raw_dir, REGULATOR_SOURCE)
    )
    rejected_df = reports.filter(isnotnull("reason")).select(
        "ruta", "reason", "rejected_text"
    )
    overwrite_parquet(rejected_df, _rejected_path(raw_dir, REGULATOR_SOURCE))
    column_count = len(table.columns) - 1
    return LandingResult(
        REGULATOR_SOURCE,
        table if file_count > rejected_files else None,
        file_count,
        rejected_files,
        column_count,
    )


def _count_reports(reports: DataFrame) -> tuple[int, int]:
    file_count, rejected_files = reports.agg(count("*"), count("reason")).first()
    if rejected_files or not file_count:
        log.warning(
            "%s: accepted %d of %d files",
            REGULATOR_SOURCE,
            file_count - rejected_files,
            file_count,
        )
    return file_count, rejected_files


def _regulator_reports(delivery: Delivery) -> DataFrame:
    return materialize(
        regulator.parse_reports(repartition_small_scan(delivery.regulator_files()))
    )


def extract_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the delivery from `data_dir` in the raw zone `out_dir` and return a summary per source.

    Fails before overwriting anything if a required source is missing. Regulator data is optional.
    """
    delivery = Delivery(spark, data_dir)
    delivery.require(*SOURCES)
    raw_dir = out_dir or unique_scratch_path(spark, "raw")

    def land(source: str) -> LandingResult:
        if source == REGULATOR_SOURCE:
            return land_regulator_reports(_regulator_reports(delivery), raw_dir)
        return land_source(delivery, source, raw_dir)

    def summarise(result: LandingResult) -> DataFrame:
        skipped = result.table is None
        size_bytes = (
            0
            if skipped
            else filesystem.size_bytes(spark, _landed_path(raw_dir, result.source))
        )
        return (spark.range(0) if skipped else result.table).agg(
            lit(result.source).alias("source_name"),
            lit("skipped" if skipped else "landed").alias("status"),
            lit(result.files).cast("long").alias("files"),
            lit(result.rejected_files).cast("long").alias("rejected_files"),
            count("*").alias("landed_rows"),
            lit(result.columns).alias("landed_columns"),
            lit(size_bytes).cast("long").alias("size_bytes"),
        )

    return union_all(
        map(summarise, run_in_parallel(spark, land, [*SOURCES, REGULATOR_SOURCE]))
    )


def _ingest(
    spark: SparkSession, data_dir: str, source: str, out_dir: str | None
) -> DataFrame:
    raw_dir = out_dir or unique_scratch_path(spark, "raw")
    return land_source(Delivery(spark, data_dir), source, raw_dir).table


def ingest_customers_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the customer files, preserving leading zeros, accents and quoted text."""
    return _ingest(spark, data_dir, "clientes", out_dir)


def ingest_complaints_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest complaints with typed numbers and flags; timestamps remain strings until cleaning."""
    return _ingest(spark, data_dir, "reclamos", out_dir)


def ingest_calls_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the call-centre files with typed durations."""
    return _ingest(spark, data_dir, "call_center", out_dir)


def ingest_app_logs_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the app log files with each payload as a JSON string, and count its top-level keys."""
    logs = _ingest(spark, data_dir, "logs_app", out_dir)
    return logs.withColumn("payload_members", size(json_object_keys("detalle_json")))


def ingest_regulator_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the regulator files and return a column profile, empty if the source is missing."""
    reports = _regulator_reports(Delivery(spark, data_dir))
    land_regulator_reports(reports, out_dir or unique_scratch_path(spark, "raw"))
    return regulator.profile_reports(reports)


def land_regulator_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the regulator files and return their records with the merged schema of all files."""
    raw_dir = out_dir or unique_scratch_path(spark, "raw")
    land_regulator_reports(_regulator_reports(Delivery(spark, data_dir)), raw_dir)
    return spark.read.parquet(_landed_path(raw_dir, REGULATOR_SOURCE))


def regulator_typed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the regulator records with inferred numeric types and return the values unpivoted.

    A column with any non-numeric value remains a string column to avoid data loss.
    """
    reports = _regulator_reports(Delivery(spark, data_dir))
    _count_reports(reports)
    column_types = regulator.infer_column_types(reports)
    path = table_path(
        out_dir or unique_scratch_path(spark, "raw"), f"{REGULATOR_SOURCE}_typed"
    )
    table = overwrite_parquet(
        regulator.extract_typed_records(reports, column_types), path
    )
    return regulator.unpivot_typed_records(table, list(column_types))
