"""Transform stage: clean the raw tables and reconcile input and output row counts."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from carelake.cleaning import recovery
from carelake.cleaning.rules import DUPLICATES, REJECTION_REASONS
from carelake.cleaning.tables import RULES
from carelake.lake import Lake, table_path
from carelake.operators.joins import anti_join
from carelake.operators.rows import union_all
from carelake.session import run_in_parallel, materialize, unique_scratch_path
from carelake.sinks.files import overwrite_parquet

log = logging.getLogger(__name__)


class TransformResult(NamedTuple):
    """A clean table read back from storage, with counts reconciling `rows_in` to `rows_out`."""

    table: DataFrame
    counts: dict[str, int]


def clean_path(clean_dir: str, source: str) -> str:
    """Return the path of a source's table in the clean zone."""
    return table_path(clean_dir, f"{source}_clean")


def transform_source(
    lake: Lake, source: str, clean_dir: str, enrich_from_clean: bool = False
) -> TransformResult:
    """Rebuild one clean table and log its row count reconciliation."""
    raw_df = lake.raw(source)
    observation = Observation()
    clean_df = RULES[source].clean_and_count(raw_df, observation)
    if source == "reclamos":
        clean_df = lake.with_customers(materialize(clean_df), enrich_from_clean)
    output_df = overwrite_parquet(clean_df, clean_path(clean_dir, source))

    # Spark reports no observed metrics when it detects that the input is empty.
    rows_in = raw_df.count()
    metrics = (
        observation.get
        if rows_in
        else dict.fromkeys([*REJECTION_REASONS, "rows_kept"], 0)
    )
    counts = {"rows_in": rows_in, DUPLICATES: rows_in - sum(metrics.values())} | metrics
    rows_out = output_df.count()
    counts |= {"join_added": rows_out - counts.pop("rows_kept"), "rows_out": rows_out}
    log.info(
        "%s: %s", source, ", ".join(f"{name} {count}" for name, count in counts.items())
    )
    return TransformResult(output_df, counts)


def transform_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    enrich_from_clean: bool = False,
) -> DataFrame:
    """Clean the raw zone `data_dir` into the clean zone `out_dir` and return the row counts.

    A missing raw table raises an error before anything is overwritten.
    """
    lake = Lake(spark, data_dir)
    clean_dir = out_dir or unique_scratch_path(spark, "clean")

    def transform_and_count(source: str) -> DataFrame:
        counts = transform_source(lake, source, clean_dir, enrich_from_clean).counts
        columns = [
            lit(count).cast("long").alias(name) for name, count in counts.items()
        ]
        return spark.range(1, numPartitions=1).select(
            lit(source).alias("table_name"), *columns
        )

    return union_all(run_in_parallel(spark, transform_and_count, lake.raw_tables()))


def _clean(
    spark: SparkSession, data_dir: str, source: str, out_dir: str | None
) -> DataFrame:
    clean_dir = out_dir or unique_scratch_path(spark, "clean")
    return transform_source(Lake(spark, data_dir), source, clean_dir).table


def clean_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean complaint table: deduplicate, validate, standardize and enrich."""
    return _clean(spark, data_dir, "reclamos", out_dir)


def clean_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean customer table: deduplicate by id and standardize location and plan."""
    return _clean(spark, data_dir, "clientes", out_dir)


def clean_app_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean log table: deduplicate, require a customer id and parse timestamps."""
    return _clean(spark, data_dir, "logs_app", out_dir)


def clean_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean call table: deduplicate, drop invalid calls and add total minutes."""
    return _clean(spark, data_dir, "call_center", out_dir)


def clean_complaints_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean complaint table, enriching from clean customers to avoid join fan-out."""
    lake = Lake(spark, data_dir)
    clean_dir = out_dir or unique_scratch_path(spark, "clean")
    return transform_source(lake, "reclamos", clean_dir, enrich_from_clean=True).table


def recover_rejected_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover rejected complaints by repairing timestamps or falling back to a duplicate row.

    The result also lists the unrecoverable ids. Recovered complaints and the raw rows of
    unrecoverable ones are written alongside the clean tables.
    """
    clean_dir = out_dir or unique_scratch_path(spark, "clean")
    raw_df = Lake(spark, data_dir).raw("reclamos")
    rejected = materialize(recovery.get_rejected_complaint_rows(raw_df))
    recovered = recovery.recover_complaints(rejected)
    recovered = overwrite_parquet(
        recovered, table_path(clean_dir, "reclamos_recovered")
    )
    unrecovered = anti_join(rejected, recovered, "id_reclamo")
    unrecovered = overwrite_parquet(unrecovered, table_path(clean_dir, "reclamos_lost"))
    unrecovered_ids = unrecovered.select(
        "id_reclamo", lit(recovery.LOST).alias("outcome")
    ).distinct()
    return union_all([recovered, unrecovered_ids]).select(
        "id_reclamo", "outcome", *raw_df.columns[1:]
    )
