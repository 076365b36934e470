"""Quality gate and audit queries over a directory of raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col, lit

from carelake import filesystem
from carelake.catalogs import AS_OF, MINIMUM_ROWS, REPORT_PERIOD
from carelake.cleaning.tables import RULES
from carelake.functions.times import parse_timestamp
from carelake.lake import Lake, table_path
from carelake.operators.rows import nan_to_null, union_all
from carelake.quality import audits, completeness, payloads, profiles, spellings
from carelake.quality.checks import catalog_findings, standard_checks
from carelake.quality.report import FAIL, raise_on_failure, run_checks
from carelake.schemas import KEYS, SERVING_NAMES, SOURCES
from carelake.session import (
    run_in_parallel,
    materialize,
    repartition_small_scan,
    unique_scratch_path,
)
from carelake.sinks.files import overwrite_parquet
from carelake.sources.delivery import Delivery


def landed_tables_to_validate(lake: Lake) -> dict[str, DataFrame]:
    """Load the raw tables that exist, keyed by serving name.

    NaN values and unparseable complaint timestamps become null. Tables are read with their stored
    schema so that missing columns can be detected.
    """
    tables = {}
    for source, name in SERVING_NAMES.items():
        path = table_path(lake.data_dir, f"{source}_raw")
        if filesystem.exists(lake.spark, path):
            df = nan_to_null(lake.spark.read.parquet(path))
            timestamp_columns = {"fecha_apertura", "fecha_cierre"}.intersection(
                df.columns
            )
            tables[name] = df.withColumns(
                {c: parse_timestamp(c) for c in timestamp_columns}
            )
    return tables


def raw_quality_gate(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minimums: Mapping[str, int] = MINIMUM_ROWS,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Validate the raw tables to catch a bad delivery before cleaning masks it.

    The referential integrity check covers every complaint. If `stop_on_failure` is set, any failed
    check raises `QualityError`.
    """
    checks = standard_checks(as_of, minimums, sample_size=None, name_values=False)
    report = run_checks(
        spark, landed_tables_to_validate(Lake(spark, data_dir)), checks
    ).drop("detail")
    if stop_on_failure:
        report = materialize(report)
        raise_on_failure(report)
    global_window = Window.partitionBy()
    return report.withColumn(
        "success", bool_and(col("status") != FAIL).over(global_window)
    )


def catalog_check_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the catalog check result for every raw and published complaint type and channel."""
    lake = Lake(spark, data_dir)
    stages = {"landed": lake.raw("reclamos"), "published": lake.enriched_complaints()}

    def check_stage(stage: str) -> DataFrame:
        return catalog_findings(stages[stage]).select(lit(stage).alias("stage"), "*")

    path = table_path(
        out_dir or unique_scratch_path(spark, "report"), "catalog_findings"
    )
    return overwrite_parquet(
        union_all(run_in_parallel(spark, check_stage, stages)), path
    )


def delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered files without ingesting them, so source owners know which to resend."""
    delivery = Delivery(spark, data_dir)

    def build_report(source: str) -> DataFrame:
        files = completeness.check_delivered_files(
            delivery.file_names(source), delivery.parsed(source)
        )
        return files.select(lit(source).alias("source_name"), "*")

    return union_all(map(build_report, SOURCES))


def daily_volume_check(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORT_PERIOD
) -> DataFrame:
    """Compare daily complaint, app event and call volumes with their baselines to detect gaps."""
    lake = Lake(spark, data_dir)
    event_times = {
        "reclamos": lake.valid_and_open_complaints(up_to="fecha_cierre").select(
            "fecha_apertura"
        ),
        "logs_app": lake.app_logs().select("timestamp"),
        "call_center": lake.calls().select("fecha_llamada"),
    }
    return completeness.check_daily_volumes(event_times, period)


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the full rows rejected by cleaning, and return their keys and reasons."""
    lake = Lake(spark, data_dir)
    out_dir = out_dir or unique_scratch_path(spark, "quarantine")

    def quarantine(source: str) -> DataFrame:
        rejected = RULES[source].rejected(lake.raw(source))
        quarantined = overwrite_parquet(
            rejected, table_path(out_dir, f"{source}_quarantine")
        )
        key = col(KEYS[source]).alias("row_key")
        return quarantined.select(
            lit(source).alias("table_name"), key, "id_cliente", "reason"
        )

    return union_all(run_in_parallel(spark, quarantine, RULES))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys in each raw table and the columns with conflicting values."""
    lake = Lake(spark, data_dir)

    def build_report(source: str) -> DataFrame:
        conflicts = audits.find_conflicting_duplicates(lake.raw(source), KEYS[source])
        return conflicts.select(lit(f"{source}_raw").alias("table_name"), "*")

    return union_all(run_in_parallel(spark, build_report, SOURCES))


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer IDs in complaints, logs or calls that match no cleaned customer, and why."""
    lake = Lake(spark, data_dir)
    return audits.orphan_customer_ids(
        lake.valid_complaints(up_to="fecha_cierre"),
        lake.app_logs(),
        lake.calls(),
        lake.customer_ids(),
        lake.raw("clientes"),
    )


def complaint_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 published complaints, flagging unknown customers."""
    lake = Lake(spark, data_dir)
    return audits.audit_sample(
        lake.weighted_complaints(up_to="tipo_reclamo"), lake.customer_ids()
    )


def derived_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the entered duration and first-contact flag with their derived values, by channel."""
    return audits.derived_field_audit(Lake(spark, data_dir).surviving_complaints())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and min/max for every column of the raw tables."""
    return union_all(
        profiles.column_profile(repartition_small_scan(raw)).select(
            lit(f"{source}_raw").alias("table_name"), "*"
        )
        for source, raw in Lake(spark, data_dir).raw_tables().items()
    )


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct categorical values after cleaning and whether each is in the catalog."""
    lake = Lake(spark, data_dir)
    return profiles.category_domains(
        {
            "reclamos": lake.valid_complaints(up_to="estado"),
            "clientes": lake.customers(),
            "logs_app": lake.app_logs(),
            "call_center": lake.calls(),
        }
    )


def complaint_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map free-text complaint types to the catalog, showing which silently default to `otro`."""
    return spellings.build_type_mapping(
        Lake(spark, data_dir).surviving_complaints(up_to="tipo_reclamo")
    )


def type_synonym_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog entries for misspelled complaint types."""
    return spellings.suggest_synonyms(complaint_type_mapping(spark, data_dir))


def payload_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON paths and types in each app event's payloads, with counts and time ranges."""
    return payloads.discover_payloads(Lake(spark, data_dir).app_logs())
