"""Run individual data quality checks on the raw tables, to revalidate one rule after a fix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelake.lake import Lake
from carelake.plans.publish import verify_load
from carelake.quality import checks
from carelake.quality.queries import landed_tables_to_validate, raw_quality_gate
from carelake.quality.report import Check, enforce_unique, quality_verdict, run_checks
from carelake.session import materialize


def _run(spark: SparkSession, data_dir: str, chosen: Sequence[Check]) -> DataFrame:
    return run_checks(spark, landed_tables_to_validate(Lake(spark, data_dir)), chosen)


def _run_catalog_check(
    spark: SparkSession, data_dir: str, chosen: Sequence[Check]
) -> DataFrame:
    """Return a report row per invalid `column_value`, or per observed value if the check passes."""
    tables = landed_tables_to_validate(Lake(spark, data_dir))
    column = chosen[0].column
    report = materialize(run_checks(spark, tables, chosen))
    if "reclamos" in tables and column in tables["reclamos"].columns:
        findings = checks.catalog_findings(tables["reclamos"], [column])
        values = findings.filter("offending OR offenders = 0").select(
            "column_name", "column_value"
        )
        if not values.isEmpty():
            return values.join(report, "column_name").select(
                *report.columns, "column_value"
            )
    return report.withColumn("column_value", lit(None).cast("string"))


def grade_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table meets its minimum row count."""
    return _run(spark, data_dir, checks.check_min_rows())


def grade_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's key is unique."""
    return _run(spark, data_dir, checks.check_unique_keys())


def grade_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the critical complaint columns contain no nulls."""
    return _run(spark, data_dir, checks.check_not_null())


def grade_early_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for complaints with an implausibly early opening timestamp."""
    return _run(spark, data_dir, checks.check_not_before())


def grade_future_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for complaints with an opening timestamp in the future."""
    return _run(spark, data_dir, checks.check_not_future())


def grade_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every complaint has a closing timestamp at or after its opening."""
    return _run(spark, data_dir, checks.check_date_order())


def grade_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every duration is within the plausible range."""
    return _run(spark, data_dir, checks.check_duration_range())


def grade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every CSAT score is within the valid range."""
    return _run(spark, data_dir, checks.check_csat_range())


def grade_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check complaint types against the catalog, reporting one row per invalid type."""
    return _run_catalog_check(
        spark, data_dir, checks.check_type_catalog(name_values=False)
    )


def grade_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check intake channels against the catalog, reporting one row per invalid channel."""
    return _run_catalog_check(
        spark, data_dir, checks.check_channel_catalog(name_values=False)
    )


def grade_customer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity from complaints to customers."""
    return _run(spark, data_dir, checks.check_referential(sample_size=None))


def landed_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results of all checks on the raw tables and report whether none failed."""
    return quality_verdict(raw_quality_gate(spark, data_dir))


def publishable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean customers after enforcing the publish stage's uniqueness check."""
    return enforce_unique(Lake(spark, data_dir).customers(), "id_cliente")


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run load verification on the clean tables as a dry run, without publishing them."""
    return verify_load(Lake(spark, data_dir).clean_tables())
