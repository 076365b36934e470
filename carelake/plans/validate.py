"""Validate stage: check the published tables and record the quality verdict and headline KPIs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics.headline import HEADLINE_COLUMNS, kpi_summary
from carelake.catalogs import AS_OF, MINIMUM_ROWS
from carelake.lake import Lake, table_path
from carelake.plans.publish import open_serving_tables
from carelake.quality.checks import standard_checks
from carelake.quality.report import (
    Check,
    Tables,
    required_columns,
    quality_verdict,
    run_checks,
)
from carelake.session import run_in_parallel, materialize, unique_scratch_path
from carelake.sinks.files import overwrite_parquet

log = logging.getLogger(__name__)

REPORT_TABLE = "quality_report"
KPI_TABLE = "kpi_summary"


def validate_tables(
    spark: SparkSession, tables: Tables, checks: Sequence[Check], report_dir: str
) -> DataFrame:
    """Run the checks, write their report as one file, log the verdict, and return the report."""
    report = run_checks(spark, tables, checks)
    report = overwrite_parquet(
        report.repartition(1), table_path(report_dir, REPORT_TABLE)
    )
    verdict = quality_verdict(report).first()
    log.log(
        logging.INFO if verdict.success else logging.WARNING,
        "quality verdict: %s (%d passed, %d warned, %d failed)",
        "success" if verdict.success else "failure",
        verdict.passed,
        verdict.warned,
        verdict.failed,
    )
    return report


def validate_serving_zone(
    spark: SparkSession,
    serving_dir: str,
    report_dir: str,
    as_of: datetime = AS_OF,
    min_row_counts: Mapping[str, int] = MINIMUM_ROWS,
) -> DataFrame:
    """Validate the published tables and write the quality report and KPIs to `report_dir`."""
    tables = open_serving_tables(spark, serving_dir)
    report = validate_tables(
        spark, tables, standard_checks(as_of, min_row_counts), report_dir
    )
    if "reclamos" in tables and set(HEADLINE_COLUMNS) <= set(
        tables["reclamos"].columns
    ):
        overwrite_parquet(
            kpi_summary(tables["reclamos"]), table_path(report_dir, KPI_TABLE)
        )
    return report


def _publishable_tables(lake: Lake) -> dict[str, DataFrame]:
    """Return the clean tables and columns whose raw inputs exist; checks on the rest will fail."""

    def drop_missing_columns(df: DataFrame, raw_table_name: str) -> DataFrame:
        missing_cols = lake.missing_columns(raw_table_name)
        if missing_cols & {"fecha_apertura", "fecha_cierre"}:
            missing_cols.add("duracion_horas")
        return df.drop(*missing_cols)

    views = {
        "reclamos": (lake.enriched_complaints, ["reclamos_raw", "clientes_raw"]),
        "clientes": (lake.customers, ["clientes_raw"]),
        "logs_app": (lake.app_logs, ["logs_app_raw"]),
        "atenciones_callcenter": (lake.calls, ["call_center_raw"]),
    }
    return {
        name: drop_missing_columns(build_view(), inputs[0])
        for name, (build_view, inputs) in views.items()
        if all(map(lake.has, inputs))
    }


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    min_row_counts: Mapping[str, int] = MINIMUM_ROWS,
) -> DataFrame:
    """Validate the tables that would be published from the raw data in `data_dir`.

    The checked columns are cleaned and materialized once to avoid recomputing them for each check.
    """
    checks = standard_checks(as_of, min_row_counts)
    clean_tables = _publishable_tables(Lake(spark, data_dir))

    def materialize_table(name: str) -> DataFrame:
        checked_cols = sorted(
            set(required_columns(checks, name)) & set(clean_tables[name].columns)
        )
        return materialize(clean_tables[name].select(checked_cols or "*"))

    tables = dict(
        zip(clean_tables, run_in_parallel(spark, materialize_table, clean_tables))
    )
    return validate_tables(
        spark, tables, checks, out_dir or unique_scratch_path(spark, "report")
    )
