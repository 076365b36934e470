"""Preview and profile the raw tables and delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from carelake.analytics.market import REPORT_COLUMNS
from carelake.catalogs import CHANNELS
from carelake.lake import TABLE_SCHEMAS, Lake, table_path
from carelake.operators import counts
from carelake.operators.dedup import find_duplicate_keys
from carelake.operators.joins import find_existing_keys, find_orphan_keys
from carelake.operators.sampling import sample_n
from carelake.session import configure
from carelake.sinks.documents import to_documents
from carelake.sinks.files import output_manifest
from carelake.sources import regulator
from carelake.sources.delivery import Delivery, decode_text, detect_encoding


def table_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected tables exist, with their rows, columns and size in bytes."""
    paths = {name: table_path(data_dir, name) for name in TABLE_SCHEMAS}
    return output_manifest(configure(spark), paths)


def landed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each required source."""
    return counts.row_counts(Lake(spark, data_dir).raw_tables())


def landed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw calls unchanged."""
    return Lake(spark, data_dir).raw("call_center")


def complaint_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw complaints that are unclosed, escalated or reopened."""
    conditions = {
        "unclosed": isnull("fecha_cierre"),
        "escalated": col("num_reescalamientos") > 0,
        "reopened": col("reabierto_7dias"),
    }
    return counts.conditional_counts(Lake(spark, data_dir).raw("reclamos"), conditions)


def repeated_complaint_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the raw complaints."""
    return find_duplicate_keys(Lake(spark, data_dir).raw("reclamos"), "id_reclamo")


def landed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw intake channels, including null."""
    return Lake(spark, data_dir).raw("reclamos").select("canal_ingreso").distinct()


def unlisted_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw intake channels that are missing from the catalog."""
    complaints = Lake(spark, data_dir).raw("reclamos")
    return counts.values_outside_catalog(complaints, "canal_ingreso", CHANNELS)


def landed_types_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw complaint types, numbered in sorted order."""
    return counts.sorted_distinct_values(
        Lake(spark, data_dir).raw("reclamos"), "tipo_reclamo"
    )


def complaining_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of raw customers with at least one raw complaint."""
    lake = Lake(spark, data_dir)
    return find_existing_keys(lake.raw("clientes"), lake.raw("reclamos"), "id_cliente")


def unknown_complainer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan customer ids: those in the raw complaints but not in the raw customers."""
    lake = Lake(spark, data_dir)
    return find_orphan_keys(lake.raw("reclamos"), lake.raw("clientes"), "id_cliente")


def first_complaints(spark: SparkSession, data_dir: str, count: int = 1) -> DataFrame:
    """Preview the first `count` valid complaints, ordered by id."""
    complaints = Lake(spark, data_dir).valid_complaints(up_to="tipo_reclamo")
    preview = complaints.select("id_reclamo", "tipo_reclamo", "duracion_horas")
    return preview.orderBy("id_reclamo").limit(count)


def call_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 clean calls for supervisor review."""
    return sample_n(Lake(spark, data_dir).calls(), "id_atencion")


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON documents that a bulk load of the clean customers would send."""
    return to_documents(Lake(spark, data_dir).customers())


def decoded_regulator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regulator file's detected encoding and decoded text."""
    content = col("contenido")
    return (
        Delivery(spark, data_dir)
        .regulator_files()
        .select(
            "ruta",
            detect_encoding(content).alias("encoding"),
            decode_text(content).alias("text"),
        )
    )


def regulator_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of accepted regulator records; empty if the source is missing."""
    reports = regulator.parse_reports(Delivery(spark, data_dir).regulator_files())
    return regulator.extract_report_records(reports, REPORT_COLUMNS)
