"""Run individual cleaning rules on raw data to show retained rows or before-and-after values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, trim

from carelake.catalogs import FALLBACK_TYPE, SPELLING_TO_TYPE, UNKNOWN_CHANNEL
from carelake.cleaning.complaints import CUSTOMER_ATTRIBUTES, get_time_rejection_reason
from carelake.cleaning.rules import BAD_TIME
from carelake.cleaning.tables import CALL_RULES, RULES
from carelake.functions.payload import parse_payload, serialize_payload
from carelake.functions.service import first_contact_flag
from carelake.functions.text import impute_blank, map_to_catalog, normalize_text
from carelake.functions.times import duration_hours, parse_timestamp, total_minutes
from carelake.lake import Lake
from carelake.operators.rows import (
    nan_to_null,
    project_rename,
    drop_null_rows,
    union_all,
    with_computed_once,
)
from carelake.schemas import KEYS


def _select_raw_and_derived(
    lake: Lake, source: str, *columns: str, **derived: Column
) -> DataFrame:
    return with_computed_once(lake.raw(source), **derived).select(
        KEYS[source], *columns, *derived
    )


def deduplicated_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw complaints deduplicated by id."""
    return Lake(spark, data_dir).surviving_complaints()


def complaints_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw complaints with NaN replaced by null."""
    return nan_to_null(Lake(spark, data_dir).raw("reclamos"))


def customers_with_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customers with a non-null id and name."""
    return drop_null_rows(
        Lake(spark, data_dir).raw("clientes"), ["id_cliente", "nombre"]
    )


def parsed_complaint_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's opening and closing timestamps before and after parsing."""
    times = {
        "opened": parse_timestamp("fecha_apertura"),
        "closed": parse_timestamp("fecha_cierre"),
    }
    return _select_raw_and_derived(
        Lake(spark, data_dir), "reclamos", "fecha_apertura", "fecha_cierre", **times
    )


def complaints_with_readable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints whose opening and closing timestamps both parse."""
    time_columns = ["opened", "closed"]
    parsed = parsed_complaint_times(spark, data_dir).select("id_reclamo", *time_columns)
    return parsed.filter(~get_time_rejection_reason(*time_columns).eqNullSafe(BAD_TIME))


def chronological_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints closed at or after their opening time."""
    return complaints_with_readable_times(spark, data_dir).filter(
        col("closed") >= col("opened")
    )


def complaint_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded duration in hours of each complaint whose timestamps are in order."""
    hours = duration_hours("opened", "closed")
    return chronological_complaints(spark, data_dir).withColumn("hours", hours)


def complaints_with_positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints whose rounded duration is positive."""
    return complaint_durations(spark, data_dir).filter(
        get_time_rejection_reason("opened", "closed").isNull()
    )


def mapped_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's raw type and the catalog value it maps to."""
    mapped = map_to_catalog("tipo_reclamo", SPELLING_TO_TYPE, FALLBACK_TYPE)
    return _select_raw_and_derived(
        Lake(spark, data_dir), "reclamos", "tipo_reclamo", mapped=mapped
    )


def filled_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's channel before and after imputing blanks."""
    filled = impute_blank(col("canal_ingreso"), UNKNOWN_CHANNEL)
    return _select_raw_and_derived(
        Lake(spark, data_dir), "reclamos", "canal_ingreso", filled=filled
    )


def first_contact_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's agent-reported and computed first-contact resolution flags."""
    computed = first_contact_flag(col("num_reescalamientos"))
    return _select_raw_and_derived(
        Lake(spark, data_dir), "reclamos", "resuelto_primer_contacto", computed=computed
    )


def customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the raw customer attributes used to enrich complaints."""
    column_mapping = {"id_cliente": "id_cliente", **CUSTOMER_ATTRIBUTES}
    return project_rename(Lake(spark, data_dir).raw("clientes"), column_mapping)


def complaints_with_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the clean complaints from the clean customers, avoiding join fan-out."""
    return Lake(spark, data_dir).clean_table("reclamos", enrich_from_clean=True)


def trimmed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's region and district before and after trimming."""
    trimmed = {
        "trimmed_region": trim("region"),
        "trimmed_district": trim("departamento"),
    }
    return _select_raw_and_derived(
        Lake(spark, data_dir), "clientes", "region", "departamento", **trimmed
    )


def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app event's raw and normalized name."""
    return _select_raw_and_derived(
        Lake(spark, data_dir), "logs_app", "evento", normalized=normalize_text("evento")
    )


def serialized_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app event's raw payload and its serialized JSON object (empty if malformed)."""
    serialized = serialize_payload(parse_payload("detalle_json"))
    return _select_raw_and_derived(
        Lake(spark, data_dir), "logs_app", "detalle_json", serialized=serialized
    )


def calls_with_possible_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw calls with a non-negative wait time and a positive talk time."""
    assessed = CALL_RULES.assess(Lake(spark, data_dir).raw("call_center"))
    return assessed.filter(isnull("reason")).drop("reason")


def call_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's wait and talk times in seconds, and their total in minutes."""
    duration_columns = ("tiempo_espera_seg", "tiempo_atencion_seg")
    minutes = total_minutes(*map(col, duration_columns))
    return _select_raw_and_derived(
        Lake(spark, data_dir), "call_center", *duration_columns, minutes=minutes
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cleaning rules and count the rows that would be dropped, by table and reason."""
    return union_all(
        RULES[source].funnel(raw).select(lit(source).alias("table_name"), "*")
        for source, raw in Lake(spark, data_dir).raw_tables().items()
    )
