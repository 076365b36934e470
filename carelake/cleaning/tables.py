"""Cleaning rules for customers, app events and calls, plus a registry of all four sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, trim, when

from carelake.cleaning.complaints import COMPLAINT_RULES
from carelake.cleaning.rules import (
    BAD_DURATION,
    BAD_TIME,
    MISSING_REQUIRED,
    CleaningRules,
)
from carelake.functions.text import normalize_text
from carelake.functions.times import parse_timestamp, total_minutes
from carelake.operators.dedup import drop_copies
from carelake.operators.rows import with_computed_once
from carelake.sketches.bloom import split_duplicate_candidates


def _assess_customers(rows: DataFrame) -> DataFrame:
    missing_required = isnull("id_cliente") | isnull("nombre")
    return rows.withColumn("reason", when(missing_required, MISSING_REQUIRED))


def _standardise_customers(assessed: DataFrame) -> DataFrame:
    return assessed.drop("reason").withColumns(
        {
            "region": trim("region"),
            "departamento": trim("departamento"),
            "tipo_plan": normalize_text("tipo_plan"),
        }
    )


def _assess_app_logs(rows: DataFrame) -> DataFrame:
    reason = when(isnull("id_cliente"), MISSING_REQUIRED).when(
        isnull("_time"), BAD_TIME
    )
    return with_computed_once(rows, _time=parse_timestamp("timestamp")).withColumn(
        "reason", reason
    )


def _standardise_app_logs(assessed: DataFrame) -> DataFrame:
    standardised_columns = {
        "timestamp": col("_time"),
        "evento": normalize_text("evento"),
    }
    return assessed.withColumns(standardised_columns).drop("_time", "reason")


def _assess_calls(rows: DataFrame) -> DataFrame:
    """Validate durations only: a call with no customer or timestamp still used agent time."""
    is_valid = (col("tiempo_espera_seg") >= 0) & (col("tiempo_atencion_seg") > 0)
    return rows.withColumn("reason", when(is_valid, None).otherwise(BAD_DURATION))


def _standardise_calls(assessed: DataFrame) -> DataFrame:
    minutes = total_minutes(col("tiempo_espera_seg"), col("tiempo_atencion_seg"))
    return assessed.drop("reason").withColumns(
        {
            "fecha_llamada": parse_timestamp("fecha_llamada"),
            "resultado": normalize_text("resultado"),
            "tiempo_total_min": minutes,
        }
    )


CUSTOMER_RULES = CleaningRules(
    _assess_customers, _standardise_customers, assessed_up_to="nombre"
)
APP_LOG_RULES = CleaningRules(
    _assess_app_logs, _standardise_app_logs, assessed_up_to="timestamp"
)
CALL_RULES = CleaningRules(
    _assess_calls, _standardise_calls, assessed_up_to="tiempo_atencion_seg"
)

RULES = {
    "clientes": CUSTOMER_RULES,
    "reclamos": COMPLAINT_RULES,
    "logs_app": APP_LOG_RULES,
    "call_center": CALL_RULES,
}


def clean_customer_ids(raw: DataFrame) -> DataFrame:
    """Return the distinct IDs of clean customers.

    Nulls sort last, so deduplication always keeps a row with a name if one exists.
    """
    return (
        _assess_customers(raw).filter(isnull("reason")).select("id_cliente").distinct()
    )


def clean_app_events(raw: DataFrame, *events: str) -> DataFrame:
    """Clean app logs for reports that read few columns, optionally filtering to `events`.

    Redelivered events are identical, so deduplication can keep any copy. This keeps other event
    types and unused columns out of the shuffle.
    """
    filtered = raw.filter(normalize_text("evento").isin(*events)) if events else raw
    return APP_LOG_RULES.clean_rows(drop_copies(filtered, "id_log"))


def clean_stored_app_events(raw: DataFrame) -> DataFrame:
    """Like `clean_app_events` for a whole stored table, but shuffle only possible duplicates."""
    unique, candidates = split_duplicate_candidates(raw, "id_log")
    return APP_LOG_RULES.clean_rows(unique).unionByName(clean_app_events(candidates))


def clean_call_records(raw: DataFrame) -> DataFrame:
    """Clean call records for reports. As with events, deduplication can keep any copy."""
    return CALL_RULES.clean_rows(drop_copies(raw, "id_atencion"))
