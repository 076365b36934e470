"""Validate and standardise complaints.

A complaint is *valid* if it has an id, a customer, parseable timestamps and a duration that rounds
to at least 0.01 hours. It is *open* if it has an id, a customer, a parseable open timestamp and a
null close timestamp. The `estado` column is unreliable and is not used for either check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from carelake.catalogs import FALLBACK_TYPE, SPELLING_TO_TYPE, UNKNOWN_CHANNEL
from carelake.cleaning.rules import (
    BAD_DURATION,
    BAD_TIME,
    MISSING_REQUIRED,
    CleaningRules,
    survivors,
)
from carelake.functions.service import first_contact_flag
from carelake.functions.text import impute_blank, map_to_catalog
from carelake.functions.times import duration_hours, parse_timestamp, seconds_between
from carelake.operators.dedup import find_duplicate_keys
from carelake.operators.joins import lookup_join
from carelake.operators.rows import project_rename, with_computed_once

VALID, OPEN = "valid", "open"

# Shortest duration that rounds to a positive value (0.01 hours).
MIN_DURATION_SECONDS = 18

# Customer columns added to published complaints, mapped to their output names.
CUSTOMER_ATTRIBUTES = {
    "nombre": "nombre_cliente",
    "tipo_plan": "tipo_plan_cliente",
    "region": "region_cliente",
    "fecha_alta": "fecha_alta_cliente",
}


def get_time_rejection_reason(opened_col: str, closed_col: str) -> Column:
    """Return the rejection reason for the parsed open and close timestamps, or null if valid."""
    seconds = seconds_between(opened_col, closed_col)
    return when(seconds.isNull(), BAD_TIME).when(
        seconds < MIN_DURATION_SECONDS, BAD_DURATION
    )


def assess_complaints(rows: DataFrame) -> DataFrame:
    """Parse both timestamps and add a rejection `reason` column, null for valid rows."""
    parsed = with_computed_once(
        rows,
        _opened=parse_timestamp("fecha_apertura"),
        _closed=parse_timestamp("fecha_cierre"),
    )
    missing_reason = when(
        isnull("id_cliente") | isnull("fecha_apertura"), MISSING_REQUIRED
    )
    return parsed.withColumn(
        "reason",
        missing_reason.otherwise(get_time_rejection_reason("_opened", "_closed")),
    )


def standardise_complaints(
    assessed: DataFrame, catalog: Mapping[str, str] = SPELLING_TO_TYPE
) -> DataFrame:
    """Apply the parsed timestamps and catalog mappings, and recompute agent-entered values.

    Columns after the two timestamps are optional.
    """
    time_columns = {
        "fecha_apertura": col("_opened"),
        "fecha_cierre": col("_closed"),
        "duracion_horas": duration_hours("_opened", "_closed"),
    }
    optional_columns = {
        "tipo_reclamo": map_to_catalog("tipo_reclamo", catalog, FALLBACK_TYPE),
        "canal_ingreso": impute_blank(col("canal_ingreso"), UNKNOWN_CHANNEL),
        "resuelto_primer_contacto": first_contact_flag(col("num_reescalamientos")),
    }
    present_columns = {
        name: value
        for name, value in optional_columns.items()
        if name in assessed.columns
    }
    return assessed.withColumns(time_columns | present_columns).drop(
        "_opened", "_closed", "reason"
    )


COMPLAINT_RULES = CleaningRules(
    assess_complaints, standardise_complaints, assessed_up_to="fecha_cierre"
)


def classify_complaints(rows: DataFrame) -> DataFrame:
    """Standardise rows already deduplicated by id, and add `standing`: valid, open or null."""
    reason = col("reason")
    is_open = isnull("fecha_cierre") & isnotnull("_opened") & (reason == BAD_TIME)
    status = when(reason.isNull(), VALID).when(is_open, OPEN)
    assessed = assess_complaints(rows)
    return standardise_complaints(
        assessed.withColumn("standing", when(isnotnull("id_reclamo"), status))
    )


def valid_complaints(raw: DataFrame, in_place: bool = False) -> DataFrame:
    """Return cleaned valid complaints, deduplicated by id. For `in_place`, see `clean_in_place`."""
    clean = COMPLAINT_RULES.clean_in_place if in_place else COMPLAINT_RULES.clean
    return clean(raw.filter(isnotnull("id_reclamo")))


def valid_and_open_complaints(raw: DataFrame) -> DataFrame:
    """Return cleaned valid and open complaints. Open ones have a null close time and duration."""
    classified = classify_complaints(survivors(raw.filter(isnotnull("id_reclamo"))))
    return classified.filter(isnotnull("standing")).drop("standing")


def enrich_customers(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join customer attributes onto complaints. Duplicate customer ids fan out the join."""
    attributes = project_rename(
        customers, {"id_cliente": "id_cliente", **CUSTOMER_ATTRIBUTES}
    )
    enriched = lookup_join(complaints, attributes, "id_cliente")
    return enriched.select("id_cliente", *enriched.drop("id_cliente").columns)


def with_join_multiplicity(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `copies`, each complaint's row count after `enrich_customers`, without the fan-out.

    Only the few duplicated customer ids are joined, with one row each.
    """
    duplicate_keys = find_duplicate_keys(customers, "id_cliente")
    return lookup_join(complaints, duplicate_keys, "id_cliente").fillna({"copies": 1})
