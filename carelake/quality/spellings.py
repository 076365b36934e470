"""Reconcile the complaint type catalog with the free-text values entered by agents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    inline,
    levenshtein,
    lit,
    struct,
)

from carelake.catalogs import FALLBACK_TYPE, SPELLING_TO_TYPE
from carelake.functions.text import map_to_catalog, normalize_text


def build_type_mapping(
    complaints: DataFrame, catalog: Mapping[str, str] = SPELLING_TO_TYPE
) -> DataFrame:
    """Map each normalized spelling to a complaint type, flagging whether it matched or defaulted."""
    spelling_counts = (
        complaints.groupBy("tipo_reclamo")
        .count()
        .groupBy(normalize_text("tipo_reclamo").alias("spelling"))
        .agg(
            F.sum("count").alias("complaints"), count("tipo_reclamo").alias("raw_forms")
        )
    )
    return spelling_counts.select(
        "spelling",
        col("spelling").isin(*catalog).eqNullSafe(True).alias("matched"),
        map_to_catalog("spelling", catalog, FALLBACK_TYPE).alias("tipo_reclamo"),
        "complaints",
        "raw_forms",
    )


def suggest_synonyms(
    mapping: DataFrame,
    catalog: Mapping[str, str] = SPELLING_TO_TYPE,
    max_edits: int = 2,
) -> DataFrame:
    """Fuzzy-match each unmatched spelling to the nearest catalog spelling within `max_edits`.

    `mapping` is the output of `build_type_mapping`.
    """
    candidates = [
        struct(
            levenshtein("spelling", lit(catalog_spelling), max_edits).alias("distance"),
            lit(catalog_spelling).alias("nearest_spelling"),
            lit(complaint_type).alias("suggested_type"),
        )
        for catalog_spelling, complaint_type in catalog.items()
    ]
    # `levenshtein` exits early and returns -1 when the distance exceeds `max_edits`.
    nearest = array_min(F.filter(array(*candidates), lambda c: c["distance"] >= 0))
    return (
        mapping.filter(~col("matched") & (col("spelling") != ""))
        .select("spelling", "complaints", inline(array(nearest)))
        .select(
            "spelling", "complaints", "nearest_spelling", "distance", "suggested_type"
        )
    )
