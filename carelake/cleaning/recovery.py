"""Recover complaints rejected for their timestamp format or because deduplication kept a bad row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    isnull,
    regexp_replace,
    struct,
    when,
)

from carelake.cleaning.complaints import classify_complaints
from carelake.cleaning.rules import survivors
from carelake.operators.dedup import select_columns_up_to, dedup_by_key
from carelake.operators.joins import semi_join
from carelake.operators.rows import nan_to_null, drop_null_rows

MENDED = "mended"
OTHER_COPY = "other_copy"
LOST = "lost"

_TIMESTAMP_COLUMNS = ("fecha_apertura", "fecha_cierre")


def repair_timestamp(text: Column | str) -> Column:
    """Normalise a leading `yyyy-MM-ddT` or `dd/MM/yyyy`. Other formats are left unchanged."""
    space_separated = regexp_replace(text, r"\A\s*(\d{4}-\d\d-\d\d)T", "$1 ")
    return regexp_replace(space_separated, r"\A\s*(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")


def get_rejected_complaint_rows(raw: DataFrame) -> DataFrame:
    """Return all raw rows for complaint ids classified as neither valid nor open."""
    rows_with_id = drop_null_rows(raw, ["id_reclamo"])
    classified = classify_complaints(
        survivors(select_columns_up_to(rows_with_id, "fecha_cierre"))
    )
    return semi_join(rows_with_id, classified.filter(isnull("standing")), "id_reclamo")


def recover_complaints(rejected: DataFrame) -> DataFrame:
    """Return each complaint's first usable row after timestamp repair, cleaned, with an `outcome`.

    The `<column>_written` columns preserve the raw timestamp values.
    """
    rows = nan_to_null(rejected)
    raw_record = struct(*rejected.columns)
    repaired = rows.withColumns(
        {"written": raw_record}
        | {name: repair_timestamp(name) for name in _TIMESTAMP_COLUMNS}
    )
    recoverable = classify_complaints(repaired).filter(isnotnull("standing"))
    sort_order = [asc_nulls_last(f"written.{name}") for name in rejected.columns[1:]]
    original_survivors = survivors(rows).select(
        "id_reclamo", raw_record.alias("survivor")
    )
    outcome = when(col("written") == col("survivor"), MENDED).otherwise(OTHER_COPY)
    return (
        dedup_by_key(recoverable, ["id_reclamo"], sort_order)
        .join(original_survivors, "id_reclamo")
        .select(
            "id_reclamo",
            outcome.alias("outcome"),
            *rejected.columns[1:],
            *[
                col(f"written.{name}").alias(f"{name}_written")
                for name in _TIMESTAMP_COLUMNS
            ],
        )
    )
