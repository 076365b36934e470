"""Repeat and overlapping complaints, which per-complaint time to resolution does not capture."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    lit,
    struct,
    zeroifnull,
)

from carelake.catalogs import COMPLAINT_TYPES
from carelake.functions.times import (
    WEEK,
    hours_between,
    timestamp_literal,
    seconds_between,
    add_seconds,
)
from carelake.operators.graphs import resolve_chains
from carelake.operators.joins import lookup_join
from carelake.operators.running import max_before, with_running_aggregates
from carelake.operators.temporal import (
    merge_intervals,
    with_events_in_range,
    with_next_event,
)
from carelake.session import materialize

ISSUE_KEY = ["id_cliente", "tipo_reclamo"]
_INTERVAL_COLUMNS = [*ISSUE_KEY, "id_reclamo", "fecha_apertura", "fecha_cierre"]


def _select_openings(complaints: DataFrame) -> DataFrame:
    return complaints.select(*ISSUE_KEY, "fecha_apertura", "id_reclamo")


def _get_repeat_window_bounds(within_seconds: int) -> tuple[Column, Column]:
    """Return window bounds starting strictly after the close time. Assumes second precision."""
    return add_seconds("fecha_cierre", 1), add_seconds("fecha_cierre", within_seconds)


def repeat_complaints(complaints: DataFrame, within_seconds: int = WEEK) -> DataFrame:
    """Count each complaint's repeats (same customer and type) within `within_seconds` of closing.

    `flag_agrees` indicates whether the result matches the source's `reabierto_7dias` flag.
    """
    intervals = materialize(complaints.select(*_INTERVAL_COLUMNS, "reabierto_7dias"))
    with_repeats = with_events_in_range(
        intervals.drop("fecha_apertura"),
        _select_openings(intervals),
        ISSUE_KEY,
        "fecha_apertura",
        *_get_repeat_window_bounds(within_seconds),
        first=True,
    )
    return with_repeats.select(
        "id_reclamo",
        col("events").alias("followers"),
        col("first_event.id_reclamo").alias("next_id"),
        seconds_between("fecha_cierre", "first_event.fecha_apertura").alias(
            "gap_seconds"
        ),
        (col("reabierto_7dias") == (col("events") > 0)).alias("flag_agrees"),
    )


def repeat_chains(complaints: DataFrame, within_seconds: int = WEEK) -> DataFrame:
    """Link each complaint to the final complaint in its chain of repeats."""
    intervals = materialize(complaints.select(*_INTERVAL_COLUMNS))
    with_next_repeat = with_next_event(
        intervals,
        _select_openings(intervals),
        ISSUE_KEY,
        "fecha_apertura",
        *_get_repeat_window_bounds(within_seconds),
    )
    edges = (
        with_next_repeat.select("id_reclamo", "event.id_reclamo")
        .toDF("node", "target")
        .dropna()
    )

    close_times = intervals.select("id_reclamo", "fecha_cierre").toDF(
        "end", "end_closed"
    )
    chains = lookup_join(resolve_chains(edges), close_times, "end").withColumnRenamed(
        "node", "id_reclamo"
    )
    final_close = coalesce("end_closed", "fecha_cierre")
    return intervals.join(chains, "id_reclamo", "left").select(
        "id_reclamo",
        coalesce("end", "id_reclamo").alias("final_id"),
        zeroifnull("hops").alias("hops"),
        final_close.alias("final_close"),
        hours_between("fecha_apertura", final_close).alias("total_hours"),
    )


def find_duplicate_filings(complaints: DataFrame) -> DataFrame:
    """Find complaints filed while another with the same customer and type was unresolved.

    Takes valid and open complaints. Deduplicating by id does not catch these duplicates.
    `earlier_id` is the earlier complaint that closes last, and `other_channel` flags duplicates
    filed through a different channel.
    """
    closed_at = coalesce("fecha_cierre", timestamp_literal(datetime.max)).alias(
        "closed"
    )
    filing = struct(closed_at, "id_reclamo", "fecha_apertura", "canal_ingreso")
    with_earlier_filing = with_running_aggregates(
        materialize(complaints.select(*_INTERVAL_COLUMNS, "canal_ingreso")),
        ISSUE_KEY,
        ["fecha_apertura", "id_reclamo"],
        earlier=max_before(filing),
    )
    return with_earlier_filing.filter(
        col("fecha_apertura") < col("earlier.closed")
    ).select(
        "id_reclamo",
        *ISSUE_KEY,
        col("earlier.id_reclamo").alias("earlier_id"),
        seconds_between("earlier.fecha_apertura", "fecha_apertura").alias(
            "gap_seconds"
        ),
        (col("canal_ingreso") != col("earlier.canal_ingreso")).alias("other_channel"),
    )


def complaint_episodes(complaints: DataFrame) -> DataFrame:
    """Merge each customer's overlapping complaint intervals into continuous episodes."""
    type_position = array_position(lit(list(COMPLAINT_TYPES)), col("tipo_reclamo"))
    intervals = complaints.select(
        "id_cliente",
        col("fecha_apertura").alias("episode_start"),
        col("fecha_cierre").alias("episode_end"),
        lit(1).alias("complaints"),
        F.pow(lit(2), type_position).cast("long").alias("type_bits"),
    )
    bounds = ("episode_start", "episode_end")
    aggregations = {"complaints": F.sum, "type_bits": bit_or}
    return merge_intervals(intervals, ["id_cliente"], *bounds, aggregations).select(
        "id_cliente",
        *bounds,
        "complaints",
        bit_count("type_bits").cast("long").alias("complaint_types"),
        hours_between(*bounds).alias("episode_hours"),
    )
