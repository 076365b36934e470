"""As-of joins, range joins and interval merging that avoid a per-key Cartesian product.

Joins either union rows and events into one timeline per key and use running aggregates, or narrow
each row to a few candidate events near its timestamp. Cost therefore scales with input size, even
for an account where every row overlaps thousands of others. Unless noted otherwise, joins scan
their inputs more than once, so inputs should be materialized or cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    call_function,
    col,
    count_if,
    floor,
    inline,
    isnull,
    lit,
    log2,
    max_by,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from carelake.functions.times import seconds_between
from carelake.operators.rows import drop_null_rows, union_all
from carelake.operators.running import (
    RunningAggregate,
    next_value,
    previous_value,
    count_before,
    sum_before,
    with_running_aggregates,
)
from carelake.session import materialize

# Sort order of a timeline row relative to events with the same timestamp.
_BEFORE, _EVENT, _AFTER = -1, 0, 1

# Offset that keeps epoch seconds positive for any timestamp.
_EPOCH_OFFSET = 2**40

# Maximum number of periods a row is compared with in a single join.
_PERIODS_PER_RUN = 32


def _timeline_marker(timestamp: Column, side: int) -> Column:
    return struct(timestamp.alias("_at"), lit(side).alias("_side"))


def _aggregate_at_markers(
    df: DataFrame,
    markers: Sequence[Column],
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Evaluate running aggregates of `_event`, returning one row per input row and marker."""
    payload_cols = [name for name in events.columns if name not in (*keys, event_time)]
    valid_events = drop_null_rows(events, [*keys, event_time]).select(
        *keys,
        col(event_time).alias("_at"),
        lit(_EVENT).alias("_side"),
        struct(event_time, *payload_cols).alias("_event"),
    )
    timeline = union_all([valid_events, df.select("*", inline(array(*markers)))])
    aggregated_df = with_running_aggregates(
        timeline, keys, ["_at", "_side", "_event"], **aggregates
    )
    return aggregated_df.filter(col("_side") != _EVENT)


def _validity_periods(
    events: DataFrame, keys: Sequence[str], event_time: str, succession: Sequence[str]
) -> DataFrame:
    """Return each `_event` with its 0-based `_number` and validity period [`_from`, `_to`)."""
    payload_cols = [
        name for name in events.columns if name not in (*keys, event_time, *succession)
    ]
    event = struct(event_time, *payload_cols).alias("_event")
    valid_events = drop_null_rows(events, [*keys, event_time]).select(
        *keys, col(event_time).alias("_from"), event, *succession
    )
    if succession:
        row_number, next_time = map(col, succession)
        return valid_events.withColumns(
            {"_number": row_number - 1, "_to": next_time}
        ).drop(*succession)
    aggregates = {"_number": count_before(), "_to": next_value(col("_from"))}
    return materialize(
        with_running_aggregates(valid_events, keys, ["_from", "_event"], **aggregates)
    )


def _run_number(run_length: int) -> Column:
    return call_function("div", col("_number"), lit(run_length))


def _group_periods_into_runs(
    periods: DataFrame, keys: Sequence[str], run_length: int
) -> DataFrame:
    """Merge every `run_length` consecutive periods into a 0-indexed run, omitting run 0."""
    later_periods = periods.filter(col("_number") >= run_length)
    runs = later_periods.groupBy(*keys, _run_number(run_length).alias("_run")).agg(
        F.min("_from").alias("_from"), max_by("_to", "_number").alias("_to")
    )
    return materialize(runs.withColumnRenamed("_run", "_number"))


def _join_active_period(
    df: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each row to the period of its key and `_run` that is active at `_at`.

    Spark sorts a single numeric column much faster than strings, so a hash is the only equi-join
    key and the actual keys are compared with a range predicate.
    """
    as_of = col("_at")
    key_aliases = {key: f"_key_{key}" for key in keys}

    def hash_join_key(key_cols: Iterable[str], run: Column) -> Column:
        return xxhash64(
            *[col(name).cast("string") for name in key_cols], run.cast("long")
        )

    join_conditions = [
        hash_join_key(keys, col("_run"))
        == hash_join_key(key_aliases.values(), _run_number(_PERIODS_PER_RUN)),
        *[
            col(key).between(col(alias), col(alias))
            for key, alias in key_aliases.items()
        ],
        (col("_from") <= as_of) & (isnull("_to") | (as_of < col("_to"))),
    ]
    return df.join(periods.withColumnsRenamed(key_aliases), join_conditions, "left")


def with_latest_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    as_of: Column,
    *,
    succession: Sequence[str] = (),
) -> DataFrame:
    """Add an `event` struct with the key's latest event at or before `as_of`, or null if none.

    Timestamp ties are broken by the remaining event columns, taking the greatest.

    `df` is scanned once and joined so that Spark can split skewed partitions. For keys with many
    events, the search is first narrowed through progressively shorter runs of events, using lookup
    tables that contain only those keys.

    If the events already have a 1-based row number per key and the next event's timestamp, pass
    those two column names as `succession`. This avoids a sort, and both are excluded from `event`.
    """
    periods = _validity_periods(events, keys, event_time, succession)
    (max_period_number,) = periods.agg(zeroifnull(F.max("_number"))).first()
    run_lengths = [1]
    while run_lengths[0] * _PERIODS_PER_RUN <= max_period_number:
        run_lengths.insert(0, run_lengths[0] * _PERIODS_PER_RUN)

    probe_df = df.withColumns({"_at": as_of, "_run": lit(0)})
    for run_length in run_lengths[:-1]:
        joined_df = _join_active_period(
            probe_df, _group_periods_into_runs(periods, keys, run_length), keys
        )
        probe_df = joined_df.select(
            *df.columns, "_at", zeroifnull("_number").alias("_run")
        )
    return _join_active_period(probe_df, periods, keys).select(
        *df.columns, col("_event").alias("event")
    )


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    start: Column,
    end: Column,
) -> DataFrame:
    """Add an `event` struct with the key's earliest event from `start` to `end`, or null if none.

    Bounds are inclusive. Timestamp ties are broken by the remaining columns, taking the least.
    """
    aggregates = {"event": next_value(col("_event"))}
    markers_df = _aggregate_at_markers(
        df, [_timeline_marker(start, _BEFORE)], events, keys, event_time, aggregates
    )
    in_range = col("event")[event_time].between(start, end)
    return markers_df.select(*df.columns, when(in_range, col("event")).alias("event"))


def with_events_in_range(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_time: str,
    start: Column,
    end: Column,
    *,
    sums: Sequence[str] = (),
    first: bool = False,
    last: bool = False,
) -> DataFrame:
    """For each row, aggregate its key's events from `start` to `end`. Rows must be distinct.

    Bounds are inclusive. Adds the event count as `events`, the sum of each integer event column
    in `sums` under its original name and, optionally, the `first_event` and `last_event` structs.
    Each sum is the difference between the running totals at the two bounds.
    """
    event, side = col("_event"), col("_side")
    measures = {
        "events": event.isNotNull().cast("long"),
        **{name: event[name] for name in sums},
    }
    aggregates = {name: sum_before(measure) for name, measure in measures.items()}
    sign = when(start <= end, side).otherwise(0)
    output_exprs = {name: F.sum(sign * col(name)) for name in measures}

    def get_event_at_marker(marker_side: int, name: str) -> Column:
        nearest_event = any_value(when(side == marker_side, col(name)), True)
        return when(output_exprs["events"] > 0, nearest_event)

    if first:
        aggregates["first_event"] = next_value(event)
        output_exprs["first_event"] = get_event_at_marker(_BEFORE, "first_event")
    if last:
        aggregates["last_event"] = previous_value(event)
        output_exprs["last_event"] = get_event_at_marker(_AFTER, "last_event")

    markers = [_timeline_marker(start, _BEFORE), _timeline_marker(end, _AFTER)]
    markers_df = _aggregate_at_markers(
        df, markers, events, keys, event_time, aggregates
    )
    return markers_df.groupBy(*df.columns).agg(
        *[expr.alias(name) for name, expr in output_exprs.items()]
    )


def _most_aligned_second(first: Column, last: Column) -> Column:
    """Return the offset epoch second in [`first`, `last`] divisible by the largest power of two."""
    before_first = first + (_EPOCH_OFFSET - 1)
    last = last + _EPOCH_OFFSET
    alignment = F.pow(lit(2), floor(log2(before_first.bitwiseXOR(last)))).cast("long")
    return last - last % alignment


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    measures: Mapping[str, Callable[[str], Column]],
    max_gap_seconds: int = 0,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap_seconds` apart.

    `measures` maps columns to aggregate functions that can be reapplied to partial results, such as
    `F.sum`. Intervals that share an anchor (see `_most_aligned_second`) overlap at that second, so
    they are pre-aggregated before the shuffle. The number of rows per key in the window is then
    bounded by the time span rather than the data volume.
    """
    merge_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *[aggregate(name).alias(name) for name, aggregate in measures.items()],
    ]
    anchor = _most_aligned_second(
        unix_seconds(start), unix_seconds(end) + max_gap_seconds
    )
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, anchor.alias("_anchor"))
        .agg(*merge_exprs)
        .withColumn(
            "_after_gap", seconds_between(previous_max_end, start) > max_gap_seconds
        )
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(*merge_exprs)
        .drop("_run")
    )
