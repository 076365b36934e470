"""Skew-aware running totals and lag/lead values per key.

A standard window partitioned by customer sorts a shared account's entire history in one task. This
module counts rows per key first and uses a standard window for keys that are not skewed. Rows with
hot keys are range-partitioned into evenly sized blocks that are processed in parallel. One summary
row per block then provides the values carried over between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    width_bucket,
    xxhash64,
    zeroifnull,
)

from carelake.operators.joins import lookup_join
from carelake.operators.rows import union_all
from carelake.operators.skew import hot_key_filter
from carelake.session import materialize

BLOCK_COLUMN = "_block"

_SCORE_BLOCKS = 4096

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding or following rows with the same key.

    `over` evaluates it for a column over an ordered window of either rows or blocks. `summarise`
    reduces a block to one value, given the column and each row's sort key. `combine` merges the
    block-local result with the carry-over from other blocks, which may be null.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarise: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_sum(
    value: Column, over: Callable[[str, WindowSpec], Column]
) -> RunningAggregate:
    return RunningAggregate(
        value,
        over=lambda name, window: zeroifnull(over(name, window)),
        summarise=lambda name, sort_key: F.sum(name),
        combine=lambda local_sum, carry: local_sum + zeroifnull(carry),
    )


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, defaulting to 0."""
    return _running_sum(
        value, lambda name, window: F.sum(name).over(_preceding_window(window))
    )


def sum_after(value: Column) -> RunningAggregate:
    """Sum an integer `value` over the following rows, defaulting to 0."""

    # Subtract from the total, as Spark would recompute an unbounded-following frame for every row.
    def sum_following(name: str, window: WindowSpec) -> Column:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(name).over(full_window) - zeroifnull(
            F.sum(name).over(running_window)
        )

    return _running_sum(value, sum_following)


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum of `value` over the preceding rows."""
    return RunningAggregate(
        value,
        over=lambda name, window: F.max(name).over(_preceding_window(window)),
        summarise=lambda name, sort_key: F.max(name),
        combine=greatest,
    )


def previous_value(value: Column) -> RunningAggregate:
    """Take the last non-null value before the current row."""
    return RunningAggregate(
        value,
        over=lambda name, window: last(name, ignorenulls=True).over(
            _preceding_window(window)
        ),
        summarise=lambda name, sort_key: max_by(name, when(isnotnull(name), sort_key)),
        combine=coalesce,
    )


def next_value(value: Column) -> RunningAggregate:
    """Take the first non-null value after the current row."""
    return RunningAggregate(
        value,
        over=lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        summarise=lambda name, sort_key: min_by(name, when(isnotnull(name), sort_key)),
        combine=coalesce,
    )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add the named running aggregates per key, ordered by `order_by` ascending.

    The ordering must have no ties among rows with a non-null value. `df` is scanned more than once,
    so it should be materialized or cheap to recompute.
    """
    blocks = split_hot_keys(df, keys, order_by)
    return with_running_across_blocks(blocks, keys, order_by, **aggregates).drop(
        BLOCK_COLUMN
    )


def split_hot_keys(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Assign `BLOCK_COLUMN` to rows with hot keys, leaving it null for other rows.

    The column is omitted if no key is hot. With empty `keys`, all rows count as one hot key.
    """
    if not keys:
        return _assign_range_blocks(df, order_by)
    is_hot = hot_key_filter(df.groupBy(*keys).count(), keys)
    if is_hot is None:
        return df
    return union_all(
        [
            df.filter(~is_hot),
            _assign_range_blocks(df.filter(is_hot), [*keys, *order_by]),
        ]
    )


def _assign_range_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition rows into blocks, materialized because sampled boundaries can change."""
    partitioned_df = df.repartitionByRange(*order_by, xxhash64(*df.columns))
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id()))


def with_running_across_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like `with_running_aggregates`, but for rows already processed by `split_hot_keys`.

    Blocks are preserved, so an aggregate that depends on another needs no second shuffle.
    """
    partition_cols = [*keys, BLOCK_COLUMN] if BLOCK_COLUMN in rows.columns else keys
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    values_df = rows.withColumns({name: agg.value for name, agg in aggregates.items()})
    partial_df = values_df.withColumns(
        {name: agg.over(name, window) for name, agg in aggregates.items()}
    )
    if BLOCK_COLUMN not in rows.columns:
        return partial_df

    sort_key = struct(*order_by)
    cross_block_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    summary_exprs = [
        agg.summarise(name, sort_key).alias(name) for name, agg in aggregates.items()
    ]
    carry_exprs = [
        agg.over(name, cross_block_window).alias(name)
        for name, agg in aggregates.items()
    ]
    carry_df = (
        values_df.filter(isnotnull(BLOCK_COLUMN))
        .groupBy(*partition_cols)
        .agg(*summary_exprs)
        .select(
            struct(*partition_cols).alias("_heir"),
            struct(*carry_exprs).alias("_inherited"),
        )
    )
    # Safe to broadcast: at most one row per block plus one per hot key.
    joined_df = partial_df.join(
        broadcast(carry_df), struct(*partition_cols) == col("_heir"), "left"
    )
    return joined_df.withColumns(
        {
            name: agg.combine(col(name), col("_inherited")[name])
            for name, agg in aggregates.items()
        }
    ).drop("_heir", "_inherited")


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by `order_by` ascending."""
    numbered_df = with_running_aggregates(
        df, keys, order_by, **{output_col: count_before()}
    )
    return numbered_df.withColumn(output_col, col(output_col) + 1)


def with_ranks(
    df: DataFrame, score_col: str, output_col: str, bounds: tuple[float, float]
) -> DataFrame:
    """Rank rows by `score_col` descending. Ties share a rank and leave gaps, as in SQL `RANK`.

    Tasks are balanced if the scores are evenly distributed within `bounds`.
    """
    lower_bound, upper_bound = map(lit, bounds)
    block = width_bucket(score_col, upper_bound, lower_bound, _SCORE_BLOCKS)
    score_counts = df.groupBy(score_col).count().filter(isnotnull(score_col))
    cumulative_df = with_running_across_blocks(
        score_counts.withColumn(BLOCK_COLUMN, block),
        keys=[],
        order_by=[-col(score_col)],
        _ahead=sum_before(col("count")),
    )
    return lookup_join(
        df,
        cumulative_df.select(score_col, (col("_ahead") + 1).alias(output_col)),
        score_col,
    )
