"""Exact percentiles of groups too large for one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from carelake.operators.running import sum_after, sum_before, with_running_aggregates
from carelake.session import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the named percentiles, `count`, `mean` and `max` per group, ignoring null values.

    Percentile p is at position (n - 1) * p / 100 in ascending order, with linear interpolation.
    Spark's built-in `percentile` holds a group's distinct values in memory. This function instead
    aggregates rows into a histogram before the shuffle and derives positions from running counts.
    """
    value = col(value_col)
    frequency = col("_copies")
    count_below = col("_below")
    histogram = materialize(
        df.filter(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative_df = with_running_aggregates(
        histogram,
        keys,
        [value_col],
        _below=sum_before(frequency),
        _above=sum_after(frequency),
    )

    def interpolate_percentile(percent: int) -> Column:
        position = (count_below + frequency + col("_above") - 1) * percent / 100
        lower = F.max(when(count_below <= floor(position), value))
        upper = F.max(when(count_below <= ceil(position), value))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_df.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        *[
            interpolate_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ],
        (F.sum(value.cast("double") * frequency) / F.sum(frequency)).alias("mean"),
        F.max(value).alias("max"),
    )
