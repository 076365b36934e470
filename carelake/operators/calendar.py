"""Gap-filled daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)


def daily_series(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    period: tuple[date, date],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate per key and `date_col`, filling missing days in the period with null measures.

    Out-of-range dates are clamped to the day before or the day after the period. No rows are
    dropped, and the size of each key's window partition is bounded by the length of the period.
    """
    first, last = period
    before = lit(first - timedelta(days=1))
    after = lit(last + timedelta(days=1))
    grouped = df.groupBy(
        *keys, least(greatest(date_col, before), after).alias("_active_day")
    )
    totals = grouped.agg(*aggregates)

    window = Window.partitionBy(*keys).orderBy("_active_day")
    is_first = row_number().over(window) == 1
    spans = totals.withColumns(
        {
            "_from": when(is_first, before).otherwise(col("_active_day")),
            "_to": coalesce(date_sub(lead("_active_day").over(window), 1), after),
        }
    )
    is_active = col(date_col) == col("_active_day")
    measures = totals.columns[len(keys) + 1 :]
    return spans.withColumn(date_col, explode(sequence("_from", "_to"))).select(
        *keys, date_col, *[when(is_active, col(name)).alias(name) for name in measures]
    )
