"""Row counts and distinct column values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from carelake.operators.rows import union_all
from carelake.operators.running import with_row_numbers


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def conditional_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return the matching `row_count` for each named `condition`, using a single scan."""
    counts = df.agg(
        *[count_if(predicate).alias(name) for name, predicate in conditions.items()]
    )
    return counts.unpivot([], None, "condition", "row_count")


def values_outside_catalog(
    df: DataFrame, column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null values of a column that have no exact match in `allowed`."""
    return df.filter(~col(column).isin(*allowed)).select(column).distinct()


def sorted_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values with their ascending rank as `value_position`."""
    values = df.filter(col(column).isNotNull()).select(column).distinct()
    return with_row_numbers(values, [], [column], "value_position")
