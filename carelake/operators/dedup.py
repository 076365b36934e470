"""Deduplication by key, duplicate detection and multiset difference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from carelake.operators.rows import repeat_rows


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so even a skewed group shuffles only `k` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Deduplicate to one complete row per key. Null keys form one group.

    By default, keeps the first row ordered by all other columns, ascending with nulls last, so
    the result is deterministic regardless of input order or partitioning.
    """
    if order_by is None:
        order_by = [asc_nulls_last(name) for name in df.columns if name not in keys]
    return top_k_per_group(df, keys, order_by or keys, 1, "_position").drop("_position")


def select_columns_up_to(df: DataFrame, last_col: str | None) -> DataFrame:
    """Prune the columns after `last_col`, if given, ahead of `dedup_by_key`.

    Later columns only break ties between rows that match on all earlier ones. Spark cannot infer
    that, and would read and shuffle every column even if the result needs just a few.
    """
    return df.select(df.columns[: df.columns.index(last_col) + 1]) if last_col else df


def drop_copies(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key when rows that share a key are known to be identical.

    Only the keys are used for ordering, so unused columns are never read or shuffled.
    """
    return dedup_by_key(df, keys, order_by=keys)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated key values, including null, with their row count as `copies`."""
    return df.groupBy(key).agg(count("*").alias("copies")).filter(col("copies") > 1)


def except_all(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the multiset difference of `df` and `other`, preserving duplicates.

    Equivalent to `exceptAll`, but avoids regenerating all duplicates of a row in a single task.
    """
    signed = df.withColumn("_count", lit(1)).unionByName(
        other.withColumn("_count", lit(-1))
    )
    return repeat_rows(
        signed.groupBy(*df.columns).agg(F.sum("_count").alias("_count")), "_count"
    )
