"""Joins between potentially skewed fact tables and their dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from carelake.operators.skew import hot_key_filter
from carelake.session import materialize

_MAX_FILTER_KEYS = 500
_MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_HASHED_KEY = 64


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension on `key`, using a plan that lets Spark split skewed partitions.

    There is no broadcast hint: Spark broadcasts the dimension if its measured size is small.
    Otherwise adaptive query execution splits skewed partitions, but only if both sides read
    directly from a shuffle, which a dimension just deduplicated or grouped by `key` does not. The
    null-safe join condition forces a separate shuffle on both sides. Null keys still never match.

    Spark detects skew by compressed size, so it may miss narrow fact rows that are exact
    duplicates. Pre-aggregate those by key.
    """
    lookup_df = dimension.filter(col(key).isNotNull()).withColumnRenamed(key, "_key")
    return facts.join(lookup_df, col(key).eqNullSafe(col("_key")), how).drop("_key")


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Null-safe left semi join of `df` to `other`, with the skew handling of `lookup_join`."""
    return _existence_join(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Null-safe left anti join of `df` to `other`; the complement of `semi_join`."""
    return _existence_join(df, other, keys, "left_anti")


def _existence_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*[col(key).alias(f"_{key}") for key in keys]).distinct()
    return df.join(
        other_keys, [col(key).eqNullSafe(col(f"_{key}")) for key in keys], how
    )


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large stored table to the rows whose string `key` appears in `batch`.

    A small key set is pushed down as a predicate, so sorted files and Bloom filters skip most data.
    Larger sets are broadcast. The table is shuffled only if the batch is too large to broadcast.
    """
    keys = batch.select(key).dropna().distinct()
    key_values = [row[0] for row in keys.orderBy(key).take(_MAX_FILTER_KEYS + 1)]
    if len(key_values) <= _MAX_FILTER_KEYS:
        return table.filter(col(key).isin(key_values))
    (size_bytes,) = batch.agg(F.sum(octet_length(key) + _BYTES_PER_HASHED_KEY)).first()
    return table.join(
        broadcast(keys) if size_bytes <= _MAX_BROADCAST_BYTES else keys,
        key,
        "left_semi",
    )


def skew_aware_semi_join(df: DataFrame, key_counts: DataFrame, key: str) -> DataFrame:
    """Semi join `df` to `key_counts`, whose `count` column holds each key's row count in `df`.

    Rows with hot keys are selected by a filter and never shuffled. This also handles large numbers
    of exact duplicates, which compress too well for Spark to detect as skew.
    """
    key_counts = materialize(key_counts)
    is_hot = hot_key_filter(key_counts, [key])
    if is_hot is None:
        return semi_join(df, key_counts, key)
    return df.filter(is_hot).unionByName(semi_join(df.filter(~is_hot), key_counts, key))


def find_existing_keys(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys in `parent` that `child` references."""
    return (
        parent.select(key)
        .distinct()
        .join(child.select(key).distinct(), key, "left_semi")
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null, non-empty keys in `child` that are missing from `parent`."""
    child_keys = child.filter(col(key) != "").select(key).distinct()
    return child_keys.join(parent.select(key).distinct(), key, "left_anti")
