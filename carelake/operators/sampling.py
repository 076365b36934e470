"""Deterministic, exact-size sampling based on a seeded hash of each row's key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    md5,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from carelake.operators.joins import lookup_join

_BUCKET_BITS = 12


def sample_n(df: DataFrame, key: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Return the first `n` rows ordered by the MD5 digest of `<seed>:<key>`, null keys last.

    Adds the row number as `sample_position`. Each task emits only its local top `n` rows.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key)))
    order_by = [asc_nulls_last("_digest"), *df.columns]
    sampled_df = df.withColumn("_digest", digest).orderBy(*order_by).limit(n)
    position = row_number().over(Window.orderBy(*order_by))
    return sampled_df.select(position.alias("sample_position"), *df.columns)


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    key: str,
    sample_size: Callable[[Column], Column],
    seed: int = 42,
) -> DataFrame:
    """Uniformly sample exactly `sample_size(n)` rows from each stratum of `n` rows.

    Adds `stratum_rows` and `sample_weight`. Each stratum is split into hash buckets, which are
    consumed in order until the sample size is reached, so no task ranks an entire stratum.
    """
    key_hash = xxhash64(lit(seed), col(key))
    bucket = struct(
        col(stratum_col).alias("stratum"),
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("n"),
    )
    bucketed_df = df.withColumn("_lot", bucket)

    stratum_window = Window.partitionBy("_lot.stratum")
    stratum_rows = F.sum("count").over(stratum_window)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_lot.n")) - col(
        "count"
    )
    quotas = (
        bucketed_df.groupBy("_lot")
        .count()
        .select(
            "_lot",
            stratum_rows.alias("stratum_rows"),
            (sample_size(stratum_rows) - preceding_rows).alias("_quota"),
        )
        .filter(col("_quota") > 0)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_lot").orderBy(key_hash, key)
    )
    return (
        lookup_join(bucketed_df, quotas, "_lot", "inner")
        .withColumn("_place", rank_in_bucket)
        .filter(col("_place") <= col("_quota"))
        .select(*df.columns, "stratum_rows")
        .withColumn(
            "sample_weight", col("stratum_rows") / sample_size(col("stratum_rows"))
        )
    )
