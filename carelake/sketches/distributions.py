"""Approximate quantiles and heavy hitters in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_format,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from carelake.operators.rows import drop_null_rows

WAIT_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def wait_quantiles(calls: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate median and tail wait times per month and overall (`all`), within `rank_error`."""
    wait_col = "tiempo_espera_seg"
    quantiles = percentile_approx(
        wait_col, list(WAIT_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        drop_null_rows(calls, ["fecha_llamada"])
        .withColumn("period_name", date_format("fecha_llamada", "yyyy-MM"))
        .rollup("period_name")
        .agg(
            count("*").alias("calls"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(WAIT_QUANTILES)
            ],
            F.max(wait_col).alias("max_sec"),
        )
        .fillna({"period_name": "all"})
    )


def heavy_hitters(
    df: DataFrame, column: str, min_support: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find all values that occur in at least a `min_support` fraction of the non-null rows.

    Values with a frequency below `min_support - 2 * error` are never returned. The count error of
    a frequent-items sketch is at most 3.5 * row count / sketch size, and the sketch is sized to
    keep that below an `error` fraction of the rows.
    """
    max_items_tracked = lit(math.ceil(3.5 / error))
    num_candidates = lit(math.ceil(1 / (min_support - 2 * error)))
    merged = (
        drop_null_rows(df, [column])
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy(lit("all"))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), num_candidates)
    return merged.select(
        inline(top_k).alias(column, "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= col("total_rows") * (min_support - error))
