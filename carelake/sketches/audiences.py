"""Approximate distinct customer counts that avoid shuffling customer IDs."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
    when,
    xxhash64,
)

from carelake.functions.times import month_start
from carelake.operators.rows import drop_null_rows, union_all

# Sketches with 2^14 buckets have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _customer() -> Column:
    """Hash the customer ID, since the sketches would otherwise ignore empty strings."""
    return xxhash64("id_cliente")


def daily_sketches(app_logs: DataFrame) -> DataFrame:
    """Compute an exact `events` count and a HyperLogLog `sketch` (up to 16 KB) per `event_day`."""
    return app_logs.groupBy(to_date("timestamp").alias("event_day")).agg(
        count("*").alias("events"),
        hll_sketch_agg(_customer(), HLL_LG_CONFIG_K).alias("sketch"),
    )


def active_customers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate daily and trailing `window_days` active customers from `daily_sketches` output."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("event_day", "age").alias("event_day"))
        .agg(
            F.max(when(is_same_day, col("events"))).alias("events"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "daily_customers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"customers_{window_days}d"
            ),
        )
        .filter(isnotnull("events"))
    )


def route_overlap(channels: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the monthly customer union and intersection sizes for each pair of channels.

    Each channel's DataFrame must have `id_cliente` and `at` columns. Theta sketches are used
    because, unlike HyperLogLog, they support intersection.
    """
    interactions = union_all(
        df.withColumn("route", lit(channel)) for channel, df in channels.items()
    )
    monthly_sketches = (
        drop_null_rows(interactions, ["id_cliente", "at"])
        .groupBy(month_start("at").alias("month_start"))
        .agg(
            *[
                theta_sketch_agg(
                    when(col("route") == c, _customer()), HLL_LG_CONFIG_K
                ).alias(c)
                for c in channels
            ]
        )
    )
    pair_estimates = [
        struct(
            lit(a).alias("route_a"),
            lit(b).alias("route_b"),
            theta_sketch_estimate(a).alias("customers_a"),
            theta_sketch_estimate(b).alias("customers_b"),
            theta_sketch_estimate(theta_union(a, b, HLL_LG_CONFIG_K)).alias(
                "in_either"
            ),
            theta_sketch_estimate(theta_intersection(a, b)).alias("in_both"),
        )
        for a, b in itertools.combinations(sorted(channels), 2)
    ]
    return monthly_sketches.select("month_start", inline(array(*pair_estimates)))
