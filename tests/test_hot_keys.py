"""Tests that hot keys cause neither task skew nor intermediate row explosion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    nullif,
    timestamp_seconds,
    when,
    xxhash64,
)

from carelake.analytics.queries import kpi_summary
from carelake.lake import Lake
from carelake.operators.dedup import dedup_by_key
from carelake.operators.joins import lookup_join
from carelake.operators.temporal import (
    merge_intervals,
    with_events_in_range,
    with_latest_event,
)
from carelake.quality.queries import complaint_audit_sample
from carelake.sketches.bloom import split_duplicate_candidates
from tests.made_up import complaint, customer, write_lake
from tests.support import LARGE_DATA_CONF, executed_plan, rows, spark_settings


def test_lookup_uses_skew_join_with_deduplicated_dimension(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(nullif("id", lit(1))).alias("key")
    facts = spark.range(90_000).select(key, xxhash64("id").alias("fact"))
    dimension = dedup_by_key(facts.withColumnRenamed("fact", "attribute"), ["key"])
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with spark_settings(spark, LARGE_DATA_CONF | skew_join_conf):
        matched = lookup_join(facts, dimension, "key").agg(
            F.count("attribute"), F.max("fact")
        )
        assert matched.collect()[0][0] == 89_999
        assert "skew=true" in executed_plan(matched)


def test_duplicate_keys_are_dropped_before_the_shuffle(spark, awkward_dir):
    plan = executed_plan(Lake(spark, awkward_dir).surviving_complaints())
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_range_join_avoids_row_explosion(spark):
    count = 150_000
    event_time = timestamp_seconds("id")
    events = spark.range(count).select(lit("hot").alias("key"), event_time.alias("at"))
    ranges = events.withColumnRenamed("at", "until")

    start = timestamp_seconds(lit(0))
    joined = with_events_in_range(ranges, events, ["key"], "at", start, col("until"))

    assert rows(joined.agg(F.sum("events"))) == [(count * (count + 1) // 2,)]


def test_hot_key_intervals_merge_before_and_after_the_epoch(spark):
    epoch_seconds = col("id") + floor(col("id") / 100_000) * 1800
    events = spark.range(-100_000, 200_000).select(
        lit("hot").alias("key"),
        timestamp_seconds(epoch_seconds).alias("start"),
        timestamp_seconds(epoch_seconds).alias("end"),
        lit(1).alias("events"),
    )
    merged = merge_intervals(events, ["key"], "start", "end", {"events": F.sum}, 1800)
    assert rows(merged.select("events")) == [(100_000,)] * 3


def test_kpis_and_samples_account_for_join_fanout_without_materializing_it(
    spark, tmp_path
):
    complaints = [complaint(f"R{i}") for i in range(40_000)]
    data_dir = write_lake(
        tmp_path, reclamos_raw=complaints, clientes_raw=[customer()] * 50_000
    )

    kpis = kpi_summary(spark, data_dir).select(
        "total", "complaints", "ttr_hours", "csat_avg"
    )
    assert rows(kpis) == [(2_000_000_000, 2_000_000_000, 2.0, 4.0)]
    sample = complaint_audit_sample(spark, data_dir)
    assert rows(sample.groupBy("id_reclamo").count().select("count")) == [(100,)]


@pytest.mark.parametrize("words, most_others", [(1, 1000), (2**20, 110)])
def test_bloom_filter_of_any_size_flags_all_duplicate_keys(spark, words, most_others):
    key = when(col("id") >= 100, col("id")).when(col("id") >= 10, col("id") % 7)
    unique, candidates = split_duplicate_candidates(
        spark.range(1000).withColumn("key", key), "key", words
    )
    unique, candidates = (
        [row_id for row_id, _ in rows(df)] for df in (unique, candidates)
    )
    assert sorted(unique + candidates) == list(range(1000))
    assert set(range(100)) <= set(candidates) and len(candidates) <= most_others


@pytest.mark.parametrize("count", [32, 33, 2100])
def test_as_of_join_finds_latest_event_without_a_window(spark, any_size, count):
    event_time = timestamp_seconds(floor(col("id") / 3) * 2).alias("at")
    events = spark.range(count).select(lit(0).alias("key"), event_time, "id")
    events = events.union(events.filter("id = 0").withColumn("key", lit(1)))
    keys = explode(lit([0, 1, 2, None]).cast("array<long>")).alias("key")
    lookups = spark.range(-1, count).select(col("id").alias("second"), keys)

    joined = with_latest_event(
        lookups, events, ["key"], "at", timestamp_seconds("second")
    )

    hot_key_rows = [
        (0, second, min(second // 2 * 3 + 2, count - 1)) for second in range(count)
    ]
    cold_key_rows = [(1, second, 0) for second in range(count)]
    actual = rows(joined.select("key", "second", "event.id"))
    assert (
        sorted(row for row in actual if row[2] is not None)
        == hot_key_rows + cold_key_rows
    )
    assert len(actual) == 4 * (count + 1)
    assert "Window" not in executed_plan(joined)
