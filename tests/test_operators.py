"""Compare the generic operators with brute-force results on random data with many ties and nulls."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from carelake.operators import running, temporal
from carelake.operators.calendar import daily_series
from carelake.operators.dedup import except_all
from carelake.operators.graphs import connected_components, resolve_chains
from carelake.operators.quantiles import exact_percentiles
from carelake.operators.sampling import sample_n, stratified_sample
from tests.made_up import make_dataframe
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    assert_same_table,
    rows,
    spark_settings,
)

fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)
key_strategy = st.sampled_from(["a", "b", None])


def moment(minutes: int) -> datetime:
    return datetime(2025, 1, 31, 20) + timedelta(minutes=minutes)


@pytest.fixture
def draw() -> random.Random:
    return random.Random(3)


def with_all_aggregates(df):
    value = col("value")
    return running.with_running_aggregates(
        df,
        ["key"],
        ["at"],
        earlier=running.count_before(),
        before=running.sum_before(value),
        after=running.sum_after(value),
        peak=running.max_before(value),
        previous=running.previous_value(value),
        following=running.next_value(value),
    )


@fast_settings
@given(st.lists(st.tuples(key_strategy, st.none() | st.integers(-9, 9)), min_size=30))
def test_running_aggregates_cross_block_boundaries(spark, items):
    data = [
        (key, at, value)
        for at, (key, value) in enumerate([*items, ("cold", 1), ("cold", 2)])
    ]
    df = make_dataframe(spark, data, "key string, at long, value long")

    expected = []
    for key, at, current in data:
        preceding = [v for k, a, v in data if k == key and a < at]
        before = [v for v in preceding if v is not None]
        after = [v for k, a, v in data if k == key and a > at and v is not None]
        aggregates = len(preceding), sum(before), sum(after), max(before, default=None)
        expected.append(
            (key, at, current, *aggregates, ([None] + before)[-1], (after + [None])[0])
        )

    assert_same_rows(with_all_aggregates(df), expected)
    with spark_settings(spark, LARGE_DATA_CONF):
        assert_same_rows(with_all_aggregates(df), expected)


def test_running_aggregates_handle_partition_larger_than_window_buffer(spark):
    every_5000th = when(col("id") % 5000 == 0, col("id")).alias("value")
    df = spark.range(12_000).select(
        lit("k").alias("key"), col("id").alias("at"), every_5000th
    )
    pair_counts = with_all_aggregates(df).groupBy("previous", "following").count()
    expected = [(None, 5000, 1), (0, 5000, 4999), (0, 10_000, 1), (5000, 10_000, 4999)]
    assert_same_rows(pair_counts, [*expected, (5000, None, 1), (10_000, None, 1999)])


def test_splits_only_hot_keys_even_when_sort_values_tie(spark):
    key = when(col("id") % 3 > 0, col("id")).alias("key")
    df = spark.range(90_000).select("id", key, lit(0).alias("at"))
    assert (
        running.BLOCK_COLUMN
        not in running.split_hot_keys(df.dropna(), ["key"], ["at"]).columns
    )

    with spark_settings(spark, LARGE_DATA_CONF):
        blocks = running.split_hot_keys(df, ["key"], ["at"])

    sizes = dict(rows(blocks.groupBy(running.BLOCK_COLUMN).count()))
    assert sizes.pop(None) == 60_000 and max(sizes.values()) < 30_000 / 4


def test_row_numbers_and_ranks_without_partition_keys(spark, draw, any_size):
    data = [(f"id{draw.random()}", float(draw.randrange(12))) for _ in range(300)]
    df = make_dataframe(spark, data, "name string, score double")

    numbered = running.with_row_numbers(df, [], ["name"], "n")
    assert_same_rows(numbered, [(*row, n) for n, row in enumerate(sorted(data), 1)])
    ranks = [
        (name, score, 1 + sum(other > score for _, other in data))
        for name, score in data
    ]
    assert_same_rows(running.with_ranks(df, "score", "rank", bounds=(2, 9)), ranks)


def test_temporal_joins_match_nested_loop_join(spark, draw, any_size):
    def random_key():
        return draw.choice(["hot", "hot", "hot", "cold", None])

    events = [
        (random_key(), moment(20 * draw.randrange(60)), n, draw.randrange(5))
        for n in range(90)
    ]
    starts = [20 * draw.randrange(-3, 63) for _ in range(150)]
    ranges = [
        (random_key(), n, moment(s), moment(s + 20 * draw.randrange(-2, 12)))
        for n, s in enumerate(starts)
    ]
    join_args = (
        make_dataframe(
            spark, ranges, "key string, id long, start timestamp, end timestamp"
        ),
        make_dataframe(
            spark,
            [*events, ("hot", None, -1, 1)],
            "key string, at timestamp, n long, cost long",
        ),
        ["key"],
        "at",
    )
    start, end = col("start"), col("end")

    latest, summaries = [], []
    for join_key, range_id, low, high in ranges:
        candidates = sorted(
            e[1:] for e in events if join_key and e[0] == join_key and e[1] <= high
        )
        in_range = [event for event in candidates if event[0] >= low]
        first_last = (in_range[0][1], in_range[-1][1]) if in_range else (None, None)
        latest.append((range_id, candidates[-1][1] if candidates else None))
        summaries.append(
            (range_id, len(in_range), sum(event[2] for event in in_range), *first_last)
        )

    assert_same_rows(
        temporal.with_latest_event(*join_args, end).select("id", "event.n"), latest
    )
    next_events = temporal.with_next_event(*join_args, start, end).select(
        "id", "event.n"
    )
    assert_same_rows(next_events, [(summary[0], summary[3]) for summary in summaries])
    summarised = temporal.with_events_in_range(
        *join_args, start, end, sums=["cost"], first=True, last=True
    )
    assert_same_rows(
        summarised.select("id", "events", "cost", "first_event.n", "last_event.n"),
        summaries,
    )


@pytest.mark.parametrize("gap_minutes", [0, 30])
def test_intervals_merge_across_days(spark, draw, gap_minutes):
    starts = [30 * draw.randrange(2000) for _ in range(300)]
    spans = sorted(
        (moment(s), moment(s + draw.choice([0, 30, 60, 60, 90] * 8 + [4320])))
        for s in starts
    )
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][2] + timedelta(minutes=gap_minutes):
            merged[-1][2:] = max(end, merged[-1][2]), merged[-1][3] + 1
        else:
            merged.append(["k", start, end, 1])

    df = make_dataframe(
        spark,
        [("k", *span, 1) for span in spans],
        "key string, a timestamp, b timestamp, n long",
    )
    assert_same_rows(
        temporal.merge_intervals(df, ["key"], "a", "b", {"n": F.sum}, gap_minutes * 60),
        merged,
    )


def test_percentiles_are_exact(spark, draw, any_size):
    groups = {
        "one": [4.0],
        "two": [1.0, 9.0],
        None: [draw.randrange(40) / 2 for _ in range(201)],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percents = {f"p{percent}": percent for percent in (0, 50, 90, 99, 100)}

    result = exact_percentiles(
        make_dataframe(spark, data, "key string, v double"), ["key"], "v", percents
    )

    expected = [
        (
            key,
            len(v),
            *np.percentile(v, list(percents.values())).tolist(),
            sum(v) / len(v),
            max(v),
        )
        for key, v in groups.items()
    ]
    assert_same_rows(result, expected)


def test_daily_series_fills_date_gaps_and_counts_out_of_range_rows(spark):
    days = [
        date(2020, 1, 1),
        date(2024, 1, 1),
        date(2025, 3, 11),
        date(2025, 3, 11),
        date(2030, 1, 1),
    ]
    df = make_dataframe(spark, [(None, day) for day in days], "key string, day date")
    period = date(2025, 3, 10), date(2025, 3, 12)

    series = daily_series(df, ["key"], "day", period, [count("*").alias("n")])

    counts = {9: 2, 10: None, 11: 2, 12: None, 13: 1}
    assert_same_rows(
        series, [(None, date(2025, 3, day), n) for day, n in counts.items()]
    )


def test_except_all_preserves_duplicates(spark):
    df = spark.range(25_003).select(least("id", lit(2)).alias("value"))
    other_df = make_dataframe(spark, [(0,), (2,)], "value long")
    assert Counter(rows(except_all(df, other_df))) == {(1,): 1, (2,): 25_000}


def test_connected_components_of_long_paths_stars_and_cycles(spark, draw):
    nodes = [f"n{number}" for number in draw.sample(range(10_000), 900)]
    path = nodes[:300]
    star = nodes[300:850]
    cycle = nodes[850:]
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("alone", "alone"),
    ]
    edges += [(max(star), leaf) for leaf in star] * 2

    result = connected_components(
        make_dataframe(spark, edges, "node string, other string")
    )

    components = (path, star, cycle)
    assert_same_rows(
        result, [(n, min(c)) for c in components for n in c if n != min(c)]
    )


def test_chains_of_any_length_resolve_to_terminal_node(spark):
    edges = (
        [(n, n + 1) for n in range(700)]
        + [(-n, 650) for n in range(1, 50)]
        + [(900, 901)]
    )
    expected = [(n, 700, 700 - n) for n in range(700)] + [
        (-n, 700, 51) for n in range(1, 50)
    ]
    result = resolve_chains(make_dataframe(spark, edges, "node long, target long"))
    assert_same_rows(result, [*expected, (900, 901, 1)])


def test_samples_have_exact_size_and_are_deterministic_per_seed(spark):
    stratum = (
        when(col("id") < 7, "small").when(col("id") < 9000, "large").alias("stratum")
    )
    df = spark.range(10_000).select(col("id").cast("string").alias("key"), stratum)

    def sample_strata(input_df, seed=1):
        return stratified_sample(
            input_df, "stratum", "key", lambda n: least(n, lit(500)), seed
        )

    sizes = sample_strata(df).groupBy("stratum").agg(count("*"), F.sum("sample_weight"))
    assert_same_rows(
        sizes, [("small", 7, 7.0), ("large", 500, 8993.0), (None, 500, 1000.0)]
    )
    assert_same_table(sample_strata(df.repartition(3)), sample_strata(df))
    assert rows(sample_strata(df, seed=2)) != rows(sample_strata(df))
    assert_same_table(sample_n(df.repartition(3), "key", 20), sample_n(df, "key", 20))
    assert rows(sample_n(df, "key", 20, seed=2)) != rows(sample_n(df, "key", 20))
