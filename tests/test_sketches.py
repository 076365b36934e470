"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, lit, when

from carelake.analytics.queries import app_retention_cohorts
from carelake.sketches import audiences, bloom, distributions, queries
from tests.plain_parsers import read_table_rows
from tests.support import run_sql_definition, executed_plan, records, rows, supplied


def is_within_tolerance(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * (exact if scale is None else scale))


def test_active_customers(spark, data_dir):
    ids_by_day = defaultdict(list)
    for log in records(run_sql_definition("clean_app_logs", data_dir)):
        ids_by_day[log["timestamp"].date()].append(log["id_cliente"])

    result = rows(queries.approx_active_customers(spark, data_dir))

    assert {day: events for day, events, *_ in result} == {
        d: len(v) for d, v in ids_by_day.items()
    }
    for day, _, daily, trailing in result:
        trailing_ids = {
            c
            for lag in range(30)
            for c in ids_by_day.get(day - timedelta(days=lag), [])
        }
        assert (
            daily > 0
            and is_within_tolerance(daily, len(set(ids_by_day[day])))
            and is_within_tolerance(trailing, len(trailing_ids))
        )


def test_channel_overlap(spark, data_dir):
    channels = {
        "app": ("clean_app_logs", "timestamp"),
        "call": ("clean_calls", "fecha_llamada"),
        "complaint": ("valid_complaints", "fecha_apertura"),
    }
    customers_by_month = defaultdict(lambda: defaultdict(set))
    for channel, (definition, time_col) in channels.items():
        for customer_id, event_time in rows(
            run_sql_definition(definition, data_dir)
            .select(["id_cliente", time_col])
            .drop_null()
        ):
            customers_by_month[event_time.date().replace(day=1)][channel].add(
                customer_id
            )

    result = rows(queries.approx_channel_overlap(spark, data_dir))

    assert (
        len({row[:3] for row in result}) == len(result) == 3 * len(customers_by_month)
    )
    for (
        month,
        channel_a,
        channel_b,
        count_a,
        count_b,
        union_count,
        intersection_count,
    ) in result:
        a = customers_by_month[month][channel_a]
        b = customers_by_month[month][channel_b]
        assert channel_a < channel_b and (count_a > 0, count_b > 0) == (
            bool(a),
            bool(b),
        )
        assert (
            is_within_tolerance(count_a, len(a))
            and is_within_tolerance(count_b, len(b))
            and is_within_tolerance(union_count, len(a | b))
        )
        assert intersection_count >= 0 and is_within_tolerance(
            intersection_count, len(a & b), len(a | b)
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    def make_customer_events(start: int, end: int):
        event_time = lit("2025-03-01").cast("timestamp").alias("at")
        return spark.range(start, end).select(
            col("id").cast("string").alias("id_cliente"), event_time
        )

    (overlap,) = rows(
        audiences.route_overlap(
            {
                "a": make_customer_events(0, 300_000),
                "b": make_customer_events(200_000, 400_000),
            }
        )
    )
    assert overlap[3:] == pytest.approx((300_000, 200_000, 400_000, 100_000), rel=0.05)

    sketches_df = audiences.daily_sketches(
        make_customer_events(0, 300_000).withColumnRenamed("at", "timestamp")
    )
    (active,) = rows(audiences.active_customers(sketches_df))
    assert active[2:] == pytest.approx((300_000, 300_000), rel=0.05)
    assert len(sketches_df.first().sketch) < 17_000


def test_wait_quantiles(spark, data_dir):
    waits_by_period = defaultdict(list)
    for call in records(run_sql_definition("clean_calls", data_dir)):
        for period in (
            (f"{call['fecha_llamada']:%Y-%m}", "all") if call["fecha_llamada"] else ()
        ):
            waits_by_period[period].append(call["tiempo_espera_seg"])

    result = rows(queries.approx_wait_quantiles(spark, data_dir))

    assert [row[0] for row in result] == sorted(waits_by_period)
    for period, call_count, *estimates, max_wait in result:
        values = waits_by_period[period]
        assert (call_count, max_wait) == (len(values), max(values)) and set(
            estimates
        ) <= set(values)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                sum(value < estimate for value in values)
                <= (q + 0.005) * call_count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (q - 0.005) * call_count - 1
            )


def test_heavy_hitter_customers(spark, data_dir):
    event_counts = Counter(
        log["id_cliente"] for log in read_table_rows(data_dir, "logs_app_raw")
    )
    del event_counts[None]
    total = event_counts.total()

    result = rows(queries.approx_heavy_customers(spark, data_dir))

    assert {row[0] for row in result} >= {
        c for c, n in event_counts.items() if n >= 0.005 * total
    }
    for customer_id, estimate, reported_total in result:
        assert reported_total == total and event_counts[customer_id] >= 0.004 * total
        assert abs(estimate - event_counts[customer_id]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 5, "heavy").when(bucket < 8, "light").when(bucket < 341, "hot")
    )
    df = spark.range(1_000_000).select(
        value.otherwise(col("id").cast("string")).alias("value")
    )

    estimates = {
        value: estimate
        for value, estimate, _ in rows(distributions.heavy_hitters(df, "value"))
    }

    assert estimates == pytest.approx({"heavy": 5_000, "hot": 333_000}, abs=1_000)


def test_orphan_screen_reports_only_true_orphans(spark, data_dir):
    known_ids = set(
        run_sql_definition("clean_customers", data_dir)["id_cliente"].to_pylist()
    ) | {""}
    orphan_event_times = defaultdict(list)
    for log in records(run_sql_definition("clean_app_logs", data_dir)):
        if log["id_cliente"] not in known_ids:
            orphan_event_times[log["id_cliente"]].append(log["timestamp"])
    orphans = {
        (customer_id, len(times), min(times), max(times))
        for customer_id, times in orphan_event_times.items()
    }

    result = rows(queries.approx_orphan_screen(spark, data_dir))

    assert set(result) <= orphans and 0 <= len(orphans) - len(result) <= max(
        3, 0.03 * len(orphans)
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    keys_df = spark.range(100_000).select(format_string("CLI%08d", "id").alias("key"))
    known_df = keys_df.filter("key < 'CLI00050000'")
    bloom_filter = bloom.build_bloom_filter(known_df, "key", 50_000)

    absent_df = bloom.filter_definitely_absent(keys_df, "key", bloom_filter)

    assert (
        absent_df.intersect(known_df).isEmpty() and absent_df.count() >= 0.99 * 50_000
    )
    assert bloom_filter.toArrow().nbytes < known_df.toArrow().nbytes / 2


def test_sample_kpis_are_within_five_standard_errors(spark, tmp_path):
    data_dir = supplied("sf0.1")
    complaints_by_channel = defaultdict(list)
    for complaint in run_sql_definition("valid_complaints", data_dir).to_pylist():
        complaints_by_channel[complaint["canal_ingreso"]].append(complaint)

    result = records(queries.approx_kpis_from_sample(spark, data_dir, str(tmp_path)))

    assert {row["canal_ingreso"] for row in result} == set(complaints_by_channel)
    for row in result:
        stratum = complaints_by_channel[row["canal_ingreso"]]
        sample_size = min(len(stratum), max(1000, math.ceil(len(stratum) / 10)))
        assert (row["complaints"], row["sampled"]) == (len(stratum), sample_size)
        scores = [c["csat_score"] for c in stratum if c["csat_score"] is not None]
        for metric, values, metric_sample_size in [
            ("ttr_hours", [c["duracion_horas"] for c in stratum], sample_size),
            (
                "fcr_pct",
                [100.0 * bool(c["resuelto_primer_contacto"]) for c in stratum],
                sample_size,
            ),
            ("csat_avg", scores, row["csat_values"]),
        ]:
            standard_error = statistics.pstdev(values) / math.sqrt(metric_sample_size)
            tolerance = 5 * standard_error if sample_size < len(stratum) else 1e-9
            assert row[metric] == pytest.approx(statistics.fmean(values), abs=tolerance)
    weights = pq.read_table(tmp_path / "complaint_sample.parquet")[
        "sample_weight"
    ].to_pylist()
    assert sum(weights) == pytest.approx(sum(map(len, complaints_by_channel.values())))


def test_distinct_customer_counts_avoid_shuffle_by_log_id(spark, supplied_dir):
    for job in (queries.approx_channel_overlap, app_retention_cohorts):
        assert "hashpartitioning(id_log" not in executed_plan(job(spark, supplied_dir))
