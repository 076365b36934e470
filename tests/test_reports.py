"""Test report invariants and worked examples, beyond parity with the SQL definitions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from carelake.analytics import dashboards, queries
from carelake.functions.times import add_working_days
from carelake.quality.completeness import check_daily_volumes
from tests.made_up import make_dataframe
from tests.support import assert_same_rows, assert_same_table


def test_speed_and_mix_effects_sum_to_total_ttr_change(spark, supplied_dir):
    by_month = queries.ttr_change_breakdown(spark, supplied_dir).groupBy("month_start")
    effect_totals = by_month.agg(
        F.sum(col("speed_hours") + col("mix_hours")).alias("hours")
    )
    assert_same_table(effect_totals, by_month.agg(F.max("change_hours").alias("hours")))


def test_mix_shift_to_slow_type_has_zero_speed_effect(spark):
    january = datetime(2025, 1, 1)
    february = datetime(2025, 2, 1)
    data = [(january, "fast", 10.0), (january, "slow", 50.0), (february, "fast", 10.0)]
    data += [(february, "slow", 50.0)] * 3
    schema = "fecha_apertura timestamp, tipo_reclamo string, duracion_horas double"

    result = dashboards.ttr_change_breakdown(make_dataframe(spark, data, schema))

    # Mean TTR rises from 30 to 40 hours, so mix effects are relative to the midpoint of 35.
    mix = {"fast": -0.25 * (10 - 35), "slow": 0.25 * (50 - 35)}
    assert_same_rows(
        result, [(february.date(), kind, 0.0, mix[kind], 10.0) for kind in mix]
    )


def test_working_days_skip_weekends(spark):
    days = [date(2025, 12, 22) + timedelta(days=offset) for offset in range(7)]
    day_counts = range(1, 12)
    df = make_dataframe(spark, [(day,) for day in days], "day date")
    assert_same_rows(
        df.select("day", *[add_working_days("day", n) for n in day_counts]),
        [
            (day, *np.busday_offset(day, day_counts, roll="backward").tolist())
            for day in days
        ],
    )


def test_volume_check_flags_drops_but_tolerates_seasonality_and_past_spikes(spark):
    start = datetime(2025, 3, 3)
    baseline = {day: 20 if day % 7 == 6 else 200 for day in range(56)}
    volumes = baseline | {30: 2000, 36: 0, 45: 140, 46: 170}
    times = [
        (start + timedelta(days=day),)
        for day, count in volumes.items()
        for _ in range(count)
    ]

    period = start.date(), start.date() + timedelta(days=55)
    result = check_daily_volumes(
        {"calls": make_dataframe(spark, times, "at timestamp")}, period
    )

    flagged = result.filter("status != 'PASS'").select("report_day", "status")
    assert_same_rows(flagged, [(date(2025, 4, 8), "FAIL"), (date(2025, 4, 17), "WARN")])


def test_volume_check_tolerates_small_drop_at_high_volume(spark):
    day = date_add(lit(date(2025, 3, 1)), (col("id") / 10_000).cast("int")).alias("at")
    events = spark.range(28 * 10_000 + 9_000).select(day)
    result = check_daily_volumes(
        {"events": events}, (date(2025, 3, 1), date(2025, 3, 29))
    )
    assert_same_rows(result, [("events", date(2025, 3, 29), 9_000, 10_000.0, "PASS")])
