"""Forecasting daily complaints per channel, for staffing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    to_date,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from carelake.catalogs import CHANNELS
from carelake.functions.times import explode_date_range
from carelake.operators.rows import union_all

FORECAST_START = date(2025, 12, 4)
BASELINE_DAYS = 28
HALF_LIFE_DAYS = 91.0


def forecast_volume(
    complaints: DataFrame,
    start: date = FORECAST_START,
    days: int = 28,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return the `forecast`, flat `baseline` and `actual` count per channel and day from `start`.

    The forecast is the channel's linear trend times a day-of-week factor shared by all channels.
    Both are fitted on every earlier day with complaints, using exponentially decaying weights with
    a half-life of `half_life_days`. Windows run over a grid of catalog channels by days, so they
    stay small regardless of complaint volume.
    """
    first = start - timedelta(days=BASELINE_DAYS)
    last = start + timedelta(days=days - 1)
    opened = complaints.select(
        "canal_ingreso", to_date("fecha_apertura").alias("forecast_day")
    )
    calendar = complaints.sparkSession.range(1).select(
        explode_date_range(first, last).alias("forecast_day")
    )
    grid = (
        union_all([opened.filter(col("forecast_day") <= last), calendar])
        .groupBy("forecast_day")
        .agg(*[count_if(col("canal_ingreso") == name).alias(name) for name in CHANNELS])
        .unpivot("forecast_day", list(CHANNELS), "canal_ingreso", "actual")
    )

    offset = datediff("forecast_day", lit(start)).cast("double")
    history = when(offset < 0, col("actual"))
    weight = when(offset < 0, F.pow(2.0, offset / half_life_days))
    channel_window = Window.partitionBy("canal_ingreso")

    def ewma(value: Column, window: WindowSpec = channel_window) -> Column:
        total_weight = F.sum(when(value.isNotNull(), weight)).over(window)
        return try_divide(F.sum(weight * value).over(window), total_weight)

    weekday_window = Window.partitionBy(weekday("forecast_day"))
    factor = col("weekday_factor")
    level = try_divide(history, factor)
    day = when(level.isNotNull(), offset)
    variance = ewma(day * day) - ewma(day) * ewma(day)
    slope = zeroifnull(
        try_divide(ewma(day * level) - ewma(day) * ewma(level), variance)
    )
    trend = ewma(level) + (offset - ewma(day)) * slope
    global_mean = ewma(history, Window.partitionBy())
    return (
        grid.withColumn(
            "weekday_factor", try_divide(ewma(history, weekday_window), global_mean)
        )
        .select(
            "canal_ingreso",
            "forecast_day",
            "actual",
            avg(when(offset >= -BASELINE_DAYS, history))
            .over(channel_window)
            .alias("baseline"),
            greatest(trend * factor, lit(0.0)).alias("forecast"),
        )
        .filter(offset >= 0)
    )
