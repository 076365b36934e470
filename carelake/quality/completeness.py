"""Completeness checks for missing files or days, which table-level row minimums cannot detect."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    sqrt,
    to_date,
    weekday,
    when,
)

from carelake.catalogs import REPORT_PERIOD
from carelake.operators.calendar import daily_series
from carelake.operators.rows import union_all
from carelake.quality.report import FAIL, PASS, WARN
from carelake.sources.records import FILE_REJECTION_REASONS


def check_delivered_files(file_names: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the accepted and rejected record counts and a status for each delivered file.

    Fail if the entire file was rejected, and warn if it is empty or has rejected records.
    """
    reason = col("reason")
    is_file_rejection = reason.isin(*FILE_REJECTION_REASONS)
    reason_counts = parsed_df.groupBy("ruta", "reason").count()
    file_stats = (
        union_all([reason_counts, file_names])
        .groupBy("ruta")
        .agg(
            F.sum(when(reason.isNull(), col("count"))).alias("accepted_records"),
            F.sum(when(~is_file_rejection, col("count"))).alias("refused_records"),
            F.max(when(is_file_rejection, reason)).alias("file_reason"),
        )
        .fillna(0)
    )
    is_complete = (col("accepted_records") > 0) & (col("refused_records") == 0)
    status = (
        when(isnotnull("file_reason"), FAIL).when(is_complete, PASS).otherwise(WARN)
    )
    return file_stats.withColumn("status", status)


def check_daily_volumes(
    timestamps_by_table: Mapping[str, DataFrame],
    period: tuple[date, date] = REPORT_PERIOD,
    tolerance: float = 0.25,
) -> DataFrame:
    """Compare daily record counts to a baseline, given a single timestamp column for each table.

    The baseline is the median for the same weekday over the previous four weeks, which is robust
    to a single outage or missing day. Warn if the shortfall exceeds both the `tolerance` fraction
    and three Poisson standard deviations, and fail if the count is also below half the baseline.
    The first four weeks of the period have no baseline and are excluded.
    """
    start_date, end_date = period
    record_dates = union_all(
        df.dropna()
        .select(lit(name), to_date(df.columns[0]))
        .toDF("table_name", "report_day")
        for name, df in timestamps_by_table.items()
    )
    agg_exprs = [count("*").alias("records")]
    daily = daily_series(
        record_dates, ["table_name"], "report_day", period, agg_exprs
    ).fillna(0)

    row_count = col("records")
    baseline = col("usual_records")
    weekday_window = Window.partitionBy("table_name", weekday("report_day")).orderBy(
        "report_day"
    )
    lookback = weekday_window.rowsBetween(-4, -1)
    min_max_sum = F.min(row_count).over(lookback) + F.max(row_count).over(lookback)
    is_low_volume = baseline - row_count > greatest(
        tolerance * baseline, 3 * sqrt(baseline)
    )
    status = (
        when(~is_low_volume, PASS).when(row_count * 2 < baseline, FAIL).otherwise(WARN)
    )
    return (
        daily.withColumn(
            "usual_records", (F.sum(row_count).over(lookback) - min_max_sum) / 2
        )
        .filter(col("report_day").between(start_date + timedelta(weeks=4), end_date))
        .withColumn("status", status)
    )
