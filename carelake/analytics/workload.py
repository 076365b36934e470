"""Complaint workload metrics: backlog, time to resolution and volume spikes."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    desc,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    mode,
    product,
    sqrt,
    struct,
    to_date,
    trim,
    when,
)

from carelake.catalogs import AS_OF, DEADLINE_WORKING_DAYS, REPORT_PERIOD
from carelake.functions.numbers import percentage
from carelake.functions.times import (
    DAY,
    add_working_days,
    timestamp_literal,
    month_start,
    seconds_between,
)
from carelake.operators.calendar import daily_series
from carelake.operators.quantiles import exact_percentiles


def ttr_percentiles(complaints: DataFrame) -> DataFrame:
    """Compute exact time-to-resolution percentiles by complaint type and escalation count."""
    count = col("num_reescalamientos")
    bucket = (
        when(count >= 3, "3+")
        .when(count >= 0, count.cast("string"))
        .otherwise("unknown")
    )
    return exact_percentiles(
        complaints.withColumn("escalations", bucket),
        ["tipo_reclamo", "escalations"],
        "duracion_horas",
        {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99},
    ).withColumnsRenamed(
        {"count": "complaints", "mean": "mean_hours", "max": "max_hours"}
    )


def daily_backlog(
    complaints: DataFrame,
    period: tuple[date, date] = REPORT_PERIOD,
    aged_after_days: int = 30,
) -> DataFrame:
    """Compute the end-of-day backlog per region from valid and open complaints.

    Each complaint emits a delta when it opens, becomes aged and closes, and the backlog is the
    running sum of those deltas. This avoids exploding complaints into one row per unresolved day.
    """
    open_date = to_date("fecha_apertura")
    close_date = to_date("fecha_cierre")
    aged_date = date_add(open_date, aged_after_days + 1)
    aged_flag = (close_date.isNull() | (close_date > aged_date)).cast("int")

    def build_delta(
        day: Column, opened: int = 0, closed: int = 0, aged: Column | int = 0
    ) -> Column:
        amounts = {"opened": opened, "closed": closed, "aged": aged}
        return struct(
            day.alias("report_day"), *[lit(n).alias(k) for k, n in amounts.items()]
        )

    deltas = array(
        build_delta(open_date, opened=1),
        build_delta(aged_date, aged=aged_flag),
        build_delta(close_date, closed=1, aged=-aged_flag),
    )
    delta_rows = complaints.select(trim("region").alias("region"), inline(deltas))
    totals = [F.sum(name).alias(name) for name in ("opened", "closed", "aged")]
    daily = daily_series(
        delta_rows.filter(isnotnull("report_day")),
        ["region"],
        "report_day",
        period,
        totals,
    ).fillna(0)

    cumulative_window = Window.partitionBy("region").orderBy("report_day")
    return daily.select(
        "region",
        "report_day",
        "opened",
        "closed",
        F.sum(col("opened") - col("closed")).over(cumulative_window).alias("backlog"),
        F.sum("aged").over(cumulative_window).alias("aged_backlog"),
    ).filter(col("report_day").between(*period))


def resolution_survival(complaints: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share still unresolved, by type and age in days.

    Complaints not closed by `as_of` are right-censored at that time rather than excluded.
    """
    cutoff = timestamp_literal(as_of)
    age_seconds = seconds_between("fecha_apertura", least("fecha_cierre", cutoff))
    counts_by_age = (
        complaints.filter(col("fecha_apertura") <= cutoff)
        .groupBy("tipo_reclamo", floor(age_seconds / DAY).cast("int").alias("age_days"))
        .agg(
            F.count("*").alias("ended"),
            count_if(col("fecha_cierre") <= cutoff).alias("resolved"),
        )
    )
    type_window = Window.partitionBy("tipo_reclamo")
    conditional_survival = 1 - col("resolved") / col("at_risk")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("ended").over(type_window.orderBy(desc("age_days")))
        )
        .filter(col("resolved") > 0)
        .select("tipo_reclamo", "age_days", "at_risk", "resolved")
        .withColumn(
            "still_open",
            product(conditional_survival).over(type_window.orderBy("age_days")),
        )
    )


def deadline_compliance(
    complaints: DataFrame,
    working_days: int = DEADLINE_WORKING_DAYS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Summarise deadline compliance of valid and open complaints by opening month and type.

    Complaints closed by `as_of` are `on_time` or `late`; the rest are `overdue` or `pending`.
    Pending complaints are excluded from `on_time_pct` because their outcome is not yet known.
    """
    cutoff = timestamp_literal(as_of)
    due_date = add_working_days("fecha_apertura", working_days)
    is_resolved = (col("fecha_cierre") <= cutoff).eqNullSafe(True)
    is_past_due = to_date(least("fecha_cierre", cutoff)) > due_date
    on_time, pending = (
        count_if(state & ~is_past_due) for state in (is_resolved, ~is_resolved)
    )
    return (
        complaints.filter(col("fecha_apertura") <= cutoff)
        .groupBy(month_start("fecha_apertura").alias("month_start"), "tipo_reclamo")
        .agg(
            on_time.alias("on_time"),
            count_if(is_resolved & is_past_due).alias("late"),
            count_if(~is_resolved & is_past_due).alias("overdue"),
            pending.alias("pending"),
            percentage(on_time, F.count("*") - pending).alias("on_time_pct"),
        )
    )


def spike_days(
    complaints: DataFrame,
    period: tuple[date, date] = REPORT_PERIOD,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_complaints: int = 5,
) -> DataFrame:
    """Find days when a region's complaint count has a trailing z-score above `z_threshold`."""
    start_date, end_date = period
    daily = daily_series(
        complaints.filter(isnotnull("region")).withColumns(
            {"region": trim("region"), "spike_day": to_date("fecha_apertura")}
        ),
        ["region"],
        "spike_day",
        period,
        [
            F.count("*").alias("complaints"),
            mode("tipo_reclamo", True).alias("top_type"),
        ],
    ).fillna({"complaints": 0})

    # Scale both sides to integers so rounding never flags a count exactly at the threshold.
    n = baseline_days
    count = col("complaints").cast("decimal(12, 0)")
    baseline_window = (
        Window.partitionBy("region").orderBy("spike_day").rowsBetween(-n, -1)
    )
    total = col("total")
    scaled_variance = col("squares") * n - col("total") * col("total")
    excess = count * n - total
    is_spike = (excess > 0) & (
        excess * excess * (n - 1) > scaled_variance * (n * z_threshold**2)
    )
    return (
        daily.withColumns(
            {
                "total": F.sum(count).over(baseline_window),
                "squares": F.sum(count * count).over(baseline_window),
            }
        )
        .filter(col("spike_day").between(start_date + timedelta(days=n), end_date))
        .filter((count >= min_complaints) & is_spike)
        .select(
            "region",
            "spike_day",
            "complaints",
            (total.cast("double") / n).alias("baseline_mean"),
            sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_sd"),
            "top_type",
        )
    )
