"""Detect network incidents from hourly spikes in support contacts per region."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    expr,
    greatest,
    hour,
    log,
    lower,
    mode,
    sequence,
    unix_seconds,
    weekday,
    when,
)

from carelake.functions.times import HOUR, WEEK, add_seconds
from carelake.operators.joins import lookup_join
from carelake.operators.temporal import merge_intervals
from carelake.session import materialize

# Contact kinds that indicate an outage, mapped to their count column names.
SIGNALS = {"fault": "fault_reports", "call": "calls", "complaint": "complaints"}

# Weeks below this fraction of the typical weekly volume are treated as noise from bad timestamps.
_BACKGROUND_SHARE = 0.02


@dataclass(frozen=True)
class IncidentThresholds:
    """Thresholds for incident detection. Scores are Poisson log-likelihood ratios.

    An hour is anomalous if it scores at least `hour_score` and its customer count is at least
    `ratio` times the baseline: the same hour of the week over `baseline_weeks` on either side.
    A run of anomalous hours is an incident if its total score reaches `incident_score` and at
    least two signals reach `signal_score`.
    """

    baseline_weeks: int = 8
    ratio: float = 2.0
    hour_score: float = 4.0
    signal_score: float = 2.0
    incident_score: float = 18.0


def hourly_activity(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count contacts per customer, hour and signal, and add the customer's region."""
    kind = col("kind")
    activity = (
        contacts.filter(kind.isin(*SIGNALS))
        .groupBy("id_cliente", date_trunc("hour", "contact_at").alias("hour"))
        .agg(
            *[count_if(kind == signal).alias(name) for signal, name in SIGNALS.items()]
        )
    )
    return materialize(
        lookup_join(activity, _get_customer_regions(customers), "id_cliente", "inner")
    )


def _get_customer_regions(customers: DataFrame) -> DataFrame:
    """Return each customer's region, normalised to its most frequent casing."""
    with_region = customers.filter(col("region") != "").withColumn(
        "place", lower("region")
    )
    canonical_regions = with_region.groupBy("place").agg(
        mode("region", deterministic=True).alias("region")
    )
    return lookup_join(
        with_region.select("id_cliente", "place"), canonical_regions, "place"
    ).drop("place")


def _poisson_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    return when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0.0)


def find_incidents(
    activity: DataFrame, thresholds: IncidentThresholds = IncidentThresholds()
) -> DataFrame:
    """Return one row per incident: `region`, `started_at`, `ended_at` (exclusive) and `score`.

    Signals count distinct customers, not contacts, so a single account cannot trigger an incident.
    """
    signals = list(SIGNALS.values())
    hourly_counts = activity.groupBy("region", "hour").agg(
        *[count_if(col(name) > 0).alias(name) for name in signals]
    )
    radius_seconds = thresholds.baseline_weeks * WEEK
    baseline_window = (
        Window.partitionBy("region", weekday("hour"), hour("hour"))
        .orderBy(unix_seconds("hour"))
        .rangeBetween(-radius_seconds, radius_seconds)
    )
    # Hours with no contacts have no row but still count towards the baseline. The current hour
    # counts as one customer, so the expected value is never zero.
    baseline_hours = greatest("weeks", count("*").over(baseline_window))
    expected = {
        name: (F.sum(name).over(baseline_window) - col(name) + 1) / baseline_hours
        for name in signals
    }
    hourly_counts = materialize(
        hourly_counts.withColumn("week", date_trunc("week", "hour"))
    )
    scored = hourly_counts.join(
        broadcast(_count_observed_weeks(hourly_counts, radius_seconds)), "week"
    ).select(
        "region",
        col("hour").alias("started_at"),
        add_seconds("hour", HOUR).alias("ended_at"),
        (sum(map(col, signals)) / sum(expected.values())).alias("ratio"),
        *[
            _poisson_log_likelihood_ratio(col(name), expected[name]).alias(name)
            for name in signals
        ],
    )

    score = sum(map(col, signals))
    anomalous_hours = scored.filter(
        (score >= thresholds.hour_score) & (col("ratio") >= thresholds.ratio)
    )
    candidates = merge_intervals(
        anomalous_hours,
        ["region"],
        "started_at",
        "ended_at",
        dict.fromkeys(signals, F.sum),
        HOUR,
    )
    num_elevated_signals = sum(
        (col(name) >= thresholds.signal_score).cast("int") for name in signals
    )
    incidents = candidates.filter(
        (score >= thresholds.incident_score) & (num_elevated_signals >= 2)
    )
    return incidents.select("region", "started_at", "ended_at", score.alias("score"))


def _count_observed_weeks(hourly_counts: DataFrame, radius_seconds: int) -> DataFrame:
    """For each calendar `week`, count the `weeks` within `radius_seconds` that have contact data."""
    volume = col("volume")
    weekly = hourly_counts.groupBy("week").agg(
        F.sum(sum(map(col, SIGNALS.values()))).alias("volume")
    )
    global_window = Window.partitionBy()
    week_window = Window.orderBy(unix_seconds("week"))
    typical_volume = F.sum(volume**2).over(global_window) / F.sum(volume).over(
        global_window
    )
    flagged = weekly.withColumn(
        "on_record", volume >= _BACKGROUND_SHARE * typical_volume
    )
    week_count = count_if("on_record").over(
        week_window.rangeBetween(-radius_seconds, radius_seconds)
    )
    return flagged.select("week", week_count.alias("weeks"))


def affected_customers(incidents: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per incident and customer in its region who contacted support during it."""
    hours = sequence(
        "started_at", add_seconds("ended_at", -HOUR), expr("INTERVAL 1 HOUR")
    )
    return (
        activity.join(incidents.withColumn("hour", explode(hours)), ["region", "hour"])
        .groupBy(*incidents.columns, "id_cliente")
        .agg(*[F.sum(name).alias(name) for name in SIGNALS.values()])
    )


def incident_summary(affected: DataFrame) -> DataFrame:
    """Count affected customers and their contacts per incident."""
    return affected.groupBy("region", "started_at", "ended_at", "score").agg(
        count("*").alias("affected_customers"),
        *[F.sum(name).alias(name) for name in SIGNALS.values()],
    )
