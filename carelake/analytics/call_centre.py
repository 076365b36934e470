"""Call centre staffing and performance reports from clean call records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    hour,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

from carelake.catalogs import ABANDONED
from carelake.functions.numbers import percentage_where
from carelake.functions.times import DAY, HOUR, seconds_between, add_seconds
from carelake.operators.quantiles import exact_percentiles
from carelake.operators.rows import drop_null_rows
from carelake.operators.running import with_ranks
from carelake.operators.temporal import with_next_event
from carelake.session import materialize

WAIT = "tiempo_espera_seg"
TALK = "tiempo_atencion_seg"
UNRESOLVED_CALL_RESULTS = (ABANDONED, "callback")


def agent_scorecard(calls: DataFrame) -> DataFrame:
    """Compute each agent's call volume, wait and talk times, outcomes and resolution rate rank."""
    agent_calls = materialize(
        calls.select("agente", WAIT, TALK, "resultado").dropna(subset="agente")
    )
    outcomes = {
        "resolved_pct": "resuelto",
        "escalated_pct": "escalado",
        "abandoned_pct": ABANDONED,
    }
    totals = agent_calls.groupBy("agente").agg(
        count("*").alias("calls"),
        avg(WAIT).alias("avg_wait_sec"),
        avg(TALK).alias("avg_talk_sec"),
        *[
            percentage_where(col("resultado") == r).alias(name)
            for name, r in outcomes.items()
        ],
    )
    ranked = with_ranks(totals, "resolved_pct", "resolved_rank", bounds=(0, 100))
    medians = exact_percentiles(agent_calls, ["agente"], TALK, {"median_talk_sec": 50})
    return ranked.join(medians, "agente").select(
        "agente",
        "calls",
        "avg_wait_sec",
        "avg_talk_sec",
        "median_talk_sec",
        *outcomes,
        "resolved_rank",
    )


def load_by_hour_of_week(
    calls: DataFrame, answer_within_seconds: int = 60
) -> DataFrame:
    """Compute call load and service level for all 168 hours of the week. Monday is day 1."""
    is_abandoned = col("resultado").eqNullSafe(ABANDONED)
    answered_in_time = (col(WAIT) <= answer_within_seconds) & ~is_abandoned
    hour_of_week = weekday("fecha_llamada") * 24 + hour("fecha_llamada")
    hourly_stats = calls.groupBy(hour_of_week.alias("hour")).agg(
        count("*").alias("calls"),
        (F.sum(TALK) / HOUR).alias("talk_hours"),
        avg(WAIT).alias("avg_wait_sec"),
        percentage_where(is_abandoned).alias("abandoned_pct"),
        percentage_where(answered_in_time).alias("service_level_pct"),
    )
    hour_spine = calls.sparkSession.range(7 * 24, numPartitions=1).toDF("hour")
    # Safe to broadcast: at most one row per hour of the week, plus one for null timestamps.
    return (
        hour_spine.join(broadcast(hourly_stats), "hour", "left")
        .fillna(0, ["calls", "talk_hours"])
        .select(
            (col("hour") / 24 + 1).cast("int").alias("week_day"),
            (col("hour") % 24).cast("int").alias("hour_of_day"),
            *hourly_stats.columns[1:],
        )
    )


def concurrency_peaks(calls: DataFrame) -> DataFrame:
    """Compute the daily peaks of concurrent calls and queued callers.

    Calls are split at midnight and converted to deltas for both counts. Deltas are summed per
    second before the running total, which caps a day at about 86,400 rows regardless of volume.
    """
    start = unix_seconds("fecha_llamada")
    intervals = drop_null_rows(calls, ["fecha_llamada"]).select(
        start.alias("start"),
        (start + col(WAIT)).alias("answered"),
        (start + col(WAIT) + col(TALK)).alias("end"),
    )
    days_spanned = sequence(floor(col("start") / DAY), floor((col("end") - 1) / DAY))

    def delta_at(time_col: str, lines: int, waiting: int) -> Column:
        midnight = col("day") * DAY
        second = least(greatest(time_col, midnight), midnight + DAY).alias("second")
        return struct(second, lit(lines).alias("lines"), lit(waiting).alias("waiting"))

    deltas = array(
        delta_at("start", 1, 1), delta_at("answered", 0, -1), delta_at("end", -1, 0)
    )
    running_window = Window.partitionBy("day").orderBy("second")
    concurrency = (
        intervals.withColumn("day", explode(days_spanned))
        .select("day", inline(deltas))
        .groupBy("day", "second")
        .agg(F.sum("lines").alias("lines"), F.sum("waiting").alias("waiting"))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("lines", "waiting")}
        )
    )
    earliest_peak = min_by("second", struct(-col("lines"), "second"))
    return (
        concurrency.groupBy("day")
        .agg(
            date_from_unix_date(col("day").cast("int")).alias("call_day"),
            F.max("lines").alias("peak_lines"),
            timestamp_seconds(earliest_peak).alias("peak_at"),
            F.max("waiting").alias("peak_waiting"),
        )
        .drop("day")
    )


def callback_followup(calls: DataFrame, within_seconds: int = 2 * DAY) -> DataFrame:
    """Join each abandoned or callback call to the customer's next call in the window, if any."""
    selected = calls.select(
        "id_cliente", "fecha_llamada", "id_atencion", "resultado", "agente"
    )
    joinable_calls = materialize(
        drop_null_rows(selected, ["id_cliente", "fecha_llamada"])
    )
    with_next_call = with_next_event(
        joinable_calls.filter(col("resultado").isin(*UNRESOLVED_CALL_RESULTS)),
        joinable_calls,
        ["id_cliente"],
        "fecha_llamada",
        start=add_seconds("fecha_llamada", 1),
        end=add_seconds("fecha_llamada", within_seconds),
    )
    return with_next_call.select(
        "id_atencion",
        "resultado",
        col("event.id_atencion").alias("next_id"),
        col("event.resultado").alias("next_result"),
        seconds_between("fecha_llamada", "event.fecha_llamada").alias("gap_seconds"),
        (col("agente") == col("event.agente")).alias("same_agent"),
    )
