"""Streaming jobs that clean and sessionize app events."""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, lit, to_date

from carelake.catalogs import CHAT_EVENT, FAULT_EVENT
from carelake.cleaning.tables import APP_LOG_RULES
from carelake.functions.times import MINUTE, add_seconds
from carelake.operators.joins import anti_join, semi_join
from carelake.operators.temporal import merge_intervals
from carelake.sinks.layout import Layout
from carelake.sinks.stored_table import StoredTable
from carelake.streaming.job import EventJob

SESSION_GAP_SECONDS = 30 * MINUTE


class CleanAppLogs(EventJob):
    """Appends clean, deduplicated app events, sorted by `event_day` within each partition."""

    event_key = ("id_log",)

    @property
    def events(self) -> StoredTable:
        layout = Layout(self.period("event_day"), sort_by=["event_day", "id_log"])
        return StoredTable(self.spark, f"{self.folder}/events", layout)

    def prepare(self, raw_logs: DataFrame) -> DataFrame:
        return APP_LOG_RULES.clean_rows(raw_logs).withColumn(
            "event_day", to_date("timestamp")
        )

    def result(self) -> DataFrame:
        return self.events.read()


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each customer's sessions that are at most 30 minutes apart."""
    aggregations = dict.fromkeys(("events", "faults", "chats"), F.sum)
    return merge_intervals(
        sessions,
        ["id_cliente"],
        "session_start",
        "session_end",
        aggregations,
        SESSION_GAP_SECONDS,
    )


class AppSessions(EventJob):
    """Groups app events into sessions. A late event may extend a session or merge two.

    Sessions are partitioned by their start and end periods, so a session of any length can be
    found by reading only the partitions that overlap the periods around an event.
    """

    event_key = ("id_log",)

    @property
    def events(self) -> StoredTable:
        return self.table("events", self.period("timestamp"))

    @property
    def sessions(self) -> StoredTable:
        """The result table."""
        period_range = concat_ws(
            "_", self.period("session_start"), self.period("session_end")
        )
        return self.table("sessions", period_range)

    def prepare(self, raw_logs: DataFrame) -> DataFrame:
        clean_logs = APP_LOG_RULES.clean_rows(raw_logs)
        return clean_logs.select("id_log", "id_cliente", "timestamp", "evento")

    def update(self, batch_id: str) -> None:
        sessions = self.sessions
        if sessions.has_applied(batch_id):
            return
        new_sessions = self.events.written_by(batch_id).select(
            "id_cliente",
            col("timestamp").alias("session_start"),
            col("timestamp").alias("session_end"),
            lit(1).cast("long").alias("events"),
            col("evento").eqNullSafe(FAULT_EVENT).cast("long").alias("faults"),
            col("evento").eqNullSafe(CHAT_EVENT).cast("long").alias("chats"),
        )
        gap_bounds = [
            add_seconds("session_start", sign * SESSION_GAP_SECONDS) for sign in (-1, 1)
        ]
        boundary_times = new_sessions.select(
            explode(array(*gap_bounds)).alias("timestamp")
        )
        periods = self.events.partitions_of(boundary_times)
        affected_partitions = [
            p for p in sessions.partitions() if _overlaps_periods(p, periods)
        ]

        existing = sessions.read(affected_partitions, if_new=new_sessions.schema)
        merged = merge_sessions(
            new_sessions.unionByName(semi_join(existing, new_sessions, "id_cliente"))
        )
        unchanged = anti_join(existing, new_sessions, "id_cliente")
        sessions.replace(merged.unionByName(unchanged), batch_id, affected_partitions)

    def result(self) -> DataFrame:
        return self.sessions.read()


def _overlaps_periods(period_range: str, periods: list[str]) -> bool:
    first, last = period_range.split("_")
    return bisect.bisect_left(periods, first) < bisect.bisect_right(periods, last)
