"""Streaming jobs for call centre metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, window

from carelake.catalogs import ABANDONED
from carelake.cleaning.tables import CALL_RULES
from carelake.functions.times import HOUR, seconds_between, add_seconds
from carelake.incremental.merge import merge_totals, replace_rows_by_key
from carelake.operators.joins import semi_join
from carelake.operators.rows import drop_null_rows
from carelake.operators.temporal import with_events_in_range
from carelake.session import materialize
from carelake.sinks.stored_table import StoredTable
from carelake.streaming.faults import extract_fault_reports
from carelake.streaming.job import EventJob

FAULT_TO_CALL_SECONDS = HOUR


class CallWaits(EventJob):
    """Aggregates wait times and abandoned calls in one-hour windows that slide every 15 minutes.

    Windows store mergeable aggregates, so new calls are added without rereading earlier calls.
    """

    event_key = ("id_atencion",)

    @property
    def events(self) -> StoredTable:
        return self.table("calls", self.period("fecha_llamada"))

    @property
    def windows(self) -> StoredTable:
        """The result table."""
        return self.totals("windows", "window_start")

    def prepare(self, raw_calls: DataFrame) -> DataFrame:
        valid_calls = drop_null_rows(
            CALL_RULES.clean_rows(raw_calls), ["fecha_llamada"]
        )
        return valid_calls.select(
            "id_atencion", "fecha_llamada", "tiempo_espera_seg", "resultado"
        )

    def update(self, batch_id: str) -> None:
        wait_seconds = col("tiempo_espera_seg")
        increments = self.events.written_by(batch_id).select(
            window("fecha_llamada", "60 minutes", "15 minutes")["start"].alias(
                "window_start"
            ),
            lit(1).cast("long").alias("calls"),
            wait_seconds.alias("wait_sum"),
            wait_seconds.alias("max_wait_sec"),
            col("resultado").eqNullSafe(ABANDONED).cast("long").alias("abandoned"),
        )
        merge_totals(self.windows, increments, _merge_window_aggregates, batch_id)

    def result(self) -> DataFrame:
        mean_wait = (col("wait_sum") / col("calls")).alias("avg_wait_sec")
        return self.windows.read().select(
            "window_start", "calls", mean_wait, "max_wait_sec", "abandoned"
        )


def _merge_window_aggregates(parts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("calls", "wait_sum", "abandoned")]
    return parts.groupBy("window_start").agg(
        *sums, F.max("max_wait_sec").alias("max_wait_sec")
    )


class CallsAfterFault(EventJob):
    """Matches calls to the customer's faults in the preceding hour, regardless of arrival order.

    Both streams share one event log. A fault report from the last hour of a period is also written
    to the next period, so that each partition can be joined independently.
    """

    event_key = ("is_call", "record_id", "period")

    @property
    def events(self) -> StoredTable:
        return self.table("events", col("period"))

    @property
    def matches(self) -> StoredTable:
        """The result table. Fault reports are append-only, so matches never need to be deleted."""
        return self.table("matches", self.period("fecha_llamada"))

    def prepare(self, raw_calls: DataFrame, raw_logs: DataFrame) -> DataFrame:
        columns = ("is_call", "record_id", "id_cliente", "at", "period")
        calls = drop_null_rows(
            CALL_RULES.clean_rows(raw_calls), ["id_cliente", "fecha_llamada"]
        )
        calls = calls.select(
            lit(True),
            "id_atencion",
            "id_cliente",
            "fecha_llamada",
            self.period("fecha_llamada"),
        )
        boundary_periods = [
            self.period(add_seconds("timestamp", seconds))
            for seconds in (0, FAULT_TO_CALL_SECONDS)
        ]
        periods = explode(array_distinct(array(*boundary_periods)))
        faults = extract_fault_reports(raw_logs).select(
            lit(False), "id_log", "id_cliente", "timestamp", periods
        )
        return calls.toDF(*columns).unionByName(faults.toDF(*columns))

    def update(self, batch_id: str) -> None:
        if not self.matches.has_applied(batch_id):
            events = self.events.read(self.events.changed_by(batch_id))
            affected = semi_join(
                events, self.events.written_by(batch_id), "id_cliente", "period"
            )
            replace_rows_by_key(
                self.matches,
                _match_calls(materialize(affected)),
                "id_atencion",
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.matches.read()


def _match_calls(events: DataFrame) -> DataFrame:
    matched = with_events_in_range(
        events.filter("is_call").drop("is_call"),
        events.filter("NOT is_call").drop("is_call"),
        ["id_cliente", "period"],
        "at",
        start=add_seconds("at", -FAULT_TO_CALL_SECONDS),
        end=col("at"),
        last=True,
    )
    return matched.filter(col("events") > 0).select(
        col("record_id").alias("id_atencion"),
        "id_cliente",
        col("at").alias("fecha_llamada"),
        col("events").alias("faults"),
        col("last_event.record_id").alias("last_fault_id"),
        seconds_between("last_event.at", "at").alias("lead_seconds"),
    )
