"""Streaming aggregates and alerts for the faults that customers report in the app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_trunc,
    explode,
    greatest,
    least,
    lit,
    second,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    to_date,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from carelake.analytics.app_usage import with_fault_details
from carelake.catalogs import FAULT_EVENT
from carelake.cleaning.tables import APP_LOG_RULES
from carelake.functions.times import DAY, MINUTE, add_seconds, time_bucket
from carelake.incremental.merge import replace_rows_by_key
from carelake.operators.dedup import dedup_by_key, top_k_per_group
from carelake.operators.joins import anti_join, lookup_join, semi_join
from carelake.operators.temporal import with_events_in_range
from carelake.session import materialize
from carelake.sinks.stored_table import StoredTable
from carelake.streaming.job import PARTITION_GRAIN, EventJob

FAULT_ALERT_THRESHOLD = 3

_ALERTS_SCHEMA = (
    StructType()
    .add("id_log", "string")
    .add("id_cliente", "string")
    .add("alert_at", "timestamp")
    .add("recent_faults", "long")
)


def extract_fault_reports(raw_logs: DataFrame) -> DataFrame:
    """Return the clean fault reports from raw app events, without deduplicating."""
    return APP_LOG_RULES.clean_rows(raw_logs).filter(col("evento") == FAULT_EVENT)


class FaultWindows(EventJob):
    """Aggregates fault reports by hourly tumbling window and customer region to detect outages.

    Distinct customer counts are not additive, so the partitions affected by a batch are recomputed.
    """

    event_key = ("id_log",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        grain: str = PARTITION_GRAIN,
    ):
        super().__init__(spark, folder, grain)
        self._regions = materialize(customers.select("id_cliente", "region"))
        self.hours = self.totals("hours", "window_start")

    @property
    def events(self) -> StoredTable:
        return self.table("reports", self.period("window_start"))

    def prepare(self, raw_logs: DataFrame) -> DataFrame:
        window_start = date_trunc("hour", "timestamp").alias("window_start")
        reports = with_fault_details(extract_fault_reports(raw_logs))
        return reports.select("id_log", "id_cliente", window_start, "signal_dbm")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        super().apply(lookup_join(batch_df, self._regions, "id_cliente"), batch_id)

    def update(self, batch_id: str) -> None:
        if not self.hours.has_applied(batch_id):
            recomputed = _aggregate_hourly_faults(
                self.events.read(self.events.changed_by(batch_id))
            )
            replace_rows_by_key(self.hours, recomputed, "window_start", batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


def _aggregate_hourly_faults(reports: DataFrame) -> DataFrame:
    return reports.groupBy("window_start", "region").agg(
        count("*").alias("reports"),
        count_distinct("id_cliente").alias("customers"),
        avg("signal_dbm").alias("avg_signal"),
    )


class FaultAlerts(EventJob):
    """Alerts on a customer's third fault within 24 hours, with a 24-hour cooldown between alerts.

    A late report only changes the counts for the next 24 hours, but cooldowns can propagate the
    change to all later alerts. The few qualifying reports are therefore stored as `candidates`, and
    a customer's alerts are recomputed from the earliest candidate that a batch has changed.
    """

    event_key = ("id_log",)

    @property
    def events(self) -> StoredTable:
        return self.table("reports", self.period("day"))

    @property
    def candidates(self) -> StoredTable:
        """The reports that would raise an alert if there were no cooldown."""
        return self.table("candidates", self.period("alert_at"))

    @property
    def alerts(self) -> StoredTable:
        """The result table."""
        return self.table("alerts", self.period("alert_at"))

    def prepare(self, raw_logs: DataFrame) -> DataFrame:
        day = to_date("timestamp").alias("day")
        return extract_fault_reports(raw_logs).select(
            "id_log", "id_cliente", "timestamp", day
        )

    def update(self, batch_id: str) -> None:
        if not self.candidates.has_applied(batch_id):
            candidates = self._candidates_near(self.events.written_by(batch_id))
            replace_rows_by_key(
                self.candidates,
                candidates.withColumn("batch", lit(batch_id)),
                "id_log",
                batch_id,
            )
        if not self.alerts.has_applied(batch_id):
            changed = self.candidates.written_by(batch_id).filter(
                col("batch") == batch_id
            )
            start_times = changed.groupBy("id_cliente").agg(
                F.min("alert_at").alias("since")
            )
            self._choose_again(materialize(start_times), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _choose_again(self, start_times: DataFrame, batch_id: str) -> None:
        """Recompute each customer's alerts from their `since` time, honouring any active cooldown."""
        lookback_start = add_seconds("since", -DAY)
        periods = self.alerts.partitions_of(
            start_times.select(lookback_start.alias("alert_at"))
        )

        def read_since(table: StoredTable, start: Column) -> DataFrame:
            partitions = [p for p in table.partitions() if periods and p >= periods[0]]
            customer_rows = lookup_join(
                table.read(partitions, if_new=_ALERTS_SCHEMA),
                start_times,
                "id_cliente",
                "inner",
            )
            return customer_rows.filter(col("alert_at") >= start).drop("batch")

        old_alerts = read_since(self.alerts, lookback_start)
        cooldown_alerts = old_alerts.filter(col("alert_at") < col("since"))
        candidates = cooldown_alerts.unionByName(
            read_since(self.candidates, col("since"))
        )
        old_alerts = old_alerts.drop("since")
        new_alerts = throttle_alerts(materialize(candidates.drop("since")))
        signed_alerts = old_alerts.withColumn("sign", lit(-1)).unionByName(
            new_alerts.withColumn("sign", lit(1))
        )
        net_counts = signed_alerts.groupBy(*new_alerts.columns).agg(
            F.sum("sign").alias("sign")
        )
        changes = materialize(net_counts.filter("sign != 0"))

        affected_partitions = self.alerts.partitions_of(changes)
        unchanged = anti_join(
            self.alerts.read(affected_partitions, if_new=_ALERTS_SCHEMA),
            changes,
            "id_log",
        )
        inserts = changes.filter("sign > 0").drop("sign")
        self.alerts.replace(
            unchanged.unionByName(inserts), batch_id, affected_partitions
        )

    def _candidates_near(self, new_reports: DataFrame) -> DataFrame:
        """Find candidates on each new report's day and the next, using a one-day lookback."""

        def expand_days(start_offset: int, end_offset: int) -> DataFrame:
            date_range = sequence(
                date_add("day", start_offset), date_add("day", end_offset)
            )
            return new_reports.select("id_cliente", explode(date_range).alias("day"))

        join_keys = ["id_cliente", "day"]
        required_days = expand_days(-1, 1)
        reports = semi_join(
            self.events.read(self.events.partitions_of(required_days)),
            required_days,
            *join_keys,
        )
        candidates = find_alert_candidates(materialize(reports))
        dated_candidates = candidates.withColumn("day", to_date("alert_at"))
        return semi_join(dated_candidates, expand_days(0, 1), *join_keys).drop("day")


def find_alert_candidates(reports: DataFrame) -> DataFrame:
    """Return reports that could raise an alert: at least the customer's third within 24 hours.

    An alert suppresses later reports in the same second, so only a customer's first three reports
    in each second can raise one.
    """
    keys = ["id_cliente", "timestamp"]
    with_counts = with_events_in_range(
        top_k_per_group(reports, keys, ["id_log"], FAULT_ALERT_THRESHOLD, "in_second"),
        reports.select(keys),
        ["id_cliente"],
        "timestamp",
        start=add_seconds("timestamp", -DAY),
        end=add_seconds("timestamp", -1),
    )
    recent_faults = col("events") + col("in_second")
    return with_counts.filter(recent_faults >= FAULT_ALERT_THRESHOLD).select(
        "id_log",
        "id_cliente",
        col("timestamp").alias("alert_at"),
        recent_faults.alias("recent_faults"),
    )


def throttle_alerts(candidates: DataFrame, cooldown_seconds: int = DAY) -> DataFrame:
    """Keep each customer's first candidate, then the first one after each cooldown expires.

    Selection is sequential, so candidates are first compressed to one bit per second, in a 60-bit
    mask per minute. This bounds each customer's data to one entry per calendar minute, about 20 MB
    a year, regardless of the number of reports.
    """
    second_bit = call_function("shiftleft", lit(1).cast("long"), second("alert_at"))
    minute_masks = (
        candidates.groupBy(
            "id_cliente", (time_bucket("alert_at", MINUTE) * MINUTE).alias("start")
        )
        .agg(bit_or(second_bit).alias("seconds"))
        .groupBy("id_cliente")
        .agg(sort_array(collect_list(struct("start", "seconds"))).alias("minutes"))
    )

    def append_next_alert(acc: Column, minute: Column) -> Column:
        cooldown_remaining = (
            try_element_at(acc, lit(-1)) + cooldown_seconds + 1 - minute["start"]
        )
        offset = least(greatest(cooldown_remaining, lit(0)), lit(MINUTE)).cast("int")
        eligible_mask = call_function("shiftright", minute["seconds"], offset)
        next_alert = (
            minute["start"]
            + offset
            + bit_count(eligible_mask.bitwiseAND(-eligible_mask) - 1)
        )
        return when(eligible_mask != 0, array_append(acc, next_alert)).otherwise(acc)

    epoch_seconds = aggregate("minutes", array().cast("array<long>"), append_next_alert)
    alert_times = minute_masks.select(
        "id_cliente", explode(epoch_seconds).alias("second")
    ).select("id_cliente", timestamp_seconds("second").alias("alert_at"))
    keys = ["id_cliente", "alert_at"]
    first_in_second = dedup_by_key(candidates, keys, ["id_log"])
    return first_in_second.join(alert_times, keys, "left_semi").select(
        candidates.columns
    )
