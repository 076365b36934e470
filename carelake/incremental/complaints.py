"""Incremental updates to the clean complaint table and its daily KPIs from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from carelake import filesystem
from carelake.cleaning.complaints import OPEN, VALID, classify_complaints
from carelake.functions.numbers import to_decimal, decimal_overflow_value
from carelake.functions.service import KPI_COMPONENTS, kpis_from_components
from carelake.functions.text import concat_matching_names
from carelake.incremental.merge import INITIAL_BATCH, merge_totals, pending_batches
from carelake.operators.dedup import dedup_by_key
from carelake.operators.joins import filter_by_batch_keys
from carelake.operators.rows import nan_to_null, union_all
from carelake.schemas import COMPLAINTS
from carelake.sinks.layout import Layout, layout_by_key, partition_by_period
from carelake.sinks.stored_table import StoredTable

KPI_GRAIN = "month"

_KPI_GROUP = ["opened_day", "canal_ingreso", "standing"]


def latest_states(states: DataFrame) -> DataFrame:
    """Return each complaint's latest state by change time, regardless of arrival order.

    Any change takes precedence over the initial state.
    """
    newest_first = [desc_nulls_last("fecha_cambio"), desc_nulls_last("id_cambio")]
    return dedup_by_key(states, ["id_reclamo"], newest_first)


def states_from_changes(changes: DataFrame) -> DataFrame:
    """Return the cleaned state after each change, with null `standing` if deleted or invalid.

    These states are kept as tombstones so that an older change cannot restore the complaint.
    """
    states = classify_complaints(nan_to_null(changes))
    standing = when(~col("borrado"), col("standing"))
    return states.withColumn("standing", standing).drop("borrado")


def to_initial_states(valid_complaints: DataFrame) -> DataFrame:
    """Convert valid complaints to initial states with a null change ID and timestamp."""
    return valid_complaints.select(
        lit(None).cast("long").alias("id_cambio"),
        lit(None).cast("timestamp").alias("fecha_cambio"),
        "*",
        lit(VALID).alias("standing"),
    )


def current_complaints(states: DataFrame) -> DataFrame:
    """Select the valid complaints from `states`, with the change ID as `last_change`."""
    valid = states.filter(col("standing") == VALID)
    return valid.select(*COMPLAINTS.names, col("id_cambio").alias("last_change"))


class ComplaintStore:
    """A merge-on-read store of clean complaints: an initial snapshot plus applied `changes`.

    Any change supersedes a snapshot row, so a batch is compared only with earlier changes to the
    same complaints, and the snapshot is never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.starting = StoredTable(
            spark, f"{folder}/starting", layout_by_key("id_reclamo")
        )
        self.changes = StoredTable(
            spark, f"{folder}/changes", layout_by_key("id_reclamo")
        )

    def load(self, valid_complaints: DataFrame) -> None:
        """Write the initial snapshot if it does not exist."""
        if not self.starting.exists():
            self.starting.replace(to_initial_states(valid_complaints), INITIAL_BATCH)

    def apply(self, changes: DataFrame, batch_id: str) -> None:
        """Idempotently merge a change feed batch. Batches may arrive out of order.

        Each applied change is stored with the previous state in its `replaced` column.
        """
        if self.changes.has_applied(batch_id):
            return
        incoming = latest_states(states_from_changes(changes))
        stored = [
            table.read().drop("replaced") for table in self._rivals() if table.exists()
        ]
        existing = incoming.limit(0)
        if stored:
            existing = latest_states(
                filter_by_batch_keys(union_all(stored), changes, "id_reclamo")
            )
        replaced = existing.select(
            "id_reclamo", struct(*incoming.columns).alias("replaced")
        )
        version_columns = ["fecha_cambio", "id_cambio"]
        is_newer = struct(*version_columns) > struct(
            *[f"replaced.{name}" for name in version_columns]
        )
        self.changes.append(
            incoming.join(replaced, "id_reclamo", "left").filter(is_newer), batch_id
        )
        self.changes.compact(latest_states)

    def complaints(self) -> DataFrame:
        """Return the current clean complaint table."""
        snapshot = self.starting.read()
        changed = self.changes.read(if_new=snapshot.schema).drop("replaced")
        unchanged = snapshot.join(changed, "id_reclamo", "left_anti")
        return current_complaints(unchanged.unionByName(latest_states(changed)))

    def _rivals(self) -> list[StoredTable]:
        return [self.changes]


class ComplaintKpiStore(ComplaintStore):
    """A complaint store that also maintains KPIs by opening day, channel and `standing`.

    Each change adds its new state to the aggregates and subtracts the previous one. Sums use
    integers and decimals to avoid floating-point drift. The KPI table is partitioned by `grain`;
    an existing store keeps the grain it was created with.
    """

    def __init__(self, spark: SparkSession, folder: str, grain: str = KPI_GRAIN):
        super().__init__(spark, folder)
        partitioning = partition_by_period(
            "opened_day",
            filesystem.read_or_initialize(spark, f"{folder}/kpi_grain", grain),
        )
        self.daily = StoredTable(spark, f"{folder}/daily_kpis", Layout(partitioning))

    def load(self, valid_complaints: DataFrame) -> None:
        """Write the initial snapshot and KPIs if missing, then apply pending KPI updates."""
        super().load(valid_complaints)
        if not self.daily.exists():
            self.daily.replace(
                _sum_daily_components(_compute_kpi_deltas(self.starting.read(), 1)),
                INITIAL_BATCH,
            )
        self._catch_up()

    def apply(self, changes: DataFrame, batch_id: str) -> None:
        """Merge a change feed batch and update the affected KPI partitions."""
        super().apply(changes, batch_id)
        self._catch_up()

    def daily_kpis(self) -> DataFrame:
        """Return KPIs for valid complaints by day and channel, with the initial count."""
        group_keys = ["opened_day", "canal_ingreso"]
        initial_count = col("complaints").alias("complaints_before")
        baseline = self.daily.written_by(INITIAL_BATCH).select(
            *group_keys, initial_count
        )
        current = self._daily_parts().filter(col("standing") == VALID)
        kpis = current.select(*group_keys, *kpis_from_components())
        return kpis.join(baseline, group_keys, "left").fillna({"complaints_before": 0})

    def channel_kpis(self) -> DataFrame:
        """Return each channel's open complaint count and the KPIs for its valid complaints."""

        def sum_for_standing(component: str, standing: str) -> Column:
            return F.sum(when(col("standing") == standing, col(component)))

        by_channel = self._daily_parts().groupBy("canal_ingreso")
        return by_channel.agg(
            zeroifnull(sum_for_standing("complaints", OPEN)).alias("open_complaints"),
            *[
                sum_for_standing(component, VALID).alias(component)
                for component in KPI_COMPONENTS
            ],
        ).select("canal_ingreso", "open_complaints", *kpis_from_components())

    def _rivals(self) -> list[StoredTable]:
        return [self.starting, self.changes]

    def _catch_up(self) -> None:
        for batch_id in pending_batches(self.changes, self.daily):
            applied = self.changes.written_by(batch_id)
            deltas = [
                _compute_kpi_deltas(applied, 1),
                _compute_kpi_deltas(applied.select("replaced.*"), -1),
            ]
            merge_totals(self.daily, union_all(deltas), _sum_daily_components, batch_id)

    def _daily_parts(self) -> DataFrame:
        overflow = when(col("huge_scores") > 0, col("huge_score_sum")).otherwise(0.0)
        sums = {
            "hours_sum": col("hundredths") / 100,
            "csat_sum": col("csat_sum") + overflow,
        }
        return self.daily.read().withColumns(sums)


def _compute_kpi_deltas(states: DataFrame, sign: int) -> DataFrame:
    """Compute each state's contribution to its group's sums. A negative `sign` retracts it."""
    hours = col("duracion_horas")
    score = col("csat_score")
    integer_components = {
        "complaints": lit(1),
        "hundredths": F.round(hours * 100),
        "hours_count": hours.isNotNull(),
        "fcr_count": col("resuelto_primer_contacto"),
        "csat_count": score.isNotNull(),
        "huge_scores": decimal_overflow_value(score).isNotNull(),
    }
    with_opened_day = states.withColumn("opened_day", to_date("fecha_apertura"))
    return with_opened_day.filter(isnotnull("standing")).select(
        *_KPI_GROUP,
        *[
            (sign * zeroifnull(n.cast("long"))).alias(name)
            for name, n in integer_components.items()
        ],
        (sign * to_decimal(score)).cast("decimal(38, 12)").alias("csat_sum"),
        (sign * decimal_overflow_value(score)).alias("huge_score_sum"),
    )


def _sum_daily_components(parts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in parts.columns if name not in _KPI_GROUP]
    return parts.groupBy(*_KPI_GROUP).agg(*sums).filter(col("complaints") > 0)


def diff_complaints(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return complaints `added`, `removed` or `changed` between two versions of the clean table."""
    value_columns = COMPLAINTS.names[1:]
    old, new = col("old"), col("new")
    joined = before.select("id_reclamo", struct(*value_columns).alias("old")).join(
        after.select("id_reclamo", struct(*value_columns).alias("new")),
        "id_reclamo",
        "full",
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in value_columns}
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "id_reclamo",
        change_type.alias("change"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
        old["duracion_horas"].alias("hours_before"),
        new["duracion_horas"].alias("hours_after"),
    )


def preview_changes(valid_complaints: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the diff that applying the feed would produce, comparing only complaints in it."""
    states = latest_states(states_from_changes(changes))
    affected = valid_complaints.join(
        states.select("id_reclamo"), "id_reclamo", "left_semi"
    )
    return diff_complaints(affected, current_complaints(states))
