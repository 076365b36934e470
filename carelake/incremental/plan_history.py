"""SCD Type 2 history of each customer's plan and region."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    struct,
    trim,
    zeroifnull,
)

from carelake.functions.text import normalize_text
from carelake.functions.times import timestamp_literal
from carelake.incremental.merge import INITIAL_BATCH, pending_batches
from carelake.operators.dedup import dedup_by_key
from carelake.operators.joins import lookup_join, filter_by_batch_keys, semi_join
from carelake.operators.rows import union_all
from carelake.operators.running import (
    with_running_across_blocks,
    next_value,
    previous_value,
    count_before,
    split_hot_keys,
)
from carelake.operators.temporal import with_latest_event
from carelake.session import materialize, materialize_all, scratch_space
from carelake.sinks.layout import layout_by_key
from carelake.sinks.stored_table import StoredTable


def _build_initial_entries(customers: DataFrame) -> DataFrame:
    """Build each customer's initial entry, with a null `valid_from` so that it sorts first."""
    return customers.select(
        lit(None).cast("long").alias("id_cambio"),
        lit(None).cast("timestamp").alias("valid_from"),
        "id_cliente",
        "tipo_plan",
        "region",
    )


def _standardise_changes(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter changes to known customers and apply the customer table's standardisation."""
    return semi_join(changes, customers, "id_cliente").select(
        "id_cambio",
        col("fecha_cambio").alias("valid_from"),
        "id_cliente",
        normalize_text("tipo_plan").alias("tipo_plan"),
        trim("region").alias("region"),
    )


def _select_version_columns(
    entries: DataFrame, version_no: Column, valid_to: Column
) -> DataFrame:
    return entries.select(
        "id_cliente",
        version_no.cast("int").alias("version_no"),
        "tipo_plan",
        "region",
        "valid_from",
        valid_to.cast("timestamp").alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _build_versions(entries: DataFrame) -> DataFrame:
    """Build versions from the latest entry per customer and timestamp, skipping no-op changes."""
    attributes = struct("tipo_plan", "region")
    window_args = (["id_cliente"], ["valid_from"])
    deduplicated = dedup_by_key(
        entries, ["id_cliente", "valid_from"], [desc("id_cambio")]
    )
    blocks = split_hot_keys(materialize(deduplicated.drop("id_cambio")), *window_args)
    lagged = with_running_across_blocks(
        blocks, *window_args, previous=previous_value(attributes)
    )
    version_starts = lagged.filter(~attributes.eqNullSafe(col("previous")))
    numbered = with_running_across_blocks(
        version_starts,
        *window_args,
        earlier=count_before(),
        until=next_value(col("valid_from")),
    )
    return _select_version_columns(numbered, col("earlier") + 1, col("until"))


def plan_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the full history from the clean customers and their change feed.

    `customers` is read once, and only customers with changes are sorted and windowed.
    """
    changed_ids = changes.select("id_cliente", lit(True).alias("changed")).distinct()
    initial = materialize(
        lookup_join(_build_initial_entries(customers), changed_ids, "id_cliente")
    )
    changed = initial.filter("changed").drop("changed")
    histories = _build_versions(
        union_all([changed, _standardise_changes(changes, changed)])
    )
    unchanged = _select_version_columns(
        initial.filter(isnull("changed")), lit(1), lit(None)
    )
    return union_all([histories, unchanged])


class PlanHistory:
    """A persisted plan history, updated incrementally from batches of the change feed.

    A late-arriving change can split a version, or make a later no-op change effective. All entries
    are therefore kept in a ledger, from which each affected customer's history is rebuilt as a new
    `edition`. Both tables are append-only and laid out for selective lookups by customer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.ledger = StoredTable(
            spark, f"{folder}/ledger", layout_by_key("id_cliente")
        )
        self.editions = StoredTable(
            spark, f"{folder}/editions", layout_by_key("id_cliente")
        )

    def load(self, customers: DataFrame) -> None:
        """Run the initial load of clean customers if needed, then process pending batches."""
        if not self.ledger.exists():
            self.ledger.replace(_build_initial_entries(customers), INITIAL_BATCH)
        if not self.editions.exists():
            initial = self.ledger.written_by(INITIAL_BATCH)
            self._publish(
                _select_version_columns(initial, lit(1), lit(None)), INITIAL_BATCH
            )
        self._catch_up()

    def apply(self, changes: DataFrame, batch: str) -> None:
        """Merge a batch of changes idempotently. Batches may arrive out of order."""
        if not self.ledger.has_applied(batch):
            existing_entries = filter_by_batch_keys(
                self.ledger.read(), changes, "id_cliente"
            )
            self.ledger.append(_standardise_changes(changes, existing_entries), batch)
        self._catch_up()
        self.ledger.compact()
        self.editions.compact(_filter_latest_editions)

    def versions(self) -> DataFrame:
        """Return the latest edition of each customer's history."""
        return _filter_latest_editions(self.editions.read()).drop("edition")

    def _catch_up(self) -> None:
        for batch in pending_batches(self.ledger, self.editions):
            batch_entries = self.ledger.written_by(batch)
            with scratch_space(self.spark):
                entries = filter_by_batch_keys(
                    self.ledger.read(), batch_entries, "id_cliente"
                )
                self._publish(_build_versions(entries), batch)

    def _publish(self, versions: DataFrame, batch: str) -> None:
        self.editions.append(
            versions.withColumn("edition", lit(self.editions.commits())), batch
        )


def _filter_latest_editions(versions: DataFrame) -> DataFrame:
    changed = versions.filter(col("edition") > 0).groupBy("id_cliente")
    with_latest = lookup_join(
        versions, changed.agg(F.max("edition").alias("latest")), "id_cliente"
    )
    return with_latest.filter(col("edition") == zeroifnull("latest")).drop("latest")


def with_plan_at_opening(complaints: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per complaint, with the version as of its opening and the current plan."""
    since = coalesce("valid_from", timestamp_literal(date.min)).alias("since")
    openings, periods = materialize_all(
        complaints.select("id_reclamo", "id_cliente", "fecha_apertura"),
        versions.select(
            "id_cliente", since, "version_no", "tipo_plan", "region", "is_current"
        ),
    )
    joined = with_latest_event(
        openings, periods, ["id_cliente"], "since", col("fecha_apertura")
    )
    current_plans = periods.filter("is_current").select("id_cliente", "tipo_plan")
    return lookup_join(joined, current_plans, "id_cliente").select(
        *openings.columns,
        "event.version_no",
        col("event.tipo_plan").alias("plan_at_opening"),
        col("event.region").alias("region_at_opening"),
        col("tipo_plan").alias("current_plan"),
    )
