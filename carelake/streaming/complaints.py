"""Streaming jobs for complaint ingestion, KPIs and data quality monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, to_date, when

from carelake.catalogs import CSAT_RANGE, EARLIEST_TIME
from carelake.cleaning.complaints import COMPLAINT_RULES
from carelake.cleaning.rules import survivors
from carelake.functions.times import timestamp_literal, parse_timestamp
from carelake.incremental.complaints import ComplaintKpiStore
from carelake.incremental.merge import merge_totals
from carelake.operators.dedup import drop_copies
from carelake.operators.joins import anti_join, filter_by_batch_keys, semi_join
from carelake.operators.rows import nan_to_null, drop_null_rows
from carelake.quality.report import FAIL, PASS, WARN
from carelake.session import cached
from carelake.sinks.layout import layout_by_key
from carelake.sinks.stored_table import StoredTable
from carelake.sources.records import accepted_records, parse_source, get_rejected_input
from carelake.streaming.job import PARTITION_GRAIN, EventJob, StreamJob


class ComplaintFiles(StreamJob):
    """Maintains the valid complaints from all CSV files delivered so far in `archivos_crm`.

    A later file can supersede a complaint's surviving record, even with an invalid one. Each batch
    therefore appends its deduplicated raw records; final deduplication and cleaning happen on read.
    The `files` table tracks processed paths, so a redelivered file is ingested only once.
    """

    def __init__(self, spark: SparkSession, folder: str, grain: str = PARTITION_GRAIN):
        super().__init__(spark, folder, grain)
        self.files = StoredTable(spark, f"{folder}/files", layout_by_key("ruta"))
        self.survivors = self.table("survivors")
        self.rejected = self.table("rejected")

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.filter(col("fuente") == "reclamos")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if not self.files.has_applied(batch_id):
            paths = batch_df.select("ruta").distinct()
            processed_paths = filter_by_batch_keys(
                self.files.read(if_new=paths.schema), paths, "ruta"
            )
            self.files.append(anti_join(paths, processed_paths, "ruta"), batch_id)
        new_files = drop_copies(
            semi_join(batch_df, self.files.written_by(batch_id), "ruta"), "ruta"
        )
        with cached(parse_source(new_files, "reclamos")) as parsed:
            if not self.rejected.has_applied(batch_id):
                self.rejected.append(get_rejected_input(parsed), batch_id)
            if not self.survivors.has_applied(batch_id):
                records = drop_null_rows(accepted_records(parsed), ["id_reclamo"])
                incoming = records.withColumn("copies", lit(1).cast("long"))
                self.survivors.append(_deduplicate_with_counts(incoming), batch_id)
        self.files.compact()
        self.rejected.compact()
        self.survivors.compact(_deduplicate_with_counts)

    def result(self) -> DataFrame:
        return COMPLAINT_RULES.clean_rows(
            _deduplicate_with_counts(self.survivors.read())
        )


def _deduplicate_with_counts(records: DataFrame) -> DataFrame:
    counts = records.groupBy("id_reclamo").agg(F.sum("copies").alias("copies"))
    return survivors(records.drop("copies")).join(counts, "id_reclamo")


class ComplaintKpis(StreamJob):
    """Maintains service KPIs per channel from the change feed; newer changes supersede older."""

    def __init__(self, spark: SparkSession, folder: str, grain: str = PARTITION_GRAIN):
        super().__init__(spark, folder, grain)
        self.store = ComplaintKpiStore(spark, folder)
        self.channels = self.table("channel_kpis")

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.store.apply(batch_df, batch_id)
        if not self.channels.has_applied(batch_id):
            self.channels.replace(self.store.channel_kpis(), batch_id)

    def result(self) -> DataFrame:
        return self.channels.read()


def _change_feed_rules() -> dict[str, tuple[Column, str]]:
    """Map each rule to its violation condition and the daily status reported on a violation."""
    opened_at = parse_timestamp("fecha_apertura")
    closed_at = parse_timestamp("fecha_cierre")
    is_incomplete = (
        isnull("id_cliente") | isnull("tipo_reclamo") | isnull("canal_ingreso")
    )
    return {
        "not_null": (is_incomplete | opened_at.isNull(), FAIL),
        "not_before": (opened_at < timestamp_literal(EARLIEST_TIME), WARN),
        "not_future": (opened_at > col("fecha_cambio"), FAIL),
        "date_order": (closed_at < opened_at, FAIL),
        "csat_range": (~col("csat_score").between(*CSAT_RANGE), WARN),
    }


class QualityMonitor(EventJob):
    """Checks raw changes against row-level quality rules and reports a status per rule and day."""

    event_key = ("id_cambio",)

    @property
    def events(self) -> StoredTable:
        return self.table("checked", self.period("change_day"))

    @property
    def report(self) -> StoredTable:
        """The result table."""
        return self.totals("report", "change_day")

    def prepare(self, changes: DataFrame) -> DataFrame:
        outcomes = [
            struct(
                lit(rule).alias("rule"),
                lit(severity).alias("severity"),
                is_violation.eqNullSafe(True).cast("long").alias("violations"),
            )
            for rule, (is_violation, severity) in _change_feed_rules().items()
        ]
        return nan_to_null(changes.filter(~col("borrado"))).select(
            "id_cambio",
            to_date("fecha_cambio").alias("change_day"),
            array(*outcomes).alias("outcomes"),
        )

    def update(self, batch_id: str) -> None:
        increments = self.events.written_by(batch_id).select(
            "change_day", inline("outcomes"), lit(1).cast("long").alias("checked")
        )
        merge_totals(self.report, increments, _merge_daily_aggregates, batch_id)

    def result(self) -> DataFrame:
        status = when(col("violations") == 0, PASS).otherwise(col("severity"))
        return self.report.read().select(
            "change_day", "rule", "checked", "violations", status.alias("status")
        )


def _merge_daily_aggregates(parts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("checked", "violations")]
    return parts.groupBy("change_day", "rule", "severity").agg(*sums)
