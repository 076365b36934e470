"""Export clean data to downstream systems. Each job returns the data as consumers will read it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, isnull, lit, map_values, size

from carelake.functions import payload
from carelake.lake import Lake
from carelake.operators.rows import union_all, with_computed_once
from carelake.schemas import KEYS, SERVING_NAMES
from carelake.session import run_in_parallel, unique_scratch_path
from carelake.sinks.documents import FolderStore, bulk_load
from carelake.sinks.files import overwrite_csv, overwrite_json_lines

log = logging.getLogger(__name__)


def export_complaints_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the enriched complaints as CSV for dashboards, preserving text values exactly."""
    complaints = Lake(spark, data_dir).enriched_complaints()
    return overwrite_csv(
        complaints, f"{out_dir or unique_scratch_path(spark, 'export')}/reclamos.csv"
    )


def export_app_logs_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export clean app events as nested JSON Lines and return them with typed payload fields."""
    payload_json = col("detalle_json")
    logs = Lake(spark, data_dir).app_logs()
    logs = logs.withColumn("detalle_json", payload.to_single_line_payload(payload_json))
    path = f"{out_dir or unique_scratch_path(spark, 'export')}/logs_app.json"
    exported_df = overwrite_json_lines(logs, path, nested=["detalle_json"])
    payload_fields = {
        "fault_type": payload.fault_type(payload_json),
        "signal_dbm": payload.signal_dbm(payload_json),
        "balance_pen": payload.balance_pen(payload_json),
        "paid_pen": payload.paid_pen(payload_json),
    }
    return exported_df.withColumns(payload_fields).drop("detalle_json")


def export_calls_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the clean calls as CSV for shift-planning tools."""
    path = f"{out_dir or unique_scratch_path(spark, 'export')}/call_center.csv"
    return overwrite_csv(Lake(spark, data_dir).calls(), path)


def export_customers_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the clean customers as JSON Lines, which distinguishes nulls from empty strings."""
    path = f"{out_dir or unique_scratch_path(spark, 'export')}/clientes.json"
    return overwrite_json_lines(Lake(spark, data_dir).customers(), path)


def bulk_load_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all four clean tables into document collections and return counts per collection."""
    lake, out_dir = Lake(spark, data_dir), out_dir or unique_scratch_path(
        spark, "documents"
    )

    def load_collection(source: str) -> DataFrame:
        collection = SERVING_NAMES[source]
        store = FolderStore(spark, f"{out_dir}/{collection}", required=KEYS[source])
        result = bulk_load(lake.clean_table(source), store)
        return store.documents().agg(
            lit(collection).alias("collection"),
            *[
                lit(count).cast("long").alias(name)
                for name, count in result._asdict().items()
            ],
            F.count("*").alias("stored"),
        )

    return union_all(run_in_parallel(spark, load_collection, SERVING_NAMES))


def bulk_load_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load enriched complaints into a file-based document store, rejecting those without an ID.

    `null_members` counts the explicitly null fields in each stored document.
    """
    complaints = Lake(spark, data_dir).enriched_complaints()
    store = FolderStore(
        spark, out_dir or unique_scratch_path(spark, "documents"), required="id_reclamo"
    )
    log.info("documents: %d written, %d refused", *bulk_load(complaints, store))

    field_values = map_values(from_json("document", "map<string, string>"))
    parsed_document = from_json("document", complaints.schema)
    stored_df = with_computed_once(store.documents(), values=parsed_document)
    return stored_df.select(
        "values.*", size(F.filter(field_values, isnull)).alias("null_members")
    )
