"""Approximate queries over a directory of landed tables. Summaries are saved to `out_dir` for reuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit

from carelake.cleaning.tables import CALL_RULES, clean_app_events
from carelake.functions.service import service_kpis
from carelake.lake import Lake, table_path
from carelake.operators.sampling import stratified_sample
from carelake.session import unique_scratch_path
from carelake.sinks.files import overwrite_parquet
from carelake.sketches import audiences, bloom, distributions

MIN_SAMPLE_PER_CHANNEL = 1000


def _write_summary(
    summary: DataFrame, out_dir: str | None, table_name: str
) -> DataFrame:
    target_dir = out_dir or unique_scratch_path(summary.sparkSession, "summaries")
    return overwrite_parquet(summary, table_path(target_dir, table_name))


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing 30-day active app customers from persisted daily sketches."""
    sketches = audiences.daily_sketches(Lake(spark, data_dir).app_logs())
    return audiences.active_customers(
        _write_summary(sketches, out_dir, "daily_customer_sketches")
    )


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly pairwise customer overlap between the app, call and complaint channels."""
    lake = Lake(spark, data_dir)
    complaints = lake.valid_complaints(up_to="fecha_cierre")
    channels = {
        "app": lake.app_logs_with_copies().select("id_cliente", "timestamp"),
        "call": CALL_RULES.clean_rows(lake.raw("call_center"))[
            "id_cliente", "fecha_llamada"
        ],
        "complaint": complaints.select("id_cliente", "fecha_apertura"),
    }
    return audiences.route_overlap(
        {c: df.toDF("id_cliente", "at") for c, df in channels.items()}
    )


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail call wait times, per month and overall."""
    return distributions.wait_quantiles(Lake(spark, data_dir).calls())


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 0.5% of raw app traffic, such as shared or automated accounts."""
    return distributions.heavy_hitters(
        Lake(spark, data_dir).raw("logs_app"), "id_cliente"
    )


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find orphaned customer IDs in the app logs using a persisted Bloom filter.

    Every reported ID is a true orphan, but a few may be missed. Raw events are filtered before
    cleaning, so only the flagged events are deduplicated.
    """
    lake = Lake(spark, data_dir)
    customer_filter = bloom.build_bloom_filter(
        lake.customer_ids(), "id_cliente", lake.raw("clientes").count()
    )
    customer_filter = _write_summary(customer_filter, out_dir, "customer_id_filter")
    events_with_id = lake.raw("logs_app").filter(col("id_cliente") != "")
    orphan_events = clean_app_events(
        bloom.filter_definitely_absent(events_with_id, "id_cliente", customer_filter)
    )
    return orphan_events.groupBy("id_cliente").agg(
        count("*").alias("events"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def approx_kpis_from_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Write a weighted stratified sample of complaints and estimate the service KPIs from it.

    Samples 10% of each channel, with a minimum of 1000 rows (or all rows if there are fewer).
    """

    def get_sample_size(row_count: Column) -> Column:
        return least(
            row_count, greatest(ceil(row_count / 10), lit(MIN_SAMPLE_PER_CHANNEL))
        )

    complaints = Lake(spark, data_dir).valid_complaints()
    sample = stratified_sample(
        complaints, "canal_ingreso", "id_reclamo", get_sample_size, seed
    )
    return (
        _write_summary(sample, out_dir, "complaint_sample")
        .groupBy("canal_ingreso", "stratum_rows")
        .agg(*service_kpis(), count("csat_score").alias("csat_values"))
        .withColumnsRenamed({"complaints": "sampled", "stratum_rows": "complaints"})
    )
