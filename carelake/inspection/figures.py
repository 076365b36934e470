"""Compute individual headline KPIs for the published complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics import headline
from carelake.lake import Lake


def _overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return headline.overall_kpis(Lake(spark, data_dir).weighted_complaints())


def mean_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time to resolution (TTR) in hours."""
    return _overall(spark, data_dir).select("ttr_hours")


def first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of complaints resolved without escalation."""
    return _overall(spark, data_dir).select("complaints", "fcr_count", "fcr_pct")


def mean_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean customer satisfaction (CSAT) score."""
    return _overall(spark, data_dir).select("csat_avg")


def channel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint count and share for each intake channel."""
    return headline.channel_shares(Lake(spark, data_dir).weighted_complaints())


def busiest_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three channels by complaint count."""
    summary = headline.kpi_summary(Lake(spark, data_dir).weighted_complaints())
    return summary.select("canal_ingreso", "channel_rank", "total", "share_pct")
