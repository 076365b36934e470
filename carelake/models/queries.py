"""Jobs that train and apply the models on a directory of landed tables.

Each job writes its `model`, `scores` and `quality` metrics to `out_dir` and returns the scores.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics.queries import customer_360
from carelake.lake import Lake, table_path
from carelake.models import churn, complaints, forecast, metrics, segments
from carelake.session import unique_scratch_path
from carelake.sinks.files import overwrite_parquet

log = logging.getLogger(__name__)


def _record(
    scores: DataFrame, evaluate: Callable[[DataFrame], DataFrame], out_dir: str
) -> DataFrame:
    scores = overwrite_parquet(scores, table_path(out_dir, "scores"))
    quality = overwrite_parquet(evaluate(scores), table_path(out_dir, "quality"))
    log.info("quality of %s: %s", out_dir, quality.first().asDict())
    return scores


def _complaint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return complaints.complaint_features(lake.valid_complaints(), lake.customers())


def reopen_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = complaints.TRAINING_CUTOFF,
) -> DataFrame:
    """Score each complaint's reopen risk at closing, to prioritise reviews."""
    out_dir = out_dir or unique_scratch_path(spark, "reopen-risk")
    features = _complaint_features(spark, data_dir)
    scores = complaints.reopen_risk(features, f"{out_dir}/model", cutoff)
    return _record(
        scores, partial(metrics.classification_quality, label="actual"), out_dir
    )


def escalation_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = complaints.TRAINING_CUTOFF,
) -> DataFrame:
    """Score escalation risk at intake, to route high-risk complaints to senior staff."""
    out_dir = out_dir or unique_scratch_path(spark, "escalation-risk")
    features = _complaint_features(spark, data_dir)
    scores = complaints.escalation_risk(features, f"{out_dir}/model", cutoff)
    return _record(
        scores, partial(metrics.classification_quality, label="actual"), out_dir
    )


def ttr_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = complaints.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each complaint's time to resolution at intake and a time to promise the customer."""
    out_dir = out_dir or unique_scratch_path(spark, "resolution-time")
    features = _complaint_features(spark, data_dir)
    scores = complaints.resolution_time(features, f"{out_dir}/model", cutoff)
    return _record(scores, metrics.duration_quality, out_dir)


def app_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = churn.CHURN_CUTOFF,
) -> DataFrame:
    """Score each active app customer's risk of not using the app in the next 90 days."""
    lake = Lake(spark, data_dir)
    out_dir = out_dir or unique_scratch_path(spark, "app-churn")
    closed_complaints = lake.valid_complaints(up_to="fecha_cierre")
    activity = churn.daily_activity(lake.app_logs(), lake.calls(), closed_complaints)
    scores = churn.predict_churn_risk(
        activity, lake.customers(), f"{out_dir}/model", cutoff
    )
    return _record(
        scores, partial(metrics.classification_quality, label="churned"), out_dir
    )


def complaint_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = forecast.FORECAST_START,
    half_life_days: float = forecast.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily complaints per channel four weeks ahead, alongside the actual counts."""
    complaints_df = Lake(spark, data_dir).valid_and_open_complaints(
        up_to="canal_ingreso"
    )
    forecasts = forecast.forecast_volume(
        complaints_df, start, half_life_days=half_life_days
    )
    return _record(
        forecasts,
        metrics.forecast_quality,
        out_dir or unique_scratch_path(spark, "forecast"),
    )


def customer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five behavioural segments."""
    out_dir = out_dir or unique_scratch_path(spark, "segments")
    return segments.segment_customers(customer_360(spark, data_dir), f"{out_dir}/model")
