"""Complaint outcome models, all trained on complaints closed before `cutoff`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from carelake.functions.text import normalize_text
from carelake.functions.times import timestamp_literal
from carelake.models.linear import (
    LABEL,
    train_classifier,
    train_regression,
    with_prediction,
    with_risk,
)
from carelake.operators.joins import lookup_join
from carelake.session import materialize
from carelake.sinks.files import overwrite_parquet

TRAINING_CUTOFF = datetime(2025, 7, 1)

INTAKE_FEATURES = ("type", "channel", "place", "plan")
CLOSING_FEATURES = ("type", "channel", "plan", "escalations", "log_hours")


def complaint_features(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    """Materialize the features and labels of valid complaints for reuse in training and scoring."""
    escalations = col("num_reescalamientos")
    return materialize(
        lookup_join(
            complaints, customers.select("id_cliente", "tipo_plan"), "id_cliente"
        ).select(
            "id_reclamo",
            "fecha_apertura",
            "fecha_cierre",
            "duracion_horas",
            col("reabierto_7dias").alias("reopened"),
            (escalations > 0).alias("escalated"),
            col("tipo_reclamo").alias("type"),
            normalize_text("canal_ingreso").alias("channel"),
            normalize_text("region").alias("place"),
            col("tipo_plan").alias("plan"),
            when(escalations > 4, 4)
            .otherwise(escalations)
            .cast("string")
            .alias("escalations"),
            F.round(log1p("duracion_horas"), 1).alias("log_hours"),
        )
    )


def _score_complaints(df: DataFrame, model_dir: str) -> DataFrame:
    return with_risk(df, model_dir).select(
        "id_reclamo", col(LABEL).alias("actual"), "risk"
    )


def reopen_risk(
    features: DataFrame, model_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the risk of reopening within a week for complaints closed at or after `cutoff`."""
    df = features.withColumnRenamed("reopened", LABEL)
    is_train = col("fecha_cierre") < timestamp_literal(cutoff)
    train_classifier(df.filter(is_train), CLOSING_FEATURES, model_dir)
    return _score_complaints(df.filter(~is_train), model_dir)


def escalation_risk(
    features: DataFrame, model_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the risk of escalation past first contact for complaints opened from `cutoff` on."""
    df = features.withColumnRenamed("escalated", LABEL)
    train_df = df.filter(col("fecha_cierre") < timestamp_literal(cutoff))
    train_classifier(train_df, INTAKE_FEATURES, model_dir)
    return _score_complaints(
        df.filter(col("fecha_apertura") >= timestamp_literal(cutoff)), model_dir
    )


def resolution_time(
    features: DataFrame,
    model_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    promise_kept: float = 0.9,
) -> DataFrame:
    """Predict typical and promised resolution hours for complaints opened at or after `cutoff`.

    Durations are roughly log-normal, so the model is fitted on log hours. The promised time adds
    a margin, the `promise_kept` quantile of the training residuals, which is saved with the model.
    """
    df = features.withColumn(LABEL, log("duracion_horas"))
    is_train = col("fecha_cierre") < timestamp_literal(cutoff)
    train_regression(df.filter(is_train), INTAKE_FEATURES, model_dir)

    predicted = with_prediction(df, model_dir)
    log_hours = col("prediction")
    quantile = percentile_approx(col(LABEL) - log_hours, promise_kept)
    # Round up to two decimals, since the approximate quantile varies slightly with partitioning.
    margin = predicted.filter(is_train).agg(
        greatest(ceil(quantile * 100) / 100, lit(0.0))
    )
    margin = overwrite_parquet(margin.toDF("log_margin"), f"{model_dir}/promise")
    return predicted.filter(col("fecha_apertura") >= timestamp_literal(cutoff)).select(
        "id_reclamo",
        col("duracion_horas").alias("actual_hours"),
        exp(log_hours).alias("predicted_hours"),
        exp(log_hours + margin.scalar()).alias("promised_hours"),
    )
