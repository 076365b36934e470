"""Model evaluation metrics. Each function returns a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    log,
    try_divide,
)


def classification_quality(scored: DataFrame, label: str) -> DataFrame:
    """Compute ROC AUC (`risk` binned to four decimals), mean risk and the actual positive rate."""
    positives, total = col("hits"), col("rows")
    bins = (
        scored.filter(isnotnull(label))
        .groupBy(floor(col("risk") * 10_000).alias("level"))
        .agg(
            count("*").cast("double").alias("rows"),
            count_if(label).alias("hits"),
            F.sum("risk").alias("risk"),
        )
        .withColumn(
            "misses_up_to_here", F.sum(total - positives).over(Window.orderBy("level"))
        )
    )
    concordant_pairs = F.sum(
        positives * (col("misses_up_to_here") - (total - positives) / 2)
    )
    return bins.agg(
        F.sum(total).cast("long").alias("labelled_rows"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(total - positives)).alias(
            "auc"
        ),
        (F.sum("risk") / F.sum(total)).alias("mean_risk"),
        (F.sum(positives) / F.sum(total)).alias("actual_rate"),
    )


def duration_quality(scored: DataFrame) -> DataFrame:
    """Compute the MAE of log hours and the fraction of rows resolved within `promised_hours`."""
    actual = col("actual_hours")
    return scored.agg(
        count("*").alias("scored_rows"),
        avg(F.abs(log(col("predicted_hours") / actual))).alias("mean_abs_log_error"),
        avg((actual <= col("promised_hours")).cast("double")).alias("promises_kept"),
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute errors of the forecast and the baseline, and their ratio."""
    errors = [
        F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    ratio = try_divide("forecast_error", "baseline_error")
    return forecasts.agg(*errors).withColumn("error_ratio", ratio)
