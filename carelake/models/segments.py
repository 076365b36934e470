"""Behavioural customer segmentation using k-means on complaint, call and app usage counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    log1p,
    row_number,
    sqrt,
    stddev_pop,
    struct,
)

from carelake.lake import table_path
from carelake.operators.joins import lookup_join
from carelake.session import run_in_parallel, materialize
from carelake.sinks.files import overwrite_parquet

BEHAVIOUR_FEATURES = ("complaints", "calls", "app_events", "fault_reports")


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("customers")) / F.sum("customers")


def _standardised_points(behaviours: DataFrame, model_dir: str) -> DataFrame:
    """Return each distinct `behaviour` with its `customers` count and standardised log counts."""
    log_counts = {name: log1p(col("behaviour")[name]) for name in BEHAVIOUR_FEATURES}
    moments = [
        struct(avg(value).alias("mean"), stddev_pop(value).alias("sd")).alias(name)
        for name, value in log_counts.items()
    ]
    scaling = overwrite_parquet(
        behaviours.agg(*moments), table_path(model_dir, "scaling")
    ).first()
    z_scores = {
        name: (
            (value - scaling[name].mean) / scaling[name].sd
            if scaling[name].sd
            else lit(0.0)
        )
        for name, value in log_counts.items()
    }
    points = behaviours.groupBy("behaviour").agg(count("*").alias("customers"))
    return materialize(points.withColumns(z_scores).orderBy("behaviour"))


def _with_segments(points: DataFrame, num_segments: int, num_runs: int) -> DataFrame:
    """Run k-means with several seeds and assign segments using the lowest-cost model."""
    if points.count() <= num_segments:
        return points.withColumn(
            "segment", row_number().over(Window.orderBy("behaviour")) - 1
        )
    vectors = VectorAssembler(
        inputCols=list(BEHAVIOUR_FEATURES), outputCol="features"
    ).transform(points)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=100, tol=1e-3
        )
        return kmeans.setWeightCol("customers").setPredictionCol("segment").fit(vectors)

    models = run_in_parallel(points.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def segment_customers(
    profiles: DataFrame, model_dir: str, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return each profiled customer's `segment` and `distance` from its centroid.

    Customers with identical counts are aggregated into one weighted point, so the k-means input
    barely grows with the customer base. Scaling parameters and centroids are saved in `model_dir`.
    """
    behaviours = materialize(
        profiles.select("id_cliente", struct(*BEHAVIOUR_FEATURES).alias("behaviour"))
    )
    points = _with_segments(
        _standardised_points(behaviours, model_dir), num_segments, num_runs
    )
    centroids = points.groupBy("segment").agg(
        struct(
            *[_weighted_mean(col(name)).alias(name) for name in BEHAVIOUR_FEATURES]
        ).alias("centre"),
        F.sum("customers").alias("size"),
    )
    centroids = overwrite_parquet(centroids, table_path(model_dir, "centres"))

    distance = sqrt(
        sum((col(name) - col("centre")[name]) ** 2 for name in BEHAVIOUR_FEATURES)
    )
    # Safe to broadcast: the centroids table has one row per segment.
    assigned = points.join(broadcast(centroids), "segment").withColumn(
        "distance", distance
    )
    return lookup_join(behaviours, assigned, "behaviour").select(
        "id_cliente", "segment", "distance"
    )
