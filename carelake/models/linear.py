"""Training, saving and applying linear models with Spark ML.

Features are hashed, so there is no vocabulary to collect, and unseen categories and nulls
contribute nothing. Identical examples are aggregated into one weighted row before training, so each
optimiser iteration scans only the distinct feature combinations rather than the full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from carelake.operators.rows import union_all
from carelake.session import materialize

LABEL = "label"

_NUM_HASHED_FEATURES = 2**14
_TRAINING_PARAMS = {
    "weightCol": "weight",
    "regParam": 0.003,
    "maxIter": 50,
    "tol": 1e-5,
}


def train_classifier(
    examples: DataFrame, features: Sequence[str], model_dir: str
) -> None:
    """Fit and save a logistic regression of the boolean `label`; unlabelled rows are skipped."""
    weighted = (
        examples.filter(isnotnull(LABEL))
        .groupBy(*features, col(LABEL).cast("double").alias(LABEL))
        .agg(count("*").alias("weight"))
    )
    _train(LogisticRegression(**_TRAINING_PARAMS), weighted, features, model_dir)


def train_regression(
    examples: DataFrame, features: Sequence[str], model_dir: str
) -> None:
    """Fit and save a least-squares regression of the numeric `label`."""
    weighted = examples.groupBy(*features).agg(
        avg(LABEL).alias(LABEL), count("*").alias("weight")
    )
    _train(
        LinearRegression(solver="l-bfgs", **_TRAINING_PARAMS),
        weighted,
        features,
        model_dir,
    )


def _train(
    estimator: Estimator, df: DataFrame, features: Sequence[str], model_dir: str
) -> None:
    # Pseudo-observations of weight 0.5 at labels 0 and 1 keep the fit defined on single-class data.
    prior = df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias(LABEL), lit(0.5).alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    model = Pipeline(stages=[hasher, estimator]).fit(
        union_all([materialize(df), prior])
    )
    model.write().overwrite().save(model_dir)


def with_risk(df: DataFrame, model_dir: str) -> DataFrame:
    """Add `risk`, the positive-class probability from a saved classifier."""
    scored = PipelineModel.load(model_dir).transform(df)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def with_prediction(df: DataFrame, model_dir: str) -> DataFrame:
    """Add the `prediction` from a saved regression model."""
    return PipelineModel.load(model_dir).transform(df).select(*df.columns, "prediction")
