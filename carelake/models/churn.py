"""Churn prediction for active app customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    to_date,
    when,
    zeroifnull,
)

from carelake.catalogs import FAULT_EVENT
from carelake.models.linear import LABEL, train_classifier, with_risk
from carelake.operators.rows import union_all
from carelake.session import materialize

CHURN_CUTOFF = date(2025, 10, 1)

# A customer is active if they have an app event within this many days before a cutoff, and has
# churned if they have none in the equally long window starting at the cutoff.
HORIZON_DAYS = 90

ISSUE_FEATURES = ("faults", "calls", "complaints")
FEATURES = ("tipo_plan", "recent_days", "older_days", "silence", *ISSUE_FEATURES)


def daily_activity(
    app_logs: DataFrame, calls: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Count activity per customer and day. Complaints count at closing, when validity is known."""

    def select_activity(
        df: DataFrame, timestamp_col: str, **counts: Column
    ) -> DataFrame:
        count_cols = [value.cast("int").alias(name) for name, value in counts.items()]
        return df.select("id_cliente", to_date(timestamp_col).alias("day"), *count_cols)

    records = union_all(
        [
            select_activity(
                app_logs,
                "timestamp",
                events=lit(1),
                faults=col("evento") == FAULT_EVENT,
            ),
            select_activity(calls, "fecha_llamada", calls=lit(1)),
            select_activity(complaints, "fecha_cierre", complaints=lit(1)),
        ]
    )
    sums = [F.sum(name).alias(name) for name in records.columns[2:]]
    return records.groupBy("id_cliente", "day").agg(*sums)


def build_feature_snapshots(
    activity: DataFrame, customers: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build pre-cutoff features and a post-cutoff `label` for customers active at each cutoff."""
    age_days = datediff("cutoff", "day")
    used_app = col("events") > 0
    is_recent = age_days.between(1, HORIZON_DAYS)
    counts = {
        "recent_days": count_if(used_app & is_recent),
        "older_days": count_if(
            used_app & age_days.between(HORIZON_DAYS + 1, 4 * HORIZON_DAYS)
        ),
        "silence": F.min(when(used_app & is_recent, age_days)),
        **{name: F.sum(when(is_recent, col(name))) for name in ISSUE_FEATURES},
    }
    is_retained = count_if(used_app & age_days.between(1 - HORIZON_DAYS, 0)) > 0
    return (
        activity.withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy("id_cliente", "cutoff")
        .agg(
            *[
                F.round(log1p(zeroifnull(n)), 1).alias(name)
                for name, n in counts.items()
            ],
            (~is_retained).alias(LABEL),
        )
        .filter(col("recent_days") > 0)
        .join(customers.select("id_cliente", "tipo_plan"), "id_cliente", "left")
    )


def predict_churn_risk(
    activity: DataFrame,
    customers: DataFrame,
    model_dir: str,
    cutoff: date = CHURN_CUTOFF,
) -> DataFrame:
    """Return the churn risk and actual outcome for each customer active at `cutoff`.

    The model is trained on two earlier snapshots whose labels are fully observed by `cutoff`.
    """
    cutoffs = [cutoff - timedelta(days=HORIZON_DAYS * lag) for lag in range(3)]
    snapshots = materialize(build_feature_snapshots(activity, customers, cutoffs))
    is_train = col("cutoff") < cutoff
    train_classifier(snapshots.filter(is_train), FEATURES, model_dir)
    scored = with_risk(snapshots.filter(~is_train), model_dir)
    return scored.select("id_cliente", col(LABEL).alias("churned"), "risk")
