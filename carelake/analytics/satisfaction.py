"""Customer satisfaction (CSAT): non-response weighting and driver analysis."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    covar_pop,
    get,
    isnotnull,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from carelake.catalogs import COMPLAINT_TYPES, CSAT_RANGE
from carelake.session import materialize

_MAX_NEWTON_STEPS = 200
_FACTOR_TOLERANCE = 1e-7

# Predictors are treated as collinear if their correlation matrix has a determinant below this.
_SINGULARITY_THRESHOLD = 1e-12


def raked_satisfaction(complaints: DataFrame) -> DataFrame:
    """Rake respondents to complaint totals by channel and type, and compute weighted mean CSAT.

    Each weight is a channel factor times a type factor. Channel factors have a closed form given
    the type factors, so only the six type factors need to be fitted.
    """
    score = when(col("csat_score").between(*CSAT_RANGE), col("csat_score"))
    cells = materialize(
        complaints.groupBy("canal_ingreso", "tipo_reclamo")
        .agg(
            count("*").alias("complaints"),
            count(score).alias("respondents"),
            avg(score).alias("csat_avg"),
        )
        .filter(col("respondents") > 0)
    )
    weighted = _with_weights(cells, _fit_type_factors(cells))
    weighted_count = col("weight") * col("respondents")
    weighted_mean = weighted.agg(
        F.sum(weighted_count * col("csat_avg")) / F.sum(weighted_count)
    )
    return weighted.withColumn("weighted_csat", weighted_mean.scalar())


def _type_index() -> Column:
    return (
        array_position(lit(list(COMPLAINT_TYPES)), col("tipo_reclamo")).cast("int") - 1
    )


def _with_weights(cells: DataFrame, log_factors: np.ndarray) -> DataFrame:
    """Add a `weight` column from the type factors, scaled to match each channel's total."""
    factor = get(lit(np.exp(log_factors).tolist()), _type_index())
    channel_window = Window.partitionBy("canal_ingreso")
    weighted_total = F.sum(factor * col("respondents")).over(channel_window)
    return cells.withColumn(
        "weight", factor * F.sum("complaints").over(channel_window) / weighted_total
    )


def _fit_type_factors(cells: DataFrame) -> np.ndarray:
    """Fit the log type factors so that weighted counts also match each type's total.

    Damped Newton converges in a few iterations where iterative proportional fitting can take
    thousands. Each iteration collects one row per type, regardless of the number of channels.
    """
    type_indices = range(len(COMPLAINT_TYPES))
    index = _type_index()
    weighted_count = col("weight") * col("respondents")
    channel_window = Window.partitionBy("canal_ingreso")
    shares = [
        F.sum(when(index == t, weighted_count)).over(channel_window)
        / F.sum(weighted_count).over(channel_window)
        for t in type_indices
    ]
    terms = [
        index.alias("type"),
        (col("complaints") - weighted_count).alias("shortfall"),
        *[
            (weighted_count * ((index == t).cast("int") - zeroifnull(shares[t]))).alias(
                f"slope{t}"
            )
            for t in type_indices
        ],
    ]

    log_factors = np.zeros(len(type_indices))
    for _ in range(_MAX_NEWTON_STEPS):
        cell_terms = _with_weights(cells, log_factors).select(*terms)
        system = np.zeros((len(type_indices), len(type_indices) + 1))
        for row in cell_terms.groupBy("type").sum(*cell_terms.columns[1:]).collect():
            system[row[0]] = row[1:]
        residuals, jacobian = system[:, 0], system[:, 1:]
        # The Jacobian is singular because weights are scale-invariant; a small ridge regularises it.
        ridge = 1e-10 * (1 + np.diag(jacobian)) + 1e-6
        step = np.linalg.solve(jacobian + np.diag(ridge), residuals)
        step_size = np.ptp(step)
        if step_size < _FACTOR_TOLERANCE:
            return log_factors
        log_factors += step * np.log1p(step_size) / step_size
    raise ArithmeticError("the raking weights did not converge")


def _determinant(m: Sequence[Sequence[Column]]) -> Column:
    """Return the determinant of a 3x3 matrix."""
    return sum(
        m[0][i] * (m[1][j] * m[2][k] - m[1][k] * m[2][j])
        for i, j, k in ((0, 1, 2), (1, 2, 0), (2, 0, 1))
    )


def satisfaction_effects(complaints: DataFrame) -> DataFrame:
    """Fit an OLS regression of CSAT on log duration, escalations and reopening for each type.

    Means and covariances come from a single aggregation, and the coefficients are solved with
    Cramer's rule. Coefficients are null when the predictors are collinear.
    """
    predictors = {
        "per_log_hour": log1p("duracion_horas"),
        "per_escalation": col("num_reescalamientos").cast("double"),
        "if_reopened": col("reabierto_7dias").cast("double"),
    }
    variables = [*predictors, "csat_score"]
    valid_responses = complaints.filter(
        col("csat_score").between(*CSAT_RANGE)
        & (col("num_reescalamientos") >= 0)
        & isnotnull("reabierto_7dias")
    )
    pairs = itertools.combinations_with_replacement(sorted(variables), 2)
    moments = (
        valid_responses.withColumns(predictors)
        .groupBy("tipo_reclamo")
        .agg(
            count("*").alias("complaints"),
            *[avg(name).alias(f"mean_{name}") for name in variables],
            *[covar_pop(a, b).alias(f"{a}_by_{b}") for a, b in pairs],
        )
    )

    def covariance(a: str, b: str) -> Column:
        return col("_by_".join(sorted([a, b])))

    def determinant(replaced_predictor: str | None = None) -> Column:
        columns = [
            "csat_score" if name == replaced_predictor else name for name in predictors
        ]
        return _determinant(
            [[covariance(row, column) for column in columns] for row in predictors]
        )

    is_invertible = (
        determinant()
        > math.prod(covariance(p, p) for p in predictors) * _SINGULARITY_THRESHOLD
    )
    fitted = moments.withColumn(
        "determinant", when(is_invertible, determinant())
    ).withColumns({name: determinant(name) / col("determinant") for name in predictors})
    effect_at_means = sum(col(name) * col(f"mean_{name}") for name in predictors)
    explained_variance = sum(
        col(name) * covariance(name, "csat_score") for name in predictors
    )
    return fitted.select(
        "tipo_reclamo",
        "complaints",
        (col("mean_csat_score") - effect_at_means).alias("intercept"),
        *predictors,
        try_divide(explained_variance, covariance("csat_score", "csat_score")).alias(
            "r_squared"
        ),
    )
