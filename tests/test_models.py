"""Tests that models are accurate on held-out data and free of temporal leakage."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat_ws, when

from carelake.lake import Lake
from carelake.models import churn, complaints, forecast, queries, segments
from tests.made_up import complaint, make_dataframe, write_lake
from tests.support import assert_same_rows, run_sql_definition, records, rows, supplied

LARGE_SCALE_FACTOR = "sf0.1"


@pytest.fixture(scope="module")
def valid() -> pd.DataFrame:
    return (
        run_sql_definition("valid_complaints", supplied(LARGE_SCALE_FACTOR))
        .to_pandas()
        .set_index("id_reclamo")
    )


def area_under_curve(label: pd.Series, score: pd.Series) -> float:
    is_positive = label.astype(bool)
    return (score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_reopen_risk(spark, valid, tmp_path):
    scored = queries.reopen_risk_model(
        spark, supplied(LARGE_SCALE_FACTOR), str(tmp_path)
    ).toPandas()

    held_out = valid[valid.fecha_cierre >= "2025-07-01"]
    assert (
        dict(zip(scored.id_reclamo, scored.actual))
        == held_out.reabierto_7dias.to_dict()
    )
    assert scored.risk.between(0, 1).all()
    labelled = scored.dropna()
    assert area_under_curve(labelled.actual, labelled.risk) >= 0.65
    assert labelled.risk.mean() == pytest.approx(labelled.actual.mean(), abs=0.03)
    (metrics,) = records(pq.read_table(tmp_path / "quality.parquet"))
    assert metrics["auc"] == pytest.approx(
        area_under_curve(labelled.actual, labelled.risk), abs=1e-3
    )


def test_escalation_risk(spark, valid):
    scored = queries.escalation_risk_model(
        spark, supplied(LARGE_SCALE_FACTOR)
    ).toPandas()

    assert sorted(scored.id_reclamo) == sorted(
        valid.index[valid.fecha_apertura >= "2025-07-01"]
    )
    labelled = scored.dropna()
    assert list(labelled.actual) == list(
        valid.num_reescalamientos[labelled.id_reclamo] > 0
    )
    assert area_under_curve(labelled.actual, labelled.risk) >= 0.63
    assert labelled.risk.mean() == pytest.approx(labelled.actual.mean(), abs=0.04)


def test_resolution_time(spark, valid):
    scored = queries.ttr_prediction(spark, supplied(LARGE_SCALE_FACTOR)).toPandas()

    def mean_abs_log_error(predicted) -> float:
        return np.log(predicted / scored.actual_hours).abs().mean()

    median = valid.duracion_horas[valid.fecha_cierre < "2025-07-01"].median()
    assert mean_abs_log_error(scored.predicted_hours) <= 0.88 * mean_abs_log_error(
        median
    )
    assert 0.85 <= (scored.actual_hours <= scored.promised_hours).mean() <= 0.95
    assert (
        (scored.predicted_hours > 0) & (scored.promised_hours >= scored.predicted_hours)
    ).all()


def test_app_churn(spark):
    scored = queries.app_churn_model(spark, supplied(LARGE_SCALE_FACTOR)).toPandas()
    assert (
        scored.risk.between(0, 1).all()
        and area_under_curve(scored.churned, scored.risk) >= 0.67
    )


def test_churn_label_uses_90_day_activity_windows_around_cutoff(spark, data_dir):
    cutoff = datetime(2025, 10, 1)
    horizon = timedelta(days=90)
    logs = rows(
        run_sql_definition("clean_app_logs", data_dir).select(
            ["id_cliente", "timestamp"]
        )
    )
    active = {customer for customer, ts in logs if cutoff - horizon <= ts < cutoff}
    retained = {customer for customer, ts in logs if cutoff <= ts < cutoff + horizon}

    scored = queries.app_churn_model(spark, data_dir).where("risk BETWEEN 0 AND 1")

    assert_same_rows(scored.drop("risk"), [(c, c not in retained) for c in active])


def test_volume_forecast_beats_the_flat_baseline(spark):
    result = queries.complaint_volume_forecast(
        spark, supplied(LARGE_SCALE_FACTOR)
    ).toPandas()

    all_complaints = run_sql_definition(
        "valid_and_open_complaints", supplied(LARGE_SCALE_FACTOR)
    ).to_pandas()
    counts = (
        all_complaints.groupby(["canal_ingreso", all_complaints.fecha_apertura.dt.date])
        .size()
        .to_dict()
    )
    assert len(result) == 168 and (result.forecast >= 0).all()
    for row in result.itertuples():
        baseline_days = [
            date(2025, 12, 4) - timedelta(days=lag) for lag in range(1, 29)
        ]
        assert row.actual == counts.get((row.canal_ingreso, row.forecast_day), 0)
        assert row.baseline == pytest.approx(
            np.mean([counts.get((row.canal_ingreso, d), 0) for d in baseline_days])
        )
    errors = result[["forecast", "baseline"]].sub(result.actual, axis=0).abs().sum()
    assert errors.forecast <= 0.85 * errors.baseline


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", LARGE_SCALE_FACTOR])
def test_segmentation_converges_to_compact_clusters(spark, scale, tmp_path):
    result = queries.customer_segments(spark, supplied(scale), str(tmp_path)).toPandas()

    profiles = (
        run_sql_definition("customer_360", supplied(scale))
        .to_pandas()
        .set_index("id_cliente")
    )
    log_features = np.log1p(
        profiles.loc[result.id_cliente, list(segments.BEHAVIOUR_FEATURES)].to_numpy(
            float
        )
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[result.segment == n].mean(axis=0) for n in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert len(result) == len(profiles)
    assert np.allclose(
        result.distance, distances[range(len(result)), result.segment], atol=1e-6
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.45 * (points**2).sum()
    assert sum(
        pq.read_table(tmp_path / "model/centres.parquet")["size"].to_pylist()
    ) == len(result)


@pytest.mark.parametrize("distinct", [0, 1, 3, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, tmp_path, distinct):
    profiles = [(f"C{n}", n % distinct, 0, 2, 0) for n in range(4 * distinct)]
    schema = "id_cliente string, " + ", ".join(
        f"{name} long" for name in segments.BEHAVIOUR_FEATURES
    )
    result = rows(
        segments.segment_customers(
            make_dataframe(spark, profiles, schema), str(tmp_path)
        )
    )
    assert len(result) == len(profiles) and {row[1] for row in result} == set(
        range(min(distinct, 5))
    )


def assert_same_predictions(a, b) -> None:
    a, b = rows(a), rows(b)
    assert a and [row[0] for row in a] == [row[0] for row in b]
    assert np.allclose([row[1:] for row in a], [row[1:] for row in b], rtol=1e-7)


@pytest.mark.parametrize(
    "model",
    [complaints.reopen_risk, complaints.escalation_risk, complaints.resolution_time],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model
):
    lake = Lake(spark, awkward_dir)
    features = complaints.complaint_features(lake.valid_complaints(), lake.customers())
    is_before_cutoff = col("fecha_cierre") < "2025-07-01"
    outcomes = {"reopened": True, "escalated": True, "duracion_horas": 9999.0}
    altered = features.withColumns(
        {n: when(is_before_cutoff, col(n)).otherwise(v) for n, v in outcomes.items()}
    )

    a = model(features, str(tmp_path / "a"))
    b = model(altered, str(tmp_path / "b"))

    assert_same_predictions(
        a.drop("actual", "actual_hours"), b.drop("actual", "actual_hours")
    )


def test_future_activity_does_not_leak_into_churn_risk_or_forecast(
    spark, supplied_dir, tmp_path
):
    lake = Lake(spark, supplied_dir)
    activity = churn.daily_activity(
        lake.app_logs(), lake.calls(), lake.valid_complaints()
    )
    a = churn.predict_churn_risk(activity, lake.customers(), str(tmp_path / "a"))
    b = churn.predict_churn_risk(
        activity.where("day < '2025-10-01'"), lake.customers(), str(tmp_path / "b")
    )
    assert_same_predictions(a.drop("churned"), b.drop("churned"))

    all_complaints = lake.valid_and_open_complaints()
    a, b = map(
        forecast.forecast_volume,
        [all_complaints, all_complaints.where("fecha_apertura < '2025-12-04'")],
    )
    columns = [concat_ws(" ", "canal_ingreso", "forecast_day"), "forecast"]
    assert_same_predictions(a.select(columns), b.select(columns))


def test_models_handle_empty_training_data(spark, awkward_dir, empty_dir, tmp_path):
    lake = Lake(spark, awkward_dir)
    recent = lake.valid_complaints().where("fecha_apertura >= '2025-07-01'")
    features = complaints.complaint_features(recent, lake.customers())

    risks = complaints.reopen_risk(features, str(tmp_path / "a"))
    assert set(rows(risks.select("risk"))) == {(0.5,)}
    predictions = complaints.resolution_time(features, str(tmp_path / "b"))
    valid_predictions = predictions.where(
        "predicted_hours > 0 AND promised_hours >= predicted_hours"
    )
    assert valid_predictions.count() == recent.count()
    forecasts = queries.complaint_volume_forecast(spark, empty_dir)
    assert rows(forecasts.select("forecast")) == [(0.0,)] * 168


def test_forecast_uses_long_term_history(spark, tmp_path):
    def run_forecast(extra_lags: range) -> list[tuple]:
        days = [
            date(2025, 12, 4) - timedelta(lag)
            for lag in [*range(1, 200), *extra_lags, *extra_lags]
        ]
        raw = [
            complaint(f"R{n}", fecha_apertura=f"{day} 10:00:00", fecha_cierre=None)
            for n, day in enumerate(days)
        ]
        forecasts = queries.complaint_volume_forecast(
            spark, write_lake(tmp_path, reclamos_raw=raw)
        )
        return rows(forecasts.where("canal_ingreso = 'call_center'").select("forecast"))

    assert run_forecast(range(0)) == [(pytest.approx(1),)] * 28
    assert max(run_forecast(range(200, 500))) < (0.95,)
