"""Test CSAT raking and regression against NumPy reference results."""

from __future__ import annotations

import numpy as np
import pytest

from carelake import schemas
from carelake.analytics import queries, satisfaction
from tests.made_up import complaint, make_dataframe
from tests.support import assert_same_rows, run_sql_definition, rows


def assert_raked(cells) -> None:
    """Assert that the weights match both margins and equal a channel factor times a type factor."""
    weighted_counts = cells.weight * cells.respondents
    indicators = []
    for margin in (cells.canal_ingreso, cells.tipo_reclamo):
        assert np.allclose(
            weighted_counts.groupby(margin).sum(),
            cells.complaints.groupby(margin).sum(),
            rtol=1e-6,
        )
        indicators += [margin == value for value in margin.unique()]
    design = np.array(indicators, dtype=float).T
    assert np.allclose(
        design @ np.linalg.lstsq(design, np.log(cells.weight))[0], np.log(cells.weight)
    )
    assert np.allclose(
        cells.weighted_csat, np.average(cells.csat_avg, weights=weighted_counts)
    )


def test_raking_matches_channel_and_type_margins(spark, data_dir):
    valid = run_sql_definition("valid_complaints", data_dir).to_pandas()
    scores = valid.csat_score.where(valid.csat_score.between(1, 5))
    cells = scores.groupby([valid.canal_ingreso, valid.tipo_reclamo]).agg(
        ["size", "count", "mean"]
    )

    result = queries.csat_raking(spark, data_dir)

    expected = cells.dropna().reset_index().itertuples(index=False)
    assert_same_rows(result.drop("weight", "weighted_csat"), expected)
    if len(cells):
        assert_raked(result.toPandas())


def test_raking_converges_when_groups_are_sparsely_connected(spark):
    cells = [
        ("a", "otro", 3000, 1),
        ("a", "equipos", 1, 1),
        ("b", "equipos", 2000, 2000),
        ("c", "velocidad", 9, 2),
    ]
    data = [
        complaint(
            canal_ingreso=channel,
            tipo_reclamo=kind,
            csat_score=3.0 if n < respondents else None,
        )
        for channel, kind, total, respondents in cells
        for n in range(total)
    ]
    result = satisfaction.raked_satisfaction(
        make_dataframe(spark, data, schemas.COMPLAINTS)
    )
    assert [row[-2] for row in rows(result)] == pytest.approx(
        [1, 3000, 1, 4.5], rel=1e-6
    )


def test_effects_match_least_squares_coefficients(spark, data_dir):
    valid = (
        run_sql_definition("valid_complaints", data_dir)
        .to_pandas()
        .dropna(subset="reabierto_7dias")
    )
    observations = valid[
        valid.csat_score.between(1, 5) & (valid.num_reescalamientos >= 0)
    ]

    expected = []
    for kind, group in observations.groupby("tipo_reclamo"):
        terms = [
            np.log1p(group.duracion_horas),
            group.num_reescalamientos,
            group.reabierto_7dias,
        ]
        design = np.column_stack([np.ones(len(group)), *terms]).astype(float)
        coefficients, (rss,), *_ = np.linalg.lstsq(design, group.csat_score)
        r_squared = 1 - rss / (len(group) * group.csat_score.var(ddof=0))
        expected.append((kind, len(group), *coefficients.tolist(), float(r_squared)))

    assert_same_rows(queries.csat_drivers(spark, data_dir), expected)


def test_effects_are_null_for_rank_deficient_groups(spark):
    def make_group(kind: str, count: int = 12, **overrides) -> list[dict]:
        return [
            complaint(
                tipo_reclamo=kind, duracion_horas=1.7 * n, num_reescalamientos=n % 3
            )
            | {"reabierto_7dias": n % 2 == 0, "csat_score": 1.0 + n % 5}
            | overrides
            for n in range(count)
        ]

    collinear = [
        row | {"num_reescalamientos": 3 * row["reabierto_7dias"]}
        for row in make_group("collinear")
    ]
    data = (
        make_group("few", 3)
        + make_group("constant", duracion_horas=0.3)
        + make_group("flat", csat_score=3.3)
    )

    result = satisfaction.satisfaction_effects(
        make_dataframe(spark, data + collinear, schemas.COMPLAINTS)
    )

    rank_deficient = [
        (kind, n, *[None] * 5)
        for kind, n in [("few", 3), ("constant", 12), ("collinear", 12)]
    ]
    assert_same_rows(result, [*rank_deficient, ("flat", 12, 3.3, 0.0, 0.0, 0.0, None)])
