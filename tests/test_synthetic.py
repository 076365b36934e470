"""Tests that synthetic data is valid, deterministic and follows the documented distributions."""

from __future__ import annotations

from dataclasses import replace

import pytest

from carelake import schemas
from carelake.plans.daily import daily_run
from carelake.sources.synthetic import DISTRICTS, SyntheticSources
from tests.support import records, rows, spark_settings


def generate_tables(sources: SyntheticSources) -> list:
    return [
        sources.customers(),
        sources.complaints(),
        sources.app_logs(),
        sources.calls(),
    ]


def test_rows_depend_on_seed_but_not_partitioning(spark):
    sources = SyntheticSources(spark).scaled(0.002)
    expected = [rows(df) for df in generate_tables(sources)]

    with spark_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert [rows(df) for df in generate_tables(sources)] == expected
    assert rows(replace(sources, seed=1).customers()) != expected[0]


def test_tables_match_source_schemas_and_districts_match_regions(spark):
    sources = SyntheticSources(spark).scaled(0.1)
    for df, schema in zip(generate_tables(sources), schemas.SOURCES.values()):
        assert df.schema.simpleString() == schema.simpleString()
    locations = set(rows(sources.customers().select("region", "departamento")))
    assert locations == {
        (region, name) for region, names in DISTRICTS.items() for name in names
    }


def test_full_scale_dataset_passes_all_checks(spark, tmp_path):
    SyntheticSources(spark).write_delivery(str(tmp_path))

    summary = records(daily_run(spark, str(tmp_path)))

    assert sum(table["published_rows"] for table in summary) == 430_000
    assert (
        sum(table["checks"] - table["warned"] - table["failed"] for table in summary)
        == 21
    )
    kpis = [summary[0][name] for name in ("ttr_hours", "fcr_pct", "csat_avg")]
    assert kpis == pytest.approx([360.5, 60, 3], rel=0.01) and summary[0]["success"]
    unknown_channel_count = (
        spark.table("reclamos").filter("canal_ingreso = 'desconocido'").count()
    )
    assert unknown_channel_count / 150_000 == pytest.approx(0.05, abs=0.003)
