"""Spark session and data directory fixtures shared by all tests."""

from __future__ import annotations

import pytest

from carelake.session import build_session
from tests.made_up import make_edge_case_tables, write_lake
from tests.support import LARGE_DATA_CONF, spark_settings, supplied


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Thousands of tiny queries need neither large memory pages nor the optimising JIT compiler.
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request, spark):
    """Run a test with the query plans for small tables, then with those for large, skewed tables."""
    with spark_settings(
        spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}
    ):
        yield


@pytest.fixture(scope="session")
def supplied_dir() -> str:
    return supplied("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_lake(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["supplied_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Run a test against typical, edge-case (ties and boundary values) and empty tables."""
    return request.getfixturevalue(request.param)
