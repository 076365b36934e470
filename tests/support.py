"""Helpers for running SQL definitions and comparing tables."""

from __future__ import annotations

import contextlib
import itertools
import math
import os
import threading
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from carelake import filesystem
from carelake.lake import TABLE_SCHEMAS
from carelake.operators.skew import HOT_KEY_ROWS_CONF
from carelake.sinks.stored_table import StoredTable
from carelake.sql_definitions import load_sql

# Exercise large-data code paths on small tables: low hot-key threshold, no auto-broadcast joins.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_CONF: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def supplied(scale: str) -> str:
    """Return the test dataset directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir`, replacing any given in `overrides`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - overrides.keys():
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the library's SQL definition `name` in DuckDB and return the result."""
    return run_sql(load_sql(name), data_dir, **overrides)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    """Build a sort key with floats last, so that rows align despite floating-point error."""
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    return [*exact, *[f"{value:.6e}" for value in row if isinstance(value, float)]]


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the output of `rows` as dictionaries keyed by column name."""
    return [dict(zip(table.schema.names, row)) for row in rows(table)]


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the table has exactly the expected rows, including duplicates, in any order."""
    actual = rows(actual)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert is_equal, f"got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert_same_rows(actual, rows(expected))


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text; once `df` is collected, only the final adaptive plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


@contextlib.contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def stop_before_commit(number: int):
    """Fail the `number`-th commit across all stored tables, after its data has been written."""
    create_text = filesystem.create_text
    commit_counter = itertools.count(1)

    def create_text_or_fail(spark, path, text):
        if "/commits/" in path and next(commit_counter) == number:
            raise OSError("stopped for the test")
        create_text(spark, path, text)

    with mock.patch.object(filesystem, "create_text", create_text_or_fail):
        yield


@contextlib.contextmanager
def folders_read_by_batches():
    """Record (table name, partition value) for each partition scanned by a streaming query."""
    scan = StoredTable._scan
    scanned = set()
    caller_thread = threading.current_thread()

    def record_and_scan(table, commit, partition_dirs):
        if threading.current_thread() is not caller_thread:
            scanned.update(
                (Path(table.path).name, path.rpartition("=")[2])
                for path in partition_dirs
            )
        return scan(table, commit, partition_dirs)

    with mock.patch.object(StoredTable, "_scan", record_and_scan):
        yield scanned
