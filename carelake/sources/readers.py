"""Spark's built-in splittable readers, configured for this project's CSV and JSON dialects.

Use these for files of any size that are known to be well formed, such as this library's exports.
For deliveries that may be malformed, use `csv_files` and `json_files`, which report every rejected
file and record.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.functions.times import TIME_FORMAT
from carelake.operators.rows import empty_frame

log = logging.getLogger(__name__)

# Quotes are escaped by doubling rather than with a backslash, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIME_FORMAT,
}


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: object
) -> DataFrame:
    """Read CSV files with a header, inferring the schema only if none is given.

    A header that does not match the schema raises an error; Spark would otherwise map columns by
    position and silently swap reordered ones.
    """
    reader = spark.read.options(
        **(CSV_DIALECT | options), mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def scan_json(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read JSON Lines files or, with `multiLine=True`, files that each contain one JSON array."""
    reader = spark.read.options(timestampFormat=TIME_FORMAT, mode="FAILFAST", **options)
    return reader.json(path, schema=schema)


def read_optional_source(
    spark: SparkSession, name: str, read_fn: Callable[[], DataFrame], schema: StructType
) -> DataFrame:
    """Return `read_fn()`, or warn and return no rows if the source is missing or unreadable.

    Reads are lazy, so a no-op write forces a full scan to surface read errors here. Later failures
    are not suppressed.
    """
    try:
        df = read_fn()
        df.write.format("noop").mode("append").save()
        return df
    except (PySparkException, Py4JJavaError) as error:
        log.warning("going on without the optional source %s: %s", name, error)
        return empty_frame(spark, schema)
