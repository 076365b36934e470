"""File sinks that fully overwrite their output, making reruns idempotent."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    count,
    lit,
    spark_partition_id,
    struct,
    substr,
    to_json,
)

from carelake import filesystem
from carelake.functions.times import TIME_FORMAT
from carelake.operators.rows import union_all
from carelake.sources.readers import CSV_DIALECT, scan_csv, scan_json


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with Snappy-compressed Parquet and read it back."""
    df.write.parquet(path, mode="overwrite", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with UTF-8 CSV files, including headers, and read them back.

    Nulls are written as empty fields, so empty strings are read back as null. All other strings
    round-trip unchanged.
    """
    df.write.options(**CSV_DIALECT).csv(
        path, mode="overwrite", emptyValue="", lineSep="\n"
    )
    # An explicit line separator stops the reader from normalizing line breaks in quoted fields.
    return scan_csv(df.sparkSession, path, df.schema, multiLine=True, lineSep="\n")


def overwrite_json_lines(
    df: DataFrame, path: str, nested: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `path` with UTF-8 JSON Lines files (accents unescaped) and read them back.

    The `nested` columns must hold single-line JSON, which is written verbatim and read as variant.
    """
    options = {"timestampFormat": TIME_FORMAT, "ignoreNullFields": "false"}
    base_json = to_json(struct(*df.drop(*nested).columns), options)
    nested_fields = [
        concat(lit(f"{json.dumps(name)}:"), name, lit(",")) for name in nested
    ]
    lines = df.select(concat(lit("{"), *nested_fields, substr(base_json, lit(2))))
    lines.write.mode("overwrite").text(path)
    schema = df.withColumns(dict.fromkeys(nested, lit(None).cast("variant"))).schema
    return scan_json(df.sparkSession, path, schema)


def overwrite_json_arrays(
    df: DataFrame, path: str, rows_per_file: int = 10_000
) -> None:
    """Overwrite `path` with files that each hold one JSON array of about `rows_per_file` objects.

    JSON arrays are not splittable on read, so the files are kept small.
    """
    num_files = df.count() // rows_per_file + 1
    options = {"timestampFormat": TIME_FORMAT, "ignoreNullFields": "false"}
    objects = df.select(to_json(struct("*"), options).alias("object")).repartition(
        num_files
    )
    array = concat(lit("["), array_join(collect_list("object"), ",\n"), lit("]"))
    arrays = (
        objects.groupBy(spark_partition_id()).agg(array.alias("array")).select("array")
    )
    arrays.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)


def output_manifest(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Report whether each Parquet table exists, with its row count, column count and byte size."""

    def describe_table(name: str, path: str) -> DataFrame:
        exists = filesystem.exists(spark, path)
        df = spark.read.parquet(path) if exists else spark.range(0).select()
        size_bytes = filesystem.size_bytes(spark, path) if exists else 0
        return df.agg(
            lit(name).alias("table_name"),
            lit(exists).alias("present"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            lit(size_bytes).cast("long").alias("size_bytes"),
        )

    return union_all(describe_table(name, path) for name, path in paths.items())
