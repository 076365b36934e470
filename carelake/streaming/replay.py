"""Replay a landed table as a stream to backfill a job in micro-batches instead of one large batch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from carelake import filesystem
from carelake.lake import Lake, table_path

MAX_BATCH_BYTES = 256 * 2**30


def replay_table(
    lake: Lake, table_name: str, staging_dir: str, num_batches: int
) -> DataFrame:
    """Stream the table in about `num_batches` micro-batches, or more if it is very large.

    A table stored as a directory is streamed in place, so files added later are picked up. Spark
    cannot stream a single file, so for single-file tables each call appends the new rows to
    `staging_dir`, split across multiple files.
    """
    spark = lake.spark
    source_df = lake.table(table_name)
    path = table_path(lake.data_dir, table_name)
    if not filesystem.is_folder(spark, path):
        path = table_path(staging_dir, table_name)
        _stage_new_rows(source_df, path, num_batches)
    num_batches = max(
        num_batches, math.ceil(filesystem.size_bytes(spark, path) / MAX_BATCH_BYTES)
    )
    num_files = len(filesystem.list_names(spark, path))
    reader = spark.readStream.schema(source_df.schema)
    return reader.option(
        "maxFilesPerTrigger", max(1, math.ceil(num_files / num_batches))
    ).parquet(path)


def _stage_new_rows(source_df: DataFrame, path: str, num_files: int) -> None:
    spark = source_df.sparkSession
    is_resumed = filesystem.exists(spark, f"{path}/_SUCCESS")
    new_df = (
        source_df.exceptAll(spark.read.schema(source_df.schema).parquet(path))
        if is_resumed
        else source_df
    )
    if (row_count := new_df.count()) or not is_resumed:
        new_df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / num_files)
        ).parquet(path, mode="append")
