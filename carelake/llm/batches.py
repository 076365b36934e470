"""Run vectorized functions on the executors, a few megabytes of text at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from carelake.llm.arrays import lengths_to_offsets

SLICE_BYTES = 2 * 2**20

# Minimum size counted per row, since even the shortest row has memory overhead.
_MIN_ROW_BYTES = 1024


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Append the driver's library path to the workers' PYTHONPATH, keeping existing entries."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), root]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _iter_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(
        np.maximum(length_fn(values).fill_null(0).to_numpy(), _MIN_ROW_BYTES)
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `limit` bytes of `text`. An oversized row gets its own slice."""
    return (
        batch[span] for batch in batches for span in _iter_slices(batch["text"], limit)
    )


def map_slices(
    docs: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `function` to each slice from `iter_text_slices` and return the columns it produces."""

    def map_partition(batches):
        return (pa.record_batch(function(batch)) for batch in iter_text_slices(batches))

    add_library_to_worker_path(docs.sparkSession)
    return docs.mapInArrow(map_partition, schema)


def map_column(
    column: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to slices of a string or array column using an Arrow UDF."""

    def map_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(values[span]) for span in _iter_slices(values, limit)]
        )

    add_library_to_worker_path(SparkSession.active())
    return arrow_udf(map_batch, result_type)(column)
