"""Bulk load rows into a document store in bounded batches written directly from the executors."""

from __future__ import annotations

import gzip
import itertools
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, zeroifnull

from carelake import filesystem
from carelake.operators.rows import nan_to_null

BATCH_SIZE = 5000

# Field names repeat in every document, so even the fastest gzip level compresses well.
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Takes a batch ID and its JSON documents, and returns the number accepted. Must be idempotent: a
# retried task resends the same documents with the same ID, which must overwrite the earlier batch.
BatchWriter = Callable[[str, Sequence[str]], int]


class DocumentStore(Protocol):
    """Interface for document stores that support bulk loading."""

    def loading(self) -> AbstractContextManager[BatchWriter]:
        """Yield a picklable writer for an empty staging target that is published on exit."""


class LoadResult(NamedTuple):
    """Counts of the documents accepted and rejected by the store."""

    written: int
    refused: int


def to_documents(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `document`, with explicit nulls for missing values and NaN."""
    document = to_json(struct("*"), {"ignoreNullFields": "false"})
    return nan_to_null(df).select(document.alias("document"))


def batched_write(
    documents: DataFrame, writer: BatchWriter, batch_size: int = BATCH_SIZE
) -> LoadResult:
    """Write documents in batches of at most `batch_size`. Rejections do not abort the load."""

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        json_docs = itertools.chain.from_iterable(
            b.column(0).to_pylist() for b in record_batches
        )
        for batch_index, batch in enumerate(itertools.batched(json_docs, batch_size)):
            written = writer(f"{partition_id:06d}-{batch_index:06d}", batch)
            yield pa.record_batch(
                {"written": [written], "refused": [len(batch) - written]}
            )

    # Sort to keep batches deterministic across task retries.
    counts = documents.sortWithinPartitions("document").mapInArrow(
        write_partition, "written long, refused long"
    )
    return LoadResult(
        *counts.agg(*[zeroifnull(F.sum(name)) for name in counts.columns]).first()
    )


def bulk_load(
    df: DataFrame, store: DocumentStore, batch_size: int = BATCH_SIZE
) -> LoadResult:
    """Replace the store's contents with one document per row."""
    with store.loading() as writer:
        return batched_write(to_documents(df), writer, batch_size)


class FolderStore:
    """A document store backed by gzipped JSON Lines files in `<path>/documents` on shared storage.

    Documents are rejected if the field named by `required` is null. Each load writes one file per
    batch to an empty staging directory and overwrites the existing documents only once complete.
    """

    def __init__(self, spark: SparkSession, path: str, required: str):
        self.spark = spark
        self.path = path
        self.required = required

    @contextmanager
    def loading(self) -> Iterator[BatchWriter]:
        """Yield a writer for an empty staging directory, and publish its documents on success."""
        with filesystem.temporary_folder(self.spark, self.path) as staging_dir:
            yield _folder_writer(
                filesystem.make_folder(self.spark, staging_dir), self.required
            )
            staged = self.spark.read.text(staging_dir)
            staged.write.mode("overwrite").options(**_FAST_GZIP).text(
                f"{self.path}/documents"
            )

    def documents(self) -> DataFrame:
        """Read the stored documents as JSON strings in a `document` column."""
        return self.spark.read.text(f"{self.path}/documents").toDF("document")


def _folder_writer(uri: str, required: str) -> BatchWriter:
    null_marker = f"{json.dumps(required, ensure_ascii=False)}:null"

    def is_accepted(document: str) -> bool:
        return (
            null_marker not in document
            or json.loads(document).get(required) is not None
        )

    def write_batch(batch_id: str, documents: Sequence[str]) -> int:
        accepted = list(filter(is_accepted, documents))
        fs, directory = FileSystem.from_uri(uri)
        temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
        lines = "".join(f"{document}\n" for document in accepted).encode()
        with fs.open_output_stream(temp_path) as stream:
            stream.write(gzip.compress(lines, compresslevel=1))
        fs.move(temp_path, f"{directory}/batch-{batch_id}.jsonl.gz")
        return len(accepted)

    return write_batch
