"""A Parquet table with atomic writes, backed by a commit log.

Each write goes to a new directory and becomes visible when a small commit file, which lists the
table's active directories, is renamed into place. Commits record the caller's batch ID, so a
restarted job can detect batches it has already applied. Only one writer per table is supported at
a time. Data is never deleted; `superseded_folders` lists what a retention policy may expire.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake import filesystem
from carelake.operators.rows import empty_frame
from carelake.sinks.layout import PARTITION_COLUMN, Layout

_COMPACTION = "compaction"


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table's metadata after a batch is committed."""

    number: int
    batch: str
    schema: dict
    # Maps each partition label to the IDs of the writes that hold its data files.
    partitions: dict[str, list[str]]
    # This commit's write ID and the partitions it modified.
    write: str
    changed: list[str]


class StoredTable:
    """A versioned table at `path`. Batch IDs are used in file paths, so they must be path-safe."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self.path = path
        self.layout = layout or Layout()
        self._known_commits = 0

    def applied_batches(self) -> Iterator[str]:
        """Return the committed batch IDs, newest first, excluding compactions."""
        batch_ids = (
            self._numbered(version).batch for version in reversed(range(self.commits()))
        )
        return (batch_id for batch_id in batch_ids if batch_id != _COMPACTION)

    def commits(self) -> int:
        """Count the commits by exponential search, which relies on versions being contiguous."""
        step = 1
        while step:
            if filesystem.exists(
                self.spark, self._commit_file(self._known_commits + step - 1)
            ):
                self._known_commits += step
                step *= 2
            else:
                step //= 2
        return self._known_commits

    def has_applied(self, batch_id: str) -> bool:
        """Return whether the given batch has been committed."""
        return self._commit(batch_id) is not None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.commits() > 0

    def partitions(self) -> list[str]:
        """Return the labels of the non-empty partitions."""
        return sorted(self._current_partitions())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of the rows in `df`."""
        return sorted(
            row[0] for row in df.select(self.layout.label).distinct().collect()
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        if_new: StructType | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, optionally restricted to the given partitions.

        If the table has no commits, return an empty DataFrame with the schema `if_new`, or raise
        `FileNotFoundError` if no schema is given.
        """
        if commit := self._commit():
            return self._rows(commit, partitions)
        if if_new is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return empty_frame(self.spark, if_new)

    def changed_by(self, batch_id: str) -> list[str]:
        """Return the labels of the partitions modified by a committed batch."""
        return self._commit(batch_id).changed

    def written_by(self, batch_id: str) -> DataFrame:
        """Read the rows written by a committed batch."""
        commit = self._commit(batch_id)
        labels = [
            label
            for label, write_ids in commit.partitions.items()
            if commit.write in write_ids
        ]
        return self._scan(
            commit, [self._folder(commit.write, label) for label in labels]
        )

    def replace(
        self,
        df: DataFrame,
        batch_id: str = "load",
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        replaced_partitions = (
            self._current_partitions() if partitions is None else partitions
        )
        self._write(df, batch_id, replaced_partitions)

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append `df` to the table."""
        self._write(df, batch_id)

    def compact(
        self,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_writes: int = 100,
    ) -> None:
        """Compact the small files of partitions that exceed `max_writes`, applying `combine`."""
        manifest = self._current_partitions()
        if fragmented := [
            label for label in manifest if len(manifest[label]) > max_writes
        ]:
            self._write(combine(self.read(fragmented)), _COMPACTION, fragmented)

    def superseded_folders(self) -> list[str]:
        """List data directories of earlier writes that the latest snapshot does not reference."""
        next_version_prefix = f"{self.commits():08d}"
        manifest = self._current_partitions()
        return [
            self._folder(write_id, label)
            for write_id in filesystem.list_names(self.spark, f"{self.path}/data")
            for label in self._labels_written(write_id)
            if write_id < next_version_prefix
            and write_id not in manifest.get(label, ())
        ]

    def _rows(self, commit: Commit, partitions: Collection[str] | None) -> DataFrame:
        data_dirs = [
            self._folder(write_id, label)
            for label, write_ids in commit.partitions.items()
            if partitions is None or label in partitions
            for write_id in write_ids
        ]
        return self._scan(commit, data_dirs)

    def _write(
        self, df: DataFrame, batch_id: str, replaced_partitions: Collection[str] = ()
    ) -> None:
        version = self.commits()
        manifest = self._current_partitions()
        write_id = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        self.layout.write(df, f"{self.path}/data/{write_id}")

        retained = {
            label: write_ids
            for label, write_ids in manifest.items()
            if label not in replaced_partitions
        }
        updated = {
            label: [*retained.get(label, ()), write_id]
            for label in self._labels_written(write_id)
        }
        changed = sorted({*replaced_partitions, *updated})
        commit = Commit(
            version,
            batch_id,
            df.schema.jsonValue(),
            retained | updated,
            write_id,
            changed,
        )
        filesystem.make_folder(
            self.spark, f"{self.path}/batches/{batch_id}/{version:08d}"
        )
        filesystem.create_text(
            self.spark, self._commit_file(version), json.dumps(asdict(commit))
        )

    def _commit(self, batch_id: str | None = None) -> Commit | None:
        """Return the latest commit of the table or of the given batch, or None if there is none.

        A batch writes a marker for every version it attempts, so markers are checked against the
        commit log.
        """
        if batch_id is None:
            return (
                self._numbered(num_commits - 1)
                if (num_commits := self.commits())
                else None
            )
        attempted_versions = map(
            int,
            filesystem.list_names(self.spark, f"{self.path}/batches/{batch_id}")[::-1],
        )
        commits = (
            self._numbered(version)
            for version in attempted_versions
            if version < self.commits()
        )
        return next((commit for commit in commits if commit.batch == batch_id), None)

    def _numbered(self, version: int) -> Commit:
        return Commit(
            **json.loads(filesystem.read_text(self.spark, self._commit_file(version)))
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"

    def _current_partitions(self) -> dict[str, list[str]]:
        commit = self._commit()
        return commit.partitions if commit else {}

    def _labels_written(self, write_id: str) -> list[str]:
        names = filesystem.list_names(self.spark, f"{self.path}/data/{write_id}")
        return [name.removeprefix(f"{PARTITION_COLUMN}=") for name in names]

    def _folder(self, write_id: str, label: str) -> str:
        return f"{self.path}/data/{write_id}/{PARTITION_COLUMN}={label}"

    def _scan(self, commit: Commit, data_dirs: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not data_dirs:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *data_dirs, recursiveFileLookup=True
        )
