"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carelake import filesystem
from carelake.operators.dedup import drop_copies
from carelake.session import cached, configure, scratch_space
from carelake.sinks.layout import Layout, partition_by_period
from carelake.sinks.stored_table import StoredTable

PARTITION_GRAIN = "day"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `folder`.

    The tables track batches by their checkpoint batch ID, so keep or delete both together.
    `grain` is the time granularity of the partitions, which determines how much data a micro-batch
    reads for a late row. An existing folder keeps the grain it was created with.
    """

    def __init__(self, spark: SparkSession, folder: str, grain: str = PARTITION_GRAIN):
        self.spark = configure(spark)
        self.folder = folder
        self.grain = filesystem.read_or_initialize(spark, f"{folder}/grain", grain)

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Apply stateless transformations to the raw sources to produce the input for `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch to the stored tables idempotently."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, triggering at interval `every` (e.g. "1 minute") or until caught up."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_space(self.spark):
                self.apply(batch_df, f"batch_{batch_number}")

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*sources)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*sources).awaitTermination()
        return self.result()

    def period(self, time_col: Column | str) -> Column:
        """Return the partition expression for `time_col` at the job's grain."""
        return partition_by_period(time_col, self.grain)

    def table(self, name: str, partition: Column | None = None) -> StoredTable:
        """Return the named stored table under the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", Layout(partition))

    def totals(self, name: str, time_col: str) -> StoredTable:
        """Return an aggregate table, partitioned by quarter as it grows with time, not traffic."""
        return self.table(name, partition_by_period(time_col, "quarter"))


class EventJob(StreamJob):
    """A job that keeps a deduplicated event log and updates its result incrementally from it.

    Duplicate events are identical and therefore share a partition. However late a duplicate
    arrives, only the keys in that partition need to be checked.
    """

    event_key: Sequence[str]

    @property
    @abstractmethod
    def events(self) -> StoredTable:
        """The deduplicated event log."""

    def update(self, batch_id: str) -> None:
        """Update the result from a batch already committed to the event log."""

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Append the events not seen before, then update the result."""
        events, keys = self.events, list(self.event_key)
        if not events.has_applied(batch_id):
            with cached(drop_copies(batch_df, *keys)) as incoming:
                existing = events.read(
                    events.partitions_of(incoming), if_new=incoming.schema
                )
                # Filter the log to the batch's keys first so the smaller side can be broadcast.
                duplicates = existing.join(incoming, keys, "left_semi")
                events.append(
                    incoming.join(duplicates, keys, "left_anti").select(
                        *batch_df.columns
                    ),
                    batch_id,
                )
        self.update(batch_id)
        events.compact()
