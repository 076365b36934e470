"""Physical table layouts that enable partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_trunc,
    lit,
    md5,
    regexp_replace,
    substring,
    when,
)

from carelake import filesystem
from carelake.session import is_local_mode

PARTITION_COLUMN = "part"
OTHER_PARTITION = "other"

# Session config key for the total input file size, in bytes, above which a write counts as large.
LARGE_WRITE_BYTES_CONF = "spark.carelake.largeWriteBytes"
_DEFAULT_LARGE_WRITE_BYTES = 64 * 2**20

# Outside this range, clock errors and mistyped years would create thousands of tiny partitions.
_PARTITIONED_YEARS = range(2020, 2100)

# Small Parquet pages let lookups skip most of a sorted file.
_SORTED_PAGE_ROWS = 2000

_FACET_SEPARATOR = "."


@dataclass(frozen=True)
class Layout:
    """Partitioning, clustering, sort order and Bloom filter settings for a Parquet table.

    Each partition label gets its own directory. The label is derived rather than taken from a data
    column, so dirty values are stored unchanged and cannot create extra partitions or invalid
    paths. `partition` may also map several columns to one component (facet) of the label each, so
    a lookup on any of them can prune partitions. Within a partition, rows with the same
    `cluster_by` values are colocated in the same files.

    Rows are shuffled by partition to avoid small files. With `few_folders`, each task of a large
    write has enough rows to fill its own files, so it shuffles only if `cluster_by` is set.
    """

    partition: Column | Mapping[str, Column] | None = None
    cluster_by: Sequence[Column | str] = ()
    sort_by: Sequence[Column | str] = ()
    bloom_filters: Sequence[str] = ()
    compression: str = "snappy"
    few_folders: bool = False

    @property
    def label(self) -> Column:
        """The partition label of each row, as a non-null string column."""
        is_composite = isinstance(self.partition, Mapping)
        facets = self.partition.values() if is_composite else [lit(self.partition)]
        return concat_ws(_FACET_SEPARATOR, *map(_partition_label, facets))

    def labels_within(self, labels: Sequence[str], bounds: DataFrame) -> list[str]:
        """Prune partition labels using `bounds`, a lower-bound row followed by an upper-bound row."""
        columns = [name for name in self.partition if name in bounds.columns]
        lower, upper = bounds.select(
            *[_partition_label(self.partition[c]) for c in columns]
        ).collect()

        def is_within_bounds(label: str) -> bool:
            facets = dict(zip(self.partition, label.split(_FACET_SEPARATOR)))
            return all(
                low <= facets[c] <= high for c, low, high in zip(columns, lower, upper)
            )

        return list(filter(is_within_bounds, labels))

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new directory in one pass. Large partitions are split across files."""
        output_df = df.withColumn(PARTITION_COLUMN, self.label)
        if self.cluster_by or not (self.few_folders and _is_large(df)):
            output_df = self._gathered(output_df)
        options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in self.bloom_filters
        }
        options["parquet.bloom.filter.adaptive.enabled"] = True
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(PARTITION_COLUMN, *self.sort_by)
            options["parquet.page.row.count.limit"] = _SORTED_PAGE_ROWS
        options["compression"] = self.compression
        output_df.write.options(**options).parquet(path, partitionBy=PARTITION_COLUMN)

    def _gathered(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        shuffle_keys = [PARTITION_COLUMN, *self.cluster_by]
        if self.partition is not None and is_local_mode(spark):
            # Rebalancing would coalesce a small batch, leaving one core to write every partition.
            return df.repartition(spark.sparkContext.defaultParallelism, *shuffle_keys)
        return df.hint("rebalance", *shuffle_keys)


def _is_large(df: DataFrame) -> bool:
    spark = df.sparkSession
    threshold_bytes = int(
        spark.conf.get(LARGE_WRITE_BYTES_CONF, str(_DEFAULT_LARGE_WRITE_BYTES))
    )
    file_sizes = (
        filesystem.size_bytes(spark, unquote(file)) for file in df.inputFiles()
    )
    return any(total > threshold_bytes for total in accumulate(file_sizes))


def _partition_label(facet: Column) -> Column:
    return coalesce(facet.cast("string"), lit(OTHER_PARTITION))


def layout_by_key(key: str, *secondary_sort_keys: str) -> Layout:
    """Return a single-partition layout optimized for point lookups on `key`."""
    return Layout(
        cluster_by=[key], sort_by=[key, *secondary_sort_keys], bloom_filters=[key]
    )


def partition_by_category(column: str, catalog: Sequence[str]) -> Column:
    """Partition by catalog value, using ASCII-safe labels. All other values share one partition."""
    return when(col(column).isin(*catalog), regexp_replace(column, r"\W", "_"))


def partition_by_hash(column: str) -> Column:
    """Hash a column into 16 partitions, for columns with no catalog of known values."""
    return substring(md5(column), 1, 1)


def partition_by_period(timestamp: Column | str, grain: str) -> Column:
    """Partition by `day`, `week`, `month` or another calendar grain, labeled by start date.

    Implausible timestamps go to one of two catch-all partitions, one for values before the
    supported year range and one for values after it.
    """
    year = F.year(timestamp)
    valid_years = _PARTITIONED_YEARS
    return (
        when(year < valid_years.start, lit("0001-01-01").cast("date"))
        .when(year >= valid_years.stop, lit(f"{valid_years.stop}-01-01").cast("date"))
        .otherwise(date_trunc(grain, timestamp).cast("date"))
    )
