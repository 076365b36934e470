"""Discover and read the source files in a delivery."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    decode,
    is_valid_utf8,
    regexp_replace,
    try_validate_utf8,
    when,
)

from carelake import filesystem
from carelake.lake import Lake
from carelake.operators.counts import row_counts
from carelake.operators.rows import union_all
from carelake.schemas import REGULATOR_FILES, SOURCES
from carelake.session import repartition_small_scan
from carelake.sources.json_files import JSON_LINES_SUFFIX
from carelake.sources.readers import read_optional_source
from carelake.sources.records import JSON_SOURCES, parse_source, scan_source

log = logging.getLogger(__name__)

REGULATOR_SOURCE = "regulador"

_FILE_URI = "_metadata.file_path"


class MissingSourceError(FileNotFoundError):
    """Raised when a delivery has no files for a required source."""


def detect_encoding(content: Column) -> Column:
    """Return `utf-8` if the content is valid UTF-8, otherwise `latin-1`."""
    return when(is_valid_utf8(content.cast("string")), "utf-8").otherwise("latin-1")


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8, stripping any byte-order mark, or fall back to Latin-1."""
    utf8 = regexp_replace(try_validate_utf8(content.cast("string")), r"\A\uFEFF", "")
    return coalesce(utf8, decode(content, "ISO-8859-1"))


class Delivery:
    """A directory of source files in one of two layouts.

    Standalone: a file or subdirectory named after each source, such as `clientes.csv`, `logs_app/`
    or `regulador/`. Packed: the Parquet tables `archivos_crm` and `archivos_regulador`, which hold
    one file per row to avoid storing millions of small files.

    Standalone CSV and `.jsonl` files are read in chunks, regardless of size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._lake = Lake(spark, folder)
        self.spark = spark
        self.folder = folder

    def parsed(self, source: str) -> DataFrame:
        """Parse a required source into accepted and rejected rows, as in `parse_source`."""
        if self._lake.has("archivos_crm"):
            return parse_source(
                repartition_small_scan(self._packed_files(source)), source
            )

        scanned = scan_source(self.spark, self._loose_paths(source), source)
        if source not in JSON_SOURCES:
            return scanned
        json_array_files = self._loose_files(source).filter(
            ~col("_metadata.file_name").endswith(JSON_LINES_SUFFIX)
        )
        decoded_files = json_array_files.select(
            _FILE_URI, decode_text(col("content"))
        ).toDF("ruta", "contenido")
        return union_all(
            [parse_source(repartition_small_scan(decoded_files), source), scanned]
        )

    def file_names(self, source: str) -> DataFrame:
        """Return the path (`ruta`) of each file in a required source."""
        if self._lake.has("archivos_crm"):
            return self._packed_files(source).select("ruta")
        return self._loose_files(source).select(col(_FILE_URI).alias("ruta"))

    def regulator_files(self) -> DataFrame:
        """Read regulator files as `ruta` and binary `contenido`, returning no rows if unreadable."""
        return read_optional_source(
            self.spark, REGULATOR_SOURCE, self._read_regulator_files, REGULATOR_FILES
        )

    def _read_regulator_files(self) -> DataFrame:
        if self._lake.has("archivos_regulador"):
            return self._lake.table("archivos_regulador")
        if not self._loose_paths(REGULATOR_SOURCE):
            log.warning(
                "the optional source %s is absent from %s",
                REGULATOR_SOURCE,
                self.folder,
            )
        return (
            self._loose_files(REGULATOR_SOURCE)
            .select("path", "content")
            .toDF(*REGULATOR_FILES.names)
        )

    @cached_property
    def file_counts(self) -> dict[str, int]:
        """The number of files for each required source."""
        if not self._lake.has("archivos_crm"):
            return dict(
                row_counts(
                    {name: self._loose_files(name) for name in SOURCES}
                ).collect()
            )
        count_exprs = [
            count_if(col("fuente") == source).alias(source) for source in SOURCES
        ]
        return self._lake.table("archivos_crm").agg(*count_exprs).first().asDict()

    def require(self, *sources: str) -> None:
        """Raise `MissingSourceError` if any of the given sources has no files."""
        if missing := [source for source in sources if not self.file_counts[source]]:
            raise MissingSourceError(
                f"no file for {', '.join(missing)} in {self.folder}"
            )

    def _packed_files(self, source: str) -> DataFrame:
        return self._lake.table("archivos_crm").filter(col("fuente") == source)

    def _loose_paths(self, source: str) -> list[str]:
        names = filesystem.list_names(self.spark, self.folder)
        return [
            f"{self.folder}/{name}"
            for name in names
            if name.partition(".")[0] == source
        ]

    def _loose_files(self, source: str) -> DataFrame:
        reader = self.spark.read.format("binaryFile")
        return reader.load(self._loose_paths(source), recursiveFileLookup=True)
