"""Parse a required source's files and separate accepted records from rejected input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from carelake.schemas import SOURCES
from carelake.sources.csv_files import WRONG_HEADER, parse_csv_files, scan_csv_files
from carelake.sources.json_files import (
    NOT_AN_ARRAY_OF_OBJECTS,
    parse_json_files,
    scan_json_lines,
)

JSON_SOURCES = ("logs_app",)

# File-level rejection reasons. All other reasons apply to individual records.
FILE_REJECTION_REASONS = (WRONG_HEADER, NOT_AN_ARRAY_OF_OBJECTS)

_PARSING_COLUMNS = ("ruta", "record_no", "reason", "rejected_text")


def parse_source(files: DataFrame, source: str) -> DataFrame:
    """Parse a source's files using its format and declared schema."""
    parse = parse_json_files if source in JSON_SOURCES else parse_csv_files
    return parse(files, SOURCES[source])


def scan_source(spark: SparkSession, paths: Sequence[str], source: str) -> DataFrame:
    """Parse standalone CSV or JSON Lines files like `parse_source`, without loading whole files."""
    scan = scan_json_lines if source in JSON_SOURCES else scan_csv_files
    return scan(spark, paths, SOURCES[source])


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the accepted records with only the source schema's columns."""
    return parsed.filter(isnull("reason")).drop(*_PARSING_COLUMNS)


def get_rejected_input(parsed: DataFrame) -> DataFrame:
    """Return rejected records and files with their path, record number, reason and raw text."""
    return parsed.filter(isnotnull("reason")).select(*_PARSING_COLUMNS)
