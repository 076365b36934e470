"""Parse the regulator's CSV reports, whose encoding and columns vary between files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    bool_and,
    col,
    count,
    exists,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from carelake.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, null_if_token
from carelake.operators.rows import with_computed_once
from carelake.sources.csv_files import (
    UNCLOSED_QUOTE,
    has_unclosed_quote,
    split_fields,
    split_records,
    array_tail,
)
from carelake.sources.delivery import decode_text, detect_encoding

_CELLS_SCHEMA = (
    "array<struct<column_name string, stored_type string,"
    " bigint_value bigint, double_value double, string_value string>>"
)


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse each file into one row: `ruta`, `encoding`, `header`, `records` and rejection `reason`.

    With no declared schema, one malformed record makes the whole file unreliable, so the file is
    rejected. Records with too few fields are accepted, and their missing fields are read as null.
    """
    content = col("contenido")
    lines = col("_lines")
    header = col("header")
    parsed = with_computed_once(
        with_computed_once(files, _lines=split_records(decode_text(content))),
        header=split_fields(get(lines, 0)),
        records=transform(array_tail(lines), split_fields),
    )
    reason = (
        when(header.isNull(), "no_header")
        .when(size(array_distinct(header)) < size(header), "repeated_header_name")
        .when(has_unclosed_quote(try_element_at(lines, lit(-1))), UNCLOSED_QUOTE)
        .when(
            exists("records", lambda fields: size(fields) > size(header)),
            "surplus_fields",
        )
    )
    return parsed.withColumn("reason", reason).select(
        "ruta",
        detect_encoding(content).alias("encoding"),
        header,
        "records",
        "reason",
        when(isnotnull("reason"), decode_text(content)).alias("rejected_text"),
    )


def _accepted(reports: DataFrame) -> DataFrame:
    return reports.filter(isnull("reason"))


def combine_reports(reports: DataFrame) -> DataFrame:
    """Combine all accepted records into one table with a string column per header name."""
    names = _accepted(reports).select(explode("header")).distinct()
    return extract_report_records(reports, sorted(name for (name,) in names.collect()))


def _records(reports: DataFrame) -> DataFrame:
    records = _accepted(reports).select(
        "*", posexplode("records").alias("index", "fields")
    )
    return records.withColumn("record_no", (col("index") + 1).cast("long"))


def _get_field_value(name: str) -> Column:
    return null_if_token(get("fields", array_position("header", name).cast("int") - 1))


def extract_report_records(reports: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return accepted records with `ruta` and the named string columns, null where absent."""
    records = _records(reports).select("ruta", *map(_get_field_value, names))
    return records.toDF(*_sanitize_column_names(["ruta", *names]))


def infer_column_types(reports: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each column across accepted reports, sorted by column name."""
    value = col("value")
    is_integer = value.rlike(INTEGER_PATTERN) & isnotnull(value.try_cast("bigint"))
    data_type = _infer_type(when(value.isNotNull(), is_integer))
    return dict(
        sorted(_explode_cells(reports).groupBy("column_name").agg(data_type).collect())
    )


def extract_typed_records(reports: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return accepted records with `ruta`, `record_no` and each named column cast to its type."""
    values = [
        _get_field_value(name).cast(data_type) for name, data_type in types.items()
    ]
    records = _records(reports).select("ruta", "record_no", *values)
    return records.toDF(*_sanitize_column_names(["ruta", "record_no", *types]))


def unpivot_typed_records(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the output of `extract_typed_records` to one row per non-null value.

    `names` lists the original header names of the value columns, in order.
    """

    def build_cell(name: str, stored_name: str, stored_type: str) -> Column:
        value = col(f"`{stored_name.replace('`', '``')}`")
        typed_values = [
            (value if data_type == stored_type else lit(None)).cast(data_type)
            for data_type in ("bigint", "double", "string")
        ]
        return when(
            value.isNotNull(), struct(lit(name), lit(stored_type), *typed_values)
        )

    cells = array(
        *[build_cell(name, *field) for name, field in zip(names, df.dtypes[2:])]
    )
    return df.select(
        "ruta", "record_no", inline(array_compact(cells.cast(_CELLS_SCHEMA)))
    )


def _sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Append `_` as needed to make each name non-empty and unique, ignoring case."""
    used_names, sanitized = {""}, []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        sanitized.append(name)
    return sanitized


def _explode_cells(reports: DataFrame) -> DataFrame:
    return (
        _accepted(reports)
        .select("ruta", "encoding", "header", explode_outer("records").alias("fields"))
        .select("*", posexplode("header").alias("index", "column_name"))
        .withColumn("value", null_if_token(get("fields", col("index"))))
    )


def _infer_type(is_integer: Column) -> Column:
    return (
        when(bool_and(is_integer), "bigint")
        .when(bool_and(col("value").rlike(DECIMAL_PATTERN)), "double")
        .otherwise("string")
    )


def profile_reports(reports: DataFrame) -> DataFrame:
    """Profile each accepted report's columns: row and non-null counts, min, max and type."""
    value = col("value")
    non_null_count = count("value")
    cells = _explode_cells(reports)
    inferred_type = _infer_type(value.rlike(INTEGER_PATTERN))
    position = (col("index") + 1).alias("column_position")
    return cells.groupBy("ruta", "column_name", "encoding", position).agg(
        count("fields").alias("records"),
        non_null_count.alias("filled"),
        F.min(value).alias("min_text"),
        F.max(value).alias("max_text"),
        inferred_type.alias("inferred_type"),
    )
