"""Parse delivered CSV files into typed records, tagging invalid input with a rejection reason.

The same regex grammar tokenizes all files, regardless of size: packed files, which are stored one
per table row, and standalone files, which are read in chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    first,
    get,
    is_valid_utf8,
    isnotnull,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from carelake.functions.text import null_if_token, parse_as
from carelake.operators.rows import union_all, with_computed_once

# Spark config key for the number of lines per chunk when reading standalone files.
CHUNK_LINES_CONF = "spark.carelake.csvPieceLines"
_DEFAULT_CHUNK_LINES = 4096
_CHUNK_KEYS = ["ruta", "split", "piece"]

WRONG_HEADER = "wrong_header"
WRONG_FIELD_COUNT = "wrong_field_count"
UNCLOSED_QUOTE = "unclosed_quote"

# Possessive quantifiers prevent backtracking, regardless of field length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, including the header and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    stripped = regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1")
    unescaped = replace(stripped, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record has an unterminated quoted field, which runs to the end of input."""
    return record.contains('"') & record.rlike(_ENDS_INSIDE_QUOTES)


def array_tail(items: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(items, 2, size(items))


def _typed(field: Column, column: StructField) -> Column:
    return parse_as(null_if_token(field), column.dataType).alias(column.name)


def parse_csv_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV files (`ruta`, `contenido`) into one row per record and one per rejected file.

    In addition to the schema's columns, each row has `ruta`, `record_no` (null for a rejected
    file), `reason` and `rejected_text` (both null if accepted). Null tokens and values that cannot
    be parsed as their column's type become null.
    """
    records = col("_records")
    has_header = col("has_header")
    records_or_content = when(has_header, array_tail(records)).otherwise(
        array("contenido")
    )
    exploded = (
        with_computed_once(files, _records=split_records("contenido"))
        .withColumn("has_header", _is_header(get(records, 0), schema))
        .select(
            "ruta", has_header, posexplode(records_or_content).alias("index", "record")
        )
    )
    return _parse_records(exploded.withColumn("record_no", col("index") + 1), schema)


def _is_header(record: Column, schema: StructType) -> Column:
    return split_fields(record).eqNullSafe(lit(schema.names))


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    record = col("record")
    fields = col("_fields")
    has_header = col("has_header")
    tokenized = with_computed_once(
        records, _fields=when(has_header, split_fields(record))
    )
    reason = (
        when(~has_header, WRONG_HEADER)
        .when(has_unclosed_quote(record), UNCLOSED_QUOTE)
        .when(size(fields) != len(schema), WRONG_FIELD_COUNT)
    )
    return tokenized.withColumn("reason", reason).select(
        "ruta",
        when(has_header, col("record_no").cast("long")).alias("record_no"),
        "reason",
        when(isnotnull("reason"), record).alias("rejected_text"),
        *[_typed(get(fields, index), column) for index, column in enumerate(schema)],
    )


def scan_csv_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read standalone CSV files of any size into the same columns as `parse_csv_files`.

    The content of a rejected file is not copied to `rejected_text`.

    A chunk may start inside or outside a quoted field, so it is summarized for both cases. A window
    over these small summary rows then resolves each chunk's quote state and first record number.
    """
    chunks = _read_chunks(spark, paths)
    chunk_metadata = _index_chunks(chunks, schema)
    valid_metadata = chunk_metadata.filter("has_header")
    complete_records = _split_record_fragments(chunks, valid_metadata).filter(
        "NOT is_fragment"
    )
    fragments = _split_record_fragments(
        chunks, valid_metadata.filter("begins_inside OR ends_inside")
    )
    sorted_fragments = sort_array(collect_list(struct(*_CHUNK_KEYS, "record")))[
        "record"
    ]
    reassembled_records = (
        fragments.filter("is_fragment")
        .groupBy("ruta", "has_header", "record_no")
        .agg(array_join(sorted_fragments, "").alias("record"))
    )
    data_records = union_all([complete_records, reassembled_records]).filter(
        col("record_no") > 0
    )
    rejected_files = (
        chunk_metadata.filter("NOT has_header").select("ruta", "has_header").distinct()
    )
    return _parse_records(union_all([data_records, rejected_files]), schema)


def _split_record_fragments(chunks: DataFrame, chunk_metadata: DataFrame) -> DataFrame:
    """Decode each chunk and split it into records. The first and last may be fragments."""
    text = col("text")
    starts_in_quotes = col("begins_inside")
    index = col("index")
    decoded = when(col("is_utf8"), text).otherwise(
        decode(text.cast("binary"), "ISO-8859-1")
    )
    records = split_records(
        when(starts_in_quotes, _prepend_quote(decoded)).otherwise(decoded)
    )
    is_continuation = starts_in_quotes & (index == 0)
    is_unterminated = col("ends_inside") & (index == col("parts") - 1)
    exploded = chunks.join(chunk_metadata, _CHUNK_KEYS).select(
        "*", posexplode(records).alias("index", "record")
    )
    return exploded.select(
        *_CHUNK_KEYS,
        "has_header",
        (col("first_record") + index).alias("record_no"),
        substr("record", when(is_continuation, 2).otherwise(1)).alias("record"),
        (is_continuation | is_unterminated).alias("is_fragment"),
    )


def _prepend_quote(text: Column) -> Column:
    return concat(lit('"'), text)


def _read_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files in chunks of complete lines, as undecoded `text` with line endings preserved."""
    lines_per_chunk = int(spark.conf.get(CHUNK_LINES_CONF, str(_DEFAULT_CHUNK_LINES)))
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("ruta"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        concat("value", lit("\n")).alias("line"),
    )
    # Keep the chunk ID non-nullable; otherwise joins add null filters that prevent scan reuse.
    chunk_id = coalesce(
        call_function("div", "position", lit(lines_per_chunk)), lit(0)
    ).alias("piece")
    sorted_lines = sort_array(collect_list(struct("position", "line")))["line"]
    return lines.groupBy("ruta", "split", chunk_id).agg(
        array_join(sorted_lines, "").alias("text")
    )


def _index_chunks(chunks: DataFrame, schema: StructType) -> DataFrame:
    """Compute the metadata needed to parse each chunk independently.

    This includes the quote state at its start and end, its record count including fragments
    (`parts`) and its first record number (`first_record`).
    """

    def summarize_chunk(text: Column) -> Column:
        def summarize_records(records: Column) -> Column:
            ends_in_quotes = has_unclosed_quote(
                try_element_at(records, lit(-1))
            ).eqNullSafe(True)
            return struct(size(records).alias("parts"), ends_in_quotes.alias("is_open"))

        return transform(array(split_records(text)), summarize_records)[0]

    text = col("text")
    unquoted_summary = col("outside")
    quoted_summary = col("inside")
    first_record = nullif(regexp_extract(text, _RECORD, 0), lit(""))
    summaries = chunks.select(
        *_CHUNK_KEYS,
        is_valid_utf8(text).alias("is_utf8"),
        when(first_record.isNotNull(), _is_header(first_record, schema)).alias(
            "has_header"
        ),
        summarize_chunk(text).alias("outside"),
        summarize_chunk(_prepend_quote(text)).alias("inside"),
    )

    # Each chunk preserves the incoming quote state, toggles it, or resets it to a fixed value.
    chunk_window = Window.partitionBy("ruta").orderBy("split", "piece")
    file_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens_quote = unquoted_summary["is_open"]
    stays_quoted = quoted_summary["is_open"]
    toggle_count = col("flips")
    parity_offset = last(
        when(opens_quote == stays_quoted, opens_quote.cast("int") + toggle_count), True
    ).over(chunk_window)
    records_started = col("parts") - col("begins_inside").cast("int")
    return (
        summaries.withColumn(
            "flips", count_if(opens_quote & ~stays_quoted).over(chunk_window)
        )
        .withColumn("ends_inside", (zeroifnull(parity_offset) + toggle_count) % 2 == 1)
        .withColumn(
            "begins_inside", lag("ends_inside", default=False).over(chunk_window)
        )
        .withColumn(
            "parts",
            when(col("begins_inside"), quoted_summary).otherwise(unquoted_summary)[
                "parts"
            ],
        )
        .select(
            *_CHUNK_KEYS,
            "begins_inside",
            "ends_inside",
            "parts",
            (F.sum(records_started).over(chunk_window) - col("parts")).alias(
                "first_record"
            ),
            bool_and("is_utf8").over(file_window).alias("is_utf8"),
            first("has_header", True)
            .over(file_window)
            .eqNullSafe(True)
            .alias("has_header"),
        )
    )
