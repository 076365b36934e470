"""Parse app events from delivered JSON array and JSON Lines files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    length,
    lit,
    posexplode,
    regexp_replace,
    substring,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from carelake.functions.payload import NEXT_NUMBER_PATTERN, serialize_payload
from carelake.operators.rows import with_computed_once
from carelake.schemas import TEXT

NOT_AN_ARRAY_OF_OBJECTS = "not_an_array_of_objects"
NOT_AN_OBJECT = "not_an_object"
PAYLOAD_COLUMN = "detalle_json"
JSON_LINES_SUFFIX = ".jsonl"

_EOF_MARKER = "end of the delivered file"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def with_nested_payload(schema: StructType) -> StructType:
    """Return the schema with the payload column typed as a variant instead of a string."""
    variant_field = StructField(PAYLOAD_COLUMN, VariantType())
    return StructType(
        [variant_field if field.name == PAYLOAD_COLUMN else field for field in schema]
    )


def parse_json_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON array files into one row per element and one per rejected file.

    The output columns match `parse_csv_files`. The payload is serialized to a JSON string, or `{}`
    if it is not an object. Each file is wrapped in an envelope before parsing because Spark would
    otherwise accept a single top-level object or trailing content after the array.
    """
    element_schema = with_nested_payload(schema)
    parsed = with_computed_once(files, _file=_parse(col("contenido"), element_schema))

    elements = col("_file.elements")
    element = col("_element")
    is_accepted = col("_accepted")
    is_valid = (
        isnull("_file.malformed")
        & forall(elements, isnotnull)
        & (
            json_object_keys(_wrap_in_envelope(col("contenido")))
            == lit(["elements", _EOF_MARKER])
        )
    )
    elements = _preserve_number_literals(elements, col("contenido"), element_schema)
    exploded = parsed.withColumn("_accepted", is_valid.eqNullSafe(True)).select(
        "ruta",
        when(~is_accepted, NOT_AN_ARRAY_OF_OBJECTS).alias("reason"),
        when(~is_accepted, col("contenido")).alias("rejected_text"),
        when(is_accepted, elements).otherwise(array(lit(None))).alias("_elements"),
    )
    exploded = exploded.select("*", posexplode("_elements").alias("_index", "_element"))
    values = {name: element[name] for name in schema.names}
    values[PAYLOAD_COLUMN] = serialize_payload(values[PAYLOAD_COLUMN])
    return exploded.select(
        "ruta",
        when(isnull("reason"), col("_index") + 1).cast("long").alias("record_no"),
        "reason",
        "rejected_text",
        *[value.alias(name) for name, value in values.items()],
    )


def _wrap_in_envelope(text: Column) -> Column:
    return concat(lit('{"elements":'), text, lit(f',"{_EOF_MARKER}":true}}'))


def _parse(text: Column, element_schema: StructType) -> Column:
    envelope_schema = (
        StructType().add("elements", ArrayType(element_schema)).add("malformed", TEXT)
    )
    return from_json(_wrap_in_envelope(text), envelope_schema, _STRICT_JSON_OPTIONS)


def _preserve_number_literals(
    elements: Column, text: Column, element_schema: StructType
) -> Column:
    """Preserve the original formatting of numeric literals in non-payload fields.

    Spark reformats numbers read as strings, so affected files are reparsed with the numbers quoted.
    """
    field_pattern = "|".join(
        name for name in element_schema.names if name != PAYLOAD_COLUMN
    )
    may_have_numbers = text.rlike(rf'"(?:{field_pattern})"\s*+:\s*+[\d-]|\\u00[5-7]')
    reparsed = _parse(
        regexp_replace(text, NEXT_NUMBER_PATTERN, '$1"$2"'), element_schema
    )["elements"]
    merged = zip_with(
        reparsed,
        elements,
        lambda quoted, original: quoted.withField(
            PAYLOAD_COLUMN, original[PAYLOAD_COLUMN]
        ),
    )
    return when(may_have_numbers, merged).otherwise(elements)


def scan_json_lines(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines files of any size into the same columns as `parse_json_files`.

    Each line is parsed as a single-element array, so malformed lines are rejected individually.
    `record_no` is always null.
    """
    lines = spark.read.text(
        list(paths), recursiveFileLookup=True, pathGlobFilter=f"*{JSON_LINES_SUFFIX}"
    )
    lines = lines.filter(trim("value") != "")
    arrays = lines.select("_metadata.file_path", concat(lit("["), "value", lit("]")))
    return parse_json_files(arrays.toDF("ruta", "contenido"), schema).withColumns(
        {
            "record_no": lit(None).cast("long"),
            "reason": when(isnotnull("reason"), NOT_AN_OBJECT),
            "rejected_text": substring("rejected_text", 2, length("rejected_text") - 2),
        }
    )
