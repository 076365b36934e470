"""Typed access to app event JSON payloads, which may be truncated or have an unexpected schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    decode,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    schema_of_variant,
    split,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
    zip_with,
)

_END_SENTINEL = "end of payload"
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"

# Captures the JSON text before the next number outside a string, then the number itself.
NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'

# Matches an escaped backslash, or a Unicode escape that is neither ASCII nor a surrogate.
_ESCAPE_PATTERN = r"\\\\|\\u(?!00[0-9]|[dD][89a-fA-F])[0-9a-fA-F]{4}"


def parse_json_strict(text: Column | str) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel, which must be parsed as the second element.
    """

    def unwrap_if_valid(wrapped: Column) -> Column:
        is_valid = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        return when(is_valid, try_variant_get(wrapped, "$[0]", "variant"))

    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    # Bind the result to a lambda argument so repeated references parse the text only once.
    return transform(array(parsed), unwrap_if_valid)[0]


def parse_payload(text: Column | str) -> Column:
    """Parse a payload as a variant, returning null unless it is exactly one JSON object."""
    return when(regexp_like(text, lit(r"^\s*\{")), parse_json_strict(text))


def serialize_payload(value: Column) -> Column:
    """Serialise a variant object to JSON. Return `{}` for null or non-object values."""
    text = to_json(value)
    return when(text.startswith("{"), text).otherwise("{}")


def to_single_line_payload(text: Column) -> Column:
    """Remove line breaks and decode non-ASCII escapes, preserving all other formatting.

    Return `{}` unless the text is exactly one JSON object.
    """

    def decode_escape(escape: Column) -> Column:
        character = decode(unhex(substring(escape, 3, 4)), "UTF-16BE")
        return when(length(escape) == 6, character).otherwise(escape)

    segments = split(text, _ESCAPE_PATTERN)
    escapes = regexp_extract_all(text, lit(_ESCAPE_PATTERN), 0)
    parts = zip_with(
        segments,
        escapes,
        lambda segment, escape: concat_ws("", segment, decode_escape(escape)),
    )
    decoded = when(text.contains("\\u"), concat_ws("", parts)).otherwise(text)
    single_line = regexp_replace(decoded, r"[\r\n]", "")
    return when(parse_payload(text).isNotNull(), single_line).otherwise("{}")


def _extract_field(
    payload: Column, name: str, type_pattern: str, sql_type: str
) -> Column:
    field = try_variant_get(payload, f'$["{name}"]', "variant")
    return when(schema_of_variant(field).rlike(type_pattern), field.try_cast(sql_type))


def fault_type(payload: Column) -> Column:
    """Extract the reported fault type, or null if the field is not a JSON string."""
    return _extract_field(payload, "tipo_falla", "^STRING", "string")


def signal_dbm(payload: Column) -> Column:
    """Extract the signal strength, or null if the field is not a JSON integer."""
    return _extract_field(payload, "intensidad_señal", "^BIGINT", "bigint")


def balance_pen(payload: Column) -> Column:
    """Extract the available balance, or null if the field is not a JSON number."""
    return _extract_field(
        payload, "saldo_disponible_pen", _NUMERIC_TYPE_PATTERN, "double"
    )


def paid_pen(payload: Column) -> Column:
    """Extract the amount paid, or null if the field is not a JSON number."""
    return _extract_field(payload, "monto_pagado_pen", _NUMERIC_TYPE_PATTERN, "double")
