"""Normalise manually entered text and parse it into typed values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    lower,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType

from carelake.catalogs import NULL_TOKENS

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
FLAG_PATTERN = r"(?i)\A(true|false)\z"

# A plain cast would also accept surrounding whitespace and values like "Infinity", "1d" or "yes".
_PATTERN_BY_TYPE = {
    LongType(): INTEGER_PATTERN,
    DoubleType(): DECIMAL_PATTERN,
    BooleanType(): FLAG_PATTERN,
}


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text, preserving accents, tabs and inner spaces."""
    return lower(trim(text))


def impute_blank(text: Column, default: str) -> Column:
    """Replace null, empty or space-only text with `default`. Other values are left untrimmed."""
    return when(trim(text) != "", text).otherwise(default)


def map_to_catalog(
    text: Column | str, catalog: Mapping[str, str], default: str | None
) -> Column:
    """Look up normalised text in `catalog`, returning `default` for null or unmatched values."""
    lookup = create_map(*[lit(item) for entry in catalog.items() for item in entry])
    return coalesce(try_element_at(lookup, normalize_text(text)), lit(default))


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace text with null if it exactly matches a null token, without trimming."""
    return when(~text.isin(*tokens), text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null if it is not valid for that type."""
    pattern = _PATTERN_BY_TYPE.get(data_type)
    value = text.try_cast(data_type)
    return when(text.rlike(pattern), value) if pattern else value


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
