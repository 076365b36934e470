"""Schema discovery for schemaless JSON payloads.

Each payload is first normalized to its shape: string values are emptied and numbers are zeroed.
There are few distinct shapes, so events are aggregated by shape and only the shapes are flattened,
one nesting level at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    try_parse_json,
    when,
)

from carelake.functions.numbers import percentage
from carelake.functions.payload import NEXT_NUMBER_PATTERN, parse_json_strict
from carelake.functions.text import map_to_catalog
from carelake.operators.joins import lookup_join
from carelake.operators.rows import union_all
from carelake.session import materialize

# Captures an entire object key, or only the quotes of a string value.
_NAME_OR_STRING = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")'

_MISSING, _BROKEN = "missing", "broken"

# Maps the first character of a shape to its JSON type.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    _MISSING[0]: _MISSING,
    _BROKEN[0]: _BROKEN,
}


def _json_shape(payload: Column) -> Column:
    masked = regexp_replace(payload, _NAME_OR_STRING, "$1$2$3")
    shape = btrim(regexp_replace(masked, NEXT_NUMBER_PATTERN, r"$1\0"), lit(" \t\r\n"))
    is_valid = isnotnull(parse_json_strict(payload))
    return when(payload.isNull(), _MISSING).when(is_valid, shape).otherwise(_BROKEN)


def _explode_children(df: DataFrame) -> DataFrame:
    """Explode the JSON objects and arrays in `df` into their distinct fields and elements."""

    def explode_as(bracket: str, data_type: str, *key_aliases: str) -> DataFrame:
        exploded = explode(try_parse_json("value").try_cast(data_type)).alias(
            *key_aliases, "part"
        )
        return df.filter(col("value").startswith(bracket)).select("*", exploded)

    fields = explode_as("{", "map<string, variant>", "name")
    elements = explode_as("[", "array<variant>")
    path_segment = coalesce(concat(lit("."), "name"), lit("[]"))
    children = union_all([fields, elements]).select(
        "shape_id",
        concat("member_path", path_segment).alias("member_path"),
        coalesce(to_json("part"), lit("null")).alias("value"),
    )
    return children.distinct()


def _extract_json_paths(shapes: DataFrame) -> DataFrame:
    """Return the distinct (`member_path`, `json_type`) pairs in each shape."""
    levels = [shapes.select("shape_id", lit("$").alias("member_path"), "value")]
    while not (children := materialize(_explode_children(levels[-1]))).isEmpty():
        levels.append(children)
    json_type = map_to_catalog(substring("value", 1, 1), _JSON_TYPES, None).alias(
        "json_type"
    )
    return union_all(levels).select("shape_id", "member_path", json_type).distinct()


def discover_payloads(app_logs: DataFrame) -> DataFrame:
    """Count events by `evento`, `member_path` and `json_type`, with first and last seen times.

    Paths start with `$`, followed by `.name` for each field and `[]` for each array. Null payloads
    have the type `missing`, and payloads that are not exactly one JSON value have the type `broken`.
    """
    shape_counts = materialize(
        app_logs.groupBy("evento", _json_shape(col("detalle_json")).alias("value"))
        .agg(
            count("*").alias("events"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumns({"shape_id": sha2("value", 256), "kind": struct("evento")})
    )
    path_counts = (
        lookup_join(shape_counts, _extract_json_paths(shape_counts), "shape_id")
        .groupBy("kind", "member_path", "json_type")
        .agg(
            F.sum("events").alias("events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    totals = shape_counts.groupBy("kind").agg(F.sum("events").alias("all_events"))
    share = percentage(col("events"), col("all_events")).alias("share_pct")
    return lookup_join(path_counts, totals, "kind").select(
        "kind.evento",
        "member_path",
        "json_type",
        "events",
        share,
        "first_seen",
        "last_seen",
    )
