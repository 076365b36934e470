"""Projections, filters and unions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnan,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

_COPIES_PER_CHUNK = 10_000


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, dropping all others."""
    return df.select(*[col(old).alias(new) for old, new in column_mapping.items()])


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Empty strings are not treated as null."""
    return df.filter(reduce(operator.and_, [col(name).isNotNull() for name in columns]))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN last and propagates it through averages."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: when(~isnan(name), col(name)) for name in float_cols})


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed strings, evaluating each only once per row.

    With a plain `withColumn`, Spark inlines the expression into every filter that references it.
    Generator output is not inlined this way.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, distributing large counts across tasks."""
    chunks = (
        df.filter(col(count_col) > 0)
        .withColumn(
            "_left", explode(sequence(count_col, lit(1), lit(-_COPIES_PER_CHUNK)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_indices = sequence(lit(1), least("_left", lit(_COPIES_PER_CHUNK)))
    return chunks.withColumn("_copy", explode(copy_indices)).drop(
        count_col, "_left", "_copy"
    )
