"""Exact column statistics and value distributions for data profiling."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import FractionalType, NumericType, StringType, StructField

from carelake import catalogs
from carelake.functions.numbers import percentage
from carelake.operators.rows import nan_to_null, union_all
from carelake.operators.running import (
    count_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from carelake.session import materialize

# The categorical columns of each source and their allowed values after cleaning.
CATEGORICAL_COLUMNS = {
    "reclamos": {
        "tipo_reclamo": catalogs.COMPLAINT_TYPES,
        "canal_ingreso": catalogs.CHANNELS,
        "estado": catalogs.COMPLAINT_STATES,
    },
    "clientes": {"tipo_plan": catalogs.PLANS},
    "logs_app": {"evento": catalogs.APP_EVENTS},
    "call_center": {"resultado": catalogs.CALL_RESULTS},
}

CELLS_PER_TASK = 4_000_000


def _as_text(field: StructField) -> Column:
    """Cast a column to string so that all columns can share a single shuffle."""
    value = col(field.name)
    if isinstance(field.dataType, FractionalType):
        value = value + 0.0  # Normalize -0.0 to 0.0 so both cast to the same string.
    return value.cast("string").alias(field.name)


def _value_counts(df: DataFrame, cells_per_task: int) -> DataFrame:
    """Count the `rows` for each column index (`position`) and distinct value (`text`).

    A plain `groupBy` would hold all distinct values of an input split in one task. Instead, values
    are pre-aggregated per Arrow batch, which is enough to reduce skew from hot values, and the
    number of shuffle partitions scales with the table size.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = []
            for position, column in enumerate(batch.columns):
                values, counts = column.value_counts().flatten()
                data = {
                    "position": pa.repeat(position, len(counts)),
                    "text": values,
                    "rows": counts,
                }
                partial_counts.append(pa.record_batch(data))
            yield pa.concat_batches(partial_counts)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, df.count() * len(df.columns) // cells_per_task + 1
    )
    return (
        nan_to_null(df)
        .select(*map(_as_text, df.schema))
        .mapInArrow(count_values, "position long, text string, rows long")
        .repartition(num_partitions, "position", "text")
        .groupBy("position", "text")
        .agg(F.sum("rows").alias("rows"))
    )


def column_profile(df: DataFrame, cells_per_task: int = CELLS_PER_TASK) -> DataFrame:
    """Return each column's null, distinct, blank and padded counts, max length and numeric range.

    Each task holds the distinct values of about `cells_per_task` cells, regardless of table size.
    """
    value_counts = _value_counts(df, cells_per_task)
    position = col("position")
    text = col("text")
    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").alias("position"), lit(0).alias("rows")
    )

    def has_type(data_type: type) -> Column:
        return lit([isinstance(field.dataType, data_type) for field in df.schema])[
            position
        ]

    is_string = has_type(StringType)
    number = when(has_type(NumericType), text.try_cast("double"))
    is_blank = trim(text) == ""

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        union_all([value_counts, placeholders])
        .groupBy("position")
        .agg(
            lit(df.columns)[position].alias("column_name"),
            F.sum("rows").alias("row_count"),
            count_where(text.isNull()).alias("null_count"),
            count(text).alias("distinct_values"),
            when(is_string, count_where(is_blank)).alias("blank_count"),
            when(is_string, count_where(~is_blank & (trim(text) != text))).alias(
                "padded_count"
            ),
            when(is_string, F.max(length(text)).cast("long")).alias("max_length"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )
        .drop("position")
    )


def category_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each categorical value's count, share, sort position and catalog membership."""

    def unpivot_categories(source: str) -> DataFrame:
        structs = [
            struct(
                lit(name).alias("column_name"),
                col(name).alias("column_value"),
                col(name).isin(*allowed).alias("in_catalog"),
            )
            for name, allowed in CATEGORICAL_COLUMNS[source].items()
        ]
        return tables[source].select(
            lit(source).alias("table_name"), inline(array(*structs))
        )

    group_keys = ["table_name", "column_name"]
    row_count = col("row_count")
    order_by = [isnull("column_value"), "column_value"]
    value_counts = (
        union_all(map(unpivot_categories, tables))
        .groupBy(*group_keys, "column_value", "in_catalog")
        .agg(count("*").alias("row_count"))
    )
    running_totals = with_running_aggregates(
        materialize(value_counts),
        group_keys,
        order_by,
        earlier_values=count_before(),
        earlier_rows=sum_before(row_count),
        later_rows=sum_after(row_count),
    )
    share = percentage(
        row_count, col("earlier_rows") + row_count + col("later_rows")
    ).alias("share_pct")
    position = (col("earlier_values") + 1).alias("value_position")
    return running_totals.select(
        *group_keys, "column_value", row_count, share, "in_catalog", position
    )
