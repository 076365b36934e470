"""The 21 standard data quality checks on the four serving tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnull,
    lit,
    nullif,
    when,
)

from carelake import catalogs
from carelake.functions.times import timestamp_literal
from carelake.operators.dedup import find_duplicate_keys
from carelake.operators.joins import find_orphan_keys
from carelake.operators.sampling import sample_n
from carelake.quality.report import (
    FAIL,
    PASS,
    WARN,
    Check,
    RowCheck,
    TableCheck,
    Tables,
)
from carelake.schemas import KEYS, SERVING_NAMES
from carelake.session import materialize

CRITICAL_COLUMNS = (
    "id_reclamo",
    "id_cliente",
    "fecha_apertura",
    "tipo_reclamo",
    "canal_ingreso",
)
AUDIT_SAMPLE_SIZE = 100
MAX_TOLERATED_ORPHANS = 5

# Maps each checked column to its allowed values and the severity of a violation.
CATALOG_RULES = {
    "tipo_reclamo": (catalogs.COMPLAINT_TYPES, FAIL),
    "canal_ingreso": (catalogs.CHANNELS, WARN),
}


def _status_if_nonzero(status: str) -> Callable[[Column], Column]:
    return lambda observed: when(observed == 0, PASS).otherwise(status)


def _complaint_rule(
    rule: str,
    columns: Sequence[str],
    violation: Column,
    severity: str,
    description: str,
) -> RowCheck:
    """Build a row-level complaint check that allows no violations, reported under `columns[0]`."""
    return RowCheck(
        table="reclamos",
        rule=rule,
        column=columns[0],
        counts=description,
        grade=_status_if_nonzero(severity),
        needs={"reclamos": columns},
        condition=violation,
    )


def check_min_rows(minimums: Mapping[str, int] = catalogs.MINIMUM_ROWS) -> list[Check]:
    """Pass if a table meets its minimum row count, warn above 90% of it, and fail otherwise."""

    def build_check(table: str, minimum: int) -> Check:
        def get_status(count: Column) -> Column:
            return (
                when(count >= minimum, PASS)
                .when(count * 10 > minimum * 9, WARN)
                .otherwise(FAIL)
            )

        return RowCheck(
            table=table,
            rule="min_rows",
            column="*",
            counts=f"rows, against a minimum of {minimum}",
            grade=get_status,
            needs={table: ()},
            condition=lit(True),
        )

    return [build_check(table, minimum) for table, minimum in minimums.items()]


def check_unique_keys() -> list[Check]:
    """Fail if a table has duplicate key values, including duplicate nulls."""

    def build_check(table: str, key: str) -> Check:
        def count_duplicate_keys(tables: Tables) -> DataFrame:
            return find_duplicate_keys(tables[table], key).agg(
                F.count("*").alias("observed")
            )

        return TableCheck(
            table=table,
            rule="unique_key",
            column=key,
            counts="repeated key values",
            grade=_status_if_nonzero(FAIL),
            needs={table: [key]},
            measure=count_duplicate_keys,
        )

    return [build_check(SERVING_NAMES[source], key) for source, key in KEYS.items()]


def check_not_null(columns: Sequence[str] = CRITICAL_COLUMNS) -> list[Check]:
    """Fail for each of the given complaint columns that contains nulls."""
    return [
        _complaint_rule("not_null", [name], isnull(name), FAIL, "nulls")
        for name in columns
    ]


def check_not_before(floor: datetime = catalogs.EARLIEST_TIME) -> list[Check]:
    """Warn if a complaint was opened before `floor`, which usually indicates a mistyped year."""
    too_early = col("fecha_apertura") < timestamp_literal(floor)
    description = f"complaints opened before {floor}"
    return [
        _complaint_rule("not_before", ["fecha_apertura"], too_early, WARN, description)
    ]


def check_not_future(as_of: datetime = catalogs.AS_OF) -> list[Check]:
    """Fail if a complaint was opened after `as_of`."""
    is_future = col("fecha_apertura") > timestamp_literal(as_of)
    description = f"complaints opened after {as_of}"
    return [
        _complaint_rule("not_future", ["fecha_apertura"], is_future, FAIL, description)
    ]


def check_date_order() -> list[Check]:
    """Fail if a complaint has an opening timestamp and an earlier or null closing timestamp."""
    opened_at = col("fecha_apertura")
    closed_at = col("fecha_cierre")
    out_of_order = opened_at.isNotNull() & (
        closed_at.isNull() | (closed_at < opened_at)
    )
    columns = ["fecha_cierre", "fecha_apertura"]
    description = "complaints closed before opening, or never"
    return [_complaint_rule("date_order", columns, out_of_order, FAIL, description)]


def check_duration_range(max_hours: float = catalogs.MAX_DURATION_HOURS) -> list[Check]:
    """Warn if a duration is null, non-positive or above `max_hours`."""
    hours = col("duracion_horas")
    is_invalid = hours.isNull() | (hours <= 0) | (hours > max_hours)
    description = f"durations missing or outside (0, {max_hours}] hours"
    return [_complaint_rule("range", ["duracion_horas"], is_invalid, WARN, description)]


def check_csat_range() -> list[Check]:
    """Warn if a CSAT score is null or out of range."""
    score = col("csat_score")
    is_invalid = score.isNull() | ~score.between(*catalogs.CSAT_RANGE)
    description = f"scores missing or outside {list(catalogs.CSAT_RANGE)}"
    return [_complaint_rule("range", ["csat_score"], is_invalid, WARN, description)]


def _catalog_check(column: str, name_values: bool) -> Check:
    """Build an allowed-values check for a complaint column.

    With `name_values`, the detail lists all invalid values, or the observed values if all are
    valid. This suits clean tables. Raw text can have too many distinct values for one report row,
    so `catalog_findings` lists them one per row instead.
    """
    allowed_values, severity = CATALOG_RULES[column]

    def count_invalid_values(tables: Tables) -> DataFrame:
        def format_values(condition: Column) -> Column:
            quoted = when(condition, concat(lit("'"), col(column), lit("'")))
            return nullif(array_join(array_sort(collect_list(quoted)), ", "), lit(""))

        is_invalid = ~col(column).isin(*allowed_values)
        examples = coalesce(
            format_values(is_invalid),
            concat(lit("found only "), format_values(~is_invalid)),
        )
        values = tables["reclamos"].select(column).distinct()
        metrics = values.agg(
            count_if(is_invalid).alias("observed"), examples.alias("examples")
        )
        return metrics if name_values else metrics.drop("examples")

    return TableCheck(
        table="reclamos",
        rule="catalog",
        column=column,
        counts="values outside the catalog",
        grade=_status_if_nonzero(severity),
        needs={"reclamos": [column]},
        measure=count_invalid_values,
    )


def check_type_catalog(name_values: bool = True) -> list[Check]:
    """Fail if a complaint type is not in the catalog, since cleaning should have mapped them all."""
    return [_catalog_check("tipo_reclamo", name_values)]


def check_channel_catalog(name_values: bool = True) -> list[Check]:
    """Warn if an intake channel is not in the catalog."""
    return [_catalog_check("canal_ingreso", name_values)]


def catalog_findings(
    complaints: DataFrame, columns: Sequence[str] = tuple(CATALOG_RULES)
) -> DataFrame:
    """Return a `row_count` and `offending` flag per `column_name` and non-null `column_value`.

    Each row also includes its column's count of invalid values (`offenders`) and check `status`.
    """
    name = col("column_name")
    value = col("column_value")
    is_invalid = coalesce(
        *[when(name == c, ~value.isin(*CATALOG_RULES[c][0])) for c in columns]
    )
    severity = coalesce(*[when(name == c, CATALOG_RULES[c][1]) for c in columns])
    value_counts = materialize(
        complaints.unpivot([], list(columns), "column_name", "column_value")
        .filter(value.isNotNull())
        .groupBy(name, value)
        .agg(F.count("*").alias("row_count"), is_invalid.alias("offending"))
    )
    totals = value_counts.groupBy(name).agg(count_if("offending").alias("offenders"))
    status = when(col("offenders") == 0, PASS).otherwise(severity)
    return value_counts.join(broadcast(totals), "column_name").withColumn(
        "status", status
    )


def check_referential(sample_size: int | None = AUDIT_SAMPLE_SIZE) -> list[Check]:
    """Warn on orphan customer ids in sampled complaints, and fail above `MAX_TOLERATED_ORPHANS`.

    If `sample_size` is None, all complaints are checked.
    """

    def count_orphans(tables: Tables) -> DataFrame:
        complaints = tables["reclamos"]
        if sample_size is not None:
            keys = complaints.select("id_reclamo", "id_cliente")
            complaints = sample_n(keys, "id_reclamo", sample_size)
        orphans = find_orphan_keys(complaints, tables["clientes"], "id_cliente")
        return orphans.agg(F.count("*").alias("observed"))

    def get_status(count: Column) -> Column:
        return (
            when(count == 0, PASS)
            .when(count <= MAX_TOLERATED_ORPHANS, WARN)
            .otherwise(FAIL)
        )

    scope = (
        "all complaints"
        if sample_size is None
        else f"a sample of {sample_size} complaints"
    )
    columns = ["id_cliente"] if sample_size is None else ["id_cliente", "id_reclamo"]
    check = TableCheck(
        table="reclamos",
        rule="referential",
        column="id_cliente",
        counts=f"unknown customer ids in {scope}",
        grade=get_status,
        needs={"reclamos": columns, "clientes": ["id_cliente"]},
        measure=count_orphans,
    )
    return [check]


def standard_checks(
    as_of: datetime = catalogs.AS_OF,
    minimums: Mapping[str, int] = catalogs.MINIMUM_ROWS,
    sample_size: int | None = AUDIT_SAMPLE_SIZE,
    name_values: bool = True,
) -> list[Check]:
    """Return all 21 standard checks."""
    return [
        *check_min_rows(minimums),
        *check_unique_keys(),
        *check_not_null(),
        *check_not_before(),
        *check_not_future(as_of),
        *check_date_order(),
        *check_duration_range(),
        *check_csat_range(),
        *check_type_catalog(name_values),
        *check_channel_catalog(name_values),
        *check_referential(sample_size),
    ]
