"""Run data quality checks and summarize their results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from carelake.operators.dedup import find_duplicate_keys
from carelake.operators.rows import union_all

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

Tables = Mapping[str, DataFrame]


class QualityError(RuntimeError):
    """Raised when a report has FAIL rows and the caller asked to stop on failure."""


class DuplicateKeyError(ValueError):
    """Raised when a table violates a unique key constraint."""

    def __init__(self, key: str, duplicate_count: int):
        super().__init__(f"{duplicate_count} values of {key} occur more than once")
        self.repeated_keys = duplicate_count


@dataclass(frozen=True, kw_only=True)
class Check:
    """A data quality check that produces one report row.

    `counts` describes the observed metric, `grade` maps its value to a status, and `needs` lists
    the required columns by table.
    """

    table: str
    rule: str
    column: str
    counts: str
    grade: Callable[[Column], Column]
    needs: Mapping[str, Sequence[str]]


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """A check that counts rows matching a condition. All row checks on a table share one scan."""

    condition: Column


@dataclass(frozen=True, kw_only=True)
class TableCheck(Check):
    """A check whose `measure` returns one row with `observed` and, optionally, `examples`."""

    measure: Callable[[Tables], DataFrame]


def run_checks(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Run the checks and return a report with one row per check.

    The columns are `table_name`, `rule`, `column_name`, `observed`, `status` and `detail`. A check
    with a missing table or column fails without preventing the others from running.
    """
    results: list[DataFrame] = []
    row_checks: dict[str, list[RowCheck]] = {}
    for check in checks:
        if missing := _missing_inputs(check, tables):
            detail = lit(f"missing {', '.join(missing)}")
            row = _report_row(check, lit(None), lit(FAIL), detail)
            results.append(_explode_report_rows(spark.range(1), [row]))
        elif isinstance(check, RowCheck):
            row_checks.setdefault(check.table, []).append(check)
        else:
            results.append(_run_table_check(check, tables))
    results += [
        _run_row_checks(group, tables[table]) for table, group in row_checks.items()
    ]
    return union_all(results)


def required_columns(checks: Sequence[Check], table: str) -> list[str]:
    """Return the columns of `table` required by any of the checks."""
    return sorted({column for check in checks for column in check.needs.get(table, ())})


def _missing_inputs(check: Check, tables: Tables) -> list[str]:
    missing = []
    for table, columns in check.needs.items():
        if table not in tables:
            missing.append(f"table {table}")
        else:
            missing += [
                f"column {table}.{c}" for c in columns if c not in tables[table].columns
            ]
    return missing


def _run_row_checks(checks: Sequence[RowCheck], df: DataFrame) -> DataFrame:
    counts = df.agg(
        *[count_if(c.condition).alias(f"n{i}") for i, c in enumerate(checks)]
    )
    return _explode_report_rows(
        counts, [_evaluate_check(c, col(f"n{i}")) for i, c in enumerate(checks)]
    )


def _run_table_check(check: TableCheck, tables: Tables) -> DataFrame:
    metrics = check.measure(tables)
    examples = col("examples") if "examples" in metrics.columns else None
    return _explode_report_rows(
        metrics, [_evaluate_check(check, col("observed"), examples)]
    )


def _evaluate_check(
    check: Check, observed: Column, examples: Column | None = None
) -> Column:
    detail = concat_ws(": ", concat(observed, lit(f" {check.counts}")), lit(examples))
    return _report_row(check, observed, check.grade(observed), detail)


def _report_row(
    check: Check, observed: Column, status: Column, detail: Column
) -> Column:
    return struct(
        lit(check.table).alias("table_name"),
        lit(check.rule).alias("rule"),
        lit(check.column).alias("column_name"),
        observed.cast("long").alias("observed"),
        status.alias("status"),
        detail.alias("detail"),
    )


def _explode_report_rows(
    single_row_df: DataFrame, report_rows: Sequence[Column]
) -> DataFrame:
    return single_row_df.select(inline(array(*report_rows)))


def status_counts() -> list[Column]:
    """Return aggregate expressions for the `checks`, `passed`, `warned` and `failed` counts."""
    status = col("status")
    return [
        count("*").alias("checks"),
        count_if(status == PASS).alias("passed"),
        count_if(status == WARN).alias("warned"),
        count_if(status == FAIL).alias("failed"),
    ]


def quality_verdict(report: DataFrame) -> DataFrame:
    """Summarize a report as one row of status counts, with `success` true if no check failed."""
    return report.agg(*status_counts()).withColumn("success", col("failed") == 0)


def raise_on_failure(report: DataFrame) -> None:
    """Raise `QualityError` listing the failed checks if the report has any FAIL rows."""
    if failed := report.filter(col("status") == FAIL).collect():
        names = sorted(
            f"{row.table_name}.{row.rule}({row.column_name})" for row in failed
        )
        raise QualityError(f"failed checks: {', '.join(names)}")


def enforce_unique(df: DataFrame, key: str) -> DataFrame:
    """Return `df`, or raise `DuplicateKeyError` if any key value, including null, is duplicated."""
    if duplicate_count := find_duplicate_keys(df, key).count():
        raise DuplicateKeyError(key, duplicate_count)
    return df
