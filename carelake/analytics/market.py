"""Telecom operator benchmarks from the regulator's reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, when

from carelake.functions.numbers import percentage
from carelake.operators.rows import drop_null_rows

REPORT_COLUMNS = ("periodo", "operador", "presentados", "fundados")


def _count(column: str) -> Column:
    return when(col(column).rlike(r"\A[0-9]+\z"), col(column).try_cast("long"))


def operator_benchmark(records: DataFrame) -> DataFrame:
    """Compute complaints filed and upheld, share of all filings and rank by month and operator.

    The upheld rate uses only records where both counts are non-null.
    """
    filed, upheld = col("filed"), col("upheld")
    parsed = records.withColumns(
        {"filed": _count("presentados"), "upheld": _count("fundados")}
    )
    totals = (
        drop_null_rows(parsed, ["periodo", "operador", "filed"])
        .groupBy("periodo", "operador")
        .agg(
            F.sum(filed).alias("filed"),
            F.sum(upheld).alias("upheld"),
            percentage(F.sum(upheld), F.sum(when(upheld.isNotNull(), filed))).alias(
                "upheld_pct"
            ),
        )
    )
    month_window = Window.partitionBy("periodo")
    return totals.withColumns(
        {
            "share_pct": percentage(filed, F.sum(filed).over(month_window)),
            "operator_rank": rank().over(month_window.orderBy(filed.desc())),
        }
    )
