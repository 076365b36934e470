"""Headline KPIs for the nightly job, computed from exact decimal sums and rounded for display.

If the complaints have a `copies` column, it is used as the row weight.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    first,
    grouping,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from carelake.functions.numbers import to_decimal, decimal_overflow_value, rounded_ratio
from carelake.functions.service import sum_kpi_components
from carelake.session import materialize

HEADLINE_COLUMNS = (
    "canal_ingreso",
    "duracion_horas",
    "resuelto_primer_contacto",
    "csat_score",
)


def _aggregate_exact_kpi_components(
    complaints: DataFrame, *group_cols: str
) -> DataFrame:
    weight = col("copies") if "copies" in complaints.columns else lit(1)

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    def exact_sum(name: str) -> Column:
        return F.sum(to_decimal(name) * weight.cast("decimal(12, 0)"))

    return complaints.groupBy(*group_cols).agg(
        F.sum(weight).alias("complaints"),
        exact_sum("duracion_horas").alias("hours_sum"),
        weighted_count_if(isnotnull("duracion_horas")).alias("hours_count"),
        weighted_count_if(col("resuelto_primer_contacto")).alias("fcr_count"),
        exact_sum("csat_score").alias("csat_sum"),
        F.sum(decimal_overflow_value(col("csat_score")) * weight).alias(
            "huge_score_sum"
        ),
        weighted_count_if(isnotnull("csat_score")).alias("csat_count"),
    )


def _rounded_kpis(get_total: Callable[[str], Column]) -> list[Column]:
    """Build the overall KPI columns. `get_total` returns a component's total across channels."""

    def rounded_mean(numerator: Column, count_col: str) -> Column:
        return coalesce(rounded_ratio(numerator, get_total(count_col), 2), lit(0.0))

    # Fall back to a floating-point mean only when a score overflows the decimal type.
    fallback_sum = get_total("huge_score_sum") + zeroifnull(get_total("csat_sum"))
    fallback_mean = F.round(try_divide(fallback_sum, get_total("csat_count")), 2)
    return [
        zeroifnull(get_total("complaints")).alias("complaints"),
        zeroifnull(get_total("fcr_count")).alias("fcr_count"),
        rounded_mean(get_total("fcr_count") * 100, "complaints").alias("fcr_pct"),
        rounded_mean(get_total("hours_sum"), "hours_count").alias("ttr_hours"),
        coalesce(
            fallback_mean, rounded_mean(get_total("csat_sum"), "csat_count")
        ).alias("csat_avg"),
    ]


def _volume_and_share(total_complaints: Column) -> list[Column]:
    volume = col("complaints")
    share = rounded_ratio(volume * 100, total_complaints, 1)
    return [volume.alias("total"), share.alias("share_pct")]


def overall_kpis(complaints: DataFrame) -> DataFrame:
    """Return one row of service KPIs rounded to two decimals, using 0 where there is no data."""
    return _aggregate_exact_kpi_components(complaints).select(*_rounded_kpis(col))


def channel_shares(complaints: DataFrame) -> DataFrame:
    """Return each intake channel's complaint `total` and percentage share, to one decimal."""
    volumes = _aggregate_exact_kpi_components(complaints, "canal_ingreso").select(
        "canal_ingreso", "complaints"
    )
    channels = materialize(volumes)
    with_overall = channels.withColumn(
        "overall", channels.agg(F.sum("complaints")).scalar()
    )
    return with_overall.select("canal_ingreso", *_volume_and_share(col("overall")))


def kpi_summary(complaints: DataFrame, top: int = 3) -> DataFrame:
    """Return the `top` channels by volume, ties broken by name, with the overall KPIs on each row.

    The rollup's grand total row sorts ahead of the channels, so both are computed in one pass.
    """
    order = [desc("is_total"), desc("complaints"), asc_nulls_last("canal_ingreso")]
    rank_window = Window.orderBy(*order)
    component_sums = [
        *sum_kpi_components(),
        F.sum("huge_score_sum").alias("huge_score_sum"),
    ]
    ranked = (
        _aggregate_exact_kpi_components(complaints, "canal_ingreso")
        .rollup("canal_ingreso")
        .agg(grouping("canal_ingreso").alias("is_total"), *component_sums)
        .orderBy(*order)
        .limit(top + 1)
        .select(
            "*",
            first(struct("*")).over(rank_window).alias("overall"),
            (row_number().over(rank_window) - 1).alias("channel_rank"),
        )
    )
    overall = col("overall")
    return ranked.filter(col("channel_rank") > 0).select(
        "canal_ingreso",
        "channel_rank",
        *_volume_and_share(overall["complaints"]),
        *_rounded_kpis(overall.getField),
    )
