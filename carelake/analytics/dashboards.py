"""Dashboard breakdowns of service KPIs for valid complaints."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    month,
    row_number,
    shiftright,
    struct,
    to_date,
    trim,
    when,
    year,
    zeroifnull,
)

from carelake.catalogs import REPORT_PERIOD
from carelake.functions.numbers import percentage
from carelake.functions.service import (
    KPI_COMPONENTS,
    aggregate_kpi_components,
    kpis_from_components,
    service_kpis,
)
from carelake.functions.times import month_start
from carelake.operators.calendar import daily_series
from carelake.operators.dedup import top_k_per_group


def kpis_by_channel_region_month(complaints: DataFrame) -> DataFrame:
    """Compute monthly KPIs by channel and region, with channel share and previous-month volume."""
    monthly = complaints.groupBy(
        "canal_ingreso",
        trim("region").alias("region"),
        month_start("fecha_apertura").alias("month_start"),
    ).agg(*service_kpis())

    region_window = Window.partitionBy("region", "month_start")
    month_number = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy("canal_ingreso", "region")
        .orderBy(month_number)
        .rangeBetween(-1, -1)
    )
    volume = col("complaints")
    return monthly.withColumns(
        {
            "share_pct": percentage(volume, F.sum(volume).over(region_window)),
            "previous_complaints": zeroifnull(F.sum(volume).over(prev_month_window)),
        }
    )


def kpi_cube(complaints: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of complaint type, channel and plan, with all subtotals.

    `rolled_up` is the grouping ID bitmask (type 4, channel 2, plan 1), which distinguishes a
    subtotal from a null plan. Each customer is flagged in exactly one cell per subtotal. This makes
    distinct customer counts additive, so the cube runs on pre-aggregated cells, not raw complaints.
    """
    type_col = "tipo_reclamo"
    channel_col = "canal_ingreso"
    dimensions = [type_col, channel_col, "tipo_plan"]
    groupings = {"overall": [], "in_type": [type_col], "in_channel": [channel_col]}

    def is_first_cell(group_cols: list[str]) -> Column:
        window = Window.partitionBy("id_cliente", *group_cols).orderBy(
            type_col, channel_col
        )
        return (row_number().over(window) == 1).cast("int")

    sums = [
        F.sum(name).alias(name)
        for name in (*KPI_COMPONENTS, "reopened", "in_cell", *groupings)
    ]
    cube = (
        complaints.groupBy("id_cliente", type_col, channel_col)
        .agg(*aggregate_kpi_components(), count_if("reabierto_7dias").alias("reopened"))
        .withColumn("in_cell", lit(1))
        .withColumns(
            {name: is_first_cell(group_cols) for name, group_cols in groupings.items()}
        )
        .join(customers.select("id_cliente", "tipo_plan"), "id_cliente", "left")
        .groupBy(*dimensions)
        .agg(*sums)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sums)
    )
    customers_by_level = array("in_cell", "in_type", "in_channel", "overall")
    return cube.select(
        "rolled_up",
        *dimensions,
        *kpis_from_components(),
        percentage(col("reopened"), col("complaints")).alias("reopened_pct"),
        get(customers_by_level, shiftright("rolled_up", 1)).alias("customers"),
    )


def rolling_kpis(
    complaints: DataFrame, period: tuple[date, date] = REPORT_PERIOD, days: int = 28
) -> DataFrame:
    """Compute KPIs over a trailing window of `days` for each channel and day in the period."""
    start_date, end_date = period
    daily = daily_series(
        complaints.withColumn("report_day", to_date("fecha_apertura")),
        ["canal_ingreso"],
        "report_day",
        (start_date - timedelta(days=days - 1), end_date),
        aggregate_kpi_components(),
    )
    window = (
        Window.partitionBy("canal_ingreso")
        .orderBy("report_day")
        .rowsBetween(1 - days, 0)
    )
    return (
        daily.select(
            "canal_ingreso",
            "report_day",
            zeroifnull("complaints").alias("opened"),
            *[
                F.sum(component).over(window).alias(component)
                for component in KPI_COMPONENTS
            ],
        )
        .filter(col("report_day").between(start_date, end_date))
        .select("canal_ingreso", "report_day", "opened", *kpis_from_components())
    )


def ttr_change_breakdown(complaints: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in mean time to resolution by complaint type.

    `speed_hours` is the rate effect (a type taking longer) and `mix_hours` is the mix effect (slow
    types becoming more common). Across all types they sum to `change_hours` (Kitagawa, "Components
    of a Difference Between Two Rates", 1955). A type absent from either month affects only the mix.
    """
    month_window = Window.partitionBy("month_start")
    count = F.count("*")
    hours = F.sum("duracion_horas")
    metrics = struct(
        (count / F.sum(count).over(month_window)).alias("share"),
        (hours / count).alias("mean"),
        (F.sum(hours).over(month_window) / F.sum(count).over(month_window)).alias(
            "overall"
        ),
    )
    month_pairs = (
        complaints.withColumn("month_start", month_start("fecha_apertura"))
        .groupBy("month_start", "tipo_reclamo")
        .agg(metrics.alias("figures"))
        .withColumn("age", explode(lit([0, 1])))
        .groupBy(add_months("month_start", "age").alias("month_start"), "tipo_reclamo")
        .agg(
            F.max(when(col("age") == 0, col("figures"))).alias("now"),
            F.max(when(col("age") == 1, col("figures"))).alias("before"),
        )
    )
    share = zeroifnull("now.share")
    prev_share = zeroifnull("before.share")
    mean = coalesce("now.mean", "before.mean")
    prev_mean = coalesce("before.mean", "now.mean")
    overall = F.max("now.overall").over(month_window)
    prev_overall = F.max("before.overall").over(month_window)
    centred_mean = (mean + prev_mean - overall - prev_overall) / 2
    return month_pairs.select(
        "month_start",
        "tipo_reclamo",
        ((mean - prev_mean) * (share + prev_share) / 2).alias("speed_hours"),
        ((share - prev_share) * centred_mean).alias("mix_hours"),
        (overall - prev_overall).alias("change_hours"),
    ).dropna(subset="change_hours")


def top_complainers(
    complaints: DataFrame, customers: DataFrame, per_region: int = 10
) -> DataFrame:
    """Return KPIs for each region's top customers by complaint count, breaking ties by ID."""
    kpis = complaints.groupBy("id_cliente").agg(*service_kpis())
    complainers = kpis.join(
        customers.select("id_cliente", "region", "tipo_plan"), "id_cliente"
    )
    order = [desc("complaints"), "id_cliente"]
    ranked = top_k_per_group(complainers, ["region"], order, per_region, "region_rank")
    return ranked.select(
        "id_cliente", "region", "region_rank", "tipo_plan", *kpis.columns[1:]
    )
