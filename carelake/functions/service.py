"""Service KPIs: volume, time to resolution, first-contact resolution (FCR) and satisfaction.

`service_kpis` aggregates complaints directly. For rollups, `aggregate_kpi_components` produces
partial aggregates that can be merged with `sum_kpi_components` and converted to KPIs with
`kpis_from_components`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    zeroifnull,
)

from carelake.functions.numbers import percentage, percentage_where

KPI_COMPONENTS = (
    "complaints",
    "hours_sum",
    "hours_count",
    "fcr_count",
    "csat_sum",
    "csat_count",
)


def first_contact_flag(escalations: Column) -> Column:
    """Return whether a complaint was resolved without escalation, or null if the count is null."""
    return escalations == 0


def service_kpis() -> list[Column]:
    """Return the KPI aggregates. A null FCR flag counts as false; scores are not filtered."""
    return [
        count("*").alias("complaints"),
        avg("duracion_horas").alias("ttr_hours"),
        percentage_where(col("resuelto_primer_contacto")).alias("fcr_pct"),
        avg("csat_score").alias("csat_avg"),
    ]


def aggregate_kpi_components() -> list[Column]:
    """Return expressions that aggregate complaints into the `KPI_COMPONENTS` columns."""
    return [
        count("*").alias("complaints"),
        F.sum("duracion_horas").alias("hours_sum"),
        count("duracion_horas").alias("hours_count"),
        count_if("resuelto_primer_contacto").alias("fcr_count"),
        F.sum("csat_score").alias("csat_sum"),
        count("csat_score").alias("csat_count"),
    ]


def row_kpi_components() -> dict[str, Column]:
    """Return one complaint's `KPI_COMPONENTS` by name, for summing alongside other records."""
    return {
        "complaints": lit(1),
        "hours_sum": col("duracion_horas"),
        "hours_count": isnotnull("duracion_horas").cast("int"),
        "fcr_count": zeroifnull(col("resuelto_primer_contacto").cast("int")),
        "csat_sum": col("csat_score"),
        "csat_count": isnotnull("csat_score").cast("int"),
    }


def sum_kpi_components() -> list[Column]:
    """Return expressions that sum `KPI_COMPONENTS` across groups."""
    return [F.sum(component).alias(component) for component in KPI_COMPONENTS]


def kpis_from_components() -> list[Column]:
    """Derive the `service_kpis` columns from `KPI_COMPONENTS`.

    With no complaints, the count is 0 and the other three KPIs are null.
    """
    return [
        zeroifnull("complaints").alias("complaints"),
        try_divide("hours_sum", "hours_count").alias("ttr_hours"),
        percentage(col("fcr_count"), col("complaints")).alias("fcr_pct"),
        try_divide("csat_sum", "csat_count").alias("csat_avg"),
    ]
