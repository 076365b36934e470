"""Customer base reports. In this module, `complaints` includes both valid and open complaints."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
    zeroifnull,
)

from carelake.catalogs import AS_OF, FAULT_EVENT
from carelake.functions.numbers import percentage
from carelake.functions.times import timestamp_literal, month_start, parse_date


def customer_profiles(
    customers: DataFrame, complaints: DataFrame, calls: DataFrame, app_logs: DataFrame
) -> DataFrame:
    """Return one row per customer with complaint, call and app usage metrics.

    Each source is aggregated to one row per customer before joining, which avoids join fan-out
    and skew from high-volume accounts.
    """
    is_valid = isnotnull("fecha_cierre")
    valid_count = count_if(is_valid)
    fcr_count = count_if(is_valid & col("resuelto_primer_contacto"))
    latest = F.max(
        when(is_valid, struct("fecha_apertura", "id_reclamo", "tipo_reclamo"))
    )
    complaint_stats = complaints.groupBy("id_cliente").agg(
        valid_count.alias("complaints"),
        avg("duracion_horas").alias("ttr_hours"),
        percentage(fcr_count, valid_count).alias("fcr_pct"),
        avg(when(is_valid, col("csat_score"))).alias("csat_avg"),
        latest["tipo_reclamo"].alias("last_complaint_type"),
        count_if(~is_valid).alias("open_complaints"),
    )
    call_stats = calls.groupBy("id_cliente").agg(
        count("*").alias("calls"), avg("tiempo_espera_seg").alias("avg_wait_sec")
    )
    app_stats = app_logs.groupBy("id_cliente").agg(
        count("*").alias("app_events"),
        count_if(col("evento") == FAULT_EVENT).alias("fault_reports"),
        F.max("timestamp").alias("last_app_event"),
    )
    return (
        customers.select("id_cliente", "region", "tipo_plan")
        .join(complaint_stats, "id_cliente", "left")
        .join(call_stats, "id_cliente", "left")
        .join(app_stats, "id_cliente", "left")
        .fillna(
            0, ["complaints", "open_complaints", "calls", "app_events", "fault_reports"]
        )
    )


def filter_customers_with_open_complaints(
    customers: DataFrame, complaints: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Return contact details for customers with an open complaint filed at or before `as_of`."""
    is_open = isnull("fecha_cierre") & (
        col("fecha_apertura") <= timestamp_literal(as_of)
    )
    customer_ids = complaints.filter(is_open).select("id_cliente").distinct()
    return customers.join(customer_ids, "id_cliente", "left_semi").select(
        "id_cliente", "nombre", "telefono", "email", "region", "tipo_plan"
    )


def signup_cohorts(
    customers: DataFrame, complaints: DataFrame, early_days: int = 90
) -> DataFrame:
    """Compute complaint rates and early complainer counts by sign-up month and plan."""
    daily_counts = complaints.groupBy(
        "id_cliente", to_date("fecha_apertura").alias("day")
    ).count()
    is_early = datediff("day", "signed_up").between(0, early_days - 1)
    per_customer = (
        customers.select(
            "id_cliente", "tipo_plan", parse_date("fecha_alta").alias("signed_up")
        )
        .join(daily_counts, "id_cliente", "left")
        .groupBy("id_cliente", "tipo_plan", "signed_up")
        .agg(
            F.sum("count").alias("complaints"),
            bool_or(is_early).alias("complained_early"),
        )
    )
    total = zeroifnull(F.sum("complaints"))
    return per_customer.groupBy(
        month_start("signed_up").alias("cohort_month"), "tipo_plan"
    ).agg(
        count("*").alias("customers"),
        count("complaints").alias("complainers"),
        total.alias("complaints"),
        (total * 1000 / count("*")).alias("per_1000"),
        count_if("complained_early").alias("early_complainers"),
    )
