"""Customer support journeys across the app, the call centre and formal complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from carelake.analytics.app_usage import with_fault_details
from carelake.catalogs import ABANDONED, CHAT_EVENT, FAULT_EVENT
from carelake.functions.times import (
    DAY,
    HOUR,
    WEEK,
    hours_between,
    month_start,
    seconds_between,
    add_seconds,
)
from carelake.operators.rows import drop_null_rows, union_all
from carelake.operators.running import (
    RunningAggregate,
    next_value,
    previous_value,
    count_before,
    with_running_aggregates,
)
from carelake.operators.temporal import with_events_in_range, with_next_event
from carelake.session import materialize, materialize_all

# Contact kinds in ascending severity. This order also breaks ties within the same second.
CONTACT_KINDS = ("fault", "chat", "call", "complaint")


def support_contacts(
    app_logs: DataFrame, calls: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Union all support contacts into one schema: `id_cliente`, `contact_at`, `kind`, `record_id`.

    Rows with a null customer ID or timestamp are dropped.
    """

    def to_contacts(
        df: DataFrame, time_col: str, kind: Column, id_col: str
    ) -> DataFrame:
        return drop_null_rows(df, ["id_cliente", time_col]).select(
            "id_cliente",
            col(time_col).alias("contact_at"),
            kind.alias("kind"),
            col(id_col).alias("record_id"),
        )

    event = col("evento")
    app_contacts = app_logs.filter(event.isin(FAULT_EVENT, CHAT_EVENT))
    app_contact_kind = when(event == FAULT_EVENT, "fault").otherwise("chat")
    return union_all(
        [
            to_contacts(app_contacts, "timestamp", app_contact_kind, "id_log"),
            to_contacts(calls, "fecha_llamada", lit("call"), "id_atencion"),
            to_contacts(complaints, "fecha_apertura", lit("complaint"), "id_reclamo"),
        ]
    )


def _with_running_aggregates(
    contacts: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    severity = array_position(lit(list(CONTACT_KINDS)), col("kind"))
    order = ["contact_at", severity, "record_id"]
    return with_running_aggregates(
        materialize(contacts), ["id_cliente"], order, **aggregates
    )


def contact_timeline(contacts: DataFrame) -> DataFrame:
    """Number each customer's contacts chronologically and add the gap since the previous one."""
    numbered = _with_running_aggregates(
        contacts, earlier=count_before(), previous_at=previous_value(col("contact_at"))
    ).withColumn("contact_no", col("earlier") + 1)
    gap = seconds_between("previous_at", "contact_at").alias("gap_seconds")
    return numbered.select(
        "id_cliente", "contact_no", "contact_at", "kind", "record_id", gap
    )


def contact_transitions(
    contacts: DataFrame, customers: DataFrame, within_seconds: int = WEEK
) -> DataFrame:
    """Compute transition counts and probabilities between contact kinds for each plan.

    A contact with no follow-up within `within_seconds` transitions to `end`.
    """
    with_next_contact = _with_running_aggregates(
        contacts, following=next_value(struct("contact_at", "kind"))
    )
    gap = seconds_between("contact_at", "following.contact_at")
    has_followup = gap <= within_seconds
    per_customer = with_next_contact.groupBy(
        "id_cliente",
        col("kind").alias("from_kind"),
        when(has_followup, col("following.kind")).otherwise("end").alias("to_kind"),
    ).agg(
        count("*").alias("moves"), F.sum(when(has_followup, gap)).alias("gap_seconds")
    )

    transition_count = F.sum("moves")
    from_kind_window = Window.partitionBy("tipo_plan", "from_kind")
    return (
        per_customer.join(customers, "id_cliente", "left")
        .groupBy("tipo_plan", "from_kind", "to_kind")
        .agg(
            transition_count.alias("transitions"),
            (transition_count / F.sum(transition_count).over(from_kind_window)).alias(
                "probability"
            ),
            (F.sum("gap_seconds") / transition_count / HOUR).alias("avg_gap_hours"),
        )
    )


def support_funnel(contacts: DataFrame, within_seconds: int = WEEK) -> DataFrame:
    """Count the journeys per month that reach each funnel stage: fault, chat, call, complaint.

    A journey starts at a customer's first fault report of the day.
    """
    contacts = materialize(contacts.drop("record_id"))
    first_kind, *steps = CONTACT_KINDS
    kind = col("kind")
    started_at = col("started_at")
    stages = [
        contacts.filter(kind == first_kind)
        .groupBy("id_cliente", "kind", to_date("contact_at"))
        .agg(F.min("contact_at").alias("started_at"))
        .select("id_cliente", started_at, kind, started_at.alias("reached_at"))
    ]
    for step in steps:
        stages.append(
            _advance_journeys(stages[-1], contacts.filter(kind == step), within_seconds)
        )

    hours_to_complaint = when(
        kind == steps[-1], hours_between(started_at, "reached_at")
    )
    return (
        union_all(stages)
        .groupBy(month_start(started_at).alias("month_start"))
        .agg(
            count_if(kind == first_kind).alias("journeys"),
            *[count_if(kind == step).alias(f"reached_{step}") for step in steps],
            avg(hours_to_complaint).alias("avg_hours_to_complaint"),
        )
    )


def _advance_journeys(
    journeys: DataFrame, contacts: DataFrame, within_seconds: int
) -> DataFrame:
    """Advance each journey to its next contact in the funnel window, dropping those with none."""
    with_next_contact = with_next_event(
        journeys.drop("kind"),
        contacts,
        ["id_cliente"],
        "contact_at",
        start=col("reached_at"),
        end=add_seconds("started_at", within_seconds),
    )
    stage_cols = "event.kind", col("event.contact_at").alias("reached_at")
    return materialize(
        with_next_contact.filter(isnotnull("event")).select(
            "id_cliente", "started_at", *stage_cols
        )
    )


def fault_before_complaint(
    complaints: DataFrame, fault_reports: DataFrame, within_seconds: int = 3 * DAY
) -> DataFrame:
    """Return the customer's fault count and latest fault in each complaint's lookback window."""
    parsed_reports = with_fault_details(fault_reports)
    complaint_starts, reports = materialize_all(
        complaints.select("id_cliente", "id_reclamo", "fecha_apertura"),
        parsed_reports.select(
            "id_cliente", "timestamp", "id_log", "fault_type", "signal_dbm"
        ),
    )
    with_faults = with_events_in_range(
        complaint_starts,
        reports,
        ["id_cliente"],
        "timestamp",
        start=add_seconds("fecha_apertura", -within_seconds),
        end=col("fecha_apertura"),
        last=True,
    )
    return with_faults.select(
        "id_reclamo",
        col("events").alias("faults"),
        "last_event.id_log",
        seconds_between("last_event.timestamp", "fecha_apertura").alias("lead_seconds"),
        "last_event.fault_type",
        "last_event.signal_dbm",
    )


def calls_during_complaint(complaints: DataFrame, calls: DataFrame) -> DataFrame:
    """For each valid complaint, aggregate the calls its customer made while it was open."""
    abandoned = (col("resultado") == ABANDONED).cast("long").alias("abandoned")
    call_seconds = (col("tiempo_espera_seg") + col("tiempo_atencion_seg")).alias(
        "call_seconds"
    )
    intervals, call_metrics = materialize_all(
        complaints.select("id_cliente", "id_reclamo", "fecha_apertura", "fecha_cierre"),
        calls.select("id_cliente", "fecha_llamada", abandoned, call_seconds),
    )
    with_calls = with_events_in_range(
        intervals,
        call_metrics,
        ["id_cliente"],
        "fecha_llamada",
        start=col("fecha_apertura"),
        end=col("fecha_cierre"),
        sums=["abandoned", "call_seconds"],
        first=True,
        last=True,
    )
    return with_calls.select(
        "id_reclamo",
        col("events").alias("calls"),
        "abandoned",
        "call_seconds",
        col("first_event.fecha_llamada").alias("first_call_at"),
        col("last_event.fecha_llamada").alias("last_call_at"),
    )
