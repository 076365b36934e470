"""Report entry points, each run against a directory of raw tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics import (
    app_usage,
    call_centre,
    customers,
    dashboards,
    headline,
    identity,
    journeys,
    market,
    name_matching,
    outages,
    repeats,
    satisfaction,
    workload,
)
from carelake.catalogs import (
    AS_OF,
    CHAT_EVENT,
    DEADLINE_WORKING_DAYS,
    FAULT_EVENT,
    PAYMENT_EVENT,
    REPORT_PERIOD,
)
from carelake.lake import Lake
from carelake.session import repartition_small_scan, unique_scratch_path
from carelake.sinks.layout import layout_by_key
from carelake.sinks.stored_table import StoredTable
from carelake.sources import regulator
from carelake.sources.delivery import Delivery


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs for published complaints, with the top three channels by volume."""
    return headline.kpi_summary(Lake(spark, data_dir).weighted_complaints())


def kpi_by_channel_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly complaint volume and service KPIs by channel and region."""
    return dashboards.kpis_by_channel_region_month(
        Lake(spark, data_dir).valid_complaints()
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube of service KPIs by complaint type, channel and plan."""
    lake = Lake(spark, data_dir)
    return dashboards.kpi_cube(lake.valid_complaints(), lake.customers())


def kpi_rolling_daily(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORT_PERIOD
) -> DataFrame:
    """Compute rolling 28-day service KPIs per channel and day."""
    return dashboards.rolling_kpis(Lake(spark, data_dir).valid_complaints(), period)


def ttr_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in time to resolution into speed and type-mix effects."""
    complaints = Lake(spark, data_dir).valid_complaints(up_to="tipo_reclamo")
    return dashboards.ttr_change_breakdown(complaints)


def top_complainers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by complaint count in each region, for retention teams."""
    lake = Lake(spark, data_dir)
    return dashboards.top_complainers(lake.valid_complaints(), lake.customers())


def ttr_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact time-to-resolution percentiles by complaint type and escalation count."""
    complaints = Lake(spark, data_dir).valid_complaints(up_to="num_reescalamientos")
    return workload.ttr_percentiles(complaints)


def backlog_daily(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORT_PERIOD
) -> DataFrame:
    """Compute the end-of-day backlog per region, including complaints that are still open."""
    complaints = Lake(spark, data_dir).valid_and_open_complaints(up_to="region")
    return workload.daily_backlog(complaints, period)


def resolution_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the share of complaints still unresolved, by type and age in days."""
    complaints = Lake(spark, data_dir).valid_and_open_complaints(up_to="tipo_reclamo")
    return workload.resolution_survival(complaints, as_of)


def deadline_compliance(
    spark: SparkSession,
    data_dir: str,
    working_days: int = DEADLINE_WORKING_DAYS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Measure compliance with a working-day deadline. Overdue open complaints count as missed."""
    complaints = Lake(spark, data_dir).valid_and_open_complaints(up_to="tipo_reclamo")
    return workload.deadline_compliance(complaints, working_days, as_of)


def complaint_spike_days(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORT_PERIOD
) -> DataFrame:
    """Find days when a region's complaint volume spiked above its trailing baseline."""
    complaints = Lake(spark, data_dir).valid_and_open_complaints(up_to="region")
    return workload.spike_days(complaints, period)


def repeat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each complaint's repeats (same customer and type) within a week of closing."""
    return repeats.repeat_complaints(Lake(spark, data_dir).valid_complaints())


def repeat_complaint_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-to-end time to resolution, from each complaint to its last repeat's close."""
    complaints = Lake(spark, data_dir).valid_complaints(up_to="tipo_reclamo")
    return repeats.repeat_chains(complaints)


def double_filed_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate complaints filed while the same issue was unresolved, for agents to merge."""
    complaints = Lake(spark, data_dir).valid_and_open_complaints(up_to="canal_ingreso")
    return repeats.find_duplicate_filings(complaints)


def complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods in which each customer had an unresolved complaint."""
    complaints = Lake(spark, data_dir).valid_complaints(up_to="tipo_reclamo")
    return repeats.complaint_episodes(complaints)


def csat_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CSAT, raked by channel and type to correct for non-response bias."""
    return satisfaction.raked_satisfaction(Lake(spark, data_dir).valid_complaints())


def csat_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of duration, escalations and reopening on CSAT per complaint type."""
    return satisfaction.satisfaction_effects(Lake(spark, data_dir).valid_complaints())


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare call-centre agents on volume, wait time, talk time and outcomes."""
    return call_centre.agent_scorecard(Lake(spark, data_dir).calls())


def call_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call load and service level by hour of the week, for shift planning."""
    return call_centre.load_by_hour_of_week(Lake(spark, data_dir).calls())


def call_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peaks in concurrent calls and queued callers, for capacity planning."""
    return call_centre.concurrency_peaks(Lake(spark, data_dir).calls())


def callback_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how each abandoned or callback call was followed up."""
    return call_centre.callback_followup(Lake(spark, data_dir).calls())


def app_fault_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fault types and signal strength per district to locate weak coverage."""
    lake = Lake(spark, data_dir)
    return app_usage.fault_hotspots(lake.fault_reports(), lake.customers())


def app_release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app version's fault report rate with the previous version's."""
    return app_usage.release_health(Lake(spark, data_dir).app_logs())


def app_payments_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate in-app bill payments by month and plan."""
    lake = Lake(spark, data_dir)
    return app_usage.monthly_payments(lake.app_events(PAYMENT_EVENT), lake.customers())


def app_retention_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute monthly app retention by first-use cohort."""
    return app_usage.retention_cohorts(
        Lake(spark, data_dir).app_logs_with_copies(), as_of
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer from complaints, calls and app usage."""
    lake = Lake(spark, data_dir)
    return customers.customer_profiles(
        lake.customers(),
        lake.valid_and_open_complaints(),
        lake.calls(),
        lake.app_logs(),
    )


def customers_with_open_complaints(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a follow-up contact list of customers with an open complaint."""
    lake = Lake(spark, data_dir)
    complaints = lake.valid_and_open_complaints(up_to="fecha_cierre")
    return customers.filter_customers_with_open_complaints(
        lake.customers(), complaints, as_of
    )


def signup_cohort_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report complaint rates and first-90-day complainants by sign-up month and plan."""
    lake = Lake(spark, data_dir)
    complaints = lake.valid_and_open_complaints(up_to="fecha_cierre")
    return customers.signup_cohorts(lake.customers(), complaints)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into persons by shared identifiers, with each person's complaints."""
    lake = Lake(spark, data_dir)
    complaints = lake.valid_complaints(up_to="fecha_cierre")
    return identity.identity_clusters(lake.customers(), complaints)


def customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match likely duplicate accounts on name and location, with a match confidence."""
    return name_matching.match_names(Lake(spark, data_dir).customers())


def _load_support_contacts(lake: Lake) -> DataFrame:
    app_events = lake.app_events(FAULT_EVENT, CHAT_EVENT)
    complaints = lake.valid_and_open_complaints(up_to="fecha_cierre")
    return journeys.support_contacts(app_events, lake.calls(), complaints)


def customer_timeline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the support contact timeline, sorted for lookups by customer."""
    timeline = journeys.contact_timeline(_load_support_contacts(Lake(spark, data_dir)))
    path = out_dir or unique_scratch_path(spark, "timeline")
    table = StoredTable(spark, path, layout_by_key("id_cliente", "contact_no"))
    table.replace(timeline)
    return table.read()


def contact_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transitions from each kind of support contact to the next, by plan."""
    lake = Lake(spark, data_dir)
    return journeys.contact_transitions(_load_support_contacts(lake), lake.customers())


def support_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from fault report to chat, call and formal complaint."""
    return journeys.support_funnel(_load_support_contacts(Lake(spark, data_dir)))


def fault_before_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed early warnings: the last fault report in the three days before each complaint."""
    lake = Lake(spark, data_dir)
    complaints = lake.valid_complaints(up_to="fecha_cierre")
    return journeys.fault_before_complaint(complaints, lake.fault_reports())


def calls_during_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer effort from the calls made while each complaint was unresolved."""
    lake = Lake(spark, data_dir)
    complaints = lake.valid_complaints(up_to="fecha_cierre")
    return journeys.calls_during_complaint(complaints, lake.calls())


def outage_affected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers who contacted support in each network incident, for apologies and credits."""
    lake = Lake(spark, data_dir)
    activity = outages.hourly_activity(_load_support_contacts(lake), lake.customers())
    return outages.affected_customers(outages.find_incidents(activity), activity)


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect network incidents from concurrent regional spikes in faults, calls and complaints."""
    return outages.incident_summary(outage_affected_customers(spark, data_dir))


def regulator_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare operators on complaints filed and upheld per month."""
    reports = regulator.parse_reports(
        repartition_small_scan(Delivery(spark, data_dir).regulator_files())
    )
    return market.operator_benchmark(
        regulator.extract_report_records(reports, market.REPORT_COLUMNS)
    )
