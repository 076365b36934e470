"""Access to the raw tables in a folder, and the cleaned views that most jobs use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake import filesystem, schemas
from carelake.catalogs import FAULT_EVENT
from carelake.cleaning import complaints, rules, tables
from carelake.operators.dedup import select_columns_up_to
from carelake.session import configure

TABLE_SCHEMAS = {
    **{f"{source}_raw": schema for source, schema in schemas.SOURCES.items()},
    "reclamos_cambios": schemas.COMPLAINT_CHANGES,
    "clientes_cambios": schemas.CUSTOMER_CHANGES,
    "archivos_crm": schemas.CRM_FILES,
    "archivos_regulador": schemas.REGULATOR_FILES,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in a zone, either a Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


class Lake:
    """Lazy DataFrames over the raw tables in `data_dir`, as written by the extract stage.

    Methods that take `up_to` prune all raw columns after that column. The duration is derived
    from the timestamps, so it is always included.

    `in_place` returns the same rows but shuffles only those with potentially duplicate keys. Use it
    when the result is read once and shuffled again downstream.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def has(self, name: str) -> bool:
        """Return whether the table exists in `data_dir`."""
        return filesystem.exists(self.spark, table_path(self.data_dir, name))

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise an error if it is missing."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(self.data_dir, name)
        )

    def missing_columns(self, name: str) -> set[str]:
        """Return the declared columns missing from a stored table, which `table` reads as null."""
        stored = self.spark.read.parquet(table_path(self.data_dir, name))
        return set(TABLE_SCHEMAS[name].names) - set(stored.columns)

    def raw(self, source: str) -> DataFrame:
        """Read the raw table for one of the four required sources."""
        return self.table(f"{source}_raw")

    def raw_tables(self) -> dict[str, DataFrame]:
        """Read all four required raw tables, keyed by source."""
        return {source: self.raw(source) for source in schemas.SOURCES}

    def clean_table(self, source: str, enrich_from_clean: bool = False) -> DataFrame:
        """Return a source's clean table, as published.

        Complaints are joined to raw customers, so duplicate customers cause fan-out that shows in
        the quality report. Set `enrich_from_clean` to get one row per complaint.
        """
        clean = tables.RULES[source].clean(self.raw(source))
        return (
            self.with_customers(clean, enrich_from_clean)
            if source == "reclamos"
            else clean
        )

    def with_customers(
        self, clean_complaints: DataFrame, from_clean: bool
    ) -> DataFrame:
        """Enrich complaints with attributes from either the clean or the raw customers."""
        customers = self.customers() if from_clean else self.raw("clientes")
        return complaints.enrich_customers(clean_complaints, customers)

    def clean_tables(self) -> dict[str, DataFrame]:
        """Return all four clean tables, keyed by serving name.

        The rows match `clean_table`. The serving layout requires its own shuffle, so cleaning
        shuffles as few rows as possible.
        """
        raw = self.raw_tables()
        clean = {
            source: tables.RULES[source].clean_in_place(raw[source]) for source in raw
        }
        clean["reclamos"] = self.with_customers(clean["reclamos"], from_clean=False)
        return {name: clean[source] for source, name in schemas.SERVING_NAMES.items()}

    def customers(self, in_place: bool = False) -> DataFrame:
        """Return clean customers, deduplicated by id."""
        if in_place:
            return tables.CUSTOMER_RULES.clean_in_place(self.raw("clientes"))
        return self.clean_table("clientes")

    def customer_ids(self) -> DataFrame:
        """Return only the `id_cliente` column of the clean customers."""
        return tables.clean_customer_ids(self.raw("clientes"))

    def enriched_complaints(self) -> DataFrame:
        """Return complaints as published, with one row per matching raw customer row."""
        return self.clean_table("reclamos")

    def weighted_complaints(self, up_to: str | None = None) -> DataFrame:
        """Return one row per published complaint, with its published row count in `copies`."""
        clean = complaints.COMPLAINT_RULES.clean(
            select_columns_up_to(self.raw("reclamos"), up_to)
        )
        return complaints.with_join_multiplicity(clean, self.raw("clientes"))

    def surviving_complaints(self, up_to: str | None = None) -> DataFrame:
        """Return raw complaints deduplicated by id, with no other cleaning applied."""
        return rules.survivors(select_columns_up_to(self.raw("reclamos"), up_to))

    def valid_complaints(
        self, up_to: str | None = None, in_place: bool = False
    ) -> DataFrame:
        """Return closed complaints with valid timestamps, deduplicated by id."""
        return complaints.valid_complaints(
            select_columns_up_to(self.raw("reclamos"), up_to), in_place
        )

    def valid_and_open_complaints(self, up_to: str | None = None) -> DataFrame:
        """Return valid complaints plus open ones, which have a null `fecha_cierre`."""
        return complaints.valid_and_open_complaints(
            select_columns_up_to(self.raw("reclamos"), up_to)
        )

    def app_logs(self, in_place: bool = False) -> DataFrame:
        """Return clean app events, deduplicated by id."""
        if in_place:
            return tables.clean_stored_app_events(self.raw("logs_app"))
        return self.app_events()

    def app_events(self, *event_types: str) -> DataFrame:
        """Return clean app events of the given types, or of all types if none are given."""
        return tables.clean_app_events(self.raw("logs_app"), *event_types)

    def app_logs_with_copies(self) -> DataFrame:
        """Return clean app events with duplicates, avoiding a shuffle when they are harmless."""
        return tables.APP_LOG_RULES.clean_rows(self.raw("logs_app"))

    def fault_reports(self) -> DataFrame:
        """Return the faults that customers reported in the app."""
        return self.app_events(FAULT_EVENT)

    def calls(self) -> DataFrame:
        """Return clean calls, deduplicated by id. The customer id and timestamp may be null."""
        return tables.clean_call_records(self.raw("call_center"))
