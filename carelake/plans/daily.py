"""The nightly job: turn delivered files into published, validated tables and a daily summary.

Scheduling is left to the caller. The warehouse directory layout is:

    raw/  clean/  serving/    the three zones, overwritten by every run
    runs/<date>/              stage reports, quality report, KPIs and summary for that date
    journal/                  one small file per completed or failed stage
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carelake import filesystem
from carelake.catalogs import AS_OF, MINIMUM_ROWS
from carelake.lake import table_path
from carelake.operators.rows import union_all
from carelake.plans.extract import extract_sources
from carelake.plans.publish import publish_clean_zone
from carelake.plans.transform import transform_all
from carelake.plans.validate import KPI_TABLE, REPORT_TABLE, validate_serving_zone
from carelake.quality.report import quality_verdict, status_counts
from carelake.schemas import SERVING_NAMES
from carelake.session import unique_scratch_path
from carelake.sinks.files import overwrite_parquet

log = logging.getLogger(__name__)

STAGES = ("extract", "transform", "publish", "validate", "summarise")
LANDING_TABLE = "landed_sources"
CLEANING_TABLE = "cleaning_counts"
LOAD_TABLE = "load_verification"
SUMMARY_TABLE = "run_summary"


class StageError(RuntimeError):
    """A stage failed on every attempt, so the downstream stages were skipped."""


@dataclass
class DailyRun:
    """A daily pipeline run. `as_of` is the logical current time and determines the run date."""

    spark: SparkSession
    delivery_dir: str
    warehouse_dir: str
    as_of: datetime = AS_OF
    minimums: Mapping[str, int] = field(default_factory=MINIMUM_ROWS.copy)
    retry_delay_seconds: float = 0

    @property
    def run_date(self) -> date:
        """The logical date under which this run's reports are stored."""
        return self.as_of.date()

    @property
    def report_dir(self) -> str:
        """The report directory for this run date."""
        return self._zone(f"runs/{self.run_date}")

    def extract(self) -> DataFrame:
        """Land the delivered files in the raw zone."""
        landing_report = extract_sources(
            self.spark, self.delivery_dir, self._zone("raw")
        )
        return self._file_report(landing_report, LANDING_TABLE)

    def transform(self) -> DataFrame:
        """Clean the raw tables and write them to the clean zone."""
        counts = transform_all(self.spark, self._zone("raw"), self._zone("clean"))
        return self._file_report(counts, CLEANING_TABLE)

    def publish(self) -> DataFrame:
        """Overwrite the serving tables with data from the clean zone."""
        clean_dir = self._zone("clean")
        serving_dir = self._zone("serving")
        verification = publish_clean_zone(
            self.spark, clean_dir, serving_dir, self.minimums
        )
        return self._file_report(verification, LOAD_TABLE)

    def validate(self) -> DataFrame:
        """Run data quality checks on the serving tables and compute their KPIs."""
        return validate_serving_zone(
            self.spark,
            self._zone("serving"),
            self.report_dir,
            self.as_of,
            self.minimums,
        )

    def run_stage(self, stage: str) -> DataFrame:
        """Run one of the `STAGES`. Stages share only files, so each can run independently."""
        log.info("%s: starting %s", self.run_date, stage)
        return getattr(self, stage)()

    def succeeded(self) -> bool:
        """Return whether the quality report for this run date has no failed checks."""
        return quality_verdict(self._report_table(REPORT_TABLE)).first().success

    def run(self) -> DataFrame:
        """Run the stages and return the summary. Failed quality checks do not stop the run.

        An interrupted run for the same date resumes from its first unfinished stage. A completed
        run restarts from the beginning, so it picks up corrected files.
        """
        finished = self._finished_stages()
        if len(finished) == len(STAGES):
            finished = []
        for stage in STAGES[len(finished) :]:
            try:
                result = self._run_with_retry(stage)
            except Exception as error:
                self._record(finished, failed=stage)
                raise StageError(
                    f"{stage} failed twice; later stages were skipped"
                ) from error
            finished.append(stage)
            self._record(finished)
        return result

    def summarise(self) -> DataFrame:
        """Write the run summary: row and check counts per table, KPIs and overall status."""
        cleaning_report = self._report_table(CLEANING_TABLE).replace(
            SERVING_NAMES, subset=["table_name"]
        )
        load_report = self._report_table(LOAD_TABLE)
        quality_report = self._report_table(REPORT_TABLE)
        kpis = self._report_table(KPI_TABLE).first()

        count_cols = ["landed_rows", "published_rows", "checks", "warned", "failed"]
        table_counts = union_all(
            [
                cleaning_report.select(
                    "table_name", col("rows_in").alias("landed_rows")
                ),
                load_report.select(
                    "table_name", col("row_count").alias("published_rows")
                ),
                quality_report.groupBy("table_name").agg(*status_counts()),
            ]
        )
        summary = (
            table_counts.groupBy("table_name")
            .agg(*[F.max(name).alias(name) for name in count_cols])
            .select(
                "table_name",
                lit(self.run_date).alias("run_date"),
                *count_cols,
                *[
                    lit(kpis[name] if kpis else 0.0).alias(name)
                    for name in ("ttr_hours", "fcr_pct", "csat_avg")
                ],
                (F.sum("failed").over(Window.partitionBy()) == 0).alias("success"),
            )
        )
        return self._file_report(summary, SUMMARY_TABLE)

    def _run_with_retry(self, stage: str) -> DataFrame:
        try:
            return self.run_stage(stage)
        except Exception:
            log.exception("%s: %s failed, trying once more", self.run_date, stage)
            time.sleep(self.retry_delay_seconds)
            return self.run_stage(stage)

    def _file_report(self, df: DataFrame, name: str) -> DataFrame:
        """Write a report as a single Parquet file, since it has only one row per table."""
        return overwrite_parquet(df.repartition(1), table_path(self.report_dir, name))

    def _report_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.report_dir, name))

    def _finished_stages(self) -> list[str]:
        """Return the finished stages from the latest journal entry if it matches this run date.

        All runs share the same zones, so earlier entries are stale.
        """
        journal_dir = self._zone("journal")
        entries = filesystem.list_names(self.spark, journal_dir)
        if not entries:
            return []
        latest = json.loads(
            filesystem.read_text(self.spark, f"{journal_dir}/{entries[-1]}")
        )
        return latest["finished"] if latest["run_date"] == str(self.run_date) else []

    def _record(self, finished: list[str], failed: str | None = None) -> None:
        journal_dir = self._zone("journal")
        entry_number = len(filesystem.list_names(self.spark, journal_dir))
        entry = {"run_date": str(self.run_date), "finished": finished, "failed": failed}
        filesystem.create_text(
            self.spark, f"{journal_dir}/{entry_number:08d}.json", json.dumps(entry)
        )

    def _zone(self, name: str) -> str:
        return f"{self.warehouse_dir}/{name}"


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the full nightly job on the delivery in `data_dir`, using `out_dir` as the warehouse."""
    return DailyRun(
        spark, data_dir, out_dir or unique_scratch_path(spark, "warehouse"), as_of
    ).run()
