"""The cleaning steps shared by all sources: deduplicate, validate and standardise."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from carelake.operators.dedup import select_columns_up_to, dedup_by_key, except_all
from carelake.operators.joins import skew_aware_semi_join
from carelake.operators.rows import nan_to_null, union_all
from carelake.session import materialize
from carelake.sketches.bloom import split_duplicate_candidates

# Rejection reasons, in order of precedence. Only the first match is reported.
DUPLICATES = "duplicates"
MISSING_REQUIRED = "missing_required"
BAD_TIME = "bad_time"
BAD_DURATION = "bad_duration"
REJECTION_REASONS = (MISSING_REQUIRED, BAD_TIME, BAD_DURATION)

Step = Callable[[DataFrame], DataFrame]


def survivors(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows by key (the first column). This runs before validation."""
    return dedup_by_key(nan_to_null(raw), raw.columns[:1])


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one source, used to derive its clean rows, quarantine and counts.

    `assess` adds a `reason` column to the deduplicated rows (null for valid rows) and must not read
    columns after `assessed_up_to`. `standardise` converts validated rows to their clean form.
    """

    assess: Step
    standardise: Step
    assessed_up_to: str

    def clean(self, raw: DataFrame) -> DataFrame:
        """Deduplicate, drop invalid rows and standardise the rest."""
        return self.clean_rows(survivors(raw))

    def clean_in_place(self, raw: DataFrame) -> DataFrame:
        """Like `clean` for a stored table, but shuffle only rows that may have a duplicate key.

        Useful when full rows are later shuffled by a different key.
        """
        unique, candidates = split_duplicate_candidates(raw, raw.columns[0])
        return self.clean_rows(nan_to_null(unique).unionByName(survivors(candidates)))

    def clean_and_count(self, raw: DataFrame, observation: Observation) -> DataFrame:
        """Like `clean`, but also observe `rows_kept` and the validation failures per reason.

        Write the result without another shuffle: a retried task is counted exactly once only in
        the final stage of a job.
        """
        assessed = self.assess(survivors(raw)).observe(observation, *_outcome_counts())
        return self.standardise(assessed.filter(isnull("reason")))

    def clean_rows(self, rows: DataFrame) -> DataFrame:
        """Validate and standardise rows without deduplicating, so it also works on streams."""
        return self.standardise(self.assess(rows).filter(isnull("reason")))

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows that `clean` drops, with all their columns and a `reason`."""
        candidates = materialize(nan_to_null(self._suspects(raw)))
        deduplicated = survivors(candidates)
        duplicates = except_all(candidates, deduplicated).withColumn(
            "reason", lit(DUPLICATES)
        )
        invalid = self.assess(deduplicated).filter(isnotnull("reason"))
        return duplicates.unionByName(invalid.select(*duplicates.columns))

    def _suspects(self, raw: DataFrame) -> DataFrame:
        """Return the few rows whose key (the first column) has duplicates or an invalid row."""
        key = raw.columns[0]
        flagged_keys = (
            self.assess(raw)
            .groupBy(key)
            .agg(count("*").alias("count"), count("reason").alias("unsound"))
            .filter((col("count") > 1) | (col("unsound") > 0))
        )
        return skew_aware_semi_join(raw, flagged_keys, key)

    def funnel(self, raw: DataFrame) -> DataFrame:
        """Return one row of dry-run counts: `rows_in`, rows dropped per reason and `rows_kept`."""
        input_count = raw.agg(count("*").alias("rows_in"))
        validation_counts = self.assess(
            survivors(select_columns_up_to(raw, self.assessed_up_to))
        ).agg(count("*").alias("survivors"), *_outcome_counts())
        return union_all([input_count, validation_counts]).agg(
            F.sum("rows_in").alias("rows_in"),
            (F.sum("rows_in") - F.sum("survivors")).alias(DUPLICATES),
            *[F.sum(name).alias(name) for name in (*REJECTION_REASONS, "rows_kept")],
        )


def _outcome_counts() -> list[Column]:
    dropped = [
        count_if(col("reason") == reason).alias(reason) for reason in REJECTION_REASONS
    ]
    return [*dropped, count_if(isnull("reason")).alias("rows_kept")]
