"""Audits that tell source owners which keys and fields to repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    trim,
    upper,
    when,
)

from carelake.cleaning.complaints import VALID, classify_complaints
from carelake.functions.text import concat_matching_names
from carelake.operators.joins import lookup_join, skew_aware_semi_join
from carelake.operators.rows import nan_to_null, union_all
from carelake.operators.sampling import sample_n
from carelake.quality.checks import AUDIT_SAMPLE_SIZE


def find_conflicting_duplicates(raw_df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key's row count (`copies`), distinct `versions` and differing columns."""

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    duplicate_keys = raw_df.groupBy(key).count().filter(col("count") > 1)
    versions = (
        skew_aware_semi_join(nan_to_null(raw_df), duplicate_keys, key)
        .groupBy(*raw_df.columns)
        .agg(count("*").alias("copies"))
    )
    differing_cols = concat_matching_names(
        {name: has_conflict(name) for name in raw_df.columns if name != key}
    )
    return versions.groupBy(col(key).alias("row_key")).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        differing_cols.alias("differing_columns"),
    )


def _with_customer_exists_flag(
    rows: DataFrame, key: str, customers: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean `flag` column indicating whether `key` matches a customer id."""
    ids = customers.select(
        col("id_cliente").alias(key), lit(True).alias(flag)
    ).distinct()
    return lookup_join(rows, ids, key).fillna({flag: False})


def orphan_customer_ids(
    complaints: DataFrame,
    app_logs: DataFrame,
    calls: DataFrame,
    customers: DataFrame,
    raw_customers: DataFrame,
) -> DataFrame:
    """Return referenced ids missing from the clean customers, with record counts and a `cause`.

    The likely cause is `dropped` (removed by cleaning), `mistyped` (case or padding) or `unknown`.
    """
    sources = {"complaints": complaints, "app_events": app_logs, "calls": calls}
    orphans = (
        union_all(
            df.select("id_cliente", lit(name).alias("use"))
            for name, df in sources.items()
        )
        .filter(col("id_cliente") != "")
        .groupBy("id_cliente")
        .agg(*[count_if(col("use") == name).alias(name) for name in sources])
        .transform(_with_customer_exists_flag, "id_cliente", customers, "is_known")
        .filter(~col("is_known"))
        .withColumn("repaired_id", upper(trim("id_cliente")))
        .transform(
            _with_customer_exists_flag, "id_cliente", raw_customers, "was_landed"
        )
        .transform(
            _with_customer_exists_flag, "repaired_id", customers, "is_repairable"
        )
    )
    cause = when(col("was_landed"), "dropped").when(col("is_repairable"), "mistyped")
    return orphans.select(
        "id_cliente", *sources, cause.otherwise("unknown").alias("cause")
    )


def audit_sample(
    complaints: DataFrame,
    customers: DataFrame,
    size: int = AUDIT_SAMPLE_SIZE,
    seed: int = 42,
) -> DataFrame:
    """Return the published complaints sampled by the referential check, with orphans flagged.

    Each of a complaint's `copies` counts toward the sample size. Duplicates are adjacent in the
    sort order, so only the first `size` complaints need to be exploded.
    """
    output_cols = ["id_reclamo", "id_cliente", "tipo_reclamo", "duracion_horas"]
    candidates = sample_n(
        complaints.select(*output_cols, "copies"), "id_reclamo", size, seed
    )
    copy_index = explode(sequence(lit(1), least("copies", lit(size))))
    sample = sample_n(
        candidates.select(*output_cols, copy_index.alias("copy")),
        "id_reclamo",
        size,
        seed,
    )
    is_orphan = (col("id_cliente") != "") & ~col("is_known")
    flagged = _with_customer_exists_flag(sample, "id_cliente", customers, "is_known")
    return flagged.select("sample_position", *output_cols, is_orphan.alias("orphan"))


def derived_field_audit(deduplicated_df: DataFrame) -> DataFrame:
    """Compare agent-entered durations and first-contact flags with derived values, per channel."""
    entered_hours = col("typed_hours")
    hours = col("duracion_horas")
    entered_flag = col("typed_flag")
    flag = col("resuelto_primer_contacto")
    entered_df = deduplicated_df.withColumns(
        {"typed_hours": when(hours > 0, hours), "typed_flag": flag}
    )
    return (
        classify_complaints(entered_df)
        .filter(col("standing") == VALID)
        .groupBy("canal_ingreso")
        .agg(
            count("*").alias("complaints"),
            count_if(entered_hours.isNull()).alias("duration_unusable"),
            count_if(entered_hours < hours).alias("understated"),
            avg(F.abs(entered_hours - hours)).alias("mean_abs_error_hours"),
            count_if(entered_flag.isNull() | flag.isNull()).alias("flag_unknown"),
            count_if(entered_flag & ~flag).alias("flag_overclaimed"),
            count_if(~entered_flag & flag).alias("flag_underclaimed"),
        )
    )
