"""Identity resolution: cluster accounts that share an identifier, directly or transitively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    trim,
    when,
    zeroifnull,
)

from carelake.catalogs import PLACEHOLDERS
from carelake.functions.text import normalize_text
from carelake.operators.graphs import connected_components
from carelake.operators.joins import lookup_join
from carelake.session import materialize


def _tag_identifier(column: str) -> Column:
    """Prefix the value with its column name so a phone number never matches a national ID."""
    value = normalize_text(column) if column == "email" else trim(column)
    return when(~value.isin("", PLACEHOLDERS[column]), concat(lit(f"{column}:"), value))


def with_person_ids(customers: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each account with `extra_cols` and `person_id`, its connected component's minimum ID.

    Accounts that share an identifier are linked to the minimum ID among them rather than pairwise.
    """
    accounts = materialize(customers.select("id_cliente", *extra_cols, *PLACEHOLDERS))
    identifiers = explode(array(*map(_tag_identifier, PLACEHOLDERS))).alias(
        "identifier"
    )
    account_identifiers = accounts.select(
        col("id_cliente").alias("node"), identifiers
    ).filter(isnotnull("identifier"))
    shared_identifiers = (
        account_identifiers.groupBy("identifier")
        .agg(F.min("node").alias("other"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    components = connected_components(
        lookup_join(account_identifiers, shared_identifiers, "identifier", "inner")
    )
    clustered = accounts.join(
        components.withColumnRenamed("node", "id_cliente"), "id_cliente", "left"
    )
    person_id = coalesce("component", "id_cliente").alias("person_id")
    return clustered.select("id_cliente", *extra_cols, person_id)


def identity_clusters(customers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Return each account with its `person_id` and that person's account and complaint counts."""
    accounts = with_person_ids(customers)
    person_stats = (
        accounts.join(complaints.groupBy("id_cliente").count(), "id_cliente", "left")
        .groupBy("person_id")
        .agg(
            count("*").alias("accounts"),
            zeroifnull(F.sum("count")).alias("person_complaints"),
        )
    )
    return lookup_join(accounts, person_stats, "person_id")
