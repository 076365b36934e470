"""Tests for name matching and outage detection on injected or held-out cases. All people are fictional."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from carelake import schemas
from carelake.analytics import name_matching, outages, queries
from carelake.analytics.name_matching import match_names
from carelake.lake import Lake
from tests.made_up import app_log, call, customer, make_dataframe, write_lake
from tests.support import assert_same_rows, run_sql_definition, records, rows, supplied


def test_name_variants_are_matched_and_classified(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("acdegilmnoprtu", k=9)) for _ in range(3000)]
    background = [
        customer(f"X{n}", nombre=" ".join(words[n::1000])) for n in range(1000)
    ]
    background += [
        customer(f"Y{n}", nombre=f"{words[n]} {words[-n]} Corequez")
        for n in range(1, 21)
    ]
    background += [customer(f"Z{n}", nombre="Cliente Sin Nombre") for n in range(500)]
    names = {
        "A0": "Narícar Elavuín Corequez",
        "A1": ' NARICAR "Tiko" ELAVUIN COREQUEZ\nsegundo titular',
        "A2": "Elavuín Corequez, Narícar",
        "A3": "Narícar Elabuín Corequez, nota: llamar " + "de noche " * 500,
        "A4": "Narícar Elavuín Coreqeuz",
        "A5": "Narícar Elavuín",
        "B0": "Ulosa Miriñuez Dalomuín",
        "B1": "Ulosa Miriñuez Tavurueda",
        "B2": "Ulosa Miriñuez",
        "E0": "",
        "E1": "",
    }
    injected = [customer(id_cliente, nombre=name) for id_cliente, name in names.items()]
    linked = [
        customer(id_cliente, nombre="Zenésio Garomález", dni="01")
        for id_cliente in ("D0", "D1")
    ]

    matches = match_names(
        make_dataframe(spark, background + injected + linked, schemas.CUSTOMERS)
    )

    differences = ["none", "reordered", "misspelt", "misspelt", "shortened"]
    expected = [
        (f"A{n}", "A0", difference) for n, difference in enumerate(differences, 1)
    ]
    columns = "id_cliente", "matched_id", "difference"
    assert_same_rows(matches.filter("confidence > 0.5").select(*columns), expected)
    ambiguous = [("B2", "B0", "shortened"), ("B2", "B1", "shortened")]
    assert_same_rows(matches.filter("confidence <= 0.5").select(*columns), ambiguous)


def test_name_matching_recovers_identity_clusters_without_identifiers(spark):
    data_dir = supplied("sf0.01")
    clusters = rows(
        run_sql_definition("customer_identity_clusters", data_dir).select(
            ["id_cliente", "person_id"]
        )
    )
    null_identifiers = dict.fromkeys(
        ("dni", "telefono", "email"), lit(None).cast("string")
    )

    matches = match_names(
        Lake(spark, data_dir).customers().withColumns(null_identifiers)
    )

    matched_ids = dict(rows(matches.groupBy("id_cliente").agg(F.min("matched_id"))))
    true_pairs = [
        (account, person) for account, person in clusters if account != person
    ]
    true_positives = sum(
        matched_ids.get(a, a) == matched_ids.get(b, b) for a, b in true_pairs
    )
    assert true_positives >= 0.9 * len(true_pairs) and true_positives >= 0.7 * len(
        matched_ids
    )


def test_name_matches_never_share_an_identity_cluster(spark, awkward_dir, empty_dir):
    for data_dir, min_matches in (
        (supplied("sf0.01"), 50),
        (awkward_dir, 0),
        (empty_dir, 0),
    ):
        clusters = run_sql_definition("customer_identity_clusters", data_dir)
        person_ids = dict(rows(clusters.select(["id_cliente", "person_id"])))
        matches = records(queries.customer_fuzzy_match(spark, data_dir))
        assert len(matches) >= min_matches
        for match in matches:
            assert person_ids[match["id_cliente"]] != person_ids[match["matched_id"]]
            assert match["chance"] <= 1e-5 and 0 < match["confidence"] <= 1


@pytest.mark.parametrize("population", [3000, 60_000])
def test_injected_variants_are_matched_across_population_sizes(
    spark, tmp_path, population
):
    rng = random.Random(3)
    words = ["".join(rng.choices("acdegilmnoprtu", k=8)) for _ in range(400)]
    names = [rng.sample(words, 3) for _ in range(population)]
    mutations = [
        lambda a, b, c: [a, b, c[1:]],
        lambda a, b, c: [a, b],
        lambda a, b, c: [c, a, b],
    ]
    variants = [mutations[n % 3](*names[n]) for n in range(150)]
    accounts = [
        customer(f"{prefix}{n:05d}", nombre=" ".join(name), departamento=f"D{n % 40}")
        for prefix, name_list in (("A", names), ("B", variants))
        for n, name in enumerate(name_list)
    ]

    matches = queries.customer_fuzzy_match(
        spark, write_lake(tmp_path, clientes_raw=accounts)
    )

    pairs = rows(matches.select("id_cliente", "matched_id", "difference"))
    counts = Counter(
        difference
        for left_id, right_id, difference in pairs
        if left_id[1:] == right_id[1:]
    )
    assert all(
        counts[difference] >= 47
        for difference in ("misspelt", "shortened", "reordered")
    )


def test_names_are_materialized_once_and_location_counts_exclude_blank_names(spark):
    background = [
        customer(f"X{n}", nombre="Cliente", departamento="Lejos") for n in range(96)
    ]
    injected = [
        customer(f"A{n}", nombre=name)
        for n, name in enumerate(["Ulosa", "Ulosa", "", "7"])
    ]
    customers = make_dataframe(spark, background + injected, schemas.CUSTOMERS)

    with mock.patch.object(
        name_matching, "materialize", wraps=name_matching.materialize
    ) as spy:
        matches = match_names(customers, max_chance=1).filter("nombre = 'Ulosa'")

    materialized = [mock_call.args[0] for mock_call in spy.call_args_list]
    assert (
        sum(df.count() for df in materialized if "nombre" in df.schema.simpleString())
        == 100
    )
    actual = matches.select("id_cliente", "matched_id", "shared_place", "chance")
    assert_same_rows(actual, [("A1", "A0", "district", 0.5 / 100 * 2 / 100)])


def test_names_of_any_length_are_matched(spark):
    long_word = "corequez" * 8
    many_words = [letter * 5 for letter in "acdefghijk"]
    background = [
        customer(f"X{n}", nombre="Cliente", departamento="Lejos") for n in range(2000)
    ]
    names = [
        *[long_word] * 10,
        long_word[1:],
        "Ulosa",
        "Ulosa",
        *map(" ".join, (many_words, many_words[:-1])),
    ]
    injected = [customer(f"A{n:02d}", nombre=name) for n, name in enumerate(names)]

    matches = match_names(
        make_dataframe(spark, background + injected, schemas.CUSTOMERS), max_chance=1e-4
    )

    assert rows(matches.select("id_cliente", "matched_id", "difference"))[-3:] == [
        ("A10", "A00", "misspelt"),
        ("A12", "A11", "none"),
        ("A14", "A13", "shortened"),
    ]


def test_outage_is_detected_in_region_with_sparse_activity(spark, tmp_path):
    rng = random.Random(2)
    start = datetime(2025, 1, 6)
    timestamps = [start + timedelta(hours=rng.randrange(24 * 140)) for _ in range(300)]
    timestamps += [outage_start := datetime(2025, 3, 12, 22)] * 8
    contacts = [(f"C{n}", str(ts)) for n, ts in enumerate(timestamps)]
    data_dir = write_lake(
        tmp_path,
        clientes_raw=[customer(customer_id) for customer_id, _ in contacts],
        logs_app_raw=[
            app_log(customer_id, id_cliente=customer_id, timestamp=ts)
            for customer_id, ts in contacts[::2]
        ],
        call_center_raw=[
            call(customer_id, id_cliente=customer_id, fecha_llamada=ts)
            for customer_id, ts in contacts[1::2]
        ],
    )
    assert rows(queries.outage_incidents(spark, data_dir).select("started_at")) == [
        (outage_start,)
    ]


def test_injected_outage_is_the_only_incident(spark):
    rng = random.Random(9)
    start = datetime(2025, 1, 6)
    kinds = ("fault", "call", "complaint")
    customers = [
        customer(f"{region}{n}", region=region) for region in "NS" for n in range(400)
    ]

    def make_contacts(
        ids: list[str], window_start: datetime, hours: int, allowed_kinds=kinds
    ) -> list[tuple]:
        timestamps = [
            window_start + timedelta(seconds=rng.randrange(hours * 3600)) for _ in ids
        ]
        return [(c, ts, rng.choice(allowed_kinds)) for c, ts in zip(ids, timestamps)]

    def sample_customer_ids(count: int, regions: str = "NS") -> list[str]:
        return [f"{rng.choice(regions)}{rng.randrange(400)}" for _ in range(count)]

    contacts = make_contacts(sample_customer_ids(8000), start, 24 * 140)
    for week in range(20):
        contacts += make_contacts(
            sample_customer_ids(60), start + timedelta(weeks=week, hours=9), 1
        )
    contacts += make_contacts(["S1"] * 500, datetime(2025, 2, 1, 3), 2)
    contacts += make_contacts(
        sample_customer_ids(80, "S"), datetime(2025, 4, 2, 15), 1, ["call"]
    )
    contacts += make_contacts(
        [f"unknown{n}" for n in range(90)], datetime(2025, 4, 9, 15), 1
    )
    outage_start = datetime(2025, 3, 12, 22)
    outage_end = datetime(2025, 3, 13, 1)
    contacts += make_contacts(sample_customer_ids(120, "N"), outage_start, 3)

    activity = outages.hourly_activity(
        make_dataframe(
            spark, contacts, "id_cliente string, contact_at timestamp, kind string"
        ),
        make_dataframe(spark, customers, schemas.CUSTOMERS),
    )
    affected = outages.affected_customers(outages.find_incidents(activity), activity)

    outage_contacts = [
        row
        for row in contacts
        if row[0].startswith("N") and outage_start <= row[1] < outage_end
    ]
    kind_counts = Counter(kind for *_, kind in outage_contacts)
    expected = (
        "N",
        outage_start,
        outage_end,
        len({row[0] for row in outage_contacts}),
        *[kind_counts[k] for k in kinds],
    )
    assert_same_rows(outages.incident_summary(affected).drop("score"), [expected])


def test_empty_tables_have_no_incidents(spark, empty_dir):
    assert queries.outage_affected_customers(spark, empty_dir).isEmpty()


def test_incidents_within_a_region_never_overlap(spark):
    data_dir = supplied("sf0.1")
    incidents = sorted(rows(queries.outage_incidents(spark, data_dir)))
    assert len(incidents) > 5
    for (region, _, end, *_), (next_region, next_start, *_) in zip(
        incidents, incidents[1:]
    ):
        assert region != next_region or end < next_start
    affected = queries.outage_affected_customers(spark, data_dir)
    assert affected.count() == sum(incident[4] for incident in incidents)
