"""Edge-case tests for the data cleaning rules."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, rand, timestamp_seconds

from carelake import schemas
from carelake.catalogs import SPELLING_TO_TYPE
from carelake.cleaning import complaints as rules
from carelake.cleaning.tables import CALL_RULES, CUSTOMER_RULES
from carelake.functions.payload import parse_payload, serialize_payload
from carelake.functions.text import impute_blank, map_to_catalog, parse_as
from carelake.functions.times import duration_hours, parse_timestamp
from carelake.inspection.cleaning_steps import serialized_payloads
from carelake.lake import Lake
from tests.made_up import NAN, call, complaint, customer, make_dataframe
from tests.support import assert_same_rows, assert_same_table, executed_plan, rows


def assert_maps(spark, expression, expected: dict):
    """Assert that `expression` over the `text` column maps each key of `expected` to its value."""
    input_df = make_dataframe(spark, [(text,) for text in expected], "text string")
    assert_same_rows(input_df.select("text", expression), expected.items())


def test_timestamp_parsing_is_lenient_but_rejects_invalid_values(spark):
    parseable = [
        "2025-1-5 1:2:3",
        " \t2025-01-05 01:02:03",
        "2025-01-05 01:02:03.456 hrs",
    ]
    malformed = [
        None,
        "",
        "junk",
        "2025-01-05",
        "2025-01-05T01:02:03",
        "25-01-05 01:02:03",
    ]
    out_of_range = ["2025-02-30 00:00:00", "2025-01-05 24:00:00", "0000-01-01 00:00:00"]
    expected = dict.fromkeys(parseable, datetime(2025, 1, 5, 1, 2, 3))
    assert_maps(
        spark,
        parse_timestamp("text"),
        expected | dict.fromkeys(malformed + out_of_range),
    )


def test_complaint_type_lookup_ignores_case_and_padding_but_not_accents(spark):
    expected = {" Cobro Indebido ": "facturación", "SIN SEÑAL": "cobertura"}
    unmatched = dict.fromkeys(["senal", "número portado", "\tsim", "", None], "otro")
    assert_maps(
        spark, map_to_catalog("text", SPELLING_TO_TYPE, "otro"), expected | unmatched
    )


def test_only_blank_channels_are_imputed(spark):
    expected = {None: "?", "": "?", "  ": "?", "\t": "\t", " app_movil ": " app_movil "}
    assert_maps(spark, impute_blank(col("text"), "?"), expected)


def test_unparseable_values_become_null(spark):
    text = col("text")
    invalid = dict.fromkeys([" 1", "1\n", "1d", "Infinity", "yes", "s/d"])
    integers = {"-07": -7, "1.0": None, "9" * 30: None}
    assert_maps(spark, parse_as(text, schemas.INTEGER), integers | invalid)
    assert_maps(
        spark, parse_as(text, schemas.NUMBER), {"-1.50": -1.5, "3": 3.0} | invalid
    )
    assert_maps(
        spark,
        parse_as(text, schemas.FLAG),
        {"TRUE": True, "false": False, "1": None} | invalid,
    )


def test_payloads_must_be_well_formed_json_objects(spark, awkward_dir):
    invalid = dict.fromkeys(
        [None, "", "[1]", '"a"', '{"a": 1', '{"a": 1} x', '{"a": 1},2'], "{}"
    )
    expected = {' {"se\\u00f1al": [1, null]} ': '{"señal":[1,null]}'}
    assert_maps(spark, serialize_payload(parse_payload("text")), expected | invalid)
    assert (
        serialized_payloads(spark, awkward_dir)
        .filter("serialized NOT LIKE '{%}'")
        .isEmpty()
    )


def test_durations_round_half_up_at_every_second(spark):
    seconds = range(-400, 7300)
    seconds_df = spark.range(seconds.start, seconds.stop)
    hours = duration_hours(timestamp_seconds(lit(0)), timestamp_seconds("id"))
    expected = [
        (Decimal(s) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP) for s in seconds
    ]
    assert dict(rows(seconds_df.select("id", hours))) == dict(
        zip(seconds, map(float, expected))
    )


def test_minimum_complaint_duration_is_18_seconds(spark):
    close_times = ["09:59:59", "10:00:00", "10:00:17", "10:00:18"]
    raw = [complaint(time, fecha_cierre=f"2025-01-05 {time}") for time in close_times]
    raw += [
        complaint("open", fecha_cierre=None),
        complaint("unreadable", fecha_cierre=""),
    ]
    raw = make_dataframe(spark, raw, schemas.COMPLAINTS)
    columns = ["id_reclamo", "duracion_horas"]

    assert_same_rows(rules.valid_complaints(raw).select(columns), [("10:00:18", 0.01)])
    valid_and_open_df = rules.valid_and_open_complaints(raw).select(columns)
    assert_same_rows(valid_and_open_df, [("10:00:18", 0.01), ("open", None)])


def test_deduplicates_before_filtering_invalid_rows(spark):
    raw = [
        complaint("displaced"),
        complaint("displaced", fecha_apertura=""),
        complaint("nulls last", csat_score=NAN),
        complaint("nulls last", csat_score=5.0),
        complaint(None, csat_score=1.0),
        complaint(None, csat_score=2.0),
    ]
    clean_df = rules.COMPLAINT_RULES.clean(
        make_dataframe(spark, raw, schemas.COMPLAINTS)
    )
    assert_same_rows(
        clean_df.select("id_reclamo", "csat_score"), [("nulls last", 5.0), (None, 1.0)]
    )


def test_enrichment_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    complaints = [
        complaint(),
        complaint("R2", id_cliente="C2"),
        complaint("R3", id_cliente=None),
    ]
    customers = [
        customer(nombre="a"),
        customer(nombre="b"),
        customer(None, nombre="nobody"),
    ]
    enriched_df = rules.enrich_customers(
        make_dataframe(spark, complaints, schemas.COMPLAINTS),
        make_dataframe(spark, customers, schemas.CUSTOMERS),
    )
    expected = [("R1", "a"), ("R1", "b"), ("R2", None), ("R3", None)]
    assert_same_rows(enriched_df.select("id_reclamo", "nombre_cliente"), expected)


def test_calls_require_valid_durations_but_not_customer_or_timestamp(spark):
    raw = [
        call(
            "kept",
            id_cliente=None,
            fecha_llamada="",
            tiempo_espera_seg=0,
            tiempo_atencion_seg=1,
        ),
        call("negative wait", tiempo_espera_seg=-1),
        call("no talk", tiempo_atencion_seg=0),
        call("unknown wait", tiempo_espera_seg=None),
    ]
    clean_df = CALL_RULES.clean(make_dataframe(spark, raw, schemas.CALLS))
    assert_same_rows(
        clean_df.select("id_atencion", "tiempo_total_min"), [("kept", 0.02)]
    )


def test_customer_cleaning_is_idempotent(spark, awkward_dir):
    clean_df = Lake(spark, awkward_dir).customers()
    assert_same_table(CUSTOMER_RULES.clean(clean_df), clean_df)


def test_cleaning_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, awkward_dir
):
    raw = Lake(spark, awkward_dir).raw("reclamos")
    shuffled_df = raw.union(raw).repartition(5).sortWithinPartitions(rand(1))
    assert_same_table(rules.valid_complaints(shuffled_df), rules.valid_complaints(raw))


@pytest.mark.parametrize(
    "last", ["fecha_cierre", "tipo_reclamo", "num_reescalamientos"]
)
def test_up_to_prunes_trailing_columns_without_changing_results(
    spark, awkward_dir, last
):
    lake = Lake(spark, awkward_dir)
    pruned_df = lake.valid_and_open_complaints(up_to=last)
    assert_same_table(
        pruned_df, lake.valid_and_open_complaints().select(pruned_df.columns)
    )
    assert "csat_score" not in executed_plan(pruned_df)


def test_customer_ids_match_cleaned_customers(spark, data_dir):
    lake = Lake(spark, data_dir)
    assert_same_table(lake.customer_ids(), lake.customers().select("id_cliente"))


def test_call_deduplication_is_deterministic_for_conflicting_duplicates(spark):
    versions = [call(agente="G2"), call(agente=None), call(agente="G1")]
    for raw in (versions, versions[::-1]):
        clean_df = CALL_RULES.clean(make_dataframe(spark, raw, schemas.CALLS))
        assert rows(clean_df.select("agente")) == [("G1",)]
