"""Test data quality checks at boundary values and compare profiles with brute-force results."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from carelake import schemas
from carelake.catalogs import AS_OF, EARLIEST_TIME, SPELLING_TO_TYPE
from carelake.inspection import single_checks
from carelake.lake import Lake
from carelake.plans.validate import quality_report
from carelake.quality import checks, profiles, queries
from carelake.quality.report import QualityError, quality_verdict, run_checks
from tests.made_up import (
    app_log,
    make_arrow_table,
    call,
    complaint,
    make_dataframe,
    write_lake,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    executed_plan,
    records,
    rows,
)

SECOND = timedelta(seconds=1)
CHECK_RESULT_COLUMNS = ["table_name", "rule", "column_name", "observed", "status"]


def collect_check_results(spark, check_list, **tables) -> list[tuple]:
    return rows(run_checks(spark, tables, check_list).select("observed", "status"))


@pytest.mark.parametrize(
    "count, status",
    [(140_000, "PASS"), (139_999, "WARN"), (126_001, "WARN"), (126_000, "FAIL")],
)
def test_min_rows_check_warns_strictly_above_90_percent(spark, count, status):
    check_list = checks.check_min_rows({"reclamos": 140_000})
    assert collect_check_results(spark, check_list, reclamos=spark.range(count)) == [
        (count, status)
    ]


@pytest.mark.parametrize(
    "check, column, sound, broken, status",
    [
        (
            checks.check_not_before,
            "fecha_apertura timestamp",
            [EARLIEST_TIME, None],
            [EARLIEST_TIME - SECOND],
            "WARN",
        ),
        (
            checks.check_not_future,
            "fecha_apertura timestamp",
            [AS_OF, None],
            [AS_OF + SECOND],
            "FAIL",
        ),
        (
            checks.check_duration_range,
            "duracion_horas double",
            [0.05, 8760.0],
            [0.0, 8760.01, None],
            "WARN",
        ),
        (
            checks.check_csat_range,
            "csat_score double",
            [1.0, 5.0],
            [0.9, 5.1, None],
            "WARN",
        ),
        (
            checks.check_type_catalog,
            "tipo_reclamo string",
            ["otro", None],
            ["cobro", ""],
            "FAIL",
        ),
        (
            checks.check_channel_catalog,
            "canal_ingreso string",
            ["desconocido"],
            [" app_movil "],
            "WARN",
        ),
    ],
)
def test_complaint_checks_at_boundary_values(
    spark, check, column, sound, broken, status
):
    def run_check(values):
        return collect_check_results(
            spark,
            check(),
            reclamos=make_dataframe(spark, [(v,) for v in values], column),
        )

    assert run_check(sound) == [(0, "PASS")]
    assert run_check(sound + broken) == [(len(broken), status)]


def test_null_close_time_fails_date_order_check(spark):
    times = [
        (AS_OF, AS_OF),
        (AS_OF, None),
        (AS_OF, AS_OF - SECOND),
        (None, None),
        (None, AS_OF),
    ]
    complaints = make_dataframe(
        spark, times, "fecha_apertura timestamp, fecha_cierre timestamp"
    )
    assert collect_check_results(
        spark, checks.check_date_order(), reclamos=complaints
    ) == [(2, "FAIL")]


@pytest.mark.parametrize(
    "orphans, status", [(0, "PASS"), (1, "WARN"), (5, "WARN"), (6, "FAIL")]
)
def test_referential_check_counts_distinct_orphan_ids(spark, orphans, status):
    ids = ["known", "", None] + [f"lost{n}" for n in range(orphans)] * 2
    complaints = make_dataframe(
        spark,
        [(f"R{n}", c) for n, c in enumerate(ids)],
        "id_reclamo string, id_cliente string",
    )
    customers = make_dataframe(spark, [("known",)], "id_cliente string")
    result = collect_check_results(
        spark, checks.check_referential(), reclamos=complaints, clientes=customers
    )
    assert result == [(orphans, status)]


def test_missing_table_or_column_fails_only_dependent_checks(spark, tmp_path):
    lake = Lake(spark, write_lake(tmp_path, reclamos_raw=[complaint()]))
    tables = queries.landed_tables_to_validate(lake)
    tables["reclamos"] = tables["reclamos"].drop("csat_score")
    min_rows = dict.fromkeys(tables, 0)
    del tables["clientes"]

    report = run_checks(spark, tables, checks.standard_checks(minimums=min_rows))

    assert_same_rows(
        report.filter("status = 'FAIL'").select(
            "table_name", "rule", "observed", "detail"
        ),
        [
            ("clientes", "min_rows", None, "missing table clientes"),
            ("clientes", "unique_key", None, "missing table clientes"),
            ("reclamos", "referential", None, "missing table clientes"),
            ("reclamos", "range", None, "missing column reclamos.csat_score"),
        ],
    )
    assert rows(quality_verdict(report)) == [(21, 17, 0, 4, False)]


def test_report_validates_remaining_tables_when_raw_table_is_missing(spark, tmp_path):
    pq.write_table(
        make_arrow_table([call()], schemas.CALLS), tmp_path / "call_center_raw.parquet"
    )

    report = quality_report(spark, str(tmp_path))

    observed = report.dropna().select("table_name", "observed")
    assert_same_rows(
        observed, [("atenciones_callcenter", 1), ("atenciones_callcenter", 0)]
    )
    assert rows(quality_verdict(report)) == [(21, 1, 0, 20, False)]


def test_report_applies_quality_gate_rules_to_clean_tables(spark, data_dir):
    def load_with_raw_schema(name: str, schema) -> object:
        clean = run_sql_definition(name, data_dir).to_pylist()
        raw_records = [
            {k: str(v) if isinstance(v, datetime) else v for k, v in row.items()}
            for row in clean
        ]
        return make_arrow_table(raw_records, schema)

    expected = run_sql_definition(
        "raw_quality_gate",
        data_dir,
        reclamos_raw=load_with_raw_schema("clean_complaints", schemas.COMPLAINTS),
        clientes_raw=load_with_raw_schema("clean_customers", schemas.CUSTOMERS),
        logs_app_raw=load_with_raw_schema("clean_app_logs", schemas.APP_LOGS),
        call_center_raw=load_with_raw_schema("clean_calls", schemas.CALLS),
    )
    expected = [
        row
        for row in rows(expected.select(CHECK_RESULT_COLUMNS))
        if row[1] != "referential"
    ]
    sample = records(run_sql_definition("complaint_audit_sample", data_dir))
    orphan_count = len({row["id_cliente"] for row in sample if row["orphan"]})
    status = "FAIL" if orphan_count > 5 else "WARN" if orphan_count else "PASS"
    expected.append(("reclamos", "referential", "id_cliente", orphan_count, status))

    assert_same_rows(
        quality_report(spark, data_dir).select(CHECK_RESULT_COLUMNS), expected
    )


def test_catalog_checks_list_all_violations_or_observed_values_on_pass(spark, tmp_path):
    invalid = [f"fax {number:03d}" for number in range(120)]
    raw = [
        complaint(name, canal_ingreso=name)
        for name in [*invalid, *invalid, "app_movil"]
    ]
    data_dir = write_lake(tmp_path, reclamos_raw=raw)

    columns = "observed", "status", "column_value"
    channels = single_checks.grade_channels(spark, data_dir)
    assert rows(channels.select(*columns)) == [(120, "WARN", name) for name in invalid]
    assert rows(single_checks.grade_types(spark, data_dir)[columns]) == [
        (0, "PASS", "cobertura")
    ]
    assert rows(
        quality_report(spark, data_dir).filter("rule = 'catalog'").select("detail")
    ) == [
        ("0 values outside the catalog: found only 'cobertura'",),
        (f"120 values outside the catalog: {', '.join(map(repr, invalid))}",),
    ]


@pytest.mark.parametrize(
    "lost",
    [
        ["tipo_reclamo", "canal_ingreso", "csat_score", "duracion_horas", "id_reclamo"],
        ["id_cliente", "fecha_apertura", "fecha_cierre"],
    ],
)
def test_report_fails_checks_on_missing_raw_columns(spark, tmp_path, lost):
    data_dir = write_lake(tmp_path)
    landed = make_arrow_table([complaint()], schemas.COMPLAINTS).drop(lost)
    pq.write_table(landed, tmp_path / "reclamos_raw.parquet")

    report = records(quality_report(spark, data_dir))

    affected = [
        r for r in report if r["table_name"] == "reclamos" and r["column_name"] in lost
    ]
    assert {(r["column_name"], r["status"]) for r in affected} == {
        (name, "FAIL") for name in lost
    }
    assert (
        len(report) == 21 and sum(row["observed"] is not None for row in report) >= 12
    )


def test_payload_paths_match_recursive_json_traversal(spark, data_dir, tmp_path):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(value, path: str) -> set[tuple]:
        children = (
            [(v, f"{path}.{k}") for k, v in value.items()]
            if isinstance(value, dict)
            else []
        )
        children += (
            [(element, f"{path}[]") for element in value]
            if isinstance(value, list)
            else []
        )
        return {(path, json_types.get(type(value), "number"))}.union(
            *[walk(*child) for child in children]
        )

    def extract_paths(text: str | None) -> set[tuple]:
        if text is None:
            return {("$", "missing")}
        try:
            return walk(json.loads(text, parse_constant=int), "$")
        except ValueError:
            return {("$", "broken")}

    # Synthetic edge cases, some deliberately malformed.
    payloads = [
        '{"a.b": 1, "a": {"b": 2e3}, "\\u00417" : [[], [null, "1\\":", -1]], "": false}',
        " 7 ",
    ]
    payloads += [
        '{"a": [1], "a": "x"}',
        "null",
        '"text"',
        "1, 2",
        "01",
        "NaN",
        "{} x",
        "",
    ]
    logs = pq.read_table(f"{data_dir}/logs_app_raw.parquet").to_pylist()
    logs += [
        app_log(f"odd {text}", evento=None, detalle_json=text)
        for text in payloads
        if logs
    ]
    data_dir = write_lake(tmp_path, logs_app_raw=logs)

    clean = records(run_sql_definition("clean_app_logs", data_dir))
    times_by_path = defaultdict(list)
    for log in clean:
        for path in extract_paths(log["detalle_json"]):
            times_by_path[log["evento"], *path].append(log["timestamp"])
    event_counts = Counter(log["evento"] for log in clean)
    expected = [
        (
            *key,
            len(times),
            100 * len(times) / event_counts[key[0]],
            min(times),
            max(times),
        )
        for key, times in times_by_path.items()
    ]
    assert_same_rows(queries.payload_schema_discovery(spark, data_dir), expected)


def test_combined_single_checks_match_quality_gate(spark, awkward_dir):
    jobs = [
        job for name, job in vars(single_checks).items() if name.startswith("grade_")
    ]
    results = [
        row
        for job in jobs
        for row in set(rows(job(spark, awkward_dir).select(CHECK_RESULT_COLUMNS)))
    ]
    assert_same_rows(
        run_sql_definition("raw_quality_gate", awkward_dir).select(
            CHECK_RESULT_COLUMNS
        ),
        results,
    )


def test_stop_on_failure_raises_only_when_checks_fail(spark, empty_dir):
    with pytest.raises(QualityError, match=r"reclamos\.min_rows"):
        queries.raw_quality_gate(spark, empty_dir, stop_on_failure=True)
    min_rows = dict.fromkeys(schemas.SERVING_NAMES.values(), 0)
    report = queries.raw_quality_gate(
        spark, empty_dir, minimums=min_rows, stop_on_failure=True
    )
    assert rows(report.select("success")) == [(True,)] * 21


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_column_profile_parallelism_scales_with_table_size(spark, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    row_count = 50 * num_tasks
    df = spark.range(row_count).selectExpr("id", "' a' AS text")

    profile = profiles.column_profile(df, cells_per_task=100)

    partition_counts = re.findall(
        r"hashpartitioning\(.*text.*, (\d+)\)", executed_plan(profile)
    )
    assert min(map(int, partition_counts)) >= num_tasks
    expected = [
        ("id", row_count, 0, row_count, None, None, None, 0.0, row_count - 1.0),
        ("text", row_count, 0, 1, 0, row_count, 2, None, None),
    ]
    assert_same_rows(profile, expected)


def test_column_profile_counts_every_value(spark, data_dir):
    expected = []
    for source, schema in schemas.SOURCES.items():
        table = pq.read_table(f"{data_dir}/{source}_raw.parquet")
        for field in schema:
            values = [
                v for v in table[field.name].to_pylist() if v is not None and v == v
            ]
            text_stats, numeric_stats = [None] * 3, [None] * 2
            if field.dataType == schemas.TEXT:
                non_blank = [v for v in values if v.strip(" ")]
                padded = sum(v != v.strip(" ") for v in non_blank)
                text_stats = [
                    len(values) - len(non_blank),
                    padded,
                    max(map(len, values), default=None),
                ]
            elif field.dataType != schemas.FLAG and values:
                numeric_stats = [float(min(values)), float(max(values))]
            counts = len(table), len(table) - len(values), len(set(values))
            expected.append(
                (f"{source}_raw", field.name, *counts, *text_stats, *numeric_stats)
            )
    assert_same_rows(queries.column_profile(spark, data_dir), expected)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(costs[j] + 1, previous[j + 1] + 1, previous[j] + (char_a != char_b))
            )
    return costs[-1]


def test_synonym_suggestions_use_nearest_known_spelling(spark, data_dir):
    expected = []
    for spelling, matched, _, complaints, _ in rows(
        run_sql_definition("complaint_type_mapping", data_dir)
    ):
        if spelling and not matched:
            distance, nearest = min(
                (edit_distance(spelling, k), k) for k in SPELLING_TO_TYPE
            )
            suggestion = (
                (nearest, distance, SPELLING_TO_TYPE[nearest])
                if distance <= 2
                else [None] * 3
            )
            expected.append((spelling, complaints, *suggestion))
    assert_same_rows(queries.type_synonym_suggestions(spark, data_dir), expected)
