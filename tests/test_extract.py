"""Tests for ingesting source files into the raw layer. All malformed files are synthetic."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from carelake.analytics.queries import regulator_benchmark
from carelake.inspection.contents import decoded_regulator_files, regulator_records
from carelake.plans import extract
from carelake.quality.queries import delivery_file_report
from carelake.schemas import CALLS, SOURCES
from carelake.sources.csv_files import CHUNK_LINES_CONF
from carelake.sources.delivery import Delivery, MissingSourceError
from tests import plain_parsers as plain
from tests.made_up import (
    EDGE_CASE_STRINGS,
    app_log,
    call,
    complaint,
    make_crm_file,
    to_csv_text,
    customer,
    write_lake,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    assert_same_table,
    executed_plan,
    records,
    rows,
    spark_settings,
    supplied,
)

CSV_JOBS = {
    "clientes": extract.ingest_customers_csv,
    "reclamos": extract.ingest_complaints_csv,
    "call_center": extract.ingest_calls_csv,
}
SMALL_DELIVERY = [
    make_crm_file("clientes", [customer(dni="00123456")]),
    make_crm_file("reclamos", [complaint()]),
    make_crm_file("logs_app", [app_log()]),
    make_crm_file("call_center", [call()]),
]


@pytest.fixture(params=["supplied", "awkward"])
def delivery_dir(request, awkward_dir) -> str:
    return supplied("sf0.01") if request.param == "supplied" else awkward_dir


@pytest.mark.parametrize("source", CSV_JOBS)
def test_csv_ingestion_matches_stdlib_parser(spark, delivery_dir, source):
    expected = [
        record.values() for record in plain.read_landed_records(delivery_dir, source)
    ]
    assert_same_rows(CSV_JOBS[source](spark, delivery_dir), expected)


def test_json_ingestion_matches_stdlib_parser(spark, delivery_dir):
    def normalize_record(record: dict) -> str:
        payload = json.loads(record["detalle_json"], parse_int=float)
        assert record.pop("payload_members", len(payload)) == len(payload)
        return json.dumps(record | {"detalle_json": payload}, sort_keys=True)

    landed = records(extract.ingest_app_logs_json(spark, delivery_dir))
    expected = plain.read_landed_records(delivery_dir, "logs_app")
    assert sorted(map(normalize_record, landed)) == sorted(
        map(normalize_record, expected)
    )


def test_regulator_files_are_profiled_per_column(spark, delivery_dir):
    expected = []
    for path, encoding, header, body in plain.read_accepted_reports(delivery_dir):
        for position, name in enumerate(header, 1):
            values = [record[name] for record in body if name in record]
            data_type = "string"
            if values and all(map(plain.is_decimal, values)):
                data_type = "bigint" if all(map(plain.is_integer, values)) else "double"
            min_max = min(values, default=None), max(values, default=None)
            expected.append(
                (
                    path,
                    name,
                    encoding,
                    position,
                    len(body),
                    len(values),
                    *min_max,
                    data_type,
                )
            )
    assert_same_rows(extract.ingest_regulator_csv(spark, delivery_dir), expected)


def test_regulator_columns_are_matched_by_name(spark, delivery_dir):
    result = regulator_records(spark, delivery_dir)
    expected = [
        [path, *map(record.get, result.columns[1:])]
        for path, _, _, body in plain.read_accepted_reports(delivery_dir)
        for record in body
    ]
    assert_same_rows(result, expected)


def test_raw_regulator_table_contains_all_accepted_values(spark, delivery_dir):
    landed = rows(extract.land_regulator_table(spark, delivery_dir))
    expected = [
        sorted([path, *record.values()])
        for path, _, _, body in plain.read_accepted_reports(delivery_dir)
        for record in body
    ]
    assert sorted(sorted(filter(None, row)) for row in landed) == sorted(expected)


def test_wide_regulator_file_preserves_all_columns(spark, tmp_path):
    names = [f"c{i:03d}" for i in range(230)]
    files = [
        {"ruta": "wide", "contenido": f"{','.join(names)}\n{','.join(names)}".encode()}
    ]
    table = extract.land_regulator_table(
        spark, write_lake(tmp_path, archivos_regulador=files)
    )
    assert table.columns == ["ruta", *names] and rows(table) == [("wide", *names)]


def test_typed_regulator_table_preserves_all_values(spark, data_dir):
    values = [
        (path, record_no, name, value)
        for path, _, _, body in plain.read_accepted_reports(data_dir)
        for record_no, record in enumerate(body, 1)
        for name, value in record.items()
    ]
    non_integer_columns = {
        name for *_, name, value in values if not plain.is_integer(value)
    }
    string_columns = {name for *_, name, value in values if not plain.is_decimal(value)}

    def to_typed_fields(name: str, value: str) -> tuple:
        if name in string_columns:
            return "string", None, None, value
        if name in non_integer_columns:
            return "double", None, float(value), None
        return "bigint", int(value), None, None

    expected = [
        (path, record_no, name, *to_typed_fields(name, value))
        for path, record_no, name, value in values
    ]
    assert_same_rows(extract.regulator_typed_table(spark, data_dir), expected)


def test_type_inference_handles_special_column_names_and_bigint_overflow(
    spark, tmp_path
):
    files = [
        {
            "ruta": "r",
            "contenido": b"ruta,a.`b,A.`B,,void\n+7,9223372036854775808,1e3, 1,NA",
        }
    ]
    typed = extract.regulator_typed_table(
        spark, write_lake(tmp_path, archivos_regulador=files)
    )
    assert_same_rows(
        typed.drop("ruta", "record_no"),
        [
            ("ruta", "bigint", 7, None, None),
            ("a.`b", "double", None, 2.0**63, None),
            ("A.`B", "double", None, 1000.0, None),
            ("", "string", None, None, " 1"),
        ],
    )


def test_regulator_benchmark_aggregates_accepted_records(spark, data_dir):
    groups = defaultdict(list)
    for *_, body in plain.read_accepted_reports(data_dir):
        for record in body:
            if {"periodo", "operador"} <= record.keys() and record.get(
                "presentados", ""
            ).isdigit():
                groups[record["periodo"], record["operador"]].append(record)
    filed = {
        key: sum(int(r["presentados"]) for r in group) for key, group in groups.items()
    }

    expected = []
    for key, group in groups.items():
        decided = [record for record in group if record.get("fundados", "").isdigit()]
        upheld = sum(int(record["fundados"]) for record in decided) if decided else None
        denominator = sum(int(record["presentados"]) for record in decided)
        market_totals = [
            total for (period, _), total in filed.items() if period == key[0]
        ]
        rate = 100 * upheld / denominator if denominator else None
        share = 100 * filed[key] / sum(market_totals) if sum(market_totals) else None
        rank = 1 + sum(total > filed[key] for total in market_totals)
        expected.append((*key, filed[key], upheld, rate, share, rank))
    assert_same_rows(regulator_benchmark(spark, data_dir), expected)


def test_encoding_detection_uses_the_whole_file(spark, tmp_path):
    text = "a\n" * 50_000 + "Junín"
    files = [
        {"ruta": encoding, "contenido": text.encode(encoding)}
        for encoding in ("latin-1", "utf-8")
    ]
    files.append({"ruta": "marked", "contenido": text.encode("utf-8-sig")})
    decoded = decoded_regulator_files(
        spark, write_lake(tmp_path, archivos_regulador=files)
    )
    expected = [
        ("latin-1", "latin-1", text),
        ("utf-8", "utf-8", text),
        ("marked", "utf-8", text),
    ]
    assert_same_rows(decoded, expected)


def test_extract_reports_every_source_and_is_idempotent(spark, delivery_dir, tmp_path):
    extract.extract_sources(spark, delivery_dir, str(tmp_path))
    report = extract.extract_sources(spark, delivery_dir, str(tmp_path))

    expected = []
    for source, schema in SOURCES.items():
        files = plain.parse_source_files(delivery_dir, source)
        row_count = sum(len(file or []) for file in files)
        expected.append(
            (source, "landed", len(files), files.count(None), row_count, len(schema))
        )
    reports = plain.read_accepted_reports(delivery_dir)
    files = len(plain.read_table_rows(delivery_dir, "archivos_regulador"))
    names = {name for _, _, header, _ in reports for name in header}
    row_count = sum(len(body) for *_, body in reports)
    expected.append(
        ("regulador", "landed", files, files - len(reports), row_count, len(names))
    )

    assert_same_rows(report.drop("size_bytes"), expected)
    assert all(size > 0 for (size,) in rows(report.select("size_bytes")))
    part_file = max(
        tmp_path.glob("reclamos_raw.parquet/*.parquet"),
        key=lambda file: file.stat().st_size,
    )
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"


def test_delivery_report_assigns_a_status_to_every_file(spark, delivery_dir):
    files = plain.read_table_rows(delivery_dir, "archivos_crm")
    expected = []
    for source in SOURCES:
        source_files = [file for file in files if file["fuente"] == source]
        for file, accepted in zip(
            source_files, plain.parse_source_files(delivery_dir, source)
        ):
            if accepted is None:
                expected.append((source, file["ruta"], 0, 0, "FAIL"))
                continue
            input_records = (
                accepted
                if source == "logs_app"
                else plain.parse_csv_records(file["contenido"])[1:]
            )
            rejected_count = len(input_records) - len(accepted)
            status = "PASS" if accepted and not rejected_count else "WARN"
            expected.append(
                (source, file["ruta"], len(accepted), rejected_count, status)
            )
    assert_same_rows(
        delivery_file_report(spark, delivery_dir).drop("file_reason"), expected
    )


def test_rejected_input_is_quarantined_with_reason(spark, tmp_path):
    malformed_csv = (
        ",".join(CALLS.names)
        + '\nA1,C1,t,1,2,G,r\ntoo,short\nA2,C1,t,1,2,G,"open\nA3\n'
    )
    files = [
        make_crm_file("call_center", malformed_csv),
        make_crm_file("call_center", "wrong\n1\n", name="2"),
    ]
    data_dir = write_lake(tmp_path / "in", archivos_crm=files)

    landed = extract.ingest_calls_csv(spark, data_dir, str(tmp_path / "raw"))

    assert_same_rows(landed, [("A1", "C1", "t", 1, 2, "G", "r")])
    assert_same_rows(
        pq.read_table(tmp_path / "raw/rejected/call_center.parquet"),
        [
            ("call_center/1", 2, "wrong_field_count", "too,short"),
            ("call_center/1", 3, "unclosed_quote", 'A2,C1,t,1,2,G,"open\nA3\n'),
            ("call_center/2", None, "wrong_header", "wrong\n1\n"),
        ],
    )


def test_multi_megabyte_field_is_not_truncated(spark, tmp_path):
    name = 'a "b",\r\n' * 300_000
    data_dir = write_lake(
        tmp_path, archivos_crm=[make_crm_file("clientes", [customer(nombre=name)])]
    )
    assert rows(extract.ingest_customers_csv(spark, data_dir).select("nombre")) == [
        (name,)
    ]


def test_missing_required_source_raises_before_any_write(spark, tmp_path):
    data_dir = write_lake(tmp_path / "in", archivos_crm=SMALL_DELIVERY[1:])
    for job in (extract.extract_sources, extract.ingest_customers_csv):
        with pytest.raises(MissingSourceError, match="clientes"):
            job(spark, data_dir, str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def test_unreadable_optional_source_is_skipped_and_leaves_no_stale_rows(
    spark, tmp_path, caplog
):
    reports = [{"ruta": "r", "contenido": b"periodo\n2025-01"}]
    raw_dir = str(tmp_path / "raw")
    data_dir = write_lake(
        tmp_path, archivos_crm=SMALL_DELIVERY, archivos_regulador=reports
    )
    assert extract.land_regulator_table(spark, data_dir, raw_dir).count() == 1
    (tmp_path / "archivos_regulador.parquet").write_text("deliberately not Parquet")

    report = extract.extract_sources(spark, data_dir, raw_dir)

    assert ("regulador", "skipped", 0, 0, 0, 0, 0) in rows(report)
    assert (
        "regulador" in caplog.text
        and plain.read_table_rows(raw_dir, "regulador_raw") == []
    )
    assert rows(extract.ingest_regulator_csv(spark, data_dir)) == []
    assert rows(regulator_records(spark, data_dir)) == []


def test_optional_source_write_failure_raises(spark, supplied_dir, tmp_path):
    (tmp_path / "raw").write_text("a file where the folder should be")
    with pytest.raises((PySparkException, Py4JJavaError)):
        extract.ingest_regulator_csv(spark, supplied_dir, str(tmp_path / "raw"))


def test_json_number_literals_are_preserved_and_trailing_content_is_rejected(
    spark, tmp_path
):
    texts = [
        '[{"id_log": 12345678.5, "version_app": 5.10, "detalle_json": {"version_app": 2}}]',
        '[{"id_log": "say \\"-1.0\\"", "versi\\u006fn_app": -1E+2}]',
        '[{"id_log": "x"}], "total": 1',
        '[{"id_log": "x"}], "elements": []',
        '[{"id_log": "x"}]}',
    ]
    files = [
        make_crm_file("logs_app", text, name=str(i)) for i, text in enumerate(texts)
    ]
    data_dir = write_lake(tmp_path / "in", archivos_crm=files)

    landed = extract.ingest_app_logs_json(spark, data_dir, str(tmp_path))

    expected = [
        ("12345678.5", "5.10", '{"version_app":2}'),
        ('say "-1.0"', "-1E+2", "{}"),
    ]
    assert_same_rows(landed.select("id_log", "version_app", "detalle_json"), expected)
    assert len(plain.read_table_rows(f"{tmp_path}/rejected", "logs_app")) == 3


def test_standalone_files_are_ingested_like_packed_files(spark, tmp_path):
    for file in SMALL_DELIVERY:
        path = (
            tmp_path
            / "in"
            / ("clientes.csv" if file["fuente"] == "clientes" else file["ruta"])
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["contenido"].encode("utf-8-sig"))

    report = extract.extract_sources(spark, str(tmp_path / "in"), str(tmp_path / "raw"))

    expected = [(source, "landed", 1) for source in SOURCES] + [
        ("regulador", "skipped", 0)
    ]
    assert_same_rows(report.select("source_name", "status", "landed_rows"), expected)
    (landed,) = plain.read_table_rows(str(tmp_path / "raw"), "clientes_raw")
    assert (landed["dni"], landed["region"]) == ("00123456", "Valmerí")


def test_missing_required_source_raises_for_standalone_files(spark, tmp_path):
    (tmp_path / "clientes.csv").write_text(SMALL_DELIVERY[0]["contenido"], "utf-8")
    with pytest.raises(MissingSourceError, match="reclamos, logs_app, call_center"):
        extract.extract_sources(spark, str(tmp_path))


@pytest.mark.parametrize(
    "piece_lines, split_bytes", [(1, 10**8), (3, 20_000), (4096, 20_000)]
)
def test_chunked_csv_ingestion_matches_whole_file_ingestion(
    spark, tmp_path, piece_lines, split_bytes
):
    def make_calls_csv(agents: list[str], copies: int = 1, **dialect) -> str:
        calls = [call(f"A{n}", agente=agent) for n, agent in enumerate(agents * copies)]
        return to_csv_text(CALLS.names, calls, **dialect)

    single_line_values = [text for text in EDGE_CASE_STRINGS[:-1] if text.isprintable()]
    multiline_values = [
        *EDGE_CASE_STRINGS,
        "\n\n\r\n",
        ',\n",\n"\n,',
        'line, "quoted"\r\n' * 3000,
    ]
    malformed_rows = (
        "too,short\n\nA1,C1,t,many,2,G,r\nA2,C1,t,1,2,G,r,surplus\n,,,,,,\n"
    )
    malformed_rows += 'A3,C1,t,1,2,lone\rreturn,r\nA4,C1,t,1,2,5" disk,r\n'
    noise = "".join(
        random.Random(1).choices(['"', ",", ",", "\n", "\r\n", "a"], k=3000)
    )
    texts = {
        "split+marked.csv": (
            make_calls_csv(single_line_values, 100) + malformed_rows,
            "utf-8-sig",
        ),
        "spans-lines.csv": (
            "\n\r\n" + make_calls_csv(multiline_values) + malformed_rows,
            "utf-8",
        ),
        "unclosed.csv": (
            make_calls_csv(["G1"]) + 'A8,C1,t,1,2,G,"open\nA9,C1,t,1,2,G,r\n',
            "utf-8",
        ),
        "noise.csv": (f"{make_calls_csv([])}{noise}\n", "utf-8"),
        "latin.csv": (make_calls_csv(["Ã©"], 900) + "A9,C1,t,1,2,Junín,r", "latin-1"),
        "reordered.csv": (to_csv_text(CALLS.names[::-1], [call()]), "utf-8"),
        "late-header.csv": ("junk\n" + make_calls_csv(["G1"]), "utf-8"),
        "blank.csv": ("\n\n", "utf-8"),
    }
    source_dir = tmp_path / "loose 100%/call_center"
    source_dir.mkdir(parents=True)
    for name, (text, encoding) in texts.items():
        (source_dir / name).write_bytes(text.encode(encoding))
    files = [
        make_crm_file("call_center", text, name) for name, (text, _) in texts.items()
    ]

    def ingest(data_dir: str):
        landed = extract.ingest_calls_csv(spark, data_dir, f"{data_dir}/raw")
        rejected = [
            (
                Path(row["ruta"]).name,
                row["reason"],
                record_no,
                record_no and row["rejected_text"],
            )
            for row in plain.read_table_rows(f"{data_dir}/raw/rejected", "call_center")
            for record_no in [row["record_no"]]
        ]
        return landed, sorted(rejected)

    whole_file_df, whole_file_rejects = ingest(
        write_lake(tmp_path / "packed", archivos_crm=files)
    )
    chunk_conf = {
        CHUNK_LINES_CONF: str(piece_lines),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }
    with spark_settings(spark, chunk_conf):
        chunked_df, chunked_rejects = ingest(str(source_dir.parent))

    assert_same_table(chunked_df, whole_file_df)
    assert chunked_rejects == whole_file_rejects
    assert {("cr\r\nlf",), ("lone\rreturn",)} < set(rows(chunked_df.select("agente")))
    assert ("unclosed.csv", "unclosed_quote") in [row[:2] for row in chunked_rejects]


def test_standalone_csv_files_are_scanned_once(spark, tmp_path):
    (tmp_path / "call_center.csv").write_text(
        to_csv_text(CALLS.names, [call(agente="two\nlines")])
    )
    with spark_settings(spark, LARGE_DATA_CONF | {CHUNK_LINES_CONF: "1"}):
        parsed = Delivery(spark, str(tmp_path)).parsed("call_center")
        assert len(rows(parsed)) == 1
    assert (
        len(set(re.findall(r"FileScan text \[value#(\d+)", executed_plan(parsed)))) == 1
    )


def test_ingests_json_lines_and_arrays_rejecting_only_malformed_lines(spark, tmp_path):
    lines = [
        json.dumps(app_log("L2", detalle_json={"a": 1})),
        "",
        '{"id_log": "cut',
        "7",
    ]
    (tmp_path / "logs_app.jsonl").write_text("\n".join(lines))
    (tmp_path / "logs_app.json").write_text(json.dumps([app_log("L1")]))

    result = extract.land_source(
        Delivery(spark, str(tmp_path)), "logs_app", f"{tmp_path}/raw"
    )

    assert rows(result.table.select("id_log", "detalle_json")) == [
        ("L1", "{}"),
        ("L2", '{"a":1}'),
    ]
    assert (result.files, result.rejected_files) == (2, 0)
    report = delivery_file_report(spark, str(tmp_path)).select(
        "refused_records", "status"
    )
    assert rows(report) == [(0, "PASS"), (2, "WARN")]
    rejected = pq.read_table(tmp_path / "raw/rejected/logs_app.parquet")
    expected = [("not_an_object", line) for line in lines[2:]]
    assert_same_rows(rejected.select(["reason", "rejected_text"]), expected)
