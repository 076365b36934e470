"""Reference implementations of the ingestion rules using Python's `csv` and `json` modules."""

from __future__ import annotations

import csv
import io
import json
import re

import pyarrow.parquet as pq

from carelake.catalogs import NULL_TOKENS
from carelake.schemas import FLAG, INTEGER, NUMBER, SOURCES


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_csv_records(text: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), strict=True)
        if record
    ]


def is_integer(text: str) -> bool:
    return bool(re.fullmatch(r"-?\d+", text))


def is_decimal(text: str) -> bool:
    return bool(re.fullmatch(r"-?\d+(\.\d+)?", text))


def _typed(text: str, data_type):
    if text in NULL_TOKENS:
        return None
    if data_type == INTEGER:
        return int(text) if is_integer(text) else None
    if data_type == NUMBER:
        return float(text) if is_decimal(text) else None
    if data_type == FLAG:
        return {"true": True, "false": False}.get(text.lower())
    return text


def _parse_csv_file(text: str, source: str) -> list[dict] | None:
    schema = SOURCES[source]
    records = parse_csv_records(text)
    if records[:1] != [schema.names]:
        return None
    return [
        {
            field.name: _typed(value, field.dataType)
            for field, value in zip(schema, record)
        }
        for record in records[1:]
        if len(record) == len(schema)
    ]


def _parse_json_file(text: str, source: str) -> list[dict] | None:
    def to_string(name: str, value):
        if name == "detalle_json":
            return json.dumps(value if isinstance(value, dict) else {}, sort_keys=True)
        return value if value is None or isinstance(value, str) else json.dumps(value)

    try:
        elements = json.loads(text)
    except ValueError:
        return None
    if not isinstance(elements, list) or not all(isinstance(e, dict) for e in elements):
        return None
    return [
        {name: to_string(name, e.get(name)) for name in SOURCES[source].names}
        for e in elements
    ]


def parse_source_files(data_dir: str, source: str) -> list[list[dict] | None]:
    """Return the parsed records for each file of `source`, with None for each rejected file."""
    parse = _parse_json_file if source == "logs_app" else _parse_csv_file
    files = read_table_rows(data_dir, "archivos_crm")
    return [
        parse(file["contenido"], source) for file in files if file["fuente"] == source
    ]


def read_landed_records(data_dir: str, source: str) -> list[dict]:
    return [
        record
        for records in parse_source_files(data_dir, source)
        for record in records or []
    ]


def read_accepted_reports(
    data_dir: str,
) -> list[tuple[str, str, list[str], list[dict]]]:
    """Return (path, encoding, header, records) per valid regulator file, omitting null fields."""
    reports = []
    for file in read_table_rows(data_dir, "archivos_regulador"):
        try:
            text, encoding = file["contenido"].decode("utf-8-sig"), "utf-8"
        except UnicodeDecodeError:
            text, encoding = file["contenido"].decode("latin-1"), "latin-1"
        try:
            header, *body = parse_csv_records(text)
        except (csv.Error, ValueError):
            continue
        if len(set(header)) == len(header) and all(
            len(record) <= len(header) for record in body
        ):
            records = [
                {n: v for n, v in zip(header, r) if v not in NULL_TOKENS} for r in body
            ]
            reports.append((file["ruta"], encoding, header, records))
    return reports
