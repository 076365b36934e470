"""Tests for stored tables, file exports and document bulk loads."""

from __future__ import annotations

import csv
import json
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor, md5, rand, when

from carelake import filesystem
from carelake.inspection.contents import customer_documents, table_manifest
from carelake.operators.joins import filter_by_batch_keys
from carelake.plans import exports
from carelake.sinks.documents import FolderStore, batched_write, bulk_load, to_documents
from carelake.sinks.files import overwrite_csv, overwrite_json_arrays, output_manifest
from carelake.sinks.layout import Layout, layout_by_key
from carelake.sinks.stored_table import StoredTable
from carelake.sources.readers import scan_csv, scan_json
from tests.made_up import (
    EDGE_CASE_STRINGS,
    NAN,
    app_log,
    complaint,
    make_dataframe,
    write_lake,
)
from tests.plain_parsers import read_table_rows
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    executed_plan,
    records,
    rows,
    spark_settings,
    stop_before_commit,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    """Return a table of IDs 0 to 29, partitioned by floor(id / 10)."""
    table = StoredTable(spark, str(tmp_path), Layout(floor(col("id") / 10)))
    table.replace(spark.range(30), "first")
    return table


def collect_sorted_numbers(df) -> list[int]:
    return sorted(number for (number,) in rows(df))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    original_files = table.read(["0"]).inputFiles()

    table.replace(spark.range(15, 17), "second", partitions=["1", "2"])

    assert collect_sorted_numbers(table.read()) == [*range(10), 15, 16]
    assert table.read(["0"]).inputFiles() == original_files
    assert (table.partitions(), table.changed_by("second")) == (["0", "1"], ["1", "2"])
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=1",
        "part=2",
    ]


def test_appends_are_recorded_by_batch(spark, table):
    table.append(spark.range(29, 31), "second")
    table.append(spark.range(0), "nothing")

    assert collect_sorted_numbers(table.read(["2", "3"])) == [*range(20, 30), 29, 30]
    assert collect_sorted_numbers(table.written_by("second")) == [29, 30]
    assert list(table.applied_batches()) == ["nothing", "second", "first"]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_batch_history(
    spark, table
):
    original_files = table.read(["0"]).inputFiles()
    table.append(spark.range(29, 30), "second")

    table.compact(max_writes=1)

    assert (
        collect_sorted_numbers(table.read()) == [*range(30), 29]
        and len(table.read(["2"]).inputFiles()) == 1
    )
    assert table.read(["0"]).inputFiles() == original_files
    assert collect_sorted_numbers(table.written_by("second")) == [29]


def test_uncommitted_write_is_not_listed_as_superseded(spark, table):
    with stop_before_commit(1), pytest.raises(OSError, match="stopped"):
        table.replace(spark.range(1), "second")
    assert table.superseded_folders() == []


def test_snapshot_reads_are_isolated_from_failed_and_later_writes(spark, table):
    snapshot_df = table.read()
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())

    with pytest.raises(SPARK_ERRORS):
        table.replace(failing_df, "broken")
    assert collect_sorted_numbers(table.read()) == list(
        range(30)
    ) and not table.has_applied("broken")

    table.replace(spark.range(1), "second")
    assert (
        collect_sorted_numbers(snapshot_df),
        collect_sorted_numbers(table.read()),
    ) == (list(range(30)), [0])


def test_reading_table_without_commits_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_commit_lookup_avoids_listing_all_commits(spark, table):
    with stop_before_commit(1), pytest.raises(OSError, match="stopped"):
        table.append(spark.range(1), "stopped")
    for i in range(4):
        table.append(spark.range(0), f"batch_{i}")

    reopened = StoredTable(spark, table.path)
    with mock.patch.object(
        filesystem, "list_names", wraps=filesystem.list_names
    ) as list_names_spy:
        assert reopened.commits() == 5 and reopened.read().count() == 30
        assert reopened.has_applied("batch_0") and not reopened.has_applied("stopped")
    assert {Path(call.args[1]).name for call in list_names_spy.call_args_list} == {
        "batch_0",
        "stopped",
    }


@pytest.mark.parametrize(
    "wanted, step", [(3, "PushedFilters: [In("), (900, "BroadcastHashJoin")]
)
def test_key_lookup_on_sorted_files_avoids_shuffle(spark, tmp_path, wanted, step):
    def make_keys(count: int):
        return spark.range(count).select(md5(col("id").cast("string")).alias("key"))

    table = StoredTable(spark, str(tmp_path), layout_by_key("key"))
    table.replace(make_keys(5000))
    for file in tmp_path.rglob("*.parquet"):
        stored_keys = pq.ParquetFile(file).read()["key"].to_pylist()
        assert stored_keys == sorted(stored_keys)

    with spark_settings(spark, LARGE_DATA_CONF):
        matched_df = filter_by_batch_keys(table.read(), make_keys(wanted), "key")
        assert_same_table(matched_df, make_keys(wanted))
        assert step in executed_plan(
            matched_df
        ) and "SortMergeJoin" not in executed_plan(matched_df)


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    pairs = [
        (a, b) for a in [*EDGE_CASE_STRINGS, None] for b in [*EDGE_CASE_STRINGS, None]
    ]
    df = make_dataframe(spark, pairs, "a string, b string")

    overwrite_csv(df, str(tmp_path))
    assert_same_rows(
        overwrite_csv(df, str(tmp_path)), [(a or None, b or None) for a, b in pairs]
    )

    stdlib_rows = []
    for file in tmp_path.glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            stdlib_rows += [
                (record["a"], record["b"]) for record in csv.DictReader(csv_file)
            ]
    assert sorted(stdlib_rows) == sorted((a or "", b or "") for a, b in pairs)


def test_csv_scan_infers_types_or_validates_header_against_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,x\n")
    assert scan_csv(spark, str(tmp_path)).dtypes == [("b", "int"), ("a", "string")]
    with pytest.raises(SPARK_ERRORS):
        scan_csv(
            spark, str(tmp_path), make_dataframe(spark, [], "a string, b string").schema
        ).collect()


def test_json_arrays_round_trip(spark, tmp_path):
    df = make_dataframe(
        spark, list(enumerate([*EDGE_CASE_STRINGS, None])), "n long, text string"
    )
    overwrite_json_arrays(df, str(tmp_path), rows_per_file=6)

    assert_same_table(scan_json(spark, str(tmp_path), df.schema, multiLine=True), df)
    assert len(list(tmp_path.glob("part-*"))) > 1


def test_exports_use_expected_formats(spark, tmp_path):
    payload = {"tipo_falla": "sin_señal", "más": {"intentos": [1, 2]}}
    logs = [app_log(detalle_json=json.dumps(payload))]
    data_dir = write_lake(
        tmp_path / "in", logs_app_raw=logs, reclamos_raw=[complaint(estado=None)]
    )

    exports.export_app_logs_json(spark, data_dir, str(tmp_path))
    exports.export_complaints_csv(spark, data_dir, str(tmp_path))

    json_line = "".join(
        file.read_text("utf-8") for file in tmp_path.glob("logs_app.json/part-*")
    )
    assert "sin_señal" in json_line and '"timestamp":"2025-01-05 10:00:00"' in json_line
    assert json.loads(json_line)["detalle_json"] == payload
    csv_text = "".join(
        file.read_text("utf-8") for file in tmp_path.glob("reclamos.csv/part-*")
    )
    row_prefix = "C1,R1,2025-01-05 10:00:00,2025-01-05 12:00:00,cobertura,call_center,Valmerí,Centro,,0"
    assert row_prefix in csv_text


def test_exported_payloads_preserve_numbers_and_escapes(spark, tmp_path):
    payload = '{"intensidad_señal": -80.0,\r\n "tipo_falla": "\\\\u00f1 \\u0022 \\ud83d\\udcf5"}'
    data_dir = write_lake(tmp_path / "in", logs_app_raw=[app_log(detalle_json=payload)])
    exported_df = exports.export_app_logs_json(spark, data_dir, str(tmp_path))
    assert rows(exported_df.select("signal_dbm", "fault_type")) == [
        (None, '\\u00f1 " 📵')
    ]


def test_documents_have_explicit_nulls(spark, awkward_dir):
    df = make_dataframe(
        spark, [("", NAN, None)], "text string, score double, flag boolean"
    )
    assert rows(to_documents(df)) == [('{"text":"","score":null,"flag":null}',)]

    documents = [
        json.loads(text) for (text,) in rows(customer_documents(spark, awkward_dir))
    ]
    assert_same_rows(
        run_sql_definition("clean_customers", awkward_dir),
        [d.values() for d in documents],
    )


def test_bulk_load_batches_writes_tolerates_rejects_and_overwrites_previous_load(
    spark, tmp_path
):
    df = spark.range(12_001, numPartitions=1).select(
        when(col("id") > 1, col("id")).alias("key")
    )
    store = FolderStore(spark, str(tmp_path / "a store"), required="key")

    bulk_load(df.limit(5), store, batch_size=1)
    assert bulk_load(df, store) == (11_999, 2)

    assert spark.read.text(store.path, recursiveFileLookup=True).count() == 11_999
    full_batches = batched_write(
        to_documents(df), lambda _, batch: int(len(batch) == 5000)
    )
    assert full_batches.written == 2


def folder_size_bytes(folder: Path) -> int:
    return sum(file.stat().st_size for file in folder.rglob("*") if file.is_file())


def test_stored_collections_are_compressed(spark, supplied_dir, tmp_path):
    exports.bulk_load_collections(spark, supplied_dir, str(tmp_path))
    lines = rows(spark.read.text(str(tmp_path), recursiveFileLookup=True))
    assert 0 < folder_size_bytes(tmp_path) < sum(len(line) for (line,) in lines) / 3


def test_bulk_load_documents_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        loaded_df = exports.bulk_load_documents(spark, awkward_dir, str(tmp_path))
    assert (
        spark.read.text(str(tmp_path), recursiveFileLookup=True).count()
        == loaded_df.count()
        > 0
    )


def test_retried_batches_do_not_create_duplicates(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path), required="key")
    with store.loading() as writer:
        for seed in (1, 2):
            reordered_df = spark.range(100).sortWithinPartitions(rand(seed))
            df = reordered_df.select((col("id") % 7).alias("key"))
            batched_write(to_documents(df), writer, batch_size=4)
    assert_same_table(store.documents(), to_documents(df))


def test_manifest_describes_existing_and_missing_tables(spark, awkward_dir):
    for entry in records(table_manifest(spark, awkward_dir)):
        stored_rows = read_table_rows(awkward_dir, entry["table_name"])
        size_bytes = Path(awkward_dir, f"{entry['table_name']}.parquet").stat().st_size
        assert list(entry.values())[1:] == [
            True,
            len(stored_rows),
            len(stored_rows[0]),
            size_bytes,
        ]
    missing_manifest_df = output_manifest(spark, {"lost": f"{awkward_dir}/lost"})
    assert rows(missing_manifest_df) == [("lost", False, 0, 0, 0)]


def test_in_progress_load_batches_are_compressed(spark, tmp_path):
    documents = [json.dumps(complaint(f"R{i}")) for i in range(500)]
    store = FolderStore(spark, str(tmp_path), required="id_reclamo")
    with store.loading() as writer:
        assert writer("only", documents) == 500
        assert folder_size_bytes(tmp_path) < sum(map(len, documents)) / 3
    assert_same_rows(store.documents(), zip(documents))
