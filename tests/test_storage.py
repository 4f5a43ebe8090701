"""Tests for versioned tables, append logs and exports, including failure handling."""

import csv
import json
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flightmarts.operators.conform import create_small_df
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.exports import write_csv, write_json_documents
from flightmarts.storage.files import Journal
from flightmarts.storage.scratch import get_checkpoint_dir
from flightmarts.storage.table import Table, Zone
from tests.support import (
    at,
    fail_before_commit,
    list_data_files,
    make_raw_df,
    raw_table,
    collect_sorted_tuples,
)

SCHEMA = "key string, value int, collected_at timestamp_ntz"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(
        spark, [(*row, at())[:3] for row in rows], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a folder" / "things"))


def test_reading_missing_table_raises_unless_schema_is_given(table):
    assert table.read(SCHEMA).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("cluster_by", [None, "collected_at"])
def test_upsert_migrates_table_without_layout_metadata(
    spark, tmp_path, frame, cluster_by
):
    df = frame(("a", 1), ("b", 2, at(30)))
    df.write.parquet(f"{tmp_path}/data/write=0")
    manifest = {"schema": df.schema.jsonValue(), "paths": ["write=0"], "notes": {}}
    Journal(spark, f"{tmp_path}/versions").append(manifest)
    table = Table(spark, str(tmp_path), cluster_by=cluster_by)
    table.upsert(frame(("b", 3), ("c", 4)), ["key"])
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 3),
        ("c", 4),
    ]
    assert table.version().layout.day_of == cluster_by


def test_reader_keeps_snapshot_when_table_is_replaced(table, frame):
    snapshot_df = table.replace(frame(("a", 1)))
    table.replace(frame(("b", 2)))
    assert collect_sorted_tuples(snapshot_df, "key") == [("a",)]
    assert collect_sorted_tuples(table.read(), "key") == [("b",)]


def test_failed_write_leaves_table_unchanged(table, frame):
    table.replace(frame(("a", 1)))
    with fail_before_commit("things"):
        table.upsert(frame(("a", 2)), ["key"])
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            frame(("a", 3)).withColumn("value", F.raise_error("bad row").cast("int"))
        )
    assert collect_sorted_tuples(table.read(), "key", "value") == [("a", 1)]


def test_upsert_matches_null_keys_and_applies_deletes(table, frame):
    table.upsert(frame((None, 1), ("kept", 1), ("gone", 1)), ["key"])
    updates_df = frame((None, None), ("new", 2))
    deletes_df = frame(("gone", 0))
    for _ in range(2):
        result_df = table.upsert(updates_df, ["key"], withdrawn=deletes_df)
    assert collect_sorted_tuples(result_df, "key", "value") == [
        (None, None),
        ("kept", 1),
        ("new", 2),
    ]


def test_merge_keeps_latest_row_and_rewrites_only_affected_files(table, frame):
    latest_first = [F.desc("collected_at")]
    unaffected_files = set(
        table.merge(frame(("old", 1)), ["key"], latest_first).inputFiles()
    )
    table.merge(frame(("a", 1, at(5)), ("b", 1, at(5))), ["key"], latest_first)

    result_df = table.merge(
        frame(("a", 2, at(6)), ("b", 2, at(4))), ["key"], latest_first
    )

    assert collect_sorted_tuples(result_df, "key", "value") == [
        ("a", 2),
        ("b", 1),
        ("old", 1),
    ]
    assert unaffected_files < set(result_df.inputFiles())


def test_read_days_prunes_partitions(spark, tmp_path, frame):
    Table(spark, str(tmp_path)).replace(
        frame(("unclustered", 1, at(30)), ("early", 1, at(0)))
    )
    table = Table(spark, str(tmp_path), cluster_by="collected_at")
    day = date(2025, 3, 30)
    assert collect_sorted_tuples(table.read_days([day]), "key") == [("unclustered",)]
    updates_df = frame(("inside", 1, at(47)), ("late", 1, at(48)), ("undated", 1, None))
    table.upsert(updates_df, ["key", "collected_at"])

    day_df = table.read_days([day])

    assert collect_sorted_tuples(day_df, "key") == [("inside",), ("unclustered",)]
    assert all("/_day=2025-03-30/" in file for file in day_df.inputFiles())
    assert (table.read_since(day).count(), table.read_since(None).count()) == (3, 0)
    assert table.upsert(updates_df, ["key", "collected_at"]).count() == 5


def test_dropped_table_is_missing_until_recreated(table, frame):
    table.replace(frame(("a", 1)))
    table.drop()
    assert table.version() is None
    assert collect_sorted_tuples(table.upsert(frame(("b", 1)), ["key"]), "key") == [
        ("b",)
    ]


def test_upsert_applies_schema_evolution_to_existing_rows(spark, table, frame):
    table.upsert(frame(("a", 1)), ["key"])
    evolved_df = create_small_df(
        spark, [("b", 2.5, True)], "key string, value double, flag boolean"
    )
    assert collect_sorted_tuples(table.upsert(evolved_df, ["key"])) == [
        ("a", 1.0, None),
        ("b", 2.5, True),
    ]


def test_overwrite_dates_replaces_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="day")
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    schema = "day date, n int"
    table.overwrite_dates(
        create_small_df(spark, [(day1, 1), (day2, 1), (day3, 1)], schema)
    )

    result_df = table.overwrite_dates(
        create_small_df(spark, [(day2, 2)], schema), also=[day3]
    )

    assert collect_sorted_tuples(result_df) == [(day1, 1), (day2, 2)]


def test_expired_files_exclude_retained_versions_and_pending_writes(table, frame):
    for value in range(3):
        table.replace(frame(("a", value)))
    with fail_before_commit("things"):
        table.replace(frame(("a", 3)))
    (expired_file,) = table.expired_files(versions_to_keep=2)
    assert pq.read_table(expired_file)["value"].to_pylist() == [0]


def test_compaction_preserves_rows_and_commit_metadata(table, frame):
    for key in "abc":
        table.upsert(frame((key, 1)), ["key"], notes={"mark": key})
    compacted_df = table.compact()
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (3, 1)
    assert table.version().notes == {"mark": "c"}


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for number in range(1, 19):
        journal.append({"number": number})
        assert (journal.last_number(), journal.latest()) == (number, {"number": number})


def test_journal_rejects_conflicting_append(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.append({"writer": "fast"}, after=0)
    with pytest.raises(FileExistsError):
        journal.append({"writer": "slow"}, after=0)
    assert journal.latest() == {"writer": "fast"}


def test_zone_lists_only_committed_tables(spark, tmp_path, frame):
    zone = Zone(spark, str(tmp_path))
    zone.table("whole").replace(frame())
    with fail_before_commit("broken"):
        zone.table("broken").replace(frame())
    assert list(zone) == ["whole"]
    assert zone.get("broken") is None


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_append_log_deduplicates_without_rewriting_files(spark, tmp_path, file_format):
    schema = "seq bigint, collected_at timestamp_ntz"
    records = [(seq, at(24 * seq, microseconds=seq)) for seq in range(4)]
    log = AppendLog(spark, str(tmp_path / "log"), file_format=file_format)
    log.add(create_small_df(spark, records[1:3] * 2, schema))
    files_before = list_data_files(tmp_path)

    log.add(create_small_df(spark, records, schema))

    assert collect_sorted_tuples(log.read(schema)) == records
    assert files_before < list_data_files(tmp_path)


def test_append_log_ignores_files_staged_by_killed_job(spark, tmp_path):
    staging_dir = tmp_path / "_temporary" / "0" / "task_202503290000_0001_m_000000"
    staging_dir.mkdir(parents=True)
    pq.write_table(raw_table("route_records", [{}]), staging_dir / "part-00000.parquet")
    log = AppendLog(spark, str(tmp_path))

    log.add(make_raw_df(spark, "route_records", [{}]))

    assert log.read("seq bigint").count() == 1


def test_csv_round_trips_commas_quotes_and_newlines(spark, tmp_path):
    texts = ["a,b", 'say "x"', "two\nlines", " padded ", "back\\slash"]
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    (csv_path,) = list_data_files(tmp_path)
    with csv_path.open(newline="") as csv_file:
        assert [row["text"] for row in csv.DictReader(csv_file)] == texts


@pytest.mark.parametrize("count", [0, 50])
def test_json_export_paginates_without_data_loss(spark, tmp_path, count):
    items_df = spark.range(count).selectExpr("string(id)")
    written_count, pages = write_json_documents(
        items_df, str(tmp_path / "out"), "[]", items_per_document=10
    )
    documents = [json.loads((tmp_path / "out" / page).read_text()) for page in pages]
    assert (written_count, len(pages)) == (count, max(1, count // 10))
    assert [item for document in documents for item in document] == list(range(count))


def test_json_export_paginates_by_byte_size_and_preserves_order(
    spark, tmp_path, any_group_size
):
    items_df = (
        spark.range(12)
        .orderBy(F.desc("id"))
        .selectExpr("to_json(array_repeat(id + 10, 100))")
    )
    _, pages = write_json_documents(
        items_df, str(tmp_path / "out"), "[]", bytes_per_document=903
    )
    documents = [json.loads((tmp_path / "out" / page).read_text()) for page in pages]
    first_elements = [[item[0] for item in document] for document in documents]
    assert first_elements == [[21, 20, 19], [18, 17, 16], [15, 14, 13], [12, 11, 10]]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
