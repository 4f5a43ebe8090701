"""Tests for exactly-once ingestion of raw records into the bronze layer."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightmarts.bronze.compaction import compact
from flightmarts.bronze.drain import BusArchive
from flightmarts.bronze.json_lines import persist_json_lines
from flightmarts.sources.raw import RawZone
from flightmarts.storage.append_log import AppendLog
from tests.support import (
    at,
    crashing,
    list_data_files,
    write_raw_file,
    raw_table,
    collect_sorted_tuples,
)


def message(seq, topic="flights", payload="{}", hours=0):
    return {"seq": seq, "topic": topic, "payload": payload, "collected_at": at(hours)}


def drain(spark, tmp_path, *messages):
    if messages:
        write_raw_file(
            tmp_path / "raw", "bus_messages", raw_table("bus_messages", messages)
        )
    archive = BusArchive(spark, str(tmp_path / "lake"))
    archive.drain(RawZone(spark, str(tmp_path / "raw")).stream("bus_messages"))
    return archive


def read_archived_seqs(tmp_path):
    files = list_data_files(tmp_path / "lake" / "bronze" / "json")
    lines = (line for file in files for line in file.read_text().splitlines())
    return sorted(json.loads(line)["seq"] for line in lines)


def test_drain_deduplicates_within_and_across_batches_in_both_formats(spark, tmp_path):
    legacy_message = message(2, "weather", '{"raw_taf":null}', hours=30)
    drain(
        spark,
        tmp_path,
        message(1),
        message(1),
        legacy_message,
        message(3, payload="keep-alive"),
    )

    archive = drain(spark, tmp_path, legacy_message, message(0, hours=-72))

    assert collect_sorted_tuples(
        archive.read(), "seq", "dataset", "ingestion_date"
    ) == [
        (0, "flights", date(2025, 3, 26)),
        (1, "flights", date(2025, 3, 29)),
        (2, "weather_taf", date(2025, 3, 30)),
    ]
    assert read_archived_seqs(tmp_path) == [0, 1, 2]


def test_drain_without_new_messages_writes_nothing(spark, tmp_path):
    drain(spark, tmp_path, message(1))
    files_before = list_data_files(tmp_path / "lake")
    drain(spark, tmp_path)
    drain(spark, tmp_path, message(1))
    assert list_data_files(tmp_path / "lake") == files_before


@pytest.mark.parametrize("lost_copy", ["json", "parquet"])
def test_drain_recovers_after_one_sink_fails(spark, tmp_path, lost_copy):
    with crashing(AppendLog, "append", lambda log, _df: log.path.endswith(lost_copy)):
        drain(spark, tmp_path, message(1), message(2))

    archive = drain(spark, tmp_path)

    assert collect_sorted_tuples(archive.read(), "seq") == [(1,), (2,)]
    assert read_archived_seqs(tmp_path) == [1, 2]


def test_persist_json_lines_is_idempotent_and_skips_malformed_lines(spark, tmp_path):
    day_dir = tmp_path / "inbox" / "fuel" / "2025-03-29"
    day_dir.mkdir(parents=True)
    # The truncated and blank lines are synthetic test data.
    (day_dir / "a.jsonl").write_text(
        '{"region":"XA"}\n\n{"region":\n[1]\n{"region":"XA"}\n'
    )
    (day_dir / "notes.txt").write_text('{"region":"ignored"}\n')

    def persist_and_collect():
        tables = persist_json_lines(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/bronze", ["fuel"]
        )
        return collect_sorted_tuples(tables["fuel"], "region", "ingestion_date")

    assert persist_and_collect() == persist_and_collect() == [("XA", "2025-03-29")] * 2
    (day_dir / "b.ndjson").write_text('{"region":"XB","ingestion_date":"as written"}')
    assert persist_and_collect() == [("XA", "2025-03-29")] * 2 + [("XB", "as written")]


def test_compaction_handles_schema_drift_and_is_idempotent(spark, tmp_path):
    source = tmp_path / "small files"
    source.mkdir()
    drifted_records = [
        {"visibility_m": "6+"},
        {"visibility_m": "900"},
        {"visibility_m": 900.0, "pressure_hpa": 1013},
        {"unknown": True, "pressure_hpa": 999.5},
    ]
    for index, record in enumerate(drifted_records):
        table = pa.Table.from_pylist([{**record, "collected_at": at()}])
        pq.write_table(table, source / f"{index}.parquet")
    schema = "visibility_m double, pressure_hpa double, collected_at timestamp_ntz"

    for _ in range(2):
        compacted_df = compact(spark, str(source), str(tmp_path / "large"), schema)

    assert collect_sorted_tuples(compacted_df, "visibility_m", "pressure_hpa") == [
        (None, None),
        (None, 999.5),
        (900.0, None),
        (900.0, 1013.0),
    ]
    assert len(compacted_df.inputFiles()) == 1


def test_compaction_reads_only_requested_date_partitions(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "target")
    for day in (at(), at(24)):
        (source / f"day={day.date()}").mkdir(parents=True)
        table = pa.Table.from_pylist([{"collected_at": day}])
        pq.write_table(table, source / f"day={day.date()}" / "0.parquet")
        compacted_df = compact(
            spark, str(source), target, "collected_at timestamp_ntz", [day.date()]
        )
        # Add a deliberately corrupt file so that any later read of this partition fails.
        (source / f"day={day.date()}" / "1.parquet").write_text("not Parquet")
    assert collect_sorted_tuples(compacted_df, "collected_at") == [(at(),), (at(24),)]
