"""Tests that the number of files a small batch reads and rewrites stays bounded as tables grow."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flightmarts.functions.times import to_timestamp_column
from flightmarts.storage import table as tables
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.table import BUCKET_BYTES_SETTING, Table
from tests.support import at, collect_sorted_tuples

ROWS_PER_DAY = 1000


def records(spark, start, end, version=0):
    day = (F.col("id") / ROWS_PER_DAY).cast("int") + version
    return spark.range(start, end, numPartitions=1).select(
        F.col("id").alias("seq"),
        F.md5(F.col("id").cast("string")).alias("key"),
        F.lit(version).alias("version"),
        (to_timestamp_column(at()) + F.make_dt_interval(day)).alias("collected_at"),
    )


@pytest.mark.parametrize("days", [3, 30])
@pytest.mark.parametrize("cluster_by", [None, "collected_at"])
def test_merge_scans_and_rewrites_bounded_number_of_files(
    spark, tmp_path, setting, monkeypatch, days, cluster_by
):
    setting(BUCKET_BYTES_SETTING, 40_000)
    table = Table(spark, str(tmp_path), cluster_by=cluster_by)
    latest_first = [F.desc("version")]
    table.replace(records(spark, 0, days * ROWS_PER_DAY))
    for seq in (0, 1):
        before_df = table.merge(
            records(spark, seq, seq + 1, version=1), ["key"], latest_first
        )
    scanned_files, original_scan = set(), Table._scan

    def scan_spy(self, version, paths):
        df = original_scan(self, version, paths)
        # Skip the final scan: a write returns its new version without reading it.
        if set(paths) <= set(self._load(version.number).paths):
            scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "_scan", scan_spy)
    after_df = table.merge(records(spark, 0, 1, version=2), ["key"], latest_first)

    assert 0 < len(scanned_files) <= 8
    assert len(set(before_df.inputFiles()) - set(after_df.inputFiles())) == 1
    assert not any(path.endswith(".parquet") for path in table.version().paths)
    assert after_df.count() == days * ROWS_PER_DAY
    assert collect_sorted_tuples(after_df.where("version > 0"), "seq", "version") == [
        (0, 2),
        (1, 1),
    ]


def test_next_write_compacts_fragmented_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PART", 3)
    upsert_table, insert_table = (
        Table(spark, str(tmp_path / name)) for name in ("merged", "added")
    )
    for seq in range(4):
        upsert_table.upsert(records(spark, seq, seq + 1), ["key"])
        insert_table.add_unseen(records(spark, 0, seq + 1), ["key"])
    for table in (upsert_table, insert_table):
        assert (len(table.version().paths), table.read().count()) == (1, 4)


def test_append_log_scans_only_date_partitions_in_batch(spark, tmp_path):
    log = AppendLog(
        spark, str(tmp_path), date_column="day", partition_by=["version", "day"]
    )
    log.append(records(spark, 0, 10 * ROWS_PER_DAY))
    batch_df = records(spark, 5, 6).union(records(spark, 9999, 10_001))

    new_df = log.unseen(batch_df)

    assert collect_sorted_tuples(new_df, "seq") == [(10_000,)]
    partitions = sorted(file.split("/")[-2] for file in new_df.inputFiles())
    assert partitions == [f"day={date(2025, 3, 29)}", f"day={date(2025, 4, 7)}"]
