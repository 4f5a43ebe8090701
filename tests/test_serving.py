"""Tests for the serving layer: publishing, incremental sync, exports and read-only SQL."""

import json
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightmarts import plain_sql
from flightmarts.operators.conform import create_small_df
from flightmarts.serving.copy import ServingCopy, to_plain_types
from flightmarts.serving.queries import (
    serving_static_publish,
    warehouse_catalog,
    web_bundle_export,
)
from flightmarts.serving.summary import store_site_summary
from flightmarts.serving.workbench import run_read_only_sql
from flightmarts.sources.raw import RawZone
from flightmarts.warehouse.star import TABLES, plan_table
from tests.support import (
    assert_matches_sql,
    at,
    fail_before_commit,
    run_sql,
    get_sample_dir,
    collect_sorted_tuples,
)

BUILD_NAME_COLUMNS = {"warehouse_build": "table_name", "gold_build": "view_name"}
SILVER_COPIES = {
    "dim_airport": "silver_airports",
    "fact_notams": "silver_notices",
    "weather": "silver_weather",
}


@pytest.fixture
def serving(spark, tmp_path):
    return ServingCopy(spark, str(tmp_path))


def make_timestamped_df(spark, *rows):
    timestamped_rows = [(key, at(hours)) for key, hours in rows]
    return create_small_df(
        spark, timestamped_rows, "key string, collected_at timestamp_ntz"
    )


def test_republishes_only_when_changed_and_min_interval_elapsed(spark, serving):
    def publish(hours, *keys):
        df = make_timestamped_df(spark, *((key, 0) for key in keys))
        return serving.publish("t", df, at(hours), floor_seconds=7200)[1:]

    assert publish(0, "a", "b") == ("published", 2, 2)
    assert publish(1, "c") == ("deferred", 0, 2)
    assert publish(5, "b", "a") == ("unchanged", 0, 2)
    with fail_before_commit("t"):
        publish(2, "c")
    assert collect_sorted_tuples(serving["t"], "key") == [("a",), ("b",)]
    assert publish(2, "c") == ("published", 1, 1)
    assert serving.table("t").version().number == 2


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_second_publish_status_matches_snapshot_diff(spark, awkward_dir, tables):
    data_dir = get_sample_dir("sf0.01") if tables == "sample" else awkward_dir
    now = RawZone(spark, data_dir).now(
        "flight_reports", "airport_records", "bus_messages"
    )
    has_slow_refresh = {
        "delay_analysis": False,
        "dim_airline": False,
        "fuel_price_series": True,
        "sector_analysis": False,
        "silver_airports": True,
    }
    expected = []
    for name in has_slow_refresh:
        statement, first_publish_time = plain_sql.build_statement(
            name
        ), now - timedelta(hours=2)
        old_rows, new_rows = (
            collect_sorted_tuples(run_sql(statement, data_dir, cutoff))
            for cutoff in (first_publish_time, now)
        )
        if old_rows == new_rows or has_slow_refresh[name]:
            expected.append(
                (
                    name,
                    "unchanged" if old_rows == new_rows else "deferred",
                    0,
                    len(old_rows),
                )
            )
        else:
            expected.append((name, "published", len(new_rows), len(new_rows)))

    assert collect_sorted_tuples(serving_static_publish(spark, data_dir)) == expected


def test_row_limited_sync_includes_timestamp_ties_and_catches_up(spark, serving):
    df = make_timestamped_df(spark, ("a", 1), ("b", 2), ("c", 2), ("d", 3))
    assert [serving.sync("t", df, ["key"], max_rows=2) for _ in range(3)] == [3, 1, 0]
    assert serving["t"].count() == 4


def test_sync_resends_rows_after_failure_before_watermark_commit(spark, serving):
    serving.sync("t", make_timestamped_df(spark, ("a", 1)), ["key"])
    corrected_df = make_timestamped_df(spark, ("a", 2))
    with fail_before_commit("t"):
        serving.sync("t", corrected_df, ["key"])
    assert serving.sync("t", corrected_df, ["key"]) == 1
    assert collect_sorted_tuples(serving["t"], "key", "collected_at") == [
        ("a", "2025-03-29T02:00:00+00:00")
    ]


def test_sync_days_copies_only_changed_partitions_regardless_of_age(spark, serving):
    source = serving.table("source", cluster_by="collected_at")
    source.replace(make_timestamped_df(spark, ("a", 100), ("b", 200)))
    assert serving.sync_days("t", source, ["key"]) == 2
    source.upsert(make_timestamped_df(spark, ("late", -5000), ("c", 101)), ["key"])
    assert [serving.sync_days("t", source, ["key"]) for _ in range(2)] == [3, 0]
    assert serving["t"].count() == 4


def test_schema_change_triggers_full_refresh(spark, serving):
    serving.sync("t", make_timestamped_df(spark, ("gone", 9)), ["key"])
    evolved_df = make_timestamped_df(spark, ("a", 1)).withColumn("flag", F.lit(True))
    assert serving.sync("t", evolved_df, ["key"]) == 1
    assert collect_sorted_tuples(serving["t"], "key", "flag") == [("a", 1)]


def test_exports_use_primitive_types(spark):
    typed_df = spark.sql(
        """SELECT 1.50 AS amount, DATE '2025-03-29' AS day, timestamp_seconds(1.5) AS zoned,
                  array(named_struct('a', 1)) AS nested, boolean(NULL) AS flag"""
    )
    assert collect_sorted_tuples(to_plain_types(typed_df)) == [
        (1.5, "2025-03-29", "1970-01-01T00:00:01+00:00", '[{"a":1}]', None)
    ]


def test_read_only_sql_allows_ctes_order_by_and_comments(spark):
    query = "WITH n AS (SELECT id FROM range(3)) SELECT id FROM n ORDER BY id DESC -- newest\n;"
    assert [row.id for row in run_read_only_sql(spark, query).collect()] == [2, 1, 0]


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW IF EXISTS gold_airport_metrics",
        "SET spark.sql.ansi.enabled = false",
        "WITH n AS (SELECT 1) INSERT INTO t SELECT * FROM n",
        "SELECT 1); DROP VIEW v; SELECT (1",
    ],
)
def test_read_only_sql_rejects_commands_and_multiple_statements(spark, text):
    with pytest.raises(ValueError, match="read-only"):
        run_read_only_sql(spark, text)


def test_site_summary_is_stored_as_four_json_rows(spark, serving):
    warehouse = {name: plan_table(spark, name, {}, None) for name in TABLES}
    store_site_summary(warehouse, serving.table("summary"))
    summary = {
        key: json.loads(payload) for key, payload in serving["summary"].collect()
    }
    assert sorted(summary) == ["catalog", "freshness", "kpis", "manifest"]
    assert summary["freshness"] == {
        "as_of": None,
        "total_flights": 0,
        "has_flights": False,
    }


def test_web_bundle_contents_match_manifest(spark, tmp_path, awkward_dir):
    export_summary_df = web_bundle_export(spark, awkward_dir, str(tmp_path))

    manifest = json.loads((tmp_path / "manifest.json").read_text())["datasets"]
    exported_rows = {
        name: [
            row
            for file in entry["files"]
            for row in json.loads((tmp_path / file).read_text())
        ]
        for name, entry in manifest.items()
    }
    counts = {name: len(rows) for name, rows in exported_rows.items()}
    assert counts == {name: entry["records"] for name, entry in manifest.items()}
    assert counts == dict(
        collect_sorted_tuples(export_summary_df, "dataset", "records")
    ) and all(counts.values())
    query_by_dataset = {
        "airport_metrics": "airport_metrics",
        "stories": "insight_stories",
        "status_mix": "status_mix",
    }
    for name, query_name in query_by_dataset.items():
        actual = pa.Table.from_pylist(exported_rows[name])
        assert_matches_sql(actual, plain_sql.build_statement(query_name), awkward_dir)
    for series, date_column in (
        ("fuel_price_series", "price_date"),
        ("seasonal_trends", "flight_date"),
    ):
        dates = [row[date_column] for row in exported_rows[series]]
        assert dates == sorted(dates, key=lambda value: (value is None, value))


def test_catalog_lists_all_tables_with_row_counts_and_columns(spark, awkward_dir):
    catalog = warehouse_catalog(spark, awkward_dir).toArrow()

    sql_results = {
        name: run_sql(plain_sql.build_statement(name), awkward_dir)
        for name in BUILD_NAME_COLUMNS
    }
    expected_counts = [
        row
        for name in BUILD_NAME_COLUMNS
        for row in collect_sorted_tuples(
            sql_results[name], BUILD_NAME_COLUMNS[name], "row_count"
        )
    ]
    assert set(collect_sorted_tuples(catalog, "table_name", "row_count")) == set(
        expected_counts
    )
    columns = collect_sorted_tuples(
        catalog, "table_name", "layer", "column_no", "column_name", "data_type"
    )
    assert [row[1:] for row in columns if row[0] == "dim_fuel"] == [
        ("dim", 1, "price_date", "date"),
        ("dim", 2, "region", "string"),
        ("dim", 3, "price_per_litre", "double"),
        ("dim", 4, "currency", "string"),
    ]
    for table_name, query_name in SILVER_COPIES.items():
        expected_columns = run_sql(
            plain_sql.build_statement(query_name), awkward_dir
        ).column_names
        assert [row[3] for row in columns if row[0] == table_name] == expected_columns
