"""Tests for data quality checks and the violations they record."""

import json
import math
from datetime import date

import pytest

from flightmarts.operators.conform import create_small_df
from flightmarts.quality import constraints
from flightmarts.quality.freshness import freshness
from flightmarts.quality.gate import (
    BatchRejectedError,
    require_passed,
    validate_batches,
)
from flightmarts.quality.report import Layers, write_quality_report
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.table import Table
from tests.support import at, make_raw_df, collect_sorted_tuples


def test_runs_all_constraints_and_stores_violations(spark, tmp_path):
    rows = [
        ("a", "X", 5),
        ("a", "Y", -1),
        ("a", None, None),
        (None, "X", 0),
        (None, "X", 0),
    ]
    tables = {
        "facts": create_small_df(spark, rows, "id string, code string, amount int"),
        "codes": create_small_df(spark, [("X",)], "known string"),
    }
    checks = [
        constraints.unique("unique", "facts", "id"),
        constraints.expression_is_true("positive", "facts", "amount >= 0"),
        constraints.foreign_key("known", "facts.code", "codes.known"),
        constraints.accepted_values("accepted", "facts", "code", ["X", "Y"]),
    ]
    violations_table = Table(spark, str(tmp_path))

    results_df = constraints.check_constraints(tables, violations_table, checks)

    assert collect_sorted_tuples(results_df) == [
        ("accepted", 0, "pass"),
        ("known", 1, "warn"),
        ("positive", 1, "fail"),
        ("unique", 1, "fail"),
    ]
    violations = {
        name: json.loads(row) for name, row in violations_table.read().collect()
    }
    assert violations["positive"] == {"id": "a", "code": "Y", "amount": -1}


def test_batch_fails_only_above_five_percent_invalid_and_logs_invalid_rows(
    spark, tmp_path
):
    def make_daily_batch(day_offset, valid_count):
        invalid_row = {
            "temperature_c": 61.0,
            "pressure_hpa": 29.9,
            "humidity_pct": math.nan,
        }
        return [
            row | {"collected_at": at(24 * day_offset)}
            for row in [invalid_row, *[{}] * valid_count]
        ]

    raw_df = make_raw_df(
        spark,
        "weather_reports",
        make_daily_batch(0, valid_count=19) + make_daily_batch(1, valid_count=18),
    )
    log = AppendLog(spark, str(tmp_path / "log"))

    results_df = validate_batches("weather", raw_df.union(raw_df), log)

    assert collect_sorted_tuples(
        results_df, "total_rows", "bad_rows", "batch_failed"
    ) == [
        (19, 1, True),
        (20, 1, False),
    ]
    assert (
        collect_sorted_tuples(log.read("broken_rules string"))
        == [("temperature_range,pressure_range",)] * 2
    )
    require_passed(results_df.where("total_rows = 20"))
    with pytest.raises(BatchRejectedError, match="2025-03-30"):
        require_passed(results_df)


@pytest.mark.parametrize(
    ("age", "status"), [(12, "FRESH"), (24, "WARNING"), (24.5, "STALE")]
)
def test_freshness_is_evaluated_as_of_given_time(spark, age, status):
    tables = {
        "weather": make_raw_df(
            spark, "weather_reports", [{"ingestion_date": "2025-02-30"}]
        )
    }
    assert collect_sorted_tuples(freshness(tables, at(age))) == [
        ("weather", date(2025, 3, 29), age, status)
    ]


def test_quality_report_treats_missing_layers_as_empty_and_writes_json(spark, tmp_path):
    routes_df = make_raw_df(spark, "route_records", [{}, {}, {}])
    datasets = {
        "routes": Layers(
            routes_df.union(routes_df), routes_df.limit(2), routes_df.limit(1)
        ),
        "new": Layers(),
    }

    metrics_df = write_quality_report(spark, datasets, str(tmp_path))

    assert collect_sorted_tuples(metrics_df.drop("freshness")) == [
        ("all", 3, 2, 1, 0.6667),
        ("new", 0, 0, 0, None),
        ("routes", 3, 2, 1, 0.6667),
    ]
    (report_file,) = tmp_path.glob("*.json")
    assert json.loads(report_file.read_text())["datasets"][0]["pass_rate"] == 0.6667
