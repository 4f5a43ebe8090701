"""Tests for the physical plan properties that queries need to run at scale."""

import re
from collections import Counter

import pytest

from flightmarts.catalog import named_queries
from flightmarts.enrichment.positions import enrich_positions
from flightmarts.plans.views import Views
from tests.support import get_physical_plan, get_sample_dir

QUERIES = named_queries()


def get_query_plan(spark, name):
    return get_physical_plan(QUERIES[name](spark, get_sample_dir("sf0.001")))


def operators(plan):
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


def test_deduplication_reduces_each_partition_before_shuffle(spark):
    plan = get_query_plan(spark, "delay_analysis")
    steps = re.findall(r"row_number\(\), 1, (\w+)|(hashpartitioning)", plan)
    assert ["".join(step) for step in steps][:3] == [
        "Partial",
        "hashpartitioning",
        "Final",
    ]


def test_mart_scan_prunes_unused_raw_columns(spark):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(spark, "delay_distribution")
    )
    assert {column.split(":")[0] for column in read_schema.split(",")} == {
        "seq",
        "collected_at",
        "flight_id",
        "departure_icao",
        "arrival_icao",
        "status",
        "delay_minutes",
        "data_source",
    }


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("position_extrapolation", r"GreaterThanOrEqual\(collected_at"),
        ("fuel_price_series", r"EqualTo\(topic,fuel\)"),
        ("adsb_positions", r"EqualTo\(feed,adsb\)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, name, pushed):
    assert re.search(rf"PushedFilters: .*{pushed}", get_query_plan(spark, name))


@pytest.mark.parametrize(
    "name", ["adsb_positions", "forecast_unnest", "movement_normalise"]
)
def test_response_is_parsed_once_without_shuffle(spark, name):
    plan = get_query_plan(spark, name)
    assert plan.count("from_json(") == 1
    assert "Exchange" not in operators(plan)


def test_enrichment_uses_only_broadcast_joins(spark):
    views = Views.over(spark, get_sample_dir("sf0.001"))
    reports_df = views.raw.table("position_reports")
    operator_counts = operators(
        get_physical_plan(
            enrich_positions(reports_df, views.lookups, views.silver["airports"])
        )
    )
    assert {
        name: count for name, count in operator_counts.items() if "Join" in name
    } == {"BroadcastHashJoin": 4}


@pytest.mark.parametrize(
    "name",
    ["airport_directory", "official_traffic", "leg_estimates", "weather_gap_fill"],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(spark, name):
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(spark, name)
    )
