"""Tests for loading the star schema and building marts from it."""

import pytest

from flightmarts.marts import gold
from flightmarts.marts.fallback import build_fallback_marts
from flightmarts.marts.flights import real_flights
from flightmarts.marts.gold import build_gold
from flightmarts.operators.conform import create_small_df, to_schema
from flightmarts.silver.flights import Flights
from flightmarts.storage.table import Zone
from flightmarts.warehouse.star import (
    TABLES,
    build_warehouse,
    build_table_inventory,
    plan_table,
)
from tests.support import make_raw_df, collect_sorted_tuples


def silver_flights(spark, *rows):
    defaults = {
        "departure_icao": "EAAA",
        "arrival_icao": "EBBB",
        "data_source": "schedule",
    }
    return Flights().current(
        make_raw_df(spark, "flight_reports", [defaults | row for row in rows])
    )


def test_creates_empty_tables_with_declared_schemas_without_silver_input(
    spark, tmp_path
):
    tables = build_warehouse({}, Zone(spark, str(tmp_path)), now=None)
    assert {count for _, _, count in build_table_inventory(tables).collect()} == {0}
    for name, table_spec in TABLES.items():
        assert (
            tables[name].schema.simpleString()
            == to_schema(table_spec.schema).simpleString()
        )


def test_dimensions_are_upserted_and_facts_replaced(spark, tmp_path):
    batches = (
        [("f1", "OLD", "Old Air"), ("f2", "PAX", "Pax Air")],
        [("f3", "PAX", "Pax Airways")],
    )
    for batch in batches:
        rows = (
            dict(zip(("flight_id", "airline_icao", "airline_name"), row))
            for row in batch
        )
        silver_tables = {"flights": silver_flights(spark, *rows)}
        table_names = ("dim_airline", "fact_flights")
        tables = build_warehouse(
            silver_tables, Zone(spark, str(tmp_path)), None, table_names
        )

    assert collect_sorted_tuples(tables["dim_airline"]) == [
        ("OLD", "Old Air"),
        ("PAX", "Pax Airways"),
    ]
    assert collect_sorted_tuples(tables["fact_flights"], "flight_id") == [("f3",)]


def test_deduplicates_flights_across_providers(spark):
    schedule_report = {
        "flight_id": "planned",
        "callsign": "PAX1",
        "scheduled_departure": "2025-03-29T10:00:00Z",
        "scheduled_arrival": "2025-03-29T12:00:00Z",
        "actual_arrival": "2025-03-29T12:20:30Z",
        "delay_minutes": 10.0,
    }
    movement_report = {
        "flight_id": "a",
        "callsign": "pax1 ",
        "actual_departure": "2025-03-29T10:15:00Z",
    }
    silver_df = silver_flights(
        spark, schedule_report, movement_report | {"data_source": "movement"}
    )

    flights_df = real_flights(
        plan_table(spark, "fact_flights", {"flights": silver_df}, None)
    )

    assert collect_sorted_tuples(
        flights_df, "flight_key", "flight_id", "delay_minutes", "is_on_time"
    ) == [("PAX1|2025-03-29|EAAA", "planned", 20.5, True)]


def test_duplicate_key_in_one_mart_blocks_publishing_all_marts(spark, tmp_path):
    def build_marts(*aircraft_types):
        emissions_df = create_small_df(
            spark, [(code,) for code in aircraft_types], "aircraft_type string"
        )
        warehouse = {
            "fact_emissions": emissions_df,
            "dim_fuel": plan_table(spark, "dim_fuel", {}, None),
        }
        build_gold(warehouse, zone, ["emission_factors", "fuel_price_series"])

    zone = Zone(spark, str(tmp_path))
    build_marts("J200")
    with pytest.raises(gold.DuplicateKeyError, match="P100"):
        build_marts("P100", "P100")

    assert collect_sorted_tuples(spark.table("gold_emission_factors")) == [("J200",)]
    assert [zone.table(name).version().number for name in zone] == [1, 1]


def test_empty_fallback_marts_are_not_written(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))
    build_fallback_marts(
        silver_flights(spark, {"flight_id": "f", "status": "cancelled"}), zone
    )
    assert list(zone) == ["fallback_hour", "fallback_status"]
    assert collect_sorted_tuples(spark.table("fallback_status"), "group_key") == [
        ("cancelled",)
    ]
