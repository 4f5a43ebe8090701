"""Tests for aircraft classification, emissions, legs and routes on hand-written reports."""

import gzip
import json
import random
from collections import Counter
from datetime import timedelta

import pytest

from flightmarts.enrichment.aircraft import classify_aircraft
from flightmarts.enrichment.emissions import estimate_emissions
from flightmarts.enrichment.legs import estimate_legs
from flightmarts.enrichment.lookups import read_type_map, write_type_map
from flightmarts.enrichment.routes import (
    count_route_pairs,
    resolve_routes,
    sessionise_sightings,
)
from flightmarts.operators import dealing
from flightmarts.operators.conform import create_small_df
from flightmarts.plans.views import Views
from tests.support import at, make_raw_df, get_shuffle_columns, collect_sorted_tuples


@pytest.fixture(scope="module")
def views(spark, awkward_dir):
    return Views.over(spark, awkward_dir)


def results(df, *columns):
    return [row[1:] for row in collect_sorted_tuples(df, "seq", *columns)]


def test_classification_uses_most_specific_rule(spark, views):
    cases = [
        ("ground", {"category": "C2", "callsign": "ARM1"}),
        ("military", {"callsign": " arm1", "aircraft_type": "B77F"}),
        ("military", {"icao24": "43c0ff", "callsign": "PAX1"}),
        ("cargo", {"callsign": "PAX1", "aircraft_type": "a33f"}),
        ("helicopter", {"callsign": "PAX1", "aircraft_type": "H300"}),
        ("private", {"callsign": "PAX1", "aircraft_type": "P100"}),
        ("passenger", {"callsign": "PAX1", "category": "A1"}),
        ("private", {"callsign": "ARMED", "category": "A1"}),
        ("other", {}),
    ]
    reports_df = make_raw_df(spark, "position_reports", [report for _, report in cases])
    classes = results(classify_aircraft(reports_df, views.lookups), "aircraft_class")
    assert classes == [(expected,) for expected, _ in cases]


def test_fuel_burn_uses_best_source_and_flags_only_final_fallback(spark, views):
    cases = [
        ((0.0, False), {"aircraft_type": "twr"}),
        ((90.1, False), {"aircraft_type": "J200", "on_ground": True}),
        (
            (136.3, False),
            {"aircraft_type": "j200", "altitude": 2500.0, "velocity": 200.0},
        ),
        (
            (141.3, False),
            {"aircraft_type": "J200", "altitude": 2501.0, "velocity": 201.0},
        ),
        (
            (207.3, False),
            {"aircraft_type": "J200", "altitude": 1e9, "vertical_rate": 751.0},
        ),
        ((2000.0, False), {"aircraft_type": "J200"}),
        ((500.0, False), {"aircraft_type": "H300", "altitude": 100.0}),
        ((2000.0, True), {"aircraft_type": " J200"}),
    ]
    reports_df = make_raw_df(spark, "position_reports", [report for _, report in cases])
    emissions_df = estimate_emissions(reports_df, views.lookups.performance)
    assert results(emissions_df, "fuel_burn_kg_per_hour", "co2_estimated") == [
        c[0] for c in cases
    ]


def test_only_low_climbing_or_descending_aircraft_match_an_airport(spark):
    schema = "airport_icao string, latitude_deg double, longitude_deg double"
    airports_df = create_small_df(spark, [("EAAA", 50.0, 8.0)], schema)
    cases = [
        (("ground", "EAAA → ?"), {"on_ground": True}),
        (("enroute", None), {"on_ground": True, "latitude": 50.2}),
        (("departing", "EAAA → ?"), {"altitude": 3000.0, "latitude": 50.2}),
        (("arriving", "? → EAAA"), {"altitude": 30_000.0, "vertical_rate": -501.0}),
        (("enroute", None), {"altitude": 12_000.0, "vertical_rate": -500.0}),
    ]
    rows = [{"latitude": 50.0, "longitude": 8.0} | report for _, report in cases]
    legs_df = estimate_legs(make_raw_df(spark, "position_reports", rows), airports_df)
    assert results(legs_df, "phase", "route") == [expected for expected, _ in cases]


def count_reference_pairs(sightings):
    anchors, pair_counts = {}, Counter()
    for callsign, time, _, airport, arriving in sorted(sightings):
        origin, anchor_time = anchors.get(callsign, (None, time))
        if time - anchor_time > timedelta(hours=12):
            origin = None
        if origin not in (None, airport):
            pair_counts[callsign, origin, airport] += 1
        anchors[callsign] = airport, (
            anchor_time if arriving and origin == airport else time
        )
    return sorted((*pair, count) for pair, count in pair_counts.items())


def test_route_pairs_match_reference_across_multi_day_approaches(spark, any_group_size):
    rng, sightings = random.Random(3), []
    for callsign in ("A1", "B2", "C3"):
        hour, airport = 0, "EAAA"
        for _ in range(150):
            hour += rng.choice([0, 1, 3, 4, 6, 6, 12]) if rng.random() < 0.97 else 13
            airport = (
                rng.choice(["EAAA", "EBBB", "ECCC"]) if rng.random() < 0.2 else airport
            )
            sightings.append(
                (callsign, at(hour), len(sightings), airport, rng.random() < 0.95)
            )
    schema = """
        callsign string, collected_at timestamp_ntz, seq bigint, airport string, arriving boolean
    """

    pairs_df = count_route_pairs(
        sessionise_sightings(create_small_df(spark, sightings, schema))
    )

    actual = collect_sorted_tuples(
        pairs_df, "callsign", "origin", "destination", "times_seen"
    )
    assert actual == count_reference_pairs(sightings)


def run_resolve_routes(spark, reports, pairs):
    airports_schema = "airport_icao string, latitude_deg double, longitude_deg double"
    pairs_schema = """
        callsign string, origin string, destination string, times_seen bigint,
        first_seen_at timestamp_ntz, first_seq bigint
    """
    rows = [{"latitude": 50.0, "longitude": 8.0} | report for report in reports]
    airports_df = create_small_df(spark, [("EAAA", 50.0, 8.0)], airports_schema)
    legs_df = estimate_legs(make_raw_df(spark, "position_reports", rows), airports_df)
    return resolve_routes(legs_df, create_small_df(spark, pairs, pairs_schema))


@pytest.mark.parametrize("min_hot_rows", [2, 1000])
def test_resolve_routes_uses_most_frequent_matching_pair(
    spark, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(dealing, "MIN_HOT_ROWS", min_hot_rows)
    pairs = [
        ("A1", "EBBB", "ECCC", 3, at(9), 9),
        ("A1", "EAAA", "EBBB", 2, at(1), 5),
        ("A1", "EAAA", "ECCC", 2, at(1), 4),
        ("A1", "EAAA", "EDDD", 2, at(2), 1),
        ("B2", "EBBB", "EAAA", 1, at(0), 0),
        (None, "EAAA", "EBBB", 1, at(0), 2),
    ]
    cases = [
        (("EBBB → ECCC", "typical"), {"callsign": " a1"}),
        (("EAAA → ECCC", "typical"), {"callsign": "A1", "on_ground": True}),
        (("? → EAAA", "estimated"), {"callsign": "A1", "vertical_rate": -900.0}),
        (("EBBB → EAAA", "typical"), {"callsign": "B2", "vertical_rate": -900.0}),
        (("EAAA → ?", "estimated"), {"callsign": None, "on_ground": True}),
        ((None, "none"), {"callsign": ""}),
    ]
    routes_df = run_resolve_routes(spark, [report for _, report in cases], pairs)
    assert results(routes_df, "route", "route_source") == [
        expected for expected, _ in cases
    ]


def test_resolve_routes_does_not_shuffle_derivable_columns(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        "flightmarts.enrichment.routes.broadcast_if_small", lambda df: df
    )

    routes_df = run_resolve_routes(
        spark, [{"callsign": "A1"}], [("A1", "EAAA", "EBBB", 1, at(), 0)]
    )

    (pair_columns,), (leg_columns,) = get_shuffle_columns(
        routes_df, "times_seen"
    ), get_shuffle_columns(routes_df, "route_origin")
    assert pair_columns.isdisjoint(["_origin", "_destination"])
    assert leg_columns.isdisjoint(["route", "route_source"])


def test_type_map_round_trips_as_plain_or_gzipped_json_object(spark, views, tmp_path):
    types_df = views.lookups.types
    write_type_map(types_df, str(tmp_path / "types"))

    (json_path,) = (tmp_path / "types").glob("*.json")
    gzip_path = tmp_path / "types.json.gz"
    document = json.loads(json_path.read_text())
    gzip_path.write_bytes(gzip.compress(json.dumps(document, indent=2).encode()))

    assert document["J200"] == ["Jet 200", "landplane", 2, "jet", None, ""]
    assert collect_sorted_tuples(
        read_type_map(spark, str(json_path))
    ) == collect_sorted_tuples(types_df)
    assert collect_sorted_tuples(
        read_type_map(spark, str(gzip_path))
    ) == collect_sorted_tuples(types_df)
