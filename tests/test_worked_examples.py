"""Test marts and analyses against hand-calculated results for a small one-day flight dataset."""

from datetime import date

import pytest
from pytest import approx

from flightmarts.catalog import named_queries
from tests.support import at, write_raw_file, raw_table, collect_sorted_tuples


def flight(callsign, route, hour, delay_minutes, status="landed", **overrides):
    """Build a one-hour scheduled flight record, using the callsign prefix as the airline code."""
    return {
        "flight_id": callsign,
        "callsign": callsign,
        "airline_icao": callsign[:3],
        "departure_icao": route[:4],
        "arrival_icao": route[5:],
        "scheduled_departure": at(hour).isoformat(),
        "scheduled_arrival": at(hour + 1).isoformat(),
        "actual_departure": None if status == "cancelled" else at(hour).isoformat(),
        "delay_minutes": delay_minutes,
        "status": status,
        "data_source": "schedule",
    } | overrides


def reading(station, hour, condition, temperature, wind_speed):
    key_fields = {"station_icao": station, "observed_at": at(hour).isoformat()}
    measurements = {"temperature_c": temperature, "wind_speed_ms": wind_speed}
    return key_fields | measurements | {"weather_condition": condition}


def position(seconds, longitude, callsign="QAA1", **overrides):
    location = {
        "latitude": 0.0,
        "longitude": longitude,
        "collected_at": at(seconds=seconds),
    }
    return (
        location
        | {"icao24": "3c0001", "callsign": callsign, "aircraft_type": "T1"}
        | overrides
    )


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


RUNWAYS = [
    {"id": 1, "length_ft": "9999", "surface": "asphalt", "lighted": "1"},
    {"id": 2, "length_ft": "12000 ft"},
]

TABLES = {
    "flight_reports": [
        flight("QAA1", "EAAA-EBBB", 6, 20.0, registration="Q-A"),
        flight("QAA2", "EBBB-EAAA", 18, 40.0, registration="Q-A"),
        flight("QBB1", "EAAA-EBBB", 6.5, 15.0),
        flight("QBB2", "EAAA-EBBB", 9, 45.0, registration="Q-B"),
        flight("QCC1", "EAAA-EBBB", 9, None, "cancelled"),
    ],
    "weather_reports": [
        reading("EBBB", 7, "Fog", 2.0, 1.0),
        reading("EBBB", 7.5, "Rain", 4.0, 9.0),
        reading("EAAA", 5, "Snow", -1.0, None),
        reading("EAAA", 7, "Clear", 4.0, 9.0),
    ],
    "position_reports": [
        position(0, 1.0),
        position(1800, 3.0, " qaa1"),
        position(1900, 0.0),
        position(3600, 2.0),
        position(5401, 2.0, altitude=1000.0),
        position(5401, 9.0, "", icao24="3c0002", altitude=1001.0),
    ],
    "airport_records": records(
        "icao airport_name latitude longitude airport_type runways",
        ("EAAA", "Alpha", 0.0, 1.0, "large_airport", None),
        ("EBBB", "Bravo", 0.0, 2.0, "large_airport", RUNWAYS),
        ("ECCC", "Idle", None, None, "small_airport", []),
    ),
    "route_records": records(
        "airline origin destination equipment",
        ("QAA", "EAAA", "EBBB", "T1"),
        ("QBB", "EAAA", "EBBB", "T1"),
        ("QAA", "EAAA", "ECCC", "T1 T2"),
    ),
    "aircraft_types": records(
        "type_code manufacturer capacity fuel_burn_liters_per_hour",
        ("T1", "Maker", 100, 1000.0),
        ("T2", "Maker", 50, None),
        ("T3", "Maker", 0, None),
    ),
    "official_passengers": records(
        "airport_icao report_month passengers",
        ("EAAA", "2024-02", 1000),
        ("EAAA", "2024-03", 30),
        ("EBBB", "2025-03", 99),
        ("EBBB", "2025-03", 30),
        ("ECCC", "2024-Q1", 5),
    ),
    "notice_reports": records(
        "notam_id icao_location message valid_from valid_to",
        ("N1", "EAAA", "BIRDS", "2025-03-29", "PERM"),
        ("N2", "EAAA", "BIRDS", "2025-03-29T00:00:00+01:00", "2025-03-30"),
    ),
}

# Length of one degree of longitude at the equator.
DEGREE_KM = 111.194927

# Query name -> (columns to compare, all expected rows in sorted order).
EXPECTED = {
    "airport_metrics": (
        "airport_name total_flights avg_delay_minutes on_time_rate cancelled_flights",
        [("Alpha", 4, 26.67, 0.3333, 1), ("Bravo", 1, 40, 0, 0)],
    ),
    "airline_rankings": (
        "rank airline_icao avg_delay_minutes unique_departure_airports delay_gap_from_previous",
        [(1, "QAA", 30, 2, None), (2, "QBB", 30, 1, 0), (3, "QCC", None, 1, None)],
    ),
    "delay_analysis": (
        "status flight_count avg_delay_minutes min_delay_minutes max_delay_minutes",
        [("landed", 4, 30, 15, 45)],
    ),
    "seasonal_trends": (
        "hour_of_day flight_count avg_delay_minutes on_time_rate cancelled_flights",
        [(6, 2, 17.5, 0.5, 0), (9, 2, 45, 0, 1), (18, 1, 40, 0, 0)],
    ),
    "sector_analysis": ("sector_code on_time_rate", [("EAAA", 0.25), ("EBBB", 0)]),
    "quality_trends": ("on_time_rate cancellation_rate delay_rate", [(0.25, 0.2, 0.6)]),
    "weather_impact": (
        "weather_condition flight_count avg_delay_minutes avg_temperature_c delay_rate",
        [("Fog", 2, 17.5, 2, 0.5), ("Rain", 2, 17.5, 4, 0.5)],
    ),
    "weather_impact_asof": (
        "weather_condition flight_count avg_delay_minutes",
        [("Clear", 1, 40), ("Fog", 1, 20), ("Rain", 2, 30)],
    ),
    "route_performance": (
        "airline total_flights avg_delay_minutes on_time_rate avg_distance_km",
        [("QAA", 4, 26.67, 0.3333, 111.2), ("QBB", 4, 26.67, 0.3333, 111.2)],
    ),
    "aircraft_utilization": (
        "type_icao routes_served airport_pairs avg_route_distance_km co2_kg_per_hour",
        [("T1", 2, 1, 111.2, 2016), ("T2", 0, 0, None, None)],
    ),
    "official_traffic": (
        "official_rank airport_icao latest_month passengers_12m passengers_ytd months_reported",
        [
            (1, "EAAA", date(2024, 3, 1), 30, None, 2),
            (2, "EBBB", date(2025, 3, 1), 30, 30, 1),
        ],
    ),
    "notice_summary": (
        "notam_count earliest_valid_from latest_valid_to",
        [(2, at(-1), at(24))],
    ),
    "aircraft_class_mix": (
        "aircraft avg_altitude_ft avg_ground_speed_kt total_co2_kg_per_hour",
        [(2, 1001, None, 4032)],
    ),
    "weather_day_delays": (
        "weather_condition flights avg_delay_minutes",
        [("Clear", 3, 26.67), ("Fog", 1, 40), ("Rain", 1, 40), ("Snow", 3, 26.67)],
    ),
    "official_vs_observed": (
        "airport_icao month official_passengers observed_flights",
        [("EAAA", 2, 1000, None), ("EAAA", 3, 30, None), ("EBBB", 3, 30, None)],
    ),
    "delay_cascade_chains": (
        "flight_id root_flight_id depth chain_legs chain_delay_minutes",
        [
            ("QAA1", "QAA1", 0, 2, 60),
            ("QAA2", "QAA1", 1, 2, 60),
            ("QBB2", "QBB2", 0, 1, 45),
        ],
    ),
    "airport_directory": (
        "airport_icao total_flights is_hotspot delay_rank",
        [("EAAA", 4, False, 2), ("EBBB", 1, True, 1), ("ECCC", 0, None, None)],
    ),
    "station_weather_summary": (
        "flight_category stations windiest_station warmest_station coldest_station",
        [(None, 2, "EAAA", "EAAA", "EAAA"), ("unknown", 2, "EAAA", "EAAA", "EAAA")],
    ),
    "flight_weather_nearest": (
        "flight_id weather_condition is_adverse",
        [
            ("QAA1", "Snow", True),
            ("QAA2", None, None),
            ("QBB1", "Clear", False),
            ("QBB2", None, None),
            ("QCC1", None, None),
        ],
    ),
    "insight_stories": (
        "story subject metric",
        [
            ("busiest-hub", "EAAA", 80),
            ("delay-burden", "critical", 0.6),
            ("emissions", "T1", 2016),
            ("live-airspace", "2", 1000.5),
            ("live-weather", "EAAA", 9),
            ("network-reach", "EAAA-EBBB", 111.2),
            ("peak-hour", "06", 2),
            ("punctuality-league", "QBB", 0.5),
            ("weather-penalty", "Fog", 0),
        ],
    ),
    "airport_scores": (
        "airport_icao runway_count longest_runway_ft score hub_rank",
        [("EAAA", 0, 0, 100, 2), ("EBBB", 2, 9999, 205, 1), ("ECCC", 0, 0, 10, None)],
    ),
    "official_rank_check": (
        "airport_icao observed_flights observed_rank ranks_match passengers_per_flight",
        [("EAAA", 4, 1, True, 7.5), ("EBBB", 1, 2, True, 30)],
    ),
    "airline_recovery": (
        "airline_icao disruptions avg_late_legs knock_on_share recovery_rank",
        [("QAA", 1, 2, approx(40 / 60), 2), ("QBB", 1, 1, 0, 1)],
    ),
    "airport_delay_percentiles": (
        "airport_icao flight_count cancellations p95_delay delayed_flights p99_positive_delay",
        [("EAAA", 4, 1, approx(42.5), 3, None), ("EBBB", 1, 0, 40, 1, None)],
    ),
    "delay_distribution": (
        "delay_class flight_count avg_delay total_delay_hours pct_of_flights",
        [("minor_delay", 1, 15, 0.3, 25), ("moderate_delay", 3, 35, 1.8, 75)],
    ),
    "delay_cause_compensation": (
        "flight_id delay_cause compensation_eur",
        [
            ("QAA1", "WEATHER", 0),
            ("QAA2", "CARRIER", 0),
            ("QBB1", "OPERATIONAL", 0),
            ("QBB2", "CARRIER", 0),
            ("QCC1", "CANCELLED", None),
        ],
    ),
    "weather_gap_fill": (
        "airport_icao hour_start fill_kind weather_condition",
        [
            ("EAAA", at(6), "own", "Snow"),
            ("EAAA", at(9), "own", "Clear"),
            ("EBBB", at(18), "missing", None),
        ],
    ),
    "weather_month_matrix": (
        "weather_condition month flights avg_delay p95_delay cancellation_pct",
        [("Clear", 3, 1, 15, 15, 0), ("Snow", 3, 1, 20, 20, 0)],
    ),
    "weather_delay_correlation": (
        "factor pairs correlation",
        [
            ("is_adverse", 2, approx(1)),
            ("temperature_c", 2, approx(-1)),
            ("visibility_m", 0, None),
            ("wind_speed_ms", 1, None),
        ],
    ),
    "curated_daily_traffic": (
        "curated_table flights flights_with_known_delay avg_delay_minutes on_time_rate",
        [("fact_schedules", 5, 4, 30, 0.25)],
    ),
    "flight_tracks": (
        "first_seq reports flown_km direct_km co2_kg",
        [(0, 3, approx(3 * DEGREE_KM), approx(DEGREE_KM), 2016), (4, 1, 0, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("one day")
    for table_name, rows in TABLES.items():
        write_raw_file(path, table_name, raw_table(table_name, rows))
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    columns, expected = EXPECTED[name]
    assert (
        collect_sorted_tuples(named_queries()[name](spark, folder), *columns.split())
        == expected
    )
