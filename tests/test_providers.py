"""Tests comparing parsed provider responses with hand-computed rows.

The response bodies are synthetic, and some are deliberately malformed.
"""

from datetime import datetime

import pytest

from flightmarts.providers import csv_files, cubes, flights, positions, weather
from flightmarts.silver.airports import Airports
from flightmarts.sources.code_lists import CodeLists
from tests.support import at, make_raw_df, collect_sorted_tuples

CODES = CodeLists({"weather_code": {"61": "Rain"}, "region_prefix": {"EA": "XA"}})
INVALID_JSON_SUFFIXES = (" x", ',"x":1', "]", "}", ",[]")


@pytest.fixture
def responses(spark):
    """Return a factory for payload DataFrames holding a body plus one copy per invalid suffix.

    Each DataFrame is created in a new Spark session that has not been prepared.
    """

    def make_payloads_df(feed, body, invalid_suffixes=INVALID_JSON_SUFFIXES):
        rows = [
            {"feed": feed, "subject": "eaaa", "body": body + suffix}
            for suffix in ("", *invalid_suffixes)
        ]
        return make_raw_df(spark.newSession(), "provider_payloads", rows)

    return make_payloads_df


def airports(payloads_df):
    records = [
        {"icao": "EBBB", "iata": "BBB"},
        {"icao": "ECCC", "iata": "BBB"},
        {"icao": "EDDD"},
    ]
    return Airports().current(
        make_raw_df(payloads_df.sparkSession, "airport_records", records)
    )


def test_parses_adsb_positions(responses):
    body = """{"now":1,"now":2,"ac":[
        {"hex":"a","lat":1,"lon":"2.5","gs":"1.5E3","alt_baro":"ground","alt_geom":25,"track":0},
        {"hex":"b","lat":1,"lon":2,"x":1,"x":2,"gs":1.5E3,"flight":" QA1 ","ground":true},
        7, {"hex":"","lat":1,"lon":2}, {"hex":"c","lat":"1e3","lon":2},
        {"hex":"d","lat":1,"lon":2,"lon":3,"ground":"true","track":0,"true_heading":90}]}"""
    df = positions.adsb_positions(responses("adsb", body))
    columns = (
        "item_no icao24 callsign longitude velocity altitude heading on_ground".split()
    )
    assert collect_sorted_tuples(df, *columns) == [
        (0, "A", "", 2.5, None, 25, None, False),
        (1, "B", "QA1", 2, 1500, None, None, True),
        (5, "D", "", 3, None, None, 90, False),
    ]


def test_parses_state_vectors(responses):
    body = """{"states":[
        ["a"," QA1 ",{"x":1,"x":2},0,0,32,62,null,true,100,90,-1,null,304.8,"7700"],
        ["b",null,null,0,0,"8",50], [null,null,null,0,0,3.3e1,50,"1.5E3"]]}"""
    df = positions.parse_state_vectors(responses("states", body))
    columns = "item_no icao24 callsign altitude velocity vertical_rate squawk in_coverage".split()
    assert collect_sorted_tuples(df, *columns) == [
        (0, "A", "QA1", 1000, 194, -197, "7700", True),
        (2, "", "", None, None, None, None, False),
    ]


def test_parses_movement_reports(responses):
    body = """[{"icao24":"a","firstSeen":0,"lastSeen":6e1,"estArrivalAirport":"","x":1,"x":2},
        {"icao24":""}, {"icao24":"b","firstSeen":"1.5E3","estArrivalAirport":"EBBB"}]"""
    df = flights.parse_movement_reports(responses("departures", body))
    columns = "flight_id departure_icao actual_departure actual_arrival status".split()
    assert collect_sorted_tuples(df, *columns) == [
        ("a_60", "eaaa", None, datetime(1970, 1, 1, 0, 1), "en-route"),
        ("b_0", "eaaa", None, None, "landed"),
    ]


def test_parses_schedule_reports(responses):
    body = """{"response":[
        {"flight_icao":"QAA1","arr_iata":" bbb","dep_time":"2025-03-30 08:05","status":" Active",
         "delayed":-3,"arr_delayed":"1.5E3","x":1,"x":2},
        {"flight_icao":"","flight_iata":"Q1","status":"odd","delayed":5,"dep_delayed":2e1}, {}]}"""
    payloads_df = responses("schedules", body)
    columns = "flight_id airline_icao departure_icao arrival_icao status delay_minutes".split()
    assert collect_sorted_tuples(
        flights.parse_schedule_reports(payloads_df, airports(payloads_df)), *columns
    ) == [
        ("schedule_Q1_20250329T0000", None, "EAAA", None, "scheduled", 20),
        ("schedule_QAA1_20250330T0805", "QAA", "EAAA", "EBBB", "en-route", 0),
    ]


def test_parses_weather_observations(responses):
    metar_body = """[{"icaoId":"EAAA","lat":1,"obsTime":60,"wspd":10,"visib":"6+","x":1,"x":2},
        {"icaoId":"EBBB","lat":1,"reportTime":"n/a","obsTime":60,"visib":"1.5E3","temp":"1.5E1",
         "fltCat":"","cover":"FEW"}, {"icaoId":"ECCC"}]"""
    city_body = (
        '{"dt":0,"main":{"temp":1,"temp":2},"weather":[{"main":"Rain"},{"main":"Fog"}]}'
    )
    columns = (
        "observed_at temperature_c wind_speed_ms visibility_m weather_condition".split()
    )
    assert collect_sorted_tuples(
        weather.observations(responses("metar", metar_body)), *columns
    ) == [
        (None, None, None, None, "FEW"),
        (datetime(1970, 1, 1, 0, 1), None, 5.14, 9656, None),
    ]
    assert collect_sorted_tuples(
        weather.observations(responses("city_weather", city_body)), *columns
    ) == [(datetime(1970, 1, 1), 2, None, None, "Rain")]


def test_parses_weather_forecasts(responses):
    body = """{"current":{"time":"soon","weather_code":3,"weather_code":61},"hourly":{"x":1,"x":2,
        "time":["2025-03-28T22:59","2025-03-28T23:00","2025-03-30T00:00","2025-03-30T00:01"],
        "temperature_2m":[1,1.5e1,"1.5E1"]}}"""
    df = weather.forecasts(responses("forecast", body), CODES)
    assert collect_sorted_tuples(
        df, "item_no", "valid_at", "temperature_c", "weather_condition"
    ) == [
        (-1, None, None, "Rain"),
        (1, at(-1), 15, "Unknown"),
        (2, at(24), None, "Unknown"),
    ]


def test_parses_monthly_passenger_cubes(responses):
    body = """{"id":["rep_airp","time"],"size":[2,2],"dimension":{
        "time":{"label":"a","label":"b","category":{"index":["2025-01","2025-02"]}},
        "rep_airp":{"category":{"index":{"XA_ebbb":1,"XA_EAAA":0}}}},
        "value":{"0":1,"0":2.9,"1":"1.5E3","2":1.5E3,"3":null,"4":9}}"""
    df = cubes.get_latest_monthly_passengers(responses("cube", body))
    assert collect_sorted_tuples(df, "airport_icao", "report_month", "passengers") == [
        ("EAAA", "2025-01", 2),
        ("EBBB", "2025-01", 1500),
    ]


def test_parses_airport_and_route_csv_files(responses):
    airports_csv = 'short\r\n1,"A, ""B""",Town,Land,\\N,EAAA,1.5,x,30.9,,,,,\n2,Far,,,,KFAR,1,1,1,,,,,'
    df = csv_files.airport_list(
        responses("airports_csv", airports_csv, invalid_suffixes=()), CODES
    )
    assert collect_sorted_tuples(df.drop("payload_id", "collected_at")) == [
        (2, "EAAA", None, 'A, "B"', "Town", "XA", 1.5, None, 30)
    ]
    routes_csv = (
        "QA,1, bbb,1,ZZZ,2,,x,T1 T2\nQB,1,EDDD,1,BBB,2,,1,\nQC,1,YYY,1,ZZZ,2,,0,T1"
    )
    payloads_df = responses("routes_csv", routes_csv, invalid_suffixes=())
    df = csv_files.route_list(payloads_df, airports(payloads_df))
    assert collect_sorted_tuples(
        df, "airline", "origin", "destination", "stops", "known_ends"
    ) == [
        ("QA", "EBBB", "ZZZ", 0, 1),
        ("QB", "EDDD", "EBBB", 1, 2),
    ]
