"""Tests for source readers and for provider feeds not covered by the sample data."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flightmarts.enrichment.lookups import build_operator_lookup
from flightmarts.operators.conform import create_empty_df, create_small_df
from flightmarts.providers import bulletins
from flightmarts.providers.cubes import get_latest_monthly_passengers, store_benchmark
from flightmarts.sources import kafka
from flightmarts.sources.code_lists import CodeLists
from flightmarts.sources.raw import RawZone
from flightmarts.sources.schemas import RAW_TABLE_SCHEMAS
from flightmarts.storage.table import Table
from tests.support import make_raw_df, collect_sorted_tuples


def make_payloads_df(spark, feed, *bodies):
    rows = [
        {"feed": feed, "subject": "EAAA", "body": json.dumps(body)} for body in bodies
    ]
    return make_raw_df(spark, "provider_payloads", rows)


def test_missing_table_reads_as_empty_but_missing_directory_raises(spark, tmp_path):
    raw_zone = RawZone(spark, str(tmp_path))
    assert raw_zone.table("flight_reports").collect() == []
    assert raw_zone.now("flight_reports") is None
    with pytest.raises(FileNotFoundError):
        RawZone(spark, str(tmp_path / "mistyped"))


def test_large_code_lists_are_not_truncated(spark):
    cargo_hints = [
        {"list_name": "operator_hint_cargo", "code": f"hint{n}."} for n in range(5000)
    ]
    callsigns = [
        {"list_name": "airline_callsign", "code": str(n)} for n in range(50_000)
    ]
    code_lists = CodeLists.load(
        make_raw_df(spark, "code_lists", cargo_hints + callsigns)
    )
    names = {"AAA": "Air Hint4999.", "BBB": "Air Hint5000."}
    operator_records = [
        {"line_no": 1, "icao": code, "operator_name": names[code]} for code in names
    ]
    operators_df = build_operator_lookup(
        make_raw_df(spark, "operator_records", operator_records), code_lists
    )
    assert collect_sorted_tuples(
        operators_df, "operator_name", "operator_category"
    ) == [
        ("Air Hint4999.", "cargo"),
        ("Air Hint5000.", "passenger"),
    ]


def test_kafka_records_get_unique_sequence_numbers_in_offset_order(spark):
    offsets = [("fuel", 0, 7), ("fuel", 1, 7), ("flights", 0, 7), ("fuel", 0, 8)]
    kafka_df = create_small_df(
        spark, offsets, "topic string, partition int, offset bigint"
    ).withColumns(
        {
            "key": F.lit(b"k"),
            "value": F.lit('{"é":1}'.encode()),
            "timestamp": F.timestamp_seconds(F.lit(86_400)),
        }
    )

    messages_df = kafka.to_bus_messages(kafka_df)

    rows = messages_df.collect()
    assert (
        messages_df.dtypes
        == create_empty_df(spark, RAW_TABLE_SCHEMAS["bus_messages"]).dtypes
    )
    assert len({row.seq for row in rows}) == 4 and rows[0].seq < rows[3].seq
    assert rows[0][1:] == (datetime(1970, 1, 2), "fuel", "k", '{"é":1}')


def test_terminal_forecasts_require_station_id(spark):
    body = [{"icaoId": "EAAA", "validTimeFrom": 60, "rawTAF": "TAF"}, {"icaoId": ""}, 3]
    forecasts_df = bulletins.terminal_forecasts(
        make_payloads_df(spark, "taf", body, {"error": "quota"})
    )
    assert collect_sorted_tuples(
        forecasts_df, "station_icao", "valid_from", "raw_taf"
    ) == [("EAAA", 60, "TAF")]


def test_parses_notices_from_object_or_array_with_field_aliases(spark):
    array_body = [
        {"id": "", "number": 12, "message": "BIRD", "endDate": "PERM"},
        {"text": "no id"},
    ]
    notices_df = bulletins.notices(
        make_payloads_df(spark, "notams", array_body, {"notamId": "A1", "text": "ICE"})
    )
    assert collect_sorted_tuples(
        notices_df, "notam_id", "icao_location", "message", "valid_to"
    ) == [
        ("12", "EAAA", "BIRD", "PERM"),
        ("A1", "EAAA", "ICE", None),
    ]


def test_fuel_quotes_use_defaults_for_missing_fields(spark):
    body = {
        "data": [
            {"price": "1.5"},
            {"date": "2025-01-02", "region": "XA", "price": "n/a"},
        ]
    }
    quotes_df = bulletins.fuel_quotes(make_payloads_df(spark, "fuel", body))
    assert collect_sorted_tuples(
        quotes_df, "price_date", "region", "currency", "price_per_litre"
    ) == [
        ("2025-01-02", "XA", "EUR", None),
        ("2025-03-29", "EU", "EUR", 1.5),
    ]


def test_provider_outage_preserves_stored_benchmark(spark, tmp_path):
    cube = {
        "id": ["time", "rep_airp"],
        "size": [2, 2],
        "dimension": {
            "time": {"category": {"index": ["2025-01", "2025-02"]}},
            "rep_airp": {"category": {"index": {"XA_TOTAL": 1, "XA_EAAA": 0}}},
        },
        "value": {"0": 10, "1": 99, "2": "20.9"},
    }
    table = Table(spark, str(tmp_path))
    for body in (cube, {"error": "quota"}):
        benchmark_df = store_benchmark(
            get_latest_monthly_passengers(make_payloads_df(spark, "cube", body)), table
        )
        assert collect_sorted_tuples(benchmark_df, "report_month", "passengers") == [
            ("2025-01", 10),
            ("2025-02", 20),
        ]
