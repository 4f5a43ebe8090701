"""Tests for silver-layer cleaning rules (using inline rows) and incremental loading."""

import math

import pytest

from flightmarts import plain_sql
from flightmarts.silver.airports import AIRPORT_CHILDREN
from flightmarts.silver.flights import Flights
from flightmarts.silver.notices import Notices
from flightmarts.silver.published import Routes
from flightmarts.silver.store import SilverStore
from flightmarts.silver.weather import Weather
from flightmarts.sources.raw import RawZone
from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    fail_before_commit,
    list_data_files,
    write_raw_in_batches,
    make_raw_df,
    collect_sorted_tuples,
)


def reports(spark, *rows):
    defaults = {"flight_id": "f", "departure_icao": "EAAA", "arrival_icao": "EBBB"}
    return make_raw_df(spark, "flight_reports", [defaults | row for row in rows])


def test_accepts_one_airport_but_quarantines_no_or_identical_airports(spark):
    raw_df = reports(
        spark,
        {"flight_id": "leaving", "arrival_icao": None},
        {"flight_id": "coming", "departure_icao": ""},
        {"flight_id": "nowhere", "departure_icao": "", "arrival_icao": None},
        {"flight_id": "circle", "arrival_icao": "EAAA"},
        {"flight_id": None},
    )
    assert collect_sorted_tuples(Flights().current(raw_df), "flight_id") == [
        ("coming",),
        ("leaving",),
    ]
    assert collect_sorted_tuples(Flights().rejected(raw_df), "flight_id") == [
        (None,),
        ("circle",),
        ("nowhere",),
    ]


def test_deduplication_prefers_complete_report_over_newer_partial_report(spark):
    raw_df = reports(
        spark,
        {"status": "scheduled"},
        {"status": " En_Route\t"},
        {"arrival_icao": None},
    )
    assert collect_sorted_tuples(Flights().current(raw_df), "seq", "status") == [
        (1, "en-route")
    ]


@pytest.mark.parametrize(("fill", "unknown"), [(False, None), (True, 0.0)])
def test_clamps_negative_delay_and_fills_missing_delay_only_when_enabled(
    spark, fill, unknown
):
    delays = {"early": -5.0, "late": 20.0, "nan": math.nan, "null": None}
    raw_df = reports(
        spark,
        *(
            {"flight_id": flight_id, "delay_minutes": delays[flight_id]}
            for flight_id in delays
        )
    )
    cleaned_df = Flights(fill_unknown_delay=fill).current(raw_df)
    assert dict(collect_sorted_tuples(cleaned_df, "flight_id", "delay_minutes")) == {
        "early": 0.0,
        "late": 20.0,
        "nan": unknown,
        "null": unknown,
    }


def test_notice_is_classified_before_message_truncation(spark):
    notice = {
        "notam_id": "n",
        "icao_location": "EAAA",
        "message": "x" * 4000 + " rwy clsd",
    }
    (row,) = Notices().current(make_raw_df(spark, "notice_reports", [notice])).collect()
    assert (row.notam_type, len(row.message)) == ("runway_closure", 500)


@pytest.mark.parametrize(
    ("table", "dataset"),
    [
        ("flight_reports", Flights()),
        ("weather_reports", Weather()),
        ("route_records", Routes()),
        ("airport_records", AIRPORT_CHILDREN[0]),
    ],
)
def test_incremental_load_matches_full_load(spark, tmp_path, table, dataset):
    store = SilverStore(spark, str(tmp_path / "lake"))

    for _ in write_raw_in_batches(
        tmp_path, table, build_edge_case_tables()[table], parts=3
    ):
        silver_df = store.load_new(RawZone(spark, str(tmp_path)).stream(table), dataset)

    full_raw_df = RawZone(spark, str(tmp_path)).table(table)
    assert collect_sorted_tuples(silver_df) == collect_sorted_tuples(
        dataset.current(full_raw_df)
    )
    quarantined_df = store.quarantine(dataset.name).read("seq bigint")
    assert collect_sorted_tuples(quarantined_df) == collect_sorted_tuples(
        dataset.rejected(full_raw_df).select("seq").distinct()
    )


def test_load_retry_after_failed_commit_is_idempotent(spark, tmp_path, awkward_dir):
    store = SilverStore(spark, str(tmp_path))
    raw_zone = RawZone(spark, awkward_dir)
    with fail_before_commit("flights"):
        store.load_new(raw_zone.stream("flight_reports"), Flights())

    silver_df = store.load_new(raw_zone.stream("flight_reports"), Flights())

    assert_matches_sql(
        silver_df, plain_sql.build_statement("silver_flights"), awkward_dir
    )
    quarantined_df = store.quarantine("flights").read(
        "seq bigint, quarantined_at timestamp_ntz"
    )
    assert (
        quarantined_df.dropna().count()
        == quarantined_df.select("seq").distinct().count()
        > 0
    )
    files_before = list_data_files(tmp_path)
    store.load_new(raw_zone.stream("flight_reports"), Flights())
    assert list_data_files(tmp_path) == files_before


def test_reprocessing_applies_new_rules_to_existing_rows(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path))
    raw_df = reports(spark, {}, {"flight_id": ""})
    store.reprocess(raw_df, Flights())

    silver_df = store.reprocess(raw_df, Flights(fill_unknown_delay=True))

    assert collect_sorted_tuples(silver_df, "delay_minutes") == [(0.0,)]
    assert store.quarantine("flights").read("seq bigint").count() == 1
