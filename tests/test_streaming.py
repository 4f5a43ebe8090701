"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import json
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from flightmarts import plain_sql
from flightmarts.plans.live_collector import LiveCollector
from flightmarts.plans.views import Views
from flightmarts.sources.raw import FILES_PER_BATCH_SETTING, RawZone
from flightmarts.storage.table import Table
from flightmarts.streaming.coverage import SourceCoverage
from flightmarts.streaming.delay_board import DelayBoard
from flightmarts.streaming.feed_health import FeedHealth
from flightmarts.streaming.live_state import LiveFlights, LivePositions
from flightmarts.streaming.positions import (
    EmergencyAlerts,
    PositionEnricher,
    PositionSampler,
)
from flightmarts.streaming.route_memory import RouteMemory
from flightmarts.streaming.route_tracker import RouteTracker
from tests.awkward import AIRPORT_COORDINATES, build_edge_case_tables
from tests.support import (
    TASK_BYTES_SETTING,
    assert_same_table,
    at,
    fail_before_commit,
    write_raw_file,
    write_raw_in_batches,
    rollback_last_commit,
    make_raw_df,
    raw_table,
    run_sql,
    get_shuffle_columns,
    collect_sorted_tuples,
    wait_for_file,
    written_frames,
)

# Reference SQL statement name -> (input table, job class, required static tables).
JOBS = {
    "live_positions_state": ("position_reports", LivePositions, ()),
    "live_flights_state": ("flight_reports", LiveFlights, ()),
    "position_sampling": ("position_reports", PositionSampler, ()),
    "emergency_alerts": ("position_reports", EmergencyAlerts, ()),
    "stream_position_enrichment": (
        "position_reports",
        PositionEnricher,
        ("lookups", "airports"),
    ),
    "route_learning": ("position_reports", RouteMemory, ("airports",)),
    "hourly_delay_board": ("flight_reports", DelayBoard, ()),
    "feed_health": ("bus_messages", FeedHealth, ()),
    "live_collector": ("provider_payloads", LiveCollector, ("lookups", "airports")),
}


@pytest.fixture(scope="module")
def static(spark, awkward_dir):
    views = Views.over(spark, awkward_dir)
    return {"lookups": views.lookups, "airports": views.silver["airports"]}


def run(spark, base_dir, job_class, table_name, rows=(), **options):
    if rows:
        write_raw_file(base_dir, table_name, raw_table(table_name, rows))
    job = job_class(spark, str(base_dir / "job"), **options)
    return job.run(RawZone(spark, str(base_dir)).stream(table_name))


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, tmp_path, awkward_dir, static, name
):
    table_name, job_class, dependencies = JOBS[name]
    options = {dependency: static[dependency] for dependency in dependencies}
    for _ in write_raw_in_batches(
        tmp_path, table_name, build_edge_case_tables()[table_name], parts=2
    ):
        run(spark, tmp_path, job_class, table_name, **options)
    rollback_last_commit(tmp_path / "job" / "progress")

    result_df = run(spark, tmp_path, job_class, table_name, **options)

    expected = run_sql(plain_sql.build_statement(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(result_df.select(*expected.column_names), expected)


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    assert run(spark, tmp_path, DelayBoard, "flight_reports").collect() == []


def test_reports_are_enriched_and_stored_in_one_shuffle(
    spark, tmp_path, setting, static
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    report = {"icao24": "a1", "latitude": 50.0, "longitude": 8.0}
    reports = [report | {"seq": hour, "collected_at": at(hour)} for hour in range(72)]
    job = PositionEnricher(spark, str(tmp_path), **static)

    with written_frames() as written_dfs:
        job.store(make_raw_df(spark, "position_reports", reports * 2))

    ((shuffle_columns,),) = (get_shuffle_columns(df, "icao24") for df in written_dfs)
    assert "aircraft_class" not in shuffle_columns
    assert (job.result().count(), len(job.result().inputFiles())) == (72, 3)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_enrichment_drops_only_exact_duplicates_and_already_stored_reports(
    spark, tmp_path, setting, static
):
    setting(TASK_BYTES_SETTING, "1k")
    job = PositionEnricher(spark, str(tmp_path), **static)
    columns = ("seq", "collected_at", "squawk")

    def store_batch(*rows):
        job.store(
            make_raw_df(
                spark, "position_reports", [dict(zip(columns, row)) for row in rows]
            )
        )
        return collect_sorted_tuples(job.result(), *columns)

    edge_cases = [
        (None, at(), ""),
        (1, None, ""),
        (2, at(), None),
        (2, at(), ""),
        (2, at(24), ""),
    ]
    assert store_batch() == []
    assert store_batch(*edge_cases, *edge_cases) == edge_cases
    assert store_batch((2, at(), "7000"), (3, at(), ""), (3, at(), "")) == [
        *edge_cases,
        (3, at(), ""),
    ]


def test_invalid_report_advances_event_time_and_expires_aircraft(
    spark, tmp_path, setting
):
    setting(FILES_PER_BATCH_SETTING, 1)
    coordinates = {"latitude": 50.0, "longitude": 8.0}
    for seq, (icao24, age) in enumerate(
        [("old", 121), ("fresh", 120), (None, 0), ("fresh", 500)]
    ):
        report = {
            "seq": seq,
            "icao24": icao24,
            "collected_at": at(seconds=-age),
            **coordinates,
        }
        write_raw_file(
            tmp_path, "position_reports", raw_table("position_reports", [report])
        )

    live_df = run(spark, tmp_path, LivePositions, "position_reports")

    assert collect_sorted_tuples(live_df, "icao24", "age_seconds") == [("fresh", 120.0)]
    assert Table(spark, str(tmp_path / "job" / "state")).version().number == 4


def test_late_file_is_processed_regardless_of_modification_time(spark, tmp_path):
    run(
        spark,
        tmp_path,
        EmergencyAlerts,
        "position_reports",
        [{"seq": 1, "squawk": "7700"}],
    )
    write_raw_file(
        tmp_path,
        "position_reports",
        raw_table("position_reports", [{"squawk": "7600"}]),
    )
    os.utime(tmp_path / "position_reports.parquet" / "part-1.parquet", (0, 0))
    alerts_df = run(spark, tmp_path, EmergencyAlerts, "position_reports")
    assert collect_sorted_tuples(alerts_df, "alert") == [
        ("general emergency",),
        ("radio failure",),
    ]


def test_live_flights_keeps_latest_entries_up_to_size_limit(spark, tmp_path):
    reports = [{"flight_id": flight_id} for flight_id in "abca"]
    live_df = run(spark, tmp_path, LiveFlights, "flight_reports", reports, size=2)
    assert collect_sorted_tuples(live_df, "flight_id", "seq") == [("a", 3), ("c", 2)]


@pytest.mark.parametrize("failing_table", ["board", "flights"])
def test_correction_retracts_flight_from_previous_aggregate(
    spark, tmp_path, failing_table
):
    original = {
        "flight_id": "f",
        "departure_icao": "EAAA",
        "scheduled_departure": "2025-03-29",
    }
    correction = original | {
        "seq": 9,
        "departure_icao": "EBBB",
        "scheduled_departure": "2025-03-30",
    }
    run(spark, tmp_path, DelayBoard, "flight_reports", [original])
    with fail_before_commit(failing_table):
        run(spark, tmp_path, DelayBoard, "flight_reports", [correction])

    board_df = run(spark, tmp_path, DelayBoard, "flight_reports")

    assert collect_sorted_tuples(
        board_df, "departure_icao", "departure_hour", "flights"
    ) == [("EBBB", at(24), 1)]


def test_late_report_splits_route_leg_and_preserves_earlier_legs(
    spark, tmp_path, static
):
    def learn_routes(*visits):
        rows = [
            {
                "seq": hour,
                "collected_at": at(hour),
                "callsign": "PAX1",
                "on_ground": True,
            }
            | dict(zip(("latitude", "longitude"), AIRPORT_COORDINATES[airport]))
            for hour, airport in visits
        ]
        options = {"airports": static["airports"]}
        routes_df = run(
            spark, tmp_path, RouteMemory, "position_reports", rows, **options
        )
        return collect_sorted_tuples(routes_df, "origin", "destination", "times_seen")

    assert learn_routes((0, "EAAA"), (11, "ECCC"), (22, "EAAA"), (30, "ECCC")) == [
        ("EAAA", "ECCC", 2),
        ("ECCC", "EAAA", 1),
    ]
    assert learn_routes((26, "BFAR")) == [
        ("BFAR", "ECCC", 1),
        ("EAAA", "BFAR", 1),
        ("EAAA", "ECCC", 1),
        ("ECCC", "EAAA", 1),
    ]


def test_collector_forwards_preferred_source_when_poll_spans_batches(
    spark, tmp_path, static
):
    forwarded = []
    options = static | {
        "forward": lambda messages_df: forwarded.extend(messages_df.collect())
    }
    primary = {"feed": "adsb", "body": '{"ac":[{"hex":"abc123","lat":50,"lon":8}]}'}
    fallback = {"feed": "states", "body": '{"states":[["ABC123",null,null,0,0,9,51]]}'}

    for response in (primary, fallback | {"payload_id": 1}):
        run(spark, tmp_path, LiveCollector, "provider_payloads", [response], **options)

    latitudes = [(key, json.loads(value)["latitude"]) for key, value in forwarded]
    assert latitudes == [("ABC123", 50)] * 2
    live_df = LiveCollector(spark, str(tmp_path / "job"), **static).live_state()
    assert collect_sorted_tuples(live_df, "icao24", "data_source") == [
        ("ABC123", "adsb")
    ]


def test_coverage_counts_late_reports_and_is_idempotent_on_replay(spark, tmp_path):
    def update_coverage(*reports):
        rows = [
            {"icao24": icao24, "collected_at": at(hour), "data_source": "adsb"}
            for icao24, hour in reports
        ]
        hourly_df = run(spark, tmp_path, SourceCoverage, "position_reports", rows)
        return dict(collect_sorted_tuples(hourly_df, "window_start", "aircraft"))

    assert update_coverage(("a", 26.5), (" A", 26.6), ("", 26.7), ("a", 40)) == {
        at(26): 1,
        at(40): 1,
    }
    assert update_coverage(("b", 26.1), ("a", 26.5), ("a", 9000)) == {
        at(26): 2,
        at(40): 1,
        at(9000): 1,
    }
    assert update_coverage(("c", 26.2), ("c", 40)) == {
        at(26): 3,
        at(40): 2,
        at(9000): 1,
    }
    rollback_last_commit(tmp_path / "job" / "progress")
    assert update_coverage() == {at(26): 3, at(40): 2, at(9000): 1}


def test_cruising_aircraft_uses_route_learned_before_restart(spark, tmp_path, static):
    def make_report(hour, coordinates, **overrides):
        base_fields = {
            "seq": hour,
            "collected_at": at(hour),
            "icao24": f"a{hour}",
            "callsign": "pax1 ",
        }
        return (
            base_fields | dict(zip(("latitude", "longitude"), coordinates)) | overrides
        )

    def run_tracker(*reports):
        live_df = run(
            spark, tmp_path, RouteTracker, "position_reports", reports, **static
        )
        return collect_sorted_tuples(live_df, "icao24", "route", "route_source")

    run_tracker(
        make_report(0, AIRPORT_COORDINATES["EAAA"], on_ground=True),
        make_report(2, AIRPORT_COORDINATES["ECCC"], on_ground=True),
    )
    assert run_tracker(make_report(50, (0.0, 0.0), altitude=35_000.0)) == [
        ("a50", "EAAA → ECCC", "typical")
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    job = EmergencyAlerts(spark, str(tmp_path / "job"))
    stream = RawZone(spark, str(tmp_path)).stream("position_reports")
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(job.run, stream, "100 milliseconds")
        try:
            for seq in range(2):
                report = {"seq": seq, "squawk": "7700"}
                write_raw_file(
                    tmp_path,
                    "position_reports",
                    raw_table("position_reports", [report]),
                )
                wait_for_file(tmp_path / "job" / "progress" / "commits" / str(seq))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(job_future.result(), "seq") == [(0,), (1,)]
