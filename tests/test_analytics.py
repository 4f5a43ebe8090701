"""Tests for approximate aggregates and predictions against exact results or held-out flights."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from flightmarts import plain_sql
from flightmarts.analytics import airspace, queries, risk_model
from flightmarts.analytics.risk_model import RiskModel
from flightmarts.plans.views import Views
from flightmarts.silver.flights import Flights
from flightmarts.silver.weather import Weather
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.streaming.queries import position_source_coverage
from tests.support import (
    at,
    write_raw_file,
    make_raw_df,
    raw_table,
    run_sql,
    get_sample_dir,
    collect_sorted_tuples,
)

DISTINCT_CODES_SQL = """
    count(DISTINCT nullif(upper(trim(icao24, ' ')), '')),
    count(DISTINCT nullif(upper(trim(callsign, ' ')), ''))
"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, awkward_dir, tmp_path):
    data_dirs = {
        "sample": get_sample_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": str(tmp_path),
    }
    return data_dirs[request.param]


def test_approx_distinct_aircraft_is_within_tolerance(spark, folder):
    exact = run_sql(
        f"""SELECT collected_at::DATE AS day, {DISTINCT_CODES_SQL}, max(collected_at)
            FROM position_reports GROUP BY ROLLUP (day) HAVING count(*) > 0""",
        folder,
    )
    estimated = collect_sorted_tuples(queries.approx_distinct_aircraft(spark, folder))
    for row, (day, *counts, last_seen) in zip(
        estimated, collect_sorted_tuples(exact), strict=True
    ):
        assert (row[0], row[3]) == (day, last_seen)
        assert row[1:3] == pytest.approx(counts, rel=0.03)


def test_approx_hourly_coverage_is_within_tolerance(spark, folder):
    exact = run_sql(
        f"""SELECT data_source, date_trunc('hour', collected_at), {DISTINCT_CODES_SQL},
                   max(collected_at)
            FROM position_reports GROUP BY ALL""",
        folder,
    )
    estimated = collect_sorted_tuples(position_source_coverage(spark, folder))
    for row, (*key, aircraft_count, _, last_report_at) in zip(
        estimated, collect_sorted_tuples(exact), strict=True
    ):
        assert row == (*key, pytest.approx(aircraft_count, rel=0.06), last_report_at)


def test_approx_delay_percentiles_are_within_rank_tolerance(spark, folder):
    flights = run_sql(plain_sql.build_statement("fact_flights"), folder)
    delays = defaultdict(list)
    for airline, delay in collect_sorted_tuples(
        flights.select(["airline_icao", "delay_minutes"]).drop_null()
    ):
        delays[airline].append(delay)

    estimated = collect_sorted_tuples(queries.approx_delay_percentiles(spark, folder))

    assert [row[:3] for row in estimated] == [
        (a, len(d), max(d)) for a, d in delays.items()
    ]
    for airline, count, _, *quantiles in estimated:
        for fraction, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = delays[airline].index(value)
            assert min_rank <= (fraction + 0.002) * count + 1
            assert (
                min_rank + delays[airline].count(value)
                >= (fraction - 0.002) * count - 1
            )


def test_risk_model_outperforms_base_rate_on_held_out_week(spark):
    data_dir = get_sample_dir("sf0.1")
    cutoff = RawZone(spark, data_dir).now("flight_reports") - timedelta(days=7)
    fact_table = run_sql(plain_sql.build_statement("fact_flights"), data_dir)
    flights = collect_sorted_tuples(
        fact_table, "flight_id", "scheduled_departure", "delay_minutes"
    )
    labels = [
        (*row[:2], None if row[2] is None else row[2] > 15) for row in flights if row[1]
    ]
    train_labels = [
        is_late
        for _, departure_time, is_late in labels
        if departure_time < cutoff and is_late is not None
    ]

    predictions = collect_sorted_tuples(queries.delay_risk_model(spark, data_dir))

    assert [row[:3] for row in predictions] == [
        row for row in labels if row[1] >= cutoff
    ]
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    labeled_predictions = [
        (is_late, probability)
        for *_, is_late, probability in predictions
        if is_late is not None
    ]
    model_error = sum(
        (probability - is_late) ** 2 for is_late, probability in labeled_predictions
    )
    baseline_error = sum(
        (sum(train_labels) / len(train_labels) - is_late) ** 2
        for is_late, _ in labeled_predictions
    )
    assert model_error < 0.9 * baseline_error


def test_loaded_risk_model_matches_original_on_unseen_categories(
    spark, awkward_dir, tmp_path
):
    tables = Views.over(spark, awkward_dir).warehouse
    features_df = truncate_lineage(
        risk_model.features(tables["fact_flights"], tables["weather"])
    )
    model = RiskModel.fit(features_df.union(features_df).union(features_df))
    model.save(spark, str(tmp_path), {})
    unseen_airline_df = features_df.withColumn("airline", F.lit("never seen"))

    loaded_model = RiskModel.load(spark, str(tmp_path))

    assert loaded_model.regression is not None
    assert collect_sorted_tuples(
        loaded_model.score(unseen_airline_df)
    ) == collect_sorted_tuples(model.score(unseen_airline_df))
    assert (
        loaded_model.score(unseen_airline_df).dropna(subset="late_probability").count()
        == features_df.count()
    )


def test_risk_model_fits_two_flights_and_logs_single_class_fallback(spark, caplog):
    defaults = {"departure_icao": "EAAA", "scheduled_departure": "2025-03-29T12:00:00"}
    rows = [
        defaults
        | {"flight_id": airline, "airline_icao": airline, "delay_minutes": delay}
        for airline, delay in (("LAT", 90.0), ("PUN", 0.0))
    ]
    flights_df = Flights().current(make_raw_df(spark, "flight_reports", rows))
    empty_weather_df = Weather().current(make_raw_df(spark, "weather_reports", []))
    features_df = truncate_lineage(risk_model.features(flights_df, empty_weather_df))

    probabilities = dict(
        collect_sorted_tuples(
            RiskModel.fit(features_df).score(features_df),
            "flight_id",
            "late_probability",
        )
    )

    assert probabilities["LAT"] > probabilities["PUN"] and not caplog.records
    assert RiskModel.fit(features_df.where("was_late")) == RiskModel(1.0, None)
    assert "constant" in caplog.text


def test_features_do_not_leak_target_or_future_data(spark):
    def collect_features(*other_flights, **overrides):
        defaults = {
            "registration": "Q-A",
            "departure_icao": "EAAA",
            "arrival_icao": "EBBB",
        }
        flight = {
            "flight_id": "f",
            "scheduled_departure": "2025-03-29T12:00:00",
            **overrides,
        }
        reports_df = make_raw_df(
            spark,
            "flight_reports",
            [defaults | row for row in (flight, *other_flights)],
        )
        readings = [
            {"station_icao": "EAAA", "observed_at": "2025-03-29T12:00:01"}
        ] * len(other_flights)
        fog_readings = [
            row | {"temperature_c": 1.0, "weather_condition": "Fog"} for row in readings
        ]
        weather_df = Weather().current(
            make_raw_df(spark, "weather_reports", fog_readings)
        )
        features_df = risk_model.features(Flights().current(reports_df), weather_df)
        return features_df.where("flight_id = 'f'").drop("was_late").collect()

    inbound_flight = {
        "flight_id": "inbound",
        "scheduled_departure": "2025-03-29T08:00:00",
        "actual_arrival": "2025-03-29T12:00:01",
        "delay_minutes": 150.0,
    }
    assert collect_features() == collect_features(
        inbound_flight, delay_minutes=99.0, actual_arrival="2025-03-29"
    )


def test_late_probability_defaults_to_half_without_training_data(spark, tmp_path):
    flight = {
        "flight_id": "f",
        "departure_icao": "EAAA",
        "scheduled_departure": "2025-03-29",
    }
    write_raw_file(tmp_path, "flight_reports", raw_table("flight_reports", [flight]))
    assert collect_sorted_tuples(queries.delay_risk_model(spark, str(tmp_path))) == [
        ("f", at(), None, 0.5)
    ]


def test_current_delays_accepts_as_of_time(spark, tmp_path):
    flight = {
        "flight_id": "f",
        "departure_icao": "EAAA",
        "scheduled_departure": "2025-03-29",
    }
    write_raw_file(tmp_path, "flight_reports", raw_table("flight_reports", [flight]))
    counts = [
        queries.current_delays(spark, str(tmp_path), at(hours)).count()
        for hours in (5.9, 6)
    ]
    assert counts == [1, 0]


def test_lookups_ignore_case_and_padding(spark):
    aircraft_df = make_raw_df(
        spark, "position_reports", [{"icao24": code} for code in ("aB1", "c2")]
    )
    assert collect_sorted_tuples(
        airspace.look_up(aircraft_df, "icao24", [" Ab1 ", "zz"]), "icao24"
    ) == [("aB1",)]
