"""Tests that marts built from daily sums match a full recompute and refresh incrementally."""

import pytest

from flightmarts.marts.daily_sums import DailySums
from flightmarts.marts.flights import real_flights
from flightmarts.marts.gold import MARTS, plan_mart
from flightmarts.marts.punctuality import quality_trends
from flightmarts.plans.views import Views
from flightmarts.serving.summary import compute_headline_metrics
from flightmarts.session import map_concurrently
from flightmarts.silver.flights import Flights
from flightmarts.storage.lake import Lake
from flightmarts.storage.table import Table
from flightmarts.warehouse.star import plan_table
from tests.support import (
    assert_same_table,
    at,
    fail_before_commit,
    make_raw_df,
    collect_sorted_tuples,
)


def make_flight_report(
    callsign, departure_day, collection_day, delay_minutes=0.0, source="schedule"
):
    """Build one provider's flight report, with times given as day offsets from ``START``."""
    return {
        "flight_id": f"{source}-{callsign}",
        "callsign": callsign,
        "departure_icao": "EAAA",
        "scheduled_departure": (
            None if departure_day is None else at(days=departure_day).isoformat()
        ),
        "collected_at": at(days=collection_day),
        "delay_minutes": delay_minutes,
        "data_source": source,
    }


def overwrite_fact_days(lake, *reports, emptied=()):
    """Overwrite the fact partitions for the reports' collection dates and clear ``emptied`` days."""
    silver_tables = {
        "flights": Flights().current(make_raw_df(lake.spark, "flight_reports", reports))
    }
    fact_table = lake.warehouse.table("fact_flights", cluster_by="collected_at")
    dates_to_clear = [at(days=day).date() for day in emptied]
    return fact_table.overwrite_dates(
        plan_table(lake.spark, "fact_flights", silver_tables, None), dates_to_clear
    )


def collect_daily_report(daily_sums):
    rows = collect_sorted_tuples(
        quality_trends(daily_sums.by("hour")),
        "flight_date",
        "total_flights",
        "delay_rate",
    )
    return [((day - at().date()).days, *metrics) for day, *metrics in rows]


def test_marts_and_summary_from_daily_sums_match_full_recompute(
    spark, tmp_path, awkward_dir
):
    lake = Lake(spark, str(tmp_path))
    tables = Views.over(spark, awkward_dir).warehouse
    tables.compute(
        "fact_flights", "fact_positions", "dim_airport", "dim_airline", "weather"
    )
    lake.warehouse.table("fact_flights").replace(tables["fact_flights"])
    daily_sums = DailySums(lake).refresh()

    def assert_mart_matches(name):
        assert_same_table(
            plan_mart(name, tables, daily_sums), plan_mart(name, tables).toArrow()
        )

    assert (
        len(
            map_concurrently(
                spark, [name for name in MARTS if MARTS[name].cut], assert_mart_matches
            )
        )
        == 7
    )
    summary_df = compute_headline_metrics(tables, daily_sums.by("status"))
    assert_same_table(summary_df, compute_headline_metrics(tables).toArrow())


def test_refresh_handles_rescheduled_merged_and_deleted_flights(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    daily_sums = DailySums(lake)
    overwrite_fact_days(
        lake,
        make_flight_report("A", 0, 0, source="movement"),
        make_flight_report("B", 1, 1),
        make_flight_report("C", None, 2),
    )
    assert collect_daily_report(daily_sums.refresh()) == [(0, 1, 0), (1, 1, 0)]

    # The schedule report for A arrives three days late, and B is postponed.
    fact_df = overwrite_fact_days(
        lake,
        make_flight_report("A", 0, 3, 30.0),
        make_flight_report("B", 5, 3),
        emptied=[1],
    )
    with fail_before_commit("daily_sums"):
        daily_sums.refresh()

    assert collect_daily_report(daily_sums.refresh()) == [(0, 1, 1), (5, 1, 0)]
    assert (
        sum(row.flights for row in daily_sums.by("airport").collect())
        == real_flights(fact_df).count()
    )


@pytest.mark.parametrize("days", [3, 30])
def test_refresh_scans_same_partitions_regardless_of_history_length(
    spark, tmp_path, monkeypatch, days
):
    lake = Lake(spark, str(tmp_path))
    overwrite_fact_days(
        lake, *(make_flight_report(f"F{day}", -day, -day) for day in range(days))
    )
    daily_sums = DailySums(lake).refresh()
    overwrite_fact_days(lake, make_flight_report("F0", 0, 1, source="movement"))
    scanned_dates, original_scan = set(), Table._scan

    def record_scan(self, version, paths):
        if "flight_id" in version.schema.names:
            scanned_dates.update(path.rpartition("=")[2] for path in paths)
        return original_scan(self, version, paths)

    monkeypatch.setattr(Table, "_scan", record_scan)
    assert collect_daily_report(daily_sums.refresh().refresh()) == [
        (day, 1, 0) for day in range(1 - days, 1)
    ]
    assert scanned_dates == {"2025-03-29", "2025-03-30"}
