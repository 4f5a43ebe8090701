"""Run streaming jobs over all available raw data, each in a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmarts.plans.views import Views
from flightmarts.silver.positions import TELEMETRY_COLUMNS
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import new_scratch_path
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


def live_positions_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live map: each aircraft's latest position, expiring after two minutes."""
    job = LivePositions(spark, new_scratch_path(spark))
    return job.run(RawZone(spark, data_dir).stream("position_reports")).select(
        "icao24",
        "callsign",
        "aircraft_type",
        "latitude",
        "longitude",
        *TELEMETRY_COLUMNS,
        "collected_at",
        "seq",
        "age_seconds",
    )


def live_flights_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live flight list: the latest report per flight, bounded by age and size."""
    job = LiveFlights(spark, new_scratch_path(spark))
    return job.run(RawZone(spark, data_dir).stream("flight_reports"))


def position_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the position stream to one report per aircraft and five-minute window."""
    job = PositionSampler(spark, new_scratch_path(spark))
    return job.run(RawZone(spark, data_dir).stream("position_reports")).select(
        "icao24",
        "window_start",
        "seq",
        "callsign",
        "latitude",
        "longitude",
        "altitude",
        "velocity",
        "collected_at",
    )


def emergency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every position report that signals an emergency."""
    job = EmergencyAlerts(spark, new_scratch_path(spark))
    return job.run(RawZone(spark, data_dir).stream("position_reports"))


def stream_position_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid position reports with aircraft class, CO2 rate and estimated leg."""
    views = Views.over(spark, data_dir)
    job = PositionEnricher(
        spark, new_scratch_path(spark), views.lookups, views.silver["airports"]
    )
    return job.run(views.raw.stream("position_reports")).select(
        "seq",
        "icao24",
        "collected_at",
        "operator_name",
        "aircraft_class",
        "co2_kg_per_hour",
        "co2_estimated",
        "route",
        "route_source",
    )


def route_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each callsign flies each origin-destination pair."""
    views = Views.over(spark, data_dir)
    job = RouteMemory(spark, new_scratch_path(spark), views.silver["airports"])
    return job.run(views.raw.stream("position_reports"))


def live_route_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live aircraft with their learned route, operator, type and manufacturer."""
    views = Views.over(spark, data_dir)
    job = RouteTracker(
        spark, new_scratch_path(spark), views.lookups, views.silver["airports"]
    )
    return job.run(views.raw.stream("position_reports"))


def hourly_delay_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly departure delays per airport, including all late reports and corrections."""
    job = DelayBoard(spark, new_scratch_path(spark))
    return job.run(RawZone(spark, data_dir).stream("flight_reports"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and freshness per dataset on the message bus, with the live feed's status."""
    job = FeedHealth(spark, new_scratch_path(spark))
    return job.run(RawZone(spark, data_dir).stream("bus_messages"))


def position_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct aircraft count per position source and hour."""
    job = SourceCoverage(spark, new_scratch_path(spark))
    return job.run(RawZone(spark, data_dir).stream("position_reports"))
