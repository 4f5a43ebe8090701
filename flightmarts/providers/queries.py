"""Queries that normalise raw provider responses. Imports are written to a new scratch zone."""

from pyspark.sql import DataFrame, SparkSession

from flightmarts.plans.views import Views
from flightmarts.providers import csv_files, cubes, flights, positions, weather
from flightmarts.sources.raw import RawZone
from flightmarts.storage.table import create_scratch_zone


def adsb_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary provider's aircraft as canonical position rows."""
    return positions.adsb_positions(_read_payloads(spark, data_dir))


def state_vector_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback provider's state vectors as canonical position rows."""
    return positions.parse_state_vectors(_read_payloads(spark, data_dir))


def position_provider_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per poll and aircraft, using the fallback provider only to fill gaps."""
    return positions.deduplicate_sightings(
        positions.parse_position_sightings(_read_payloads(spark, data_dir))
    ).select(
        "collected_at",
        "icao24",
        "data_source",
        "callsign",
        "latitude",
        "longitude",
        "altitude",
        "velocity",
        "on_ground",
        "sightings",
    )


def observation_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise both weather providers' observations to a common schema in metric units."""
    return weather.observations(_read_payloads(spark, data_dir)).drop("collected_at")


def forecast_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten forecasts into labelled rows for current conditions and the next 24 hours."""
    raw = RawZone(spark, data_dir)
    return weather.forecasts(raw.table("provider_payloads"), raw.code_lists).drop(
        "collected_at"
    )


def movement_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the tracking provider's movements into flight reports."""
    return flights.parse_movement_reports(_read_payloads(spark, data_dir))


def schedule_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the schedule provider's entries into flight reports."""
    views = Views.over(spark, data_dir)
    return flights.parse_schedule_reports(
        views.raw.table("provider_payloads"), views.silver["airports"]
    )


def official_cube_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and store the official monthly passenger counts per airport."""
    passengers = cubes.get_latest_monthly_passengers(_read_payloads(spark, data_dir))
    return cubes.store_benchmark(
        passengers, create_scratch_zone(spark).table("official_passengers")
    )


def airport_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and store the downloaded airports in the home region."""
    raw = RawZone(spark, data_dir)
    airports = csv_files.airport_list(raw.table("provider_payloads"), raw.code_lists)
    return (
        create_scratch_zone(spark)
        .table("airport_list")
        .replace(airports.drop("collected_at"))
    )


def route_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and store the downloaded routes that start or end at a known airport."""
    views = Views.over(spark, data_dir)
    routes = csv_files.route_list(
        views.raw.table("provider_payloads"), views.silver["airports"]
    )
    return (
        create_scratch_zone(spark)
        .table("route_list")
        .replace(routes.drop("collected_at"))
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawZone(spark, data_dir).table("provider_payloads")
