"""Queries that build lookup tables and enrich position reports from a raw data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmarts.enrichment.aircraft import classify_aircraft, identify_aircraft
from flightmarts.enrichment.emissions import estimate_emissions
from flightmarts.enrichment.legs import LEG_INPUT_COLUMNS, estimate_legs
from flightmarts.enrichment.lookups import (
    build_operator_lookup,
    read_type_map,
    build_type_lookup,
    write_type_map,
)
from flightmarts.enrichment.routes import (
    count_route_pairs,
    resolve_routes,
    sightings,
    sessionise_sightings,
)
from flightmarts.operators.dedup import drop_exact_duplicates
from flightmarts.plans.views import Views
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import truncate_lineage, new_scratch_path
from flightmarts.storage.table import create_scratch_zone


def type_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aircraft type lookup, write it as a JSON map and read it back."""
    raw_zone = RawZone(spark, data_dir)
    path = new_scratch_path(spark)
    write_type_map(
        build_type_lookup(raw_zone.table("aircraft_types"), raw_zone.code_lists), path
    )
    return read_type_map(spark, path)


def operator_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and categorise the operator register, then write it to a scratch table."""
    raw_zone = RawZone(spark, data_dir)
    operators = build_operator_lookup(
        raw_zone.table("operator_records"), raw_zone.code_lists
    )
    return create_scratch_zone(spark).table("operators").replace(operators)


def aircraft_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator, aircraft type and emitter class for each position report."""
    views = Views.over(spark, data_dir)
    reports = _load_deduplicated_reports(
        views.raw, "callsign", "aircraft_type", "category"
    )
    return identify_aircraft(reports, views.lookups).select(
        "seq",
        "operator_name",
        "operator_country",
        "operator_category",
        "type_name",
        "airframe",
        "wake_category",
        "emitter_class",
    )


def aircraft_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational class for each position report."""
    views = Views.over(spark, data_dir)
    reports = _load_deduplicated_reports(
        views.raw, "icao24", "callsign", "aircraft_type", "category"
    )
    classified = classify_aircraft(reports, views.lookups)
    return classified.select("seq", "aircraft_class", "is_cargo", "is_military")


def position_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuel flow and CO2 rate for each position report."""
    raw_zone = RawZone(spark, data_dir)
    reports = _load_deduplicated_reports(
        raw_zone, "aircraft_type", "on_ground", "altitude", "velocity", "vertical_rate"
    )
    return estimate_emissions(reports, raw_zone.table("aircraft_types")).select(
        "seq", "fuel_burn_kg_per_hour", "co2_kg_per_hour", "co2_estimated"
    )


def leg_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated departure or arrival airport, if any, for each position report."""
    views = Views.over(spark, data_dir)
    return estimate_legs(
        _load_deduplicated_reports(views.raw, *LEG_INPUT_COLUMNS),
        views.silver["airports"],
    ).select(
        "seq", "phase", "route_origin", "route_destination", "route", "distance_km"
    )


def route_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each position report's route from its callsign's route history."""
    views = Views.over(spark, data_dir)
    reports = _load_deduplicated_reports(
        views.raw, "collected_at", "callsign", *LEG_INPUT_COLUMNS
    )
    legs = estimate_legs(reports, views.silver["airports"]).drop(
        *LEG_INPUT_COLUMNS, "distance_km"
    )
    legs = truncate_lineage(legs)
    return resolve_routes(
        legs, count_route_pairs(sessionise_sightings(sightings(legs)))
    ).select("seq", "route_origin", "route_destination", "route", "route_source")


def _load_deduplicated_reports(raw_zone: RawZone, *columns: str) -> DataFrame:
    """Load and deduplicate position reports, pruning columns first to reduce shuffle size."""
    return drop_exact_duplicates(
        raw_zone.table("position_reports").select("seq", *columns)
    )
