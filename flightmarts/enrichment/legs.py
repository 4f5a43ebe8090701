"""Infer an aircraft's departure or arrival airport from a single position report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.numbers import finite_or_null
from flightmarts.operators.spatial import join_nearest_site

GROUND_RADIUS_KM = 15.0
TERMINAL_RADIUS_KM = 40.0
SEARCH_BOX_DEGREES = 0.5
TERMINAL_CEILING_FT = 12_000
LEVEL_FLIGHT_FT_PER_MIN = 500

LEG_INPUT_COLUMNS = ("latitude", "longitude", "altitude", "vertical_rate", "on_ground")


def airports_to_sites(airports: DataFrame) -> DataFrame:
    """Project airports to the site schema expected by the spatial joins."""
    return airports.selectExpr(
        "airport_icao AS site", "latitude_deg AS site_lat", "longitude_deg AS site_lon"
    )


def format_route(origin: Column, destination: Column) -> Column:
    """Format a route as ``A → B``, with ``?`` for a null endpoint; null if both are null."""
    endpoints = (F.coalesce(endpoint, F.lit("?")) for endpoint in (origin, destination))
    return F.when(
        F.coalesce(origin, destination).isNotNull(), F.concat_ws(" → ", *endpoints)
    )


def estimate_legs(reports: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``phase``, the inferred origin or destination, the route label and ``distance_km``.

    Only aircraft that are on the ground, at low altitude, climbing or descending are matched to
    the nearest airport, so overflights at cruise are not attributed to it.
    """
    on_ground = F.col("on_ground")
    vertical_rate = finite_or_null("vertical_rate")
    is_low_altitude = finite_or_null("altitude") < TERMINAL_CEILING_FT
    search_radius = F.when(on_ground, GROUND_RADIUS_KM).when(
        is_low_altitude | (F.abs(vertical_rate) > LEVEL_FLIGHT_FT_PER_MIN),
        TERMINAL_RADIUS_KM,
    )
    matched = join_nearest_site(
        reports,
        airports_to_sites(airports),
        latitude=finite_or_null("latitude"),
        longitude=finite_or_null("longitude"),
        radius_km=search_radius,
        box_degrees=SEARCH_BOX_DEGREES,
        alias="_nearest",
    )
    airport = F.col("_nearest.site")
    phase_rules = [
        ("enroute", airport.isNull()),
        ("ground", on_ground),
        ("arriving", vertical_rate < -LEVEL_FLIGHT_FT_PER_MIN),
    ]
    origin = F.when(F.col("phase") != "arriving", airport)
    destination = F.when(F.col("phase") == "arriving", airport)
    return matched.withColumn(
        "phase", first_matching_label(phase_rules, otherwise="departing")
    ).select(
        *reports.columns,
        "phase",
        origin.alias("route_origin"),
        destination.alias("route_destination"),
        format_route(origin, destination).alias("route"),
        F.when(airport.isNull(), "none").otherwise("estimated").alias("route_source"),
        F.col("_nearest.distance_km").alias("distance_km"),
    )
