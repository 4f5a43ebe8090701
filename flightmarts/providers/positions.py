"""Parse and merge aircraft positions from the primary and fallback providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.json_values import as_boolean, as_number, as_numeric, as_text
from flightmarts.functions.text import strip
from flightmarts.operators.conform import union_all
from flightmarts.providers.responses import (
    parse_body,
    explode_items,
    explode_objects,
    filter_by_feeds,
)

METRES_PER_FOOT = 0.3048
KNOTS_PER_METRE_PER_SECOND = 1.94384
FEET_PER_MINUTE_PER_METRE_PER_SECOND = 196.85

# Bounding box of the lake's coverage area, in degrees.
COVERED_LATITUDES = (35, 62)
COVERED_LONGITUDES = (-12, 32)

ADSB_TEXTS = "hex flight r t category".split()
ADSB_VALUES = "lat lon alt_baro alt_geom gs track true_heading baro_rate ground".split()

# Array indices of the fields read from a state vector.
STATE_VECTOR_INDICES = {
    "icao24": 0,
    "callsign": 1,
    "longitude": 5,
    "latitude": 6,
    "barometric_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "heading": 10,
    "vertical_rate": 11,
    "geometric_altitude": 13,
    "squawk": 14,
}


def adsb_positions(payloads: DataFrame) -> DataFrame:
    """Parse the primary provider's positions that have an ICAO address and coordinates.

    Values are not range-checked.
    """

    def numeric_field(field: str) -> Column:
        return as_numeric(f"item.{field}")

    def nonzero_or_fallback(field: str, fallback_field: str) -> Column:
        return F.coalesce(
            F.nullifzero(numeric_field(field)), numeric_field(fallback_field)
        )

    aircraft = explode_objects(
        filter_by_feeds(payloads, "adsb"), "ac", ADSB_TEXTS, ADSB_VALUES
    ).select(
        "payload_id",
        "item_no",
        F.upper("item.hex").alias("icao24"),
        F.coalesce(strip("item.flight"), F.lit("")).alias("callsign"),
        F.col("item.r").alias("registration"),
        F.col("item.t").alias("aircraft_type"),
        F.col("item.category").alias("category"),
        numeric_field("lat").alias("latitude"),
        numeric_field("lon").alias("longitude"),
        nonzero_or_fallback("alt_baro", "alt_geom").alias("altitude"),
        numeric_field("gs").alias("velocity"),
        nonzero_or_fallback("track", "true_heading").alias("heading"),
        numeric_field("baro_rate").alias("vertical_rate"),
        F.coalesce(as_boolean("item.ground"), F.lit(False)).alias("on_ground"),
        "collected_at",
    )
    return aircraft.where(
        "icao24 != '' AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )


def parse_state_vectors(payloads: DataFrame) -> DataFrame:
    """Parse the fallback provider's state vectors, converting metric to aviation units.

    Rows without coordinates are dropped.
    """

    def raw_field(field: str) -> Column:
        return F.get("item", STATE_VECTOR_INDICES[field])

    def numeric_field(field: str) -> Column:
        return as_number(raw_field(field))

    def round_to_integer(value: Column) -> Column:
        # Adding zero normalises -0.0, which results from rounding a slight descent, to 0.0.
        return F.rint(value) + 0.0

    altitude_m = F.coalesce(
        numeric_field("barometric_altitude"), numeric_field("geometric_altitude")
    )
    vertical_rate_fpm = (
        numeric_field("vertical_rate") * FEET_PER_MINUTE_PER_METRE_PER_SECOND
    )
    vectors = parse_body("states").try_cast("array<array<variant>>")
    aircraft = explode_items(filter_by_feeds(payloads, "states"), vectors).select(
        "payload_id",
        "item_no",
        F.coalesce(F.upper(as_text(raw_field("icao24"))), F.lit("")).alias("icao24"),
        F.coalesce(strip(as_text(raw_field("callsign"))), F.lit("")).alias("callsign"),
        numeric_field("latitude").alias("latitude"),
        numeric_field("longitude").alias("longitude"),
        round_to_integer(altitude_m / METRES_PER_FOOT).alias("altitude"),
        round_to_integer(numeric_field("velocity") * KNOTS_PER_METRE_PER_SECOND).alias(
            "velocity"
        ),
        numeric_field("heading").alias("heading"),
        round_to_integer(vertical_rate_fpm).alias("vertical_rate"),
        as_text(raw_field("squawk")).alias("squawk"),
        F.coalesce(as_boolean(raw_field("on_ground")), F.lit(False)).alias("on_ground"),
        is_in_coverage_area(
            numeric_field("latitude"), numeric_field("longitude")
        ).alias("in_coverage"),
        "collected_at",
    )
    return aircraft.where("latitude IS NOT NULL AND longitude IS NOT NULL")


def is_in_coverage_area(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are within the lake's coverage area."""
    return latitude.between(*COVERED_LATITUDES) & longitude.between(*COVERED_LONGITUDES)


def parse_position_sightings(payloads: DataFrame) -> DataFrame:
    """Union both providers' positions, adding ``data_source`` and a per-poll ``precedence``.

    The primary provider's last row ranks highest. If there is none, the fallback provider's
    first row does.
    """
    primary = adsb_positions(payloads).withColumn("data_source", F.lit("adsb"))
    fallback = parse_state_vectors(payloads).where("in_coverage").drop("in_coverage")
    is_primary = F.col("data_source") == "adsb"
    tiebreakers = (
        F.when(is_primary, F.col(name)).otherwise(F.bitwise_not(name)).alias(name)
        for name in ("payload_id", "item_no")
    )
    combined = union_all([primary, fallback.withColumn("data_source", F.lit("states"))])
    ranked = combined.withColumn(
        "precedence", F.struct(is_primary.alias("is_main"), *tiebreakers)
    )
    return ranked.drop("payload_id", "item_no")


def deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per poll and aircraft, with a ``sightings`` count."""
    record = F.struct(*sightings.drop("collected_at", "icao24", "precedence").columns)
    return (
        sightings.groupBy("collected_at", "icao24")
        .agg(
            F.max_by(record, "precedence").alias("best"),
            F.count("*").alias("sightings"),
        )
        .select("collected_at", "icao24", "best.*", "sightings")
    )
