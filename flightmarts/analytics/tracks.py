"""Sessionise position history into flight tracks and compute per-track metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.enrichment.emissions import estimate_emissions
from flightmarts.functions.geo import great_circle_km
from flightmarts.functions.text import normalise_code
from flightmarts.functions.times import seconds_between
from flightmarts.operators.dedup import drop_exact_duplicates
from flightmarts.operators.ordered import OrderedGroups, last_non_null, previous_row
from flightmarts.silver.positions import is_valid_position

MAX_REPORT_GAP_SECONDS = 1800


def flight_tracks(position_reports: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Return one row per track, grouping by ICAO address and callsign and splitting on long gaps.

    Distance and CO2 are summed over segments between consecutive reports, using the emission rate
    at the start of each segment. Reports with no callsign or at coordinates (0, 0) are excluded.
    """
    has_position = is_valid_position() & (
        (F.col("latitude") != 0) | (F.col("longitude") != 0)
    )
    normalised = position_reports.withColumn("callsign", normalise_code("callsign"))
    with_emissions = estimate_emissions(
        normalised.where(has_position & (F.col("callsign") != "")), aircraft_types
    )
    point_columns = ("seq", "collected_at", "latitude", "longitude", "co2_kg_per_hour")
    reports = drop_exact_duplicates(
        with_emissions.select("icao24", "callsign", *point_columns)
    )

    previous = F.col("before")
    current = F.struct(*point_columns)
    gap_seconds = seconds_between(previous.collected_at, "collected_at")
    is_same_track = (gap_seconds <= MAX_REPORT_GAP_SECONDS).eqNullSafe(True)

    def sum_segments(segment_value: Column) -> Column:
        return F.sum(F.when(is_same_track, segment_value).otherwise(0.0))

    last_point = F.max(F.struct("collected_at", "seq", "latitude", "longitude"))
    tracks = (
        OrderedGroups.of(reports, ["icao24", "callsign"], ["collected_at", "seq"])
        .scan(before=previous_row(*point_columns))
        .scan(first=last_non_null(F.when(~is_same_track, current)))
        .rows()
        .groupBy("icao24", "callsign", "first")
        .agg(
            last_point.alias("last"),
            F.count("*").alias("reports"),
            sum_segments(_distance_km(previous, current)).alias("flown_km"),
            sum_segments(previous.co2_kg_per_hour * gap_seconds / 3600).alias("co2_kg"),
        )
    )
    return tracks.select(
        F.col("first.seq").alias("first_seq"),
        "icao24",
        "callsign",
        F.col("first.collected_at").alias("started_at"),
        F.col("last.collected_at").alias("ended_at"),
        "reports",
        "flown_km",
        _distance_km(F.col("first"), F.col("last")).alias("direct_km"),
        "co2_kg",
    )


def _distance_km(start: Column, end: Column) -> Column:
    return great_circle_km(start.latitude, start.longitude, end.latitude, end.longitude)
