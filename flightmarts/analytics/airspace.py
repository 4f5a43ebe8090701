"""Airspace analytics over live and last known aircraft positions."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmarts.enrichment.lookups import AircraftLookups
from flightmarts.enrichment.positions import enrich_positions
from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.text import first_word, non_empty
from flightmarts.functions.times import to_utc_date, to_timestamp_column
from flightmarts.operators.ordered import OrderedGroups, row_number

# Altitude bands between the ground band and "upper", with exclusive upper bounds in feet.
GROUND_BAND_FT = 1_000
ALTITUDE_BANDS = (("low", 10_000), ("mid", 25_000), ("high", 38_000))

SEARCH_FIELDS = ("icao24", "callsign", "registration", "aircraft_type")

MAX_EXTRAPOLATION_SECONDS = 30.0
KM_PER_NAUTICAL_MILE = 1.852
KM_PER_DEGREE = 111.32

# HyperLogLog sketches use 2^14 registers, giving a standard error below 1%.
HLL_LG_CONFIG_K = 14


def classify_altitude(altitude: Column) -> Column:
    """Map an altitude to its band, treating null as on the ground."""
    on_ground = altitude.isNull() | (altitude <= GROUND_BAND_FT)
    bands = [(band, altitude < upper_bound) for band, upper_bound in ALTITUDE_BANDS]
    return first_matching_label([("gnd", on_ground), *bands], otherwise="upper")


def summarise_airspace(aircraft: DataFrame) -> DataFrame:
    """Aggregate counts, CO2 rates and speeds of enriched aircraft by each dimension in one pass."""
    dimensions = {
        "class": F.col("aircraft_class"),
        "emitter": F.col("emitter_class"),
        "source": F.col("data_source"),
        "type": F.col("aircraft_type"),
        "operator": F.col("operator_name"),
        "band": classify_altitude(F.col("altitude")),
        "total": F.lit("all"),
    }
    labels = [
        F.coalesce(non_empty(value), F.lit("unknown")).alias(name)
        for name, value in dimensions.items()
    ]
    measures = ["co2_kg_per_hour", "co2_estimated", "velocity"]
    co2 = F.col("co2_kg_per_hour")
    speed = F.when(F.col("velocity") > 0, F.col("velocity"))
    measured_co2 = F.when(~F.col("co2_estimated"), co2).otherwise(0.0)
    rank_window = Window.partitionBy("dimension").orderBy(F.desc("aircraft"), "label")
    return (
        aircraft.select(*measures, *labels)
        .unpivot(measures, list(dimensions), "dimension", "label")
        .groupBy("dimension", "label")
        .agg(
            F.count("*").alias("aircraft"),
            F.sum(co2).alias("total_co2_kg_per_hour"),
            F.sum(measured_co2).alias("measured_co2_kg_per_hour"),
            F.avg(speed).alias("avg_speed_kt"),
            F.max(speed).alias("max_speed_kt"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
    )


def extrapolate_positions(live_aircraft: DataFrame) -> DataFrame:
    """Extrapolate each position by the age of its report so the map shows a single point in time.

    Extrapolation is capped at 30 seconds because dead reckoning error grows quickly.
    """
    can_extrapolate = (F.col("velocity") != 0) & F.col("heading").isNotNull()
    capped_age = F.least("age_seconds", F.lit(MAX_EXTRAPOLATION_SECONDS))
    seconds_ahead = F.col("seconds_ahead")
    heading = F.radians("heading")
    distance_deg = (
        F.col("velocity") * KM_PER_NAUTICAL_MILE / 3600 * seconds_ahead / KM_PER_DEGREE
    )
    # Longitude degrees shrink with latitude; clamp the scale to keep offsets finite near the poles.
    longitude_scale = F.greatest(F.cos(F.radians("latitude")), F.lit(0.1))
    projected_altitude = F.col("altitude") + F.col("vertical_rate") * seconds_ahead / 60
    extrapolated = {
        "latitude": F.col("latitude") + distance_deg * F.cos(heading),
        "longitude": F.col("longitude")
        + distance_deg * F.sin(heading) / longitude_scale,
        "altitude": F.when(projected_altitude < 0, 0.0).otherwise(projected_altitude),
    }
    return live_aircraft.withColumn(
        "seconds_ahead", F.when(can_extrapolate, capped_age).otherwise(0.0)
    ).select(
        "icao24",
        seconds_ahead,
        *(
            F.coalesce(F.when(seconds_ahead > 0, value), name).alias(name)
            for name, value in extrapolated.items()
        ),
    )


def search(aircraft: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Return case-insensitive substring matches for each trimmed term, ranked newest first."""
    normalised_terms = sorted({term.strip().upper() for term in terms} - {""})
    term = F.col("term")
    match_conditions = (F.upper(field).contains(term) for field in SEARCH_FIELDS)
    matches = (
        aircraft.select(
            F.explode(F.lit(normalised_terms).cast("array<string>")).alias("term"),
            *SEARCH_FIELDS,
            "collected_at",
        )
        .where(F.greatest(*match_conditions))
        .withColumn("age", to_timestamp_column(datetime.max) - F.col("collected_at"))
    )
    results = OrderedGroups.of(matches, ["term"], ["age", "icao24"])
    return results.scan(result_no=row_number()).rows().drop("age")


def look_up(df: DataFrame, code_column: str, codes: Iterable[str] | None) -> DataFrame:
    """Filter rows by the trimmed codes, ignoring case. Return all rows if ``codes`` is None."""
    if codes is None:
        return df
    return df.where(F.upper(code_column).isin([code.strip().upper() for code in codes]))


def build_aircraft_profiles(
    live_aircraft: DataFrame, lookups: AircraftLookups, airports: DataFrame
) -> DataFrame:
    """Build the enriched profile shown when a live aircraft is selected on the map."""
    return enrich_positions(live_aircraft, lookups, airports).select(
        "icao24",
        "callsign",
        "registration",
        "aircraft_type",
        "type_name",
        "wake_category",
        "operator_name",
        "operator_country",
        "aircraft_class",
        "emitter_class",
        "route",
        "co2_kg_per_hour",
        first_word("type_name").alias("manufacturer"),
    )


def select_map_positions(live_aircraft: DataFrame) -> DataFrame:
    """Select the columns the live map needs, rounded to display precision."""
    return live_aircraft.select(
        "icao24",
        "callsign",
        F.round("latitude", 4).alias("lat"),
        F.round("longitude", 4).alias("lon"),
        F.round("altitude").alias("alt"),
        *(
            F.round(name, 1).alias(name)
            for name in ("velocity", "heading", "vertical_rate")
        ),
        "data_source",
        F.col("collected_at").alias("updated_at"),
    )


def estimate_distinct_aircraft(position_reports: DataFrame) -> DataFrame:
    """Estimate distinct ICAO addresses and callsigns per day, plus a total row with a null date.

    The total merges the daily HyperLogLog sketches, so the reports are scanned only once.
    """

    def build_sketch(column_name: str) -> Column:
        return F.hll_sketch_agg(
            non_empty(F.upper(F.trim(column_name))), HLL_LG_CONFIG_K
        ).alias(column_name)

    def estimate_cardinality(column_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column_name))

    daily_sketches = position_reports.groupBy(
        to_utc_date("collected_at").alias("report_date")
    ).agg(
        build_sketch("icao24"),
        build_sketch("callsign"),
        F.max("collected_at").alias("last_seen"),
    )
    return daily_sketches.rollup("report_date").agg(
        estimate_cardinality("icao24").alias("aircraft"),
        estimate_cardinality("callsign").alias("callsigns"),
        F.max("last_seen").alias("last_seen"),
    )


def summarise_emissions(emission_factors: DataFrame) -> DataFrame:
    """Return a single-row summary of hourly emissions for aircraft types with a known burn rate."""
    return emission_factors.agg(
        F.count("aircraft_type").alias("aircraft_types"),
        F.sum("co2_kg_per_hour").alias("total_co2_kg_per_hour"),
        F.avg("co2_kg_per_hour").alias("avg_co2_kg_per_hour"),
        F.sum("fuel_burn_liters_per_hour").alias("total_fuel_liters_per_hour"),
    )
