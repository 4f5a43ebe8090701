"""Dimension tables of the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.geo import great_circle_km
from flightmarts.functions.numbers import round_half_up
from flightmarts.functions.times import (
    TimestampLike,
    to_utc_date,
    to_timestamp_column,
    parse_date,
)
from flightmarts.silver.airports import filter_valid_coordinates

CALENDAR_START = date(2024, 1, 1)


def build_date_dimension(
    spark: SparkSession, end: TimestampLike, start: date = CALENDAR_START
) -> DataFrame:
    """Return one row per date from ``start`` to ``end``, inclusive. Monday is weekday 1."""
    bounds_df = spark.range(1).select(
        F.lit(start).alias("first"), to_utc_date(to_timestamp_column(end)).alias("last")
    )
    calendar_date = F.col("calendar_date")
    weekday = F.weekday(calendar_date) + 1
    return (
        bounds_df.where("first <= last")
        .select(F.explode(F.sequence("first", "last")).alias("calendar_date"))
        .select(
            calendar_date,
            F.year(calendar_date).alias("year"),
            F.month(calendar_date).alias("month"),
            F.dayofmonth(calendar_date).alias("day"),
            weekday.alias("day_of_week"),
            F.quarter(calendar_date).alias("quarter"),
            (weekday >= 6).alias("is_weekend"),
            F.date_format(calendar_date, "MMMM").alias("month_name"),
        )
    )


def airlines(flights: DataFrame) -> DataFrame:
    """Return one row per airline code in Silver flights, with its latest non-null name."""
    ordering_key = F.when(
        F.col("airline_name").isNotNull(), F.struct("collected_at", "seq")
    )
    return (
        flights.where(F.col("airline_icao").isNotNull())
        .groupBy("airline_icao")
        .agg(F.max_by("airline_name", ordering_key).alias("airline_name"))
    )


def with_distance(
    df: DataFrame, airports_df: DataFrame, origin_col: str, destination_col: str
) -> DataFrame:
    """Add the great-circle ``distance_km`` between airports; null if either lacks coordinates."""
    coordinates_df = filter_valid_coordinates(airports_df).select(
        "airport_icao", "latitude_deg", "longitude_deg"
    )
    origin_df = coordinates_df.toDF("_from", "_from_lat", "_from_lon")
    destination_df = coordinates_df.toDF("_to", "_to_lat", "_to_lon")
    distance = great_circle_km("_from_lat", "_from_lon", "_to_lat", "_to_lon")
    return (
        df.join(origin_df, F.col(origin_col) == F.col("_from"), "left")
        .join(destination_df, F.col(destination_col) == F.col("_to"), "left")
        .select(*df.columns, distance.alias("distance_km"))
    )


def routes(routes_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Return Silver routes with ``distance_km`` rounded to one decimal place."""
    distances_df = with_distance(routes_df, airports_df, "origin", "destination")
    return distances_df.withColumn("distance_km", round_half_up("distance_km", 1))


def fleet(aircraft_types_df: DataFrame) -> DataFrame:
    """Return the aircraft types that have a manufacturer and a positive capacity."""
    valid_df = aircraft_types_df.where("manufacturer IS NOT NULL AND capacity > 0")
    return valid_df.withColumnRenamed("type_code", "type_icao")


def with_specifications(fleet_df: DataFrame, aircraft_types_df: DataFrame) -> DataFrame:
    """Add ``family`` and ``engine`` from the aircraft type lookup, joined on ``type_icao``."""
    lookup_df = aircraft_types_df.selectExpr(
        "type_code AS type_icao", "family", "engine"
    )
    return fleet_df.join(lookup_df, "type_icao", "left")


def fuel_prices(fuel: DataFrame) -> DataFrame:
    """Return Silver fuel prices with a region and a valid date. Missing dates are not filled."""
    parsed_df = fuel.withColumn("price_date", parse_date("price_date"))
    return parsed_df.dropna(subset=["price_date", "region"])


def classify_upsert_actions(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Label each key with its upsert action: kept, inserted, updated or unchanged."""
    values = F.struct(*source_df.drop(key).columns)
    before, after = F.col("before"), F.col("after")
    actions = [
        ("kept", after.isNull()),
        ("inserted", before.isNull()),
        ("updated", before != after),
    ]
    return (
        target_df.select(key, values.alias("before"))
        .join(source_df.select(key, values.alias("after")), key, "full")
        .select(
            key,
            first_matching_label(actions, otherwise="unchanged").alias("load_action"),
        )
    )
