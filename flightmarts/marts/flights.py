"""Intermediate flight-level models between the flight fact table and the marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.enrichment.emissions import FUEL_KG_PER_LITRE, KG_CO2_PER_KG_FUEL
from flightmarts.functions.delays import (
    delay_class,
    is_cancelled,
    is_on_time,
    clip_at_zero,
)
from flightmarts.functions.times import to_utc_date, minutes_between
from flightmarts.operators.dedup import keep_first
from flightmarts.operators.joins import broadcast_if_small
from flightmarts.warehouse.dimensions import with_distance

# Assumed fuel burn per kilometre for an average airliner.
LITRES_PER_KM = 25


def real_flights(fact_flights: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Deduplicate flights that multiple providers report under different ids.

    The deduplication key is callsign, date and airport. The schedule provider takes precedence
    because it has the planned times. ``delay_minutes`` is the arrival delay when both times are
    known, while ``is_on_time`` uses the reported delay. Columns in ``also`` are passed through.
    """
    departure = F.coalesce("scheduled_departure", "actual_departure")
    flight_key = F.concat_ws(
        "|",
        F.upper(F.trim(F.coalesce("callsign", "flight_id"))),
        F.coalesce(to_utc_date(departure).cast("string"), "flight_id"),
        F.coalesce("departure_icao", "arrival_icao"),
    )
    dedup_order = [
        F.col("data_source").eqNullSafe("schedule").desc(),
        F.col("delay_minutes").isNotNull().desc(),
        F.desc_nulls_last("actual_arrival"),
        F.asc("flight_id"),
    ]
    arrival_delay = clip_at_zero(minutes_between("scheduled_arrival", "actual_arrival"))
    keyed_flights = fact_flights.withColumn("flight_key", flight_key)
    return keep_first(keyed_flights, ["flight_key"], dedup_order).select(
        "flight_key",
        "flight_id",
        "data_source",
        "airline_icao",
        "departure_icao",
        "arrival_icao",
        to_utc_date(departure).alias("flight_date"),
        F.hour(departure).alias("departure_hour"),
        "status",
        F.coalesce(arrival_delay, "delay_minutes").alias("delay_minutes"),
        is_on_time().alias("is_on_time"),
        minutes_between("actual_departure", "actual_arrival").alias(
            "flight_duration_minutes"
        ),
        *also,
    )


def with_names(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Enrich deduplicated flights with airline and airport names.

    Marts do not need this: they aggregate first, then join names onto far fewer rows.
    """
    airport_lookup = airports.select("airport_icao", "airport_name", "iso_country")
    departure_airports = airport_lookup.toDF(
        "departure_icao", "departure_airport_name", "departure_country"
    )
    arrival_airports = airport_lookup.toDF(
        "arrival_icao", "arrival_airport_name", "arrival_country"
    )
    return (
        flights.join(departure_airports, "departure_icao", "left")
        .join(arrival_airports, "arrival_icao", "left")
        .join(broadcast_if_small(airlines), "airline_icao", "left")
        .select(
            "flight_key",
            "flight_id",
            "data_source",
            "airline_icao",
            "airline_name",
            "departure_icao",
            "departure_airport_name",
            "departure_country",
            "arrival_icao",
            "arrival_airport_name",
            "flight_date",
            "departure_hour",
            "status",
            "delay_minutes",
            "is_on_time",
            "flight_duration_minutes",
        )
    )


def filter_departed(fact_flights: DataFrame) -> DataFrame:
    """Return flights that have an actual departure time."""
    return fact_flights.where(F.col("actual_departure").isNotNull())


def delay_categories(fact_flights: DataFrame) -> DataFrame:
    """Compute departure and arrival delays for departed flights and classify the reported delay.

    ``delay_category`` is the legacy column used by existing reports: it flags cancellations and
    classifies an unknown delay as severe.
    """
    category = F.when(is_cancelled(), "cancelled").otherwise(
        delay_class(unknown="severe_delay")
    )
    return filter_departed(fact_flights).select(
        "flight_id",
        "status",
        "delay_minutes",
        delay_class().alias("delay_class"),
        category.alias("delay_category"),
        minutes_between("scheduled_departure", "actual_departure").alias(
            "departure_delay_min"
        ),
        minutes_between("scheduled_arrival", "actual_arrival").alias(
            "arrival_delay_min"
        ),
    )


def co2_label(kilograms: Column) -> Column:
    """Format a CO2 amount for display: tonnes at 1000 kg or above, otherwise kilograms."""

    def format_amount(amount: Column, unit: str) -> Column:
        return F.concat(
            amount.try_cast("decimal(18,2)").cast("string"), F.lit(f" {unit}")
        )

    tonnes_label = format_amount(kilograms / 1000, "tonnes")
    return F.when(kilograms >= 1000, tonnes_label).otherwise(
        format_amount(kilograms, "kg")
    )


def emission_estimates(fact_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Estimate each flight's distance and CO2 emissions, assuming an average airliner."""
    co2 = F.col("distance_km") * LITRES_PER_KM * FUEL_KG_PER_LITRE * KG_CO2_PER_KG_FUEL
    return with_distance(
        fact_flights, airports, "departure_icao", "arrival_icao"
    ).select(
        "flight_id",
        "airline_icao",
        "departure_icao",
        "arrival_icao",
        F.col("distance_km").alias("estimated_distance_km"),
        co2.alias("estimated_co2_kg"),
        co2_label(co2).alias("co2_label"),
    )
