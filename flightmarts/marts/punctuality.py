"""Traffic and punctuality by airport, airline, status and time, from flights or aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmarts.functions.numbers import round_half_up
from flightmarts.functions.times import to_utc_date
from flightmarts.marts.flights import filter_departed
from flightmarts.marts.tallies import (
    average_delay,
    mean,
    on_time_rate,
    share,
    with_measures,
)


def airport_metrics(real_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate flight count, delay, on-time rate and cancellations by departure airport."""
    metrics = (
        with_measures(real_flights)
        .where(F.col("departure_icao").isNotNull())
        .groupBy(F.col("departure_icao").alias("airport_icao"))
        .agg(
            F.sum("flights").alias("total_flights"),
            average_delay(),
            F.max("greatest_delay").alias("max_delay_minutes"),
            on_time_rate(),
            F.sum("cancellations").alias("cancelled_flights"),
            mean("duration").alias("avg_flight_duration_min"),
        )
    )
    airport_lookup = airports.selectExpr(
        "airport_icao", "airport_name", "iso_country AS country"
    )
    return metrics.join(airport_lookup, "airport_icao", "left").select(
        *airport_lookup.columns, *metrics.columns[1:]
    )


def airline_rankings(real_flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank airlines by ascending average delay, including the gap to the previous airline."""
    metrics = (
        with_measures(real_flights)
        .where(F.col("airline_icao").isNotNull())
        .groupBy("airline_icao")
        .agg(
            F.sum("flights").alias("total_flights"),
            average_delay(),
            on_time_rate(),
            F.sum("cancellations").alias("cancelled_flights"),
            F.count_distinct("departure_icao").alias("unique_departure_airports"),
            F.count_distinct("arrival_icao").alias("unique_arrival_airports"),
        )
    )
    # An unpartitioned window is safe here: one row per airline, regardless of flight volume.
    rank_window = Window.orderBy(F.asc_nulls_last("avg_delay_minutes"), "airline_icao")
    delay_gap = F.col("avg_delay_minutes") - F.lag("avg_delay_minutes").over(
        rank_window
    )
    return metrics.join(airlines, "airline_icao", "left").select(
        "airline_icao",
        "airline_name",
        *metrics.columns[1:],
        F.row_number().over(rank_window).alias("rank"),
        round_half_up(delay_gap, 2).alias("delay_gap_from_previous"),
    )


def delay_analysis(fact_flights: DataFrame) -> DataFrame:
    """Aggregate delay metrics for departed flights by status."""
    return (
        filter_departed(with_measures(fact_flights))
        .groupBy("status")
        .agg(
            F.sum("flights").alias("flight_count"),
            average_delay(),
            F.min("least_delay").alias("min_delay_minutes"),
            F.max("greatest_delay").alias("max_delay_minutes"),
        )
    )


def seasonal_trends(real_flights: DataFrame) -> DataFrame:
    """Aggregate flight count, delay and on-time rate by departure date and UTC hour."""
    return (
        with_measures(real_flights)
        .where(F.col("flight_date").isNotNull())
        .groupBy("flight_date", F.col("departure_hour").alias("hour_of_day"))
        .agg(
            F.sum("flights").alias("flight_count"),
            average_delay(),
            on_time_rate(),
            F.sum("cancellations").alias("cancelled_flights"),
        )
    )


def sector_analysis(fact_flights: DataFrame) -> DataFrame:
    """Aggregate daily traffic by departure airport. Unknown delays count as not on time here."""
    return (
        with_measures(fact_flights)
        .where(F.col("scheduled_departure").isNotNull())
        .groupBy(
            F.col("departure_icao").alias("sector_code"),
            to_utc_date("scheduled_departure").alias("flight_date"),
        )
        .agg(
            F.sum("flights").alias("flight_count"),
            average_delay(),
            share("on_time_sum").alias("on_time_rate"),
        )
    )


def quality_trends(real_flights: DataFrame) -> DataFrame:
    """Compute the daily report. Cancellation and delay rates are relative to the day's total."""
    return (
        with_measures(real_flights)
        .where(F.col("flight_date").isNotNull())
        .groupBy("flight_date")
        .agg(
            F.sum("flights").alias("total_flights"),
            average_delay(),
            on_time_rate(),
            F.sum("cancellations").alias("cancelled_count"),
            share("cancellations").alias("cancellation_rate"),
            share("late_flights").alias("delay_rate"),
        )
    )
