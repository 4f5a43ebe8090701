"""Delay metrics by weather condition at the arrival airport."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.delays import average_delay, is_operated
from flightmarts.functions.numbers import round_half_up
from flightmarts.functions.times import hour_start
from flightmarts.marts.tallies import aggregate_measures
from flightmarts.operators.asof import asof_join


def weather_impact(fact_flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate delays by condition, counting a flight once per observation in its arrival hour.

    A row-level many-to-many join of flights and observations would fan out at hubs. Instead, each
    side is pre-aggregated by airport and hour, then weighted by the other side's row count.
    """
    hourly_arrivals_df = aggregate_measures(
        fact_flights,
        F.col("arrival_icao").alias("station_icao"),
        hour_start("scheduled_arrival").alias("hour"),
    )
    hourly_weather_df = (
        weather.where(F.col("weather_condition").isNotNull())
        .groupBy(
            "station_icao", hour_start("observed_at").alias("hour"), "weather_condition"
        )
        .agg(
            F.count("*").alias("observations"),
            *_sum_and_count("temperature_c"),
            *_sum_and_count("wind_speed_ms"),
        )
    )
    pair_count = _weighted_sum("flights", "observations")
    late_pair_count = _weighted_sum("late_flights", "observations")
    mean_delay = _pair_mean("delay", "observations")
    return (
        hourly_arrivals_df.join(hourly_weather_df, ["station_icao", "hour"])
        .groupBy("weather_condition")
        .agg(
            pair_count.alias("flight_count"),
            round_half_up(mean_delay, 2).alias("avg_delay_minutes"),
            _pair_mean("temperature_c", "flights").alias("avg_temperature_c"),
            _pair_mean("wind_speed_ms", "flights").alias("avg_wind_speed_ms"),
            round_half_up(late_pair_count / pair_count, 4).alias("delay_rate"),
        )
    )


def weather_impact_asof(silver_flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate delays by the latest condition as of each arrival, counting each flight once."""
    arrivals_df = silver_flights.where(is_operated()).select(
        "arrival_icao",
        F.coalesce("actual_arrival", "scheduled_arrival").alias("arrival_time"),
        "delay_minutes",
    )
    observations_df = weather.select(
        "station_icao",
        "observed_at",
        "weather_condition",
        "temperature_c",
        "wind_speed_ms",
    )
    joined_df = asof_join(
        arrivals_df,
        observations_df,
        keys=("arrival_icao", "station_icao"),
        times=("arrival_time", "observed_at"),
        alias="weather",
    )
    return joined_df.groupBy("weather.weather_condition").agg(
        F.count("*").alias("flight_count"),
        average_delay().alias("avg_delay_minutes"),
        F.avg("weather.temperature_c").alias("avg_temperature_c"),
        F.avg("weather.wind_speed_ms").alias("avg_wind_speed_ms"),
    )


def _sum_and_count(measure: str) -> list[Column]:
    return [
        F.sum(measure).alias(f"{measure}_sum"),
        F.count(measure).alias(f"{measure}_count"),
    ]


def _weighted_sum(value: str, weight: str) -> Column:
    return F.sum(F.col(value) * F.col(weight))


def _pair_mean(measure: str, weight: str) -> Column:
    total, count = (
        _weighted_sum(f"{measure}_{suffix}", weight) for suffix in ("sum", "count")
    )
    return F.try_divide(total, count)
