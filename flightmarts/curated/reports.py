"""Standard reports over the curated tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.delays import average_delay
from flightmarts.functions.numbers import round_half_up
from flightmarts.functions.times import parse_month
from flightmarts.operators.conform import union_all
from flightmarts.operators.ranking import rank_top_n

RANKING_SIZE = 20

# Airports with fewer scheduled flights have too small a sample for the delay ranking.
MIN_RANKING_FLIGHTS = 20


def rank_airports(movements: DataFrame, schedules: DataFrame) -> DataFrame:
    """Rank the top airports by total movements and by average delay of departing flights."""
    traffic = (
        movements.select(
            F.explode(F.array("departure_icao", "arrival_icao")).alias("airport_icao")
        )
        .dropna()
        .groupBy("airport_icao")
        .agg(F.count("*").alias("flights"))
    )
    delays = (
        schedules.where(F.col("departure_icao").isNotNull())
        .groupBy(F.col("departure_icao").alias("airport_icao"))
        .agg(
            F.count("*").alias("flights"),
            F.count("delay_minutes").alias("flights_with_known_delay"),
            average_delay().alias("avg_delay_minutes"),
        )
        .where(F.col("flights") >= MIN_RANKING_FLIGHTS)
    )
    rankings = {
        "busiest": (traffic, "flights"),
        "most_delayed": (delays, "avg_delay_minutes"),
    }
    return union_all(
        rank_top_n(
            df, RANKING_SIZE, [F.desc_nulls_last(metric), "airport_icao"]
        ).select(F.lit(ranking_name).alias("league"), "rank", *df.columns)
        for ranking_name, (df, metric) in rankings.items()
    )


def weather_day_delays(schedules: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate flight delays by weather condition.

    A flight counts once per observation at its departure airport that day. Both sides are
    pre-aggregated by airport and day and then multiplied, which avoids a many-to-many join.
    """
    join_keys = ["station_icao", "partition_date"]
    departures = (
        schedules.where(F.col("delay_minutes").isNotNull())
        .withColumnRenamed("departure_icao", "station_icao")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("departures"), F.sum("delay_minutes").alias("minutes"))
    )
    observations = weather.groupBy(*join_keys, "weather_condition").count()
    pair_count, total_delay = (
        F.sum(F.col(name) * F.col("count")) for name in ("departures", "minutes")
    )
    return (
        departures.join(observations, join_keys)
        .groupBy("weather_condition")
        .agg(
            pair_count.alias("flights"),
            round_half_up(total_delay / pair_count, 2).alias("avg_delay_minutes"),
        )
    )


def official_vs_observed(official: DataFrame, movements: DataFrame) -> DataFrame:
    """Join official monthly passenger counts to observed departure counts (null if none)."""
    join_keys = ["airport_icao", "month_start"]
    published = official.withColumn("month_start", parse_month("report_month")).dropna(
        subset=join_keys
    )
    observed = movements.groupBy(
        F.col("departure_icao").alias("airport_icao"),
        F.trunc("partition_date", "MM").alias("month_start"),
    ).agg(F.count("*").alias("observed_flights"))
    return published.join(observed, join_keys, "left").select(
        "airport_icao",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.col("passengers").alias("official_passengers"),
        "observed_flights",
    )
