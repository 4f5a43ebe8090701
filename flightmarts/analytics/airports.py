"""Airport analytics: infrastructure scores, delays, official traffic comparisons and NOTAMs.

All ranking windows in this module operate on one row per airport.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmarts.functions.numbers import small_count, weighted_mean
from flightmarts.functions.text import contains_any
from flightmarts.functions.times import TimestampLike, to_timestamp_column
from flightmarts.operators.dedup import keep_latest
from flightmarts.silver.airports import with_airport_code

# Weights of the airport score components.
SIZE_POINTS = {"large_airport": 100, "medium_airport": 50, "small_airport": 10}
SCHEDULED_SERVICE_POINTS = 50
POINTS_PER_RUNWAY = 10
POINTS_PER_THOUSAND_FEET = 5
INSTRUMENT_LANDING_POINTS = 40
PAVED_POINTS = 20
LIGHTED_POINTS = 20
POINTS_PER_RADIO_FREQUENCY = 2
POINTS_PER_NAVAID = 5

PAVED_SURFACES = ("ASP", "CON")


def airport_scores(airport_records: DataFrame) -> DataFrame:
    """Score the latest record for each airport and rank large airports as hubs to monitor."""

    def count_elements(column_name: str) -> Column:
        return F.coalesce(F.array_size(column_name), F.lit(0))

    def points_if(condition: Column, points: int) -> Column:
        return F.when(condition, points).otherwise(0)

    def has_ils(runway: Column) -> Column:
        return runway["le_ils"].isNotNull() | runway["he_ils"].isNotNull()

    def is_paved(runway: Column) -> Column:
        return contains_any(F.upper(runway["surface"]), PAVED_SURFACES)

    airport_type = F.col("airport_type")
    runways = F.col("runways")
    longest_runway_ft = F.coalesce(
        F.array_max(F.transform(runways["length_ft"], small_count)), F.lit(0)
    )
    score = (
        sum(
            points_if(airport_type == name, points)
            for name, points in SIZE_POINTS.items()
        )
        + points_if(F.col("scheduled_service") == "yes", SCHEDULED_SERVICE_POINTS)
        + POINTS_PER_RUNWAY * count_elements("runways")
        + POINTS_PER_THOUSAND_FEET * F.floor(longest_runway_ft / 1000)
        + points_if(F.exists(runways, has_ils), INSTRUMENT_LANDING_POINTS)
        + points_if(F.exists(runways, is_paved), PAVED_POINTS)
        + points_if(F.array_contains(runways["lighted"], "1"), LIGHTED_POINTS)
        + POINTS_PER_RADIO_FREQUENCY * count_elements("freqs")
        + POINTS_PER_NAVAID * count_elements("navaids")
    )
    rank = F.row_number().over(
        Window.partitionBy(airport_type).orderBy(F.desc("score"), "airport_icao")
    )
    return (
        keep_latest(with_airport_code(airport_records), ["airport_icao"])
        .withColumn("score", score.cast("int"))
        .select(
            "airport_icao",
            count_elements("runways").alias("runway_count"),
            longest_runway_ft.alias("longest_runway_ft"),
            "score",
            F.when(airport_type == "large_airport", rank).alias("hub_rank"),
        )
    )


def add_traffic_metrics(airports: DataFrame, airport_metrics: DataFrame) -> DataFrame:
    """Left join traffic and punctuality metrics to airports, defaulting ``total_flights`` to 0."""
    traffic = airport_metrics.select(
        "airport_icao", "total_flights", "avg_delay_minutes", "on_time_rate"
    )
    return airports.join(traffic, "airport_icao", "left").fillna(0, ["total_flights"])


def airport_directory(
    airports: DataFrame, airport_metrics: DataFrame, real_flights: DataFrame
) -> DataFrame:
    """Rank all airports by mean delay, flagging those above the mean of all flights as hotspots."""
    delay = F.col("avg_delay_minutes")
    delay_window = Window.orderBy(delay.desc_nulls_last())
    airport_details = airports.select("airport_icao", "airport_name", "iso_country")
    return add_traffic_metrics(airport_details, airport_metrics).withColumns(
        {
            "is_hotspot": delay > real_flights.agg(F.avg("delay_minutes")).scalar(),
            "delay_rank": F.when(delay.isNotNull(), F.rank().over(delay_window)),
            "delay_dense_rank": F.when(
                delay.isNotNull(), F.dense_rank().over(delay_window)
            ),
        }
    )


def official_rank_check(
    official_traffic: DataFrame, airport_metrics: DataFrame
) -> DataFrame:
    """Compare each airport's official rank with its traffic rank among all observed airports."""
    traffic_window = Window.orderBy(F.desc("total_flights"), "airport_icao")
    observed_ranks = airport_metrics.select(
        "airport_icao",
        F.col("total_flights").alias("observed_flights"),
        F.row_number().over(traffic_window).alias("observed_rank"),
    )
    rank_delta = F.col("official_rank") - F.col("observed_rank")
    return (
        official_traffic.select(
            "airport_icao", "airport_name", "passengers_12m", "official_rank"
        )
        .join(observed_ranks, "airport_icao", "left")
        .withColumns(
            {
                "rank_delta": rank_delta,
                "ranks_match": rank_delta == 0,
                "passengers_per_flight": F.col("passengers_12m")
                / F.col("observed_flights"),
            }
        )
    )


def summarise_official_coverage(rank_check: DataFrame) -> DataFrame:
    """Return a single-row summary of how well observed traffic matches the official figures."""
    observed_passengers = F.sum(
        F.when(F.col("observed_flights") > 0, F.col("passengers_12m"))
    )
    return rank_check.agg(
        F.count("*").alias("official_airports"),
        F.count("observed_flights").alias("observed_airports"),
        F.count_if("ranks_match").alias("exact_rank_matches"),
        F.avg(F.abs("rank_delta")).alias("avg_rank_distance"),
        F.sum("passengers_12m").alias("passengers_12m"),
        F.sum("observed_flights").alias("observed_flights"),
        F.try_divide(observed_passengers, F.sum("observed_flights")).alias(
            "passengers_per_flight"
        ),
    )


def aggregate_punctuality_by_country(airport_metrics: DataFrame) -> DataFrame:
    """Aggregate the airport mart by country, weighting averages by each airport's flight count."""
    return airport_metrics.groupBy("country").agg(
        F.count("*").alias("airports"),
        F.sum("total_flights").alias("total_flights"),
        F.sum("cancelled_flights").alias("cancelled_flights"),
        weighted_mean("avg_delay_minutes", "total_flights").alias(
            "weighted_delay_minutes"
        ),
        weighted_mean("on_time_rate", "total_flights").alias("weighted_on_time_rate"),
    )


def filter_active_notices(notices: DataFrame, now: TimestampLike) -> DataFrame:
    """Return NOTAMs active at ``now``, treating a null start or end (e.g. PERM) as unbounded."""
    is_active = to_timestamp_column(now).between(F.col("valid_from"), F.col("valid_to"))
    return notices.where(~is_active.eqNullSafe(False)).drop("seq")
