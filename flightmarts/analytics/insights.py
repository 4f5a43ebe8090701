"""Headline dashboard insights, each consisting of a subject and a metric."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.analytics.delays import build_hourly_profile
from flightmarts.analytics.stations import get_latest_observations
from flightmarts.functions.columns import ColumnOrName
from flightmarts.functions.delays import is_operated
from flightmarts.marts.tallies import with_measures
from flightmarts.operators.conform import union_all
from flightmarts.operators.ranking import arg_max

# Above this share of late flights, the delay burden is critical.
CRITICAL_LATE_RATE = 0.3


def insight_stories(
    warehouse: Mapping[str, DataFrame],
    marts: Mapping[str, DataFrame],
    live_aircraft: DataFrame,
    status_aggregates: DataFrame | None = None,
) -> DataFrame:
    """Return one row per insight, keyed by ``story``, omitting those with a null metric.

    If given, ``status_aggregates`` (pre-aggregated by status) replaces the flight fact table.
    """
    flights = (
        with_measures(warehouse["fact_flights"])
        if status_aggregates is None
        else status_aggregates
    )
    busiest_hub = _get_top_subject(
        marts["airport_metrics"], "airport_icao", "total_flights"
    )
    hub_share = F.try_divide(
        100 * F.col("metric"), flights.agg(F.sum("flights")).scalar()
    )
    hour = F.lpad(F.col("hour_of_day").cast("string"), 2, "0")
    route = F.concat_ws("-", "origin", "destination")
    late_count = F.sum(F.when(is_operated(), F.col("late_flights")).otherwise(0))
    late_share = F.try_divide(late_count, F.sum("flights"))
    severity = F.when(late_share > CRITICAL_LATE_RATE, "critical").otherwise("warning")
    altitude = F.when(F.col("altitude") != 0, F.col("altitude"))
    latest_weather = get_latest_observations(warehouse["weather"])
    insights = {
        "busiest-hub": busiest_hub.withColumn("metric", hub_share),
        "punctuality-league": _get_top_subject_with_spread(
            marts["airline_rankings"], "airline_icao", "on_time_rate"
        ),
        "delay-burden": _aggregate_insight(flights, severity, late_share),
        "weather-penalty": _get_top_subject_with_spread(
            marts["weather_impact"], "weather_condition", "avg_delay_minutes"
        ),
        "peak-hour": _get_top_subject(
            build_hourly_profile(marts["seasonal_trends"]), hour, "flight_count"
        ),
        "network-reach": _get_top_subject(warehouse["dim_route"], route, "distance_km"),
        "emissions": _get_top_subject(
            marts["emission_factors"], "aircraft_type", "co2_kg_per_hour"
        ),
        "live-airspace": _aggregate_insight(
            live_aircraft, F.count("*"), F.avg(altitude)
        ),
        "live-weather": _get_top_subject(
            latest_weather, "station_icao", "wind_speed_ms"
        ),
    }
    all_insights = union_all(
        df.select(F.lit(name).alias("story"), "*") for name, df in insights.items()
    )
    return all_insights.where(F.col("metric").isNotNull())


def _aggregate_insight(df: DataFrame, subject: Column, metric: Column) -> DataFrame:
    return df.agg(
        subject.cast("string").alias("subject"), metric.cast("double").alias("metric")
    )


def _get_top_subject(
    df: DataFrame, subject: ColumnOrName, value_column: str
) -> DataFrame:
    """Return the subject with the highest value, with that value as the metric."""
    return _aggregate_insight(df, arg_max(subject, value_column), F.max(value_column))


def _get_top_subject_with_spread(
    df: DataFrame, subject: str, value_column: str
) -> DataFrame:
    """Return the top subject and the spread (max - min), which is null with under two values."""
    spread = F.when(
        F.count(value_column) > 1, F.max(value_column) - F.min(value_column)
    )
    return _aggregate_insight(df, arg_max(subject, value_column), spread)
