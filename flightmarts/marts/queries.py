"""Mart queries over a raw data directory, as individual lazy plans or builds in a scratch zone."""

from pyspark.sql import DataFrame, SparkSession

from flightmarts.marts import punctuality, weather
from flightmarts.marts.fallback import build_fallback_marts
from flightmarts.marts.flights import delay_categories, emission_estimates, with_names
from flightmarts.marts.gold import build_gold
from flightmarts.plans.views import Views
from flightmarts.storage.table import create_scratch_zone
from flightmarts.warehouse.star import build_table_inventory


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and register all marts, and list their views with row counts."""
    warehouse = Views.over(spark, data_dir).warehouse
    warehouse.compute("fact_flights", "dim_route")
    views = build_gold(warehouse, create_scratch_zone(spark))
    return build_table_inventory(views).selectExpr(
        "table_name AS view_name", "row_count"
    )


def gold_fallback_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fallback airport, airline, status and hourly marts directly from Silver."""
    return build_fallback_marts(
        Views.over(spark, data_dir).silver["flights"], create_scratch_zone(spark)
    )


def flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per real flight, with its airports, airline, actual delay and duration."""
    tables = Views.over(spark, data_dir).warehouse
    return with_names(
        tables["real_flights"], tables["dim_airport"], tables["dim_airline"]
    )


def flight_delay_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay category, departure delay and arrival delay of each departed flight."""
    return delay_categories(Views.over(spark, data_dir).warehouse["fact_flights"])


def flight_emission_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated distance and CO2 emissions of each flight."""
    tables = Views.over(spark, data_dir).warehouse
    return emission_estimates(tables["fact_flights"], tables["dim_airport"])


def quality_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily on-time, cancellation and delay rates."""
    return punctuality.quality_trends(
        Views.over(spark, data_dir).warehouse["real_flights"]
    )


def weather_impact_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay metrics by the latest weather condition observed as of each arrival."""
    silver = Views.over(spark, data_dir).silver
    return weather.weather_impact_asof(silver["flights"], silver["weather"])


def airport_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, delay, punctuality and cancellation metrics per departure airport."""
    return Views.over(spark, data_dir).marts["airport_metrics"]


def airline_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airlines ranked by average delay."""
    return Views.over(spark, data_dir).marts["airline_rankings"]


def delay_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay metrics for departed flights by status."""
    return Views.over(spark, data_dir).marts["delay_analysis"]


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay metrics by the weather at the arrival airport in the scheduled arrival hour."""
    return Views.over(spark, data_dir).marts["weather_impact"]


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, delay and punctuality metrics by departure date and hour."""
    return Views.over(spark, data_dir).marts["seasonal_trends"]


def sector_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic and punctuality metrics per departure airport."""
    return Views.over(spark, data_dir).marts["sector_analysis"]


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, delay and punctuality metrics for each published route that was flown."""
    return Views.over(spark, data_dir).marts["route_performance"]


def official_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports ranked by official passenger count over the trailing year."""
    return Views.over(spark, data_dir).marts["official_traffic"]


def aircraft_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a breakdown of current air traffic by operational class."""
    return Views.over(spark, data_dir).marts["aircraft_class_mix"]


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route coverage and emissions per fleet type."""
    return Views.over(spark, data_dir).marts["aircraft_utilization"]


def emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fuel burn by mass and CO2 emissions per aircraft type."""
    return Views.over(spark, data_dir).marts["emission_factors"]


def fuel_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily jet fuel price per region, with corrections applied."""
    return Views.over(spark, data_dir).marts["fuel_price_series"]


def notice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of notices to pilots (NOTAMs) by airport and type."""
    return Views.over(spark, data_dir).marts["notice_summary"]
