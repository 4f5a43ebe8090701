"""Entry points for running analytical queries against a raw data directory."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightmarts.analytics import (
    airports,
    airspace,
    cascades,
    delays,
    insights,
    network,
    stations,
    tracks,
    weather,
)
from flightmarts.analytics.risk_model import features, train_and_score
from flightmarts.marts.punctuality import airport_metrics
from flightmarts.plans.views import Views
from flightmarts.silver.positions import LatestPositions, Positions
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import truncate_lineage, new_scratch_path

EXAMPLE_SEARCHES = ("qa", " 7f ", "Q-", " ")


def current_delays(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return delays per airport since six hours before ``now`` (default: latest report time)."""
    views = Views.over(spark, data_dir)
    as_of = now or views.raw.clock("flight_reports")
    return delays.compute_current_delays(views.warehouse["fact_flights"], as_of)


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count, share and mean delay per status."""
    return delays.status_mix(_flights(spark, data_dir))


def traffic_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts and mean delay by departure airport, arrival airport and airline."""
    return delays.aggregate_traffic_by_dimension(_flights(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts and total delay hours per delay class."""
    return delays.delay_distribution(_flights(spark, data_dir))


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, delay and punctuality by hour of day, with the peak hour flagged."""
    return delays.build_hourly_profile(
        Views.over(spark, data_dir).marts["seasonal_trends"]
    )


def daily_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic, delay and punctuality, aggregated from the hourly mart."""
    return delays.build_daily_profile(
        Views.over(spark, data_dir).marts["seasonal_trends"]
    )


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact tail percentiles of departure delay per airport."""
    return delays.compute_airport_percentiles(_flights(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 delay per airline."""
    return delays.approximate_airline_percentiles(_flights(spark, data_dir))


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly punctuality metrics and rankings per airline."""
    tables = Views.over(spark, data_dir).warehouse
    return delays.build_monthly_scorecard(tables["fact_flights"], tables["dim_airline"])


def airport_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's seven-day moving average delay and month-to-date cancellations."""
    return delays.compute_airport_daily_trend(_flights(spark, data_dir))


def flight_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flight's delay with the delay history of its aircraft, route and airline."""
    return delays.build_delay_history(_flights(spark, data_dir))


def delay_cascade_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each late flight to the root flight of its delay chain."""
    return cascades.build_delay_chains(_flights(spark, data_dir))


def airline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by how quickly they recover from delays."""
    return cascades.airline_recovery(delay_cascade_chains(spark, data_dir))


def flight_weather_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the weather observation nearest its scheduled departure."""
    return _load_flight_weather(Views.over(spark, data_dir)).drop("arrival_icao")


def weather_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays and cancellations by departure weather and month."""
    return weather.aggregate_delays_by_weather_and_month(
        flight_weather_nearest(spark, data_dir)
    )


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each departure weather factor and delay."""
    return weather.compute_delay_correlations(flight_weather_nearest(spark, data_dir))


def delay_cause_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's likely delay cause and the compensation owed per passenger."""
    views = Views.over(spark, data_dir)
    return weather.classify_delay_causes(
        _load_flight_weather(views), views.warehouse["dim_airport"]
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather for each airport hour with departures, filling gaps from a nearby station."""
    tables = Views.over(spark, data_dir).warehouse
    return stations.fill_weather_gaps(
        tables["fact_flights"], tables["weather"], tables["dim_airport"]
    )


def station_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest station observations by flight category, including extreme values."""
    return stations.summarise_weather(Views.over(spark, data_dir).silver["weather"])


def station_forecast_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's current conditions and hourly forecast as one nested record."""
    silver = Views.over(spark, data_dir).silver
    return stations.build_forecast_board(silver["weather_forecast"], silver["airports"])


def terminal_forecast_board(
    spark: SparkSession, data_dir: str, codes: Iterable[str] | None = None
) -> DataFrame:
    """Return the latest terminal forecast (TAF) per station, optionally filtered by ``codes``."""
    forecasts = Views.over(spark, data_dir).silver["weather_taf"]
    return stations.get_latest_terminal_forecasts(
        airspace.look_up(forecasts, "station_icao", codes)
    )


def airport_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by size and infrastructure, and rank large airports as hubs."""
    return airports.airport_scores(RawZone(spark, data_dir).table("airport_records"))


def airport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all airports with traffic metrics, delay ranks and a hotspot flag."""
    tables = Views.over(spark, data_dir).warehouse
    flights = truncate_lineage(
        tables["real_flights"].drop("flight_key", "flight_id", "airline_icao")
    )
    metrics = airport_metrics(flights, tables["dim_airport"])
    return airports.airport_directory(tables["dim_airport"], metrics, flights)


def country_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and traffic-weighted punctuality per departure country."""
    return airports.aggregate_punctuality_by_country(
        Views.over(spark, data_dir).marts["airport_metrics"]
    )


def official_rank_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the airport ranking by observed flights with the official ranking."""
    marts = Views.over(spark, data_dir).marts
    return airports.official_rank_check(
        marts["official_traffic"], marts["airport_metrics"]
    )


def official_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of how well observed traffic matches the official figures."""
    return airports.summarise_official_coverage(official_rank_check(spark, data_dir))


def active_notices(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return NOTAMs active at ``now`` (default: latest notice time)."""
    views = Views.over(spark, data_dir)
    as_of = now or views.raw.clock("notice_reports")
    return airports.filter_active_notices(views.warehouse["fact_notams"], as_of)


def route_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with traffic and coordinates, ranking the busiest for display on the map."""
    tables = Views.over(spark, data_dir).warehouse
    return network.build_route_network(
        tables["dim_route"], tables["fact_flights"], tables["dim_airport"]
    )


def network_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's reachable airport count and shortest path lengths on flown routes."""
    return network.network_reach(_flights(spark, data_dir))


def airspace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise live aircraft by class, emitter, source, type, operator and altitude band."""
    views = Views.over(spark, data_dir)
    return airspace.summarise_airspace(
        Positions(views.lookups).complete(views.live_aircraft)
    )


def position_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate live aircraft positions to a common timestamp."""
    return airspace.extrapolate_positions(Views.over(spark, data_dir).live_aircraft)


def live_map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live aircraft positions with only the columns and precision the map needs."""
    return airspace.select_map_positions(Views.over(spark, data_dir).live_aircraft)


def live_aircraft_profiles(
    spark: SparkSession, data_dir: str, addresses: Iterable[str] | None = None
) -> DataFrame:
    """Return type, operator, class, route and CO2 rate for all or the given live aircraft."""
    views = Views.over(spark, data_dir)
    live_aircraft = airspace.look_up(views.live_aircraft, "icao24", addresses)
    return airspace.build_aircraft_profiles(
        live_aircraft, views.lookups, views.silver["airports"]
    )


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the position history into tracks with distances and CO2 emissions."""
    raw = RawZone(spark, data_dir)
    return tracks.flight_tracks(
        raw.table("position_reports"), raw.table("aircraft_types")
    )


def aircraft_search(
    spark: SparkSession, data_dir: str, terms: Iterable[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Search the latest record per aircraft for each term, ranking matches newest first."""
    latest_positions = LatestPositions().current(
        RawZone(spark, data_dir).table("position_reports")
    )
    return airspace.search(latest_positions, terms)


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft and callsigns, per day and overall."""
    return airspace.estimate_distinct_aircraft(
        RawZone(spark, data_dir).table("position_reports")
    )


def fleet_emissions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and mean hourly emissions of the monitored aircraft types."""
    return airspace.summarise_emissions(
        Views.over(spark, data_dir).marts["emission_factors"]
    )


def insight_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's nine headline insights."""
    views = Views.over(spark, data_dir)
    views.warehouse.compute("fact_flights")
    views.warehouse.compute("real_flights")
    return insights.insight_stories(views.warehouse, views.marts, views.live_aircraft)


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical flights and weather, then score the last week's flights for delay risk."""
    views = Views.over(spark, data_dir)
    views.warehouse.compute("fact_flights")
    examples = features(views.warehouse["fact_flights"], views.warehouse["weather"])
    return train_and_score(
        examples, views.raw.now("flight_reports"), new_scratch_path(spark)
    )


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Views.over(spark, data_dir).warehouse["fact_flights"]


def _load_flight_weather(views: Views) -> DataFrame:
    flights = views.warehouse["fact_flights"].select(
        "flight_id",
        "departure_icao",
        "arrival_icao",
        "scheduled_departure",
        "status",
        "delay_minutes",
    )
    return weather.join_departure_weather(flights, views.silver["weather"])
