"""Weather station analytics: latest observations, forecasts and gap filling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.enrichment.legs import airports_to_sites
from flightmarts.functions.columns import first_matching_label
from flightmarts.functions.text import non_empty
from flightmarts.functions.times import from_epoch_seconds, hour_start, hours, parse_utc
from flightmarts.operators.dedup import keep_first, latest_first_order
from flightmarts.operators.ranking import arg_max, arg_min
from flightmarts.operators.spatial import find_neighbours_within
from flightmarts.silver.airports import filter_valid_coordinates
from flightmarts.storage.scratch import truncate_lineage

FILL_RADIUS_KM = 150
FILL_HOURS = 3


def get_latest_observations(weather: DataFrame) -> DataFrame:
    """Return the latest observation for each station, regardless of age."""
    return keep_first(weather, ["station_icao"], [F.desc("observed_at")])


def summarise_weather(weather: DataFrame) -> DataFrame:
    """Aggregate the latest weather by flight category; the grand total has a null category."""
    category = F.coalesce("flight_category", F.lit("unknown"))
    return (
        get_latest_observations(weather)
        .withColumn("flight_category", category)
        .rollup("flight_category")
        .agg(
            F.count("*").alias("stations"),
            F.avg("temperature_c").alias("avg_temperature_c"),
            F.avg("wind_speed_ms").alias("avg_wind_speed_ms"),
            F.max("wind_speed_ms").alias("max_wind_speed_ms"),
            arg_max("station_icao", "wind_speed_ms").alias("windiest_station"),
            arg_max("station_icao", "temperature_c").alias("warmest_station"),
            arg_min("station_icao", "temperature_c").alias("coldest_station"),
        )
    )


def build_forecast_board(forecasts: DataFrame, airports: DataFrame) -> DataFrame:
    """Return current conditions and the hourly forecast, one row per airport with coordinates.

    Silver holds one row per station and hour, so the forecast array grows with the time range,
    not the polling frequency. A station with no observation falls back to its latest forecast.
    """
    geolocated_airports = airports.dropna(
        subset=["latitude_deg", "longitude_deg"]
    ).select(
        F.col("airport_icao").alias("station_icao"),
        F.coalesce(non_empty("airport_name"), "airport_icao").alias("airport_name"),
    )
    conditions = F.struct(
        F.col("valid_at").alias("current_at"),
        "temperature_c",
        "wind_speed_ms",
        "weather_code",
    )
    priority = F.struct(F.col("is_forecast").eqNullSafe(False), "valid_at")
    hourly_forecast = F.when(
        F.col("is_forecast"), F.struct("valid_at", "temperature_c", "precipitation_mm")
    )
    return (
        forecasts.join(geolocated_airports, "station_icao")
        .groupBy("station_icao", "airport_name")
        .agg(
            F.max_by(conditions, priority).alias("current"),
            F.sort_array(F.collect_list(hourly_forecast)).alias("hourly"),
        )
        .select("station_icao", "airport_name", "current.*", "hourly")
    )


def get_latest_terminal_forecasts(terminal_forecasts: DataFrame) -> DataFrame:
    """Return each station's most recently issued terminal forecast, with UTC timestamps."""
    with_issued_at = terminal_forecasts.withColumn("issued_at", parse_utc("issue_time"))
    latest_first = [F.desc_nulls_last("issued_at"), *latest_first_order()]
    return keep_first(with_issued_at, ["station_icao"], latest_first).select(
        "station_icao",
        "issued_at",
        from_epoch_seconds("valid_from").alias("valid_from"),
        from_epoch_seconds("valid_to").alias("valid_to"),
        "raw_taf",
    )


def fill_weather_gaps(
    fact_flights: DataFrame, weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the latest reading at or near the airport for each airport-hour with departures.

    Flights and observations are first reduced to one row per airport and hour. Only hours with
    no reading from the airport's own station are then joined to neighbouring stations.
    """
    sites = truncate_lineage(airports_to_sites(filter_valid_coordinates(airports)))
    departure_hours = (
        fact_flights.select(
            F.col("departure_icao").alias("site"),
            hour_start("scheduled_departure").alias("hour"),
        )
        .dropna()
        .distinct()
        .join(sites, "site", "left_semi")
    )
    readings = truncate_lineage(_resample_readings_hourly(weather))
    own_readings = truncate_lineage(
        departure_hours.join(readings, ["site", "hour"], "left")
    )
    nearest_first = F.when(
        F.col("reading").isNotNull(), F.struct("distance_km", "neighbour")
    )
    neighbour_readings = (
        own_readings.where("reading IS NULL")
        .select("site", "hour")
        .join(find_neighbours_within(sites, FILL_RADIUS_KM), "site", "left")
        .join(
            readings.withColumnRenamed("site", "neighbour"),
            ["neighbour", "hour"],
            "left",
        )
        .groupBy("site", "hour")
        .agg(F.min_by("reading", nearest_first).alias("reading"))
    )
    station = F.col("reading.station_icao")
    fill_kind_rules = [("missing", station.isNull()), ("own", station == F.col("site"))]
    return (
        own_readings.where("reading IS NOT NULL")
        .unionByName(neighbour_readings)
        .select(
            F.col("site").alias("airport_icao"),
            F.col("hour").alias("hour_start"),
            first_matching_label(fill_kind_rules, otherwise="neighbour").alias(
                "fill_kind"
            ),
            "reading.*",
        )
    )


def _resample_readings_hourly(weather: DataFrame) -> DataFrame:
    """Forward-fill the ``reading`` per station (``site``) and ``hour``, up to ``FILL_HOURS``."""
    observed_at = F.col("observed_at")
    floor_hour = hour_start("observed_at")
    ceil_hour = F.when(floor_hour == observed_at, floor_hour).otherwise(
        floor_hour + hours(1)
    )
    keys = ["station_icao", "hour"]
    latest_first = [F.desc("observed_at")]
    latest_per_hour = keep_first(
        weather.withColumn("hour", ceil_hour), keys, latest_first
    )
    hours_to_fill = F.array(
        *(F.col("hour") + hours(offset) for offset in range(FILL_HOURS + 1))
    )
    forward_filled = latest_per_hour.withColumn("hour", F.explode(hours_to_fill)).where(
        F.col("hour") <= observed_at + hours(FILL_HOURS)
    )
    reading = F.struct(
        "station_icao", "observed_at", "temperature_c", "weather_condition"
    )
    return keep_first(forward_filled, keys, latest_first).select(
        F.col("station_icao").alias("site"), "hour", reading.alias("reading")
    )
