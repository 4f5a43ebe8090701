"""Parse observations and forecasts from the weather providers, in metric units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import with_pushdown_barrier
from flightmarts.functions.json_values import (
    as_array,
    as_number,
    as_numeric,
    as_struct,
    as_text,
    as_whole_number,
    has_value,
    parse_object,
)
from flightmarts.functions.numbers import parse_plain_decimal
from flightmarts.functions.text import lookup_label, non_empty
from flightmarts.functions.times import (
    from_epoch_seconds,
    hours,
    parse_minute_time,
    parse_utc,
)
from flightmarts.providers.responses import (
    explode_items,
    explode_objects,
    filter_by_feeds,
)
from flightmarts.sources.code_lists import CodeLists

METRES_PER_SECOND_PER_KNOT = 0.514444
METRES_PER_MILE = 1609.344

METAR_TEXTS = ("icaoId", "reportTime", "lat", "fltCat", "cover")
METAR_NUMBERS = ("obsTime", "temp", "wspd", "altim", "visib")
FORECAST_FIELDS = (
    "time",
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "weather_code",
)

# Window of hourly forecasts to keep, in hours before and after the collection time.
FORECAST_HOURS_BACK = 1
FORECAST_HOURS_AHEAD = 24


def observations(payloads: DataFrame) -> DataFrame:
    """Union airport METAR reports and city readings into a common schema."""
    return _parse_airport_reports(payloads).unionByName(_parse_city_readings(payloads))


def forecasts(payloads: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Parse each response's current reading (``item_no`` -1) and forecasts up to a day ahead."""
    parsed = with_pushdown_barrier(parse_object("body", values=["current", "hourly"]))
    documents = filter_by_feeds(payloads, "forecast").withColumn("document", parsed)

    current = F.col("document.current")
    has_current = F.size(current.try_cast("map<string,variant>")) > 0
    hourly_arrays = (
        F.coalesce(as_array(_at("document.hourly", f"$.{name}")), F.array()).alias(name)
        for name in FORECAST_FIELDS
    )
    entries = F.concat(
        F.array(F.when(has_current, as_struct(current, FORECAST_FIELDS))),
        F.arrays_zip(*hourly_arrays),
    )
    readings = (
        explode_items(documents, entries)
        .where("item IS NOT NULL")
        .withColumn("valid_at", parse_minute_time(as_text("item.time")))
    )
    is_forecast = F.col("item_no") > 0
    collected_at = F.col("collected_at")
    is_in_window = F.col("valid_at").between(
        collected_at - hours(FORECAST_HOURS_BACK),
        collected_at + hours(FORECAST_HOURS_AHEAD),
    )
    weather_code = as_whole_number("item.weather_code")
    condition = lookup_label(
        weather_code.cast("string"), code_lists.meanings("weather_code")
    )
    return readings.where(~is_forecast | is_in_window).select(
        "payload_id",
        (F.col("item_no") - 1).alias("item_no"),
        F.col("subject").alias("station_icao"),
        "valid_at",
        is_forecast.alias("is_forecast"),
        as_number("item.temperature_2m").alias("temperature_c"),
        as_number("item.precipitation").alias("precipitation_mm"),
        as_number("item.wind_speed_10m").alias("wind_speed_ms"),
        weather_code.alias("weather_code"),
        F.coalesce(condition, F.lit("Unknown")).alias("weather_condition"),
        "collected_at",
    )


def _parse_airport_reports(payloads: DataFrame) -> DataFrame:
    station = F.col("item.icaoId")
    report_time = F.col("item.reportTime")
    observed_at = F.when(report_time != "", parse_utc(report_time)).otherwise(
        from_epoch_seconds(as_numeric("item.obsTime"))
    )
    # "6+" means at least six miles.
    min_visibility_miles = parse_plain_decimal(
        F.translate(as_text("item.visib"), "+", "")
    )
    visibility_miles = F.coalesce(min_visibility_miles, as_number("item.visib"))
    condition = F.coalesce(non_empty("item.fltCat"), F.col("item.cover"))
    reports = explode_objects(
        filter_by_feeds(payloads, "metar"), None, METAR_TEXTS, METAR_NUMBERS
    )
    return reports.where((station != "") & has_value("item.lat")).select(
        "payload_id",
        "item_no",
        F.col("feed").alias("data_source"),
        station.alias("station_icao"),
        observed_at.alias("observed_at"),
        as_numeric("item.temp").alias("temperature_c"),
        F.lit(None).cast("double").alias("humidity_pct"),
        as_numeric("item.altim").alias("pressure_hpa"),
        F.bround(as_numeric("item.wspd") * METRES_PER_SECOND_PER_KNOT, 2).alias(
            "wind_speed_ms"
        ),
        F.rint(visibility_miles * METRES_PER_MILE).alias("visibility_m"),
        condition.alias("weather_condition"),
        "collected_at",
    )


def _parse_city_readings(payloads: DataFrame) -> DataFrame:
    parsed = parse_object(
        "body", values=["dt", "visibility", "main", "wind", "weather"]
    )
    readings = filter_by_feeds(payloads, "city_weather").withColumn(
        "item", with_pushdown_barrier(parsed)
    )
    return readings.where(has_value("item.dt")).select(
        "payload_id",
        F.lit(0).alias("item_no"),
        F.col("feed").alias("data_source"),
        F.col("subject").alias("station_icao"),
        from_epoch_seconds(as_numeric("item.dt")).alias("observed_at"),
        as_numeric(_at("item.main", "$.temp")).alias("temperature_c"),
        as_numeric(_at("item.main", "$.humidity")).alias("humidity_pct"),
        as_numeric(_at("item.main", "$.pressure")).alias("pressure_hpa"),
        as_numeric(_at("item.wind", "$.speed")).alias("wind_speed_ms"),
        as_numeric("item.visibility").alias("visibility_m"),
        as_text(_at("item.weather", "$[0].main")).alias("weather_condition"),
        "collected_at",
    )


def _at(column: str, json_path: str) -> Column:
    return F.try_variant_get(column, json_path, "variant")
