"""Weather observations and forecasts: the latest record per station and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import with_pushdown_barrier
from flightmarts.functions.numbers import finite_or_null, parse_plain_decimal
from flightmarts.functions.times import parse_utc
from flightmarts.silver.dataset import Dataset

TEMPERATURE_RANGE_C = (-80, 60)


class _StationReadings(Dataset):
    """Readings keyed by station and parsed timestamp, regardless of its source format."""

    time_column: str
    quarantine_reason = "invalid station/timestamp or temperature outside [-80, 60]"

    def parse(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumn(
            "_time", with_pushdown_barrier(parse_utc(self.time_column))
        )

    def is_valid(self) -> Column:
        return (
            F.col("station_icao").isNotNull()
            & F.col("temperature_c").between(*TEMPERATURE_RANGE_C)
            & F.col("_time").isNotNull()
        )


class Weather(_StationReadings):
    """One observation per station and timestamp. Only the temperature is range-checked."""

    name = "weather"
    keys = ("station_icao", "observed_at")
    time_column = cluster_by = "observed_at"

    def clean(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.select(
            "station_icao",
            F.col("_time").alias("observed_at"),
            "temperature_c",
            finite_or_null("dewpoint_c").alias("dewpoint_c"),
            finite_or_null("humidity_pct").alias("humidity_pct"),
            finite_or_null("wind_speed_ms").alias("wind_speed_ms"),
            parse_plain_decimal("wind_dir_deg").alias("wind_dir_deg"),
            finite_or_null("gust_kt").alias("gust_kt"),
            finite_or_null(parse_plain_decimal("visibility_m")).alias("visibility_m"),
            finite_or_null("pressure_hpa").alias("pressure_hpa"),
            "weather_condition",
            "flight_category",
            "raw_metar",
            "data_source",
            "collected_at",
            "ingestion_date",
            "seq",
        )


class Forecasts(_StationReadings):
    """One record per station and valid time; a later reading supersedes the forecast."""

    name = "weather_forecast"
    keys = ("station_icao", "valid_at")
    time_column = cluster_by = "valid_at"

    def clean(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.select(
            "station_icao",
            F.col("_time").alias("valid_at"),
            "is_forecast",
            "temperature_c",
            "precipitation_mm",
            "wind_speed_ms",
            "weather_code",
            "collected_at",
            "seq",
        )
