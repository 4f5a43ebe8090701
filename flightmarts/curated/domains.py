"""Configuration for the five data domains in the landing and curated zones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.silver.flights import TIME_COLUMNS

_FLIGHT_KEY = ("callsign", "departure_icao", "arrival_icao", "partition_date")


@dataclass(frozen=True)
class DomainConfig:
    """Source table and curation settings for a domain."""

    raw_table: str
    curated_table: str
    business_key: tuple[str, ...]
    time_columns: tuple[str, ...] = ()
    data_source: str | None = None

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter by ``data_source`` if it is set, since two providers may share a raw table."""
        return (
            df.where(F.col("data_source") == self.data_source)
            if self.data_source
            else df
        )


DOMAINS = {
    "positions": DomainConfig(
        "position_reports",
        "fact_positions",
        ("icao24", "collected_at", "partition_date"),
    ),
    "movements": DomainConfig(
        "flight_reports", "fact_flights", _FLIGHT_KEY, TIME_COLUMNS, "movement"
    ),
    "schedules": DomainConfig(
        "flight_reports", "fact_schedules", _FLIGHT_KEY, TIME_COLUMNS, "schedule"
    ),
    "weather": DomainConfig(
        "weather_reports", "weather", ("station_icao", "observed_at"), ("observed_at",)
    ),
    "official": DomainConfig(
        "official_passengers", "fact_airport_official", ("airport_icao", "report_month")
    ),
}

FLIGHT_DOMAINS = ("movements", "schedules")
