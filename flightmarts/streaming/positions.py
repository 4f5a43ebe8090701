"""Streaming jobs for position reports: downsampling, enrichment and emergency alerts."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.enrichment.lookups import AircraftLookups
from flightmarts.enrichment.positions import enrich_positions
from flightmarts.functions.text import lookup_label, non_empty
from flightmarts.functions.times import to_utc_date, floor_time
from flightmarts.operators.conform import conform_to_schema
from flightmarts.operators.dedup import keep_latest, latest_first_order
from flightmarts.silver.positions import is_valid_position
from flightmarts.sources.schemas import RAW_TABLE_SCHEMAS
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.table import Table
from flightmarts.streaming.job import StreamJob

SAMPLE_MINUTES = 5

# The transponder codes that signal an emergency.
EMERGENCY_SQUAWKS = {
    "7500": "unlawful interference",
    "7600": "radio failure",
    "7700": "general emergency",
}

ALERT_SCHEMA = """
    seq bigint, icao24 string, display_name string, squawk string, alert string, latitude double,
    longitude double, collected_at timestamp_ntz
"""

ENRICHED_SCHEMA = f"""
    {RAW_TABLE_SCHEMAS["position_reports"]}, operator_name string, emitter_class string,
    aircraft_class string, fuel_burn_kg_per_hour double, co2_kg_per_hour double,
    co2_estimated boolean, phase string, route string, route_source string, report_date date
"""


def sample_window() -> Column:
    """Return the start of the five-minute window containing ``collected_at``."""
    return floor_time("collected_at", SAMPLE_MINUTES)


def emergency_alert() -> Column:
    """Return the emergency type from the squawk, falling back to ``emergency``; null if none."""
    declared_emergency = F.when(
        ~F.col("emergency").isin("", "none"), F.translate("emergency", "_", " ")
    )
    return F.coalesce(lookup_label("squawk", EMERGENCY_SQUAWKS), declared_emergency)


class PositionSampler(StreamJob):
    """Downsamples to the latest report per aircraft and five-minute window for the data lake."""

    KEYS = ("icao24", "window_start", "report_date")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._samples = Table(spark, f"{path}/samples", partition_by="report_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(F.col("icao24").isNotNull()).withColumns(
            {
                "window_start": sample_window(),
                "report_date": to_utc_date("collected_at"),
            }
        )

    def store(self, batch_df: DataFrame) -> None:
        self._samples.merge(
            keep_latest(batch_df, self.KEYS), self.KEYS, latest_first_order()
        )

    def result(self) -> DataFrame:
        return self._samples.read()


class PositionEnricher(StreamJob):
    """Stores each valid report once, enriched with aircraft class, CO2 rate and estimated leg."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookups: AircraftLookups,
        airports: DataFrame,
    ):
        super().__init__(spark, path)
        # Broadcast the lookup tables: they do not grow with traffic, and a shuffle join would
        # lose the date partitioning.
        self._lookups = replace(
            lookups,
            types=F.broadcast(lookups.types),
            operators=F.broadcast(lookups.operators),
            performance=F.broadcast(lookups.performance),
        )
        self._airports = F.broadcast(airports)
        self._log = AppendLog(
            spark,
            f"{path}/enriched",
            date_column="report_date",
            partition_by=["report_date"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_valid_position())

    def store(self, batch_df: DataFrame) -> None:
        new_df = self._log.unseen(batch_df, by_day=True)
        enriched_df = enrich_positions(new_df, self._lookups, self._airports)
        self._log.append(conform_to_schema(enriched_df, ENRICHED_SCHEMA), by_day=True)

    def result(self) -> DataFrame:
        return self._log.read(ENRICHED_SCHEMA)


class EmergencyAlerts(StreamJob):
    """Emits one alert per report that signals an emergency, even without a valid position."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._log = AppendLog(spark, f"{path}/alerts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        display_name = F.coalesce(non_empty("callsign"), "icao24")
        labelled_df = stream_df.withColumns(
            {"alert": emergency_alert(), "display_name": display_name}
        )
        return conform_to_schema(
            labelled_df.where(F.col("alert").isNotNull()), ALERT_SCHEMA
        )

    def store(self, batch_df: DataFrame) -> None:
        self._log.add(batch_df)

    def result(self) -> DataFrame:
        return self._log.read(ALERT_SCHEMA)
