"""Silver jobs that load a raw data directory into a new workspace and return the stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.enrichment.lookups import AircraftLookups
from flightmarts.operators.conform import union_all
from flightmarts.session import map_concurrently
from flightmarts.silver.airports import (
    AIRPORT_CHILDREN,
    Airports,
    normalize_child_table,
)
from flightmarts.silver.dataset import Dataset
from flightmarts.silver.flights import Flights
from flightmarts.silver.notices import Notices
from flightmarts.silver.positions import LatestPositions, Positions
from flightmarts.silver.published import Routes
from flightmarts.silver.side_sources import SIDE_SOURCES
from flightmarts.silver.store import SilverStore
from flightmarts.silver.weather import Forecasts, Weather
from flightmarts.sources.bus import decode_messages, route_messages
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import new_scratch_path


def silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and deduplicate flight reports."""
    return _load(RawZone(spark, data_dir).stream("flight_reports"), Flights())


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and deduplicate weather observations, and return the core measurements."""
    weather_df = _load(RawZone(spark, data_dir).stream("weather_reports"), Weather())
    return weather_df.drop("dewpoint_c", "wind_dir_deg", "gust_kt", "raw_metar")


def silver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest valid position per aircraft, with its class and CO2 emission rate."""
    raw = RawZone(spark, data_dir)
    return _load(
        raw.stream("position_reports"), Positions(AircraftLookups.from_registers(raw))
    )


def silver_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate airport snapshots to one current record per airport."""
    return _load(RawZone(spark, data_dir).stream("airport_records"), Airports())


def silver_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify NOTAMs and keep the latest version of each."""
    return _load(RawZone(spark, data_dir).stream("notice_reports"), Notices())


def silver_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest forecast from the message bus per station and valid time."""
    messages_df = route_messages(
        RawZone(spark, data_dir).stream("bus_messages"), [Forecasts.name]
    )
    return _load(decode_messages(messages_df, Forecasts.name), Forecasts())


def silver_airport_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest runways, frequencies, navaids and stations into four tables; return their union."""
    records_df = RawZone(spark, data_dir).stream("airport_records")
    store = SilverStore(spark, new_scratch_path(spark))
    tables = store.load_new_together(records_df, "airport_children", AIRPORT_CHILDREN)
    return union_all(normalize_child_table(name, df) for name, df in tables.items())


def silver_side_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the six smaller message bus datasets, and return their union."""
    raw = RawZone(spark, data_dir)
    store = SilverStore(spark, new_scratch_path(spark))

    def load_source(name: str) -> DataFrame:
        messages_df = route_messages(raw.stream("bus_messages"), [name])
        return store.load_new(messages_df, SIDE_SOURCES[name]).select(
            "record_id", F.lit(name).alias("dataset"), "payload", "collected_at", "seq"
        )

    return union_all(map_concurrently(spark, SIDE_SOURCES, load_source).values())


def quarantine_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid rows of five raw tables, and list them with their reasons."""
    raw = RawZone(spark, data_dir)
    store = SilverStore(spark, new_scratch_path(spark))
    datasets = {
        "flight_reports": Flights(),
        "weather_reports": Weather(),
        "position_reports": LatestPositions(),
        "route_records": Routes(),
        "notice_reports": Notices(),
    }

    def quarantine_invalid_rows(table: str) -> DataFrame:
        dataset = datasets[table]
        store.reject(raw.table(table), dataset)
        quarantined_df = store.quarantine(dataset.name).read(
            "seq bigint, quarantine_reason string, collected_at timestamp_ntz"
        )
        return quarantined_df.select(F.lit(dataset.name).alias("dataset"), "*")

    return union_all(
        map_concurrently(spark, datasets, quarantine_invalid_rows).values()
    )


def _load(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    spark = bronze_df.sparkSession
    return SilverStore(spark, new_scratch_path(spark)).load_new(bronze_df, dataset)
