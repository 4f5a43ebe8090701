"""Landing and curated zone queries over a raw folder. Jobs write to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.curated import reports
from flightmarts.curated.domains import DOMAINS, FLIGHT_DOMAINS
from flightmarts.curated.landing import export_recent
from flightmarts.curated.zone import (
    DAILY_TRAFFIC_TABLE,
    curate,
    curated_table,
    daily_traffic,
    union_curated_tables,
    run_curation,
)
from flightmarts.session import map_concurrently
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import new_scratch_path


def landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last six hours of every domain into a landing zone."""
    return export_recent(RawZone(spark, data_dir), new_scratch_path(spark))


def curated_zone_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all five domains and return row counts per table and date partition."""
    tables = run_curation(spark, data_dir, new_scratch_path(spark))
    tables.pop(DAILY_TRAFFIC_TABLE, None)
    dates = union_curated_tables(
        {name: df.select("partition_date") for name, df in tables.items()}
    )
    return dates.groupBy("curated_table", "partition_date").agg(
        F.count("*").alias("row_count")
    )


def curated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and write movements and schedules, deduplicated by callsign, airport pair and day."""
    tables = _curate_domains(spark, data_dir, *FLIGHT_DOMAINS)
    path = new_scratch_path(spark)
    stored = map_concurrently(
        spark,
        tables,
        lambda name: curated_table(spark, path, name).overwrite_dates(tables[name]),
    )
    return union_curated_tables(stored).select(
        "curated_table",
        "callsign",
        "departure_icao",
        "arrival_icao",
        "partition_date",
        "flight_id",
        "scheduled_departure",
        "status",
        "delay_minutes",
        "collected_at",
        "seq",
    )


def curated_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate curated flights by day and write the result."""
    traffic = daily_traffic(
        union_curated_tables(_curate_domains(spark, data_dir, *FLIGHT_DOMAINS))
    )
    return curated_table(
        spark, new_scratch_path(spark), DAILY_TRAFFIC_TABLE
    ).overwrite_dates(traffic)


def curated_airport_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 busiest and the 20 most delayed airports."""
    return reports.rank_airports(
        *_curate_domains(spark, data_dir, "movements", "schedules").values()
    )


def weather_day_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by all weather reported at the departure airport on the same day."""
    return reports.weather_day_delays(
        *_curate_domains(spark, data_dir, "schedules", "weather").values()
    )


def official_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare official monthly passenger counts with the departures observed in that month."""
    official, movements = _curate_domains(
        spark, data_dir, "official", "movements"
    ).values()
    return reports.official_vs_observed(official, movements)


def _curate_domains(
    spark: SparkSession, data_dir: str, *domains: str
) -> dict[str, DataFrame]:
    raw = RawZone(spark, data_dir)
    return {
        DOMAINS[name].curated_table: curate(name, raw.table(DOMAINS[name].raw_table))
        for name in domains
    }
