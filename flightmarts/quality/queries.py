"""Data quality queries over a raw data directory. Results are written to a new scratch path."""

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightmarts.operators.conform import union_all
from flightmarts.plans.views import Views
from flightmarts.quality.constraints import check_constraints
from flightmarts.quality.freshness import freshness
from flightmarts.quality.gate import validate_batches
from flightmarts.quality.report import Layers, write_quality_report
from flightmarts.session import map_concurrently
from flightmarts.silver.airports import Airports
from flightmarts.silver.flights import Flights
from flightmarts.silver.side_sources import SIDE_SOURCES
from flightmarts.silver.weather import Weather
from flightmarts.sources.raw import RawZone
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.scratch import new_scratch_path
from flightmarts.storage.table import create_scratch_zone


def quality_report(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Report row counts by layer, pass rate and freshness, per dataset and overall."""
    views = Views.over(spark, data_dir)
    sources = (
        (Airports(), views.raw.table("airport_records")),
        (Flights(), views.raw.table("flight_reports")),
        (Weather(), views.raw.table("weather_reports")),
        (SIDE_SOURCES["holidays"], views.messages("holidays")),
        (SIDE_SOURCES["fuel"], views.messages("fuel")),
    )
    datasets = {
        dataset.name: Layers(bronze, dataset.current(bronze), dataset.rejected(bronze))
        for dataset, bronze in sources
    }
    return write_quality_report(spark, datasets, path or new_scratch_path(spark))


def constraint_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse's uniqueness, not-null, accepted-value, foreign key and range checks."""
    views = Views.over(spark, data_dir)
    views.warehouse.compute("fact_flights", "weather", "dim_airport", "dim_airline")
    tables = ChainMap(views.warehouse, views.marts)
    return check_constraints(tables, create_scratch_zone(spark).table("violations"))


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate and pass/fail result of each daily weather and flight batch."""
    raw = RawZone(spark, data_dir)
    scratch_path = new_scratch_path(spark)
    table_names = {"weather": "weather_reports", "flights": "flight_reports"}

    def validate(dataset: str) -> DataFrame:
        violation_log = AppendLog(spark, f"{scratch_path}/{dataset}")
        return validate_batches(dataset, raw.table(table_names[dataset]), violation_log)

    return union_all(map_concurrently(spark, table_names, validate).values())


def data_freshness(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return flight and weather freshness as of ``now`` (default: the latest report time)."""
    views = Views.over(spark, data_dir)
    tables = {name: views.warehouse[name] for name in ("fact_flights", "weather")}
    return freshness(
        tables, now or views.raw.clock("flight_reports", "weather_reports")
    )
