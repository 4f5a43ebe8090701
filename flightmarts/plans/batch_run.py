"""Batch jobs that load raw provider responses through Bronze and Silver into dimensions and marts."""

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from flightmarts.marts.airports import official_traffic
from flightmarts.marts.daily_sums import DailySums
from flightmarts.marts.gold import plan_mart
from flightmarts.marts.punctuality import quality_trends
from flightmarts.marts.weather import weather_impact_asof
from flightmarts.operators.conform import conform_to_schema, union_all
from flightmarts.plans.batch_sources import (
    ARRIVAL_ORDER_DDL,
    SOURCES,
    DownloadedAirports,
    SnapshotAirports,
)
from flightmarts.plans.steps import run_steps
from flightmarts.plans.views import Views
from flightmarts.providers.responses import filter_by_feeds
from flightmarts.quality.audit import Audit, Outcomes, RawReports, any_failed
from flightmarts.quality.gate import RULES
from flightmarts.quality.report import Layers, write_quality_report
from flightmarts.session import map_concurrently
from flightmarts.silver.store import SilverStore
from flightmarts.sources.raw import RawZone, stream_files
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.lake import Lake
from flightmarts.streaming.runner import run_batches
from flightmarts.warehouse.star import refresh_warehouse

DAILY_REPORT = "quality_trends"

OVERVIEW_SCHEMA = """
    table_name string, subject string, event_at timestamp_ntz, destination string, airline string,
    measure double, flight_count bigint
"""


class BatchRun(Lake):
    """Batch pipeline at ``path`` that builds the daily punctuality report from flight responses.

    Runs are incremental and every step is idempotent. Failed quality checks are only reported,
    unless ``strict`` is set, in which case they block mart updates until a later run passes.
    """

    sources = ("flights",)
    star_tables = ("fact_flights", "dim_airline")

    def __init__(self, raw: RawZone, path: str, strict: bool = False):
        super().__init__(raw.spark, path)
        self._raw = raw
        self._strict = strict
        self.silver = SilverStore(self.spark, path)
        self.audit = Audit(self.spark, f"{path}/audit")

    def run(self) -> dict[str, Any]:
        """Run all steps and return the run report."""
        outcomes = {}

        def run_checks() -> Outcomes:
            raw_reports = {
                name: self._raw_reports(name) for name in RULES if name in self.sources
            }
            outcomes.update(self.audit.run(self._tested_tables(), raw_reports))
            return outcomes

        def publish_marts() -> dict[str, int] | str:
            return (
                "blocked"
                if self._strict and any_failed(outcomes)
                else self.store_marts()
            )

        steps = {
            "bronze": self.land_records,
            "silver": self.load_silver,
            "warehouse": self.load_warehouse,
            "checks": run_checks,
            "gold": publish_marts,
            "quality": self.report_quality,
        }
        return run_steps(steps, self.run_reports)

    def bronze(self, source: str) -> AppendLog:
        """Return the Bronze log that holds a source's normalised records."""
        return AppendLog(self.spark, f"{self.path}/bronze/{source}")

    def land_records(self) -> dict[str, int]:
        """Normalise new responses into Bronze and return the batch count per source."""
        views = Views(self._raw)

        def ingest_source(name: str) -> int:
            def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
                self.bronze(name).add(SOURCES[name].records(batch_df, views))

            responses = filter_by_feeds(
                self._raw.stream("provider_payloads"), *SOURCES[name].feeds
            )
            return run_batches(
                responses, f"{self.path}/progress/landing/{name}", write_batch
            )

        return map_concurrently(self.spark, self.sources, ingest_source)

    def load_silver(self) -> dict[str, int]:
        """Merge new Bronze files into Silver and return the row count per table."""

        def load_source(name: str) -> int:
            bronze_stream = self._raw_reports(name).arrivals
            return self.silver.load_new(bronze_stream, SOURCES[name].dataset).count()

        return map_concurrently(self.spark, self.sources, load_source)

    def load_warehouse(self) -> list[str]:
        """Refresh the star schema tables whose sources have changed."""
        return refresh_warehouse(
            self.silver_tables, self.warehouse, names=self.star_tables
        )

    def store_marts(self) -> dict[str, int]:
        """Overwrite the marts and return their row counts."""
        builders = self._marts()
        return map_concurrently(
            self.spark,
            builders,
            lambda name: self.gold.table(name).replace(builders[name]()).count(),
        )

    def report_quality(self) -> dict[str, float | None]:
        """Write the quality report and return the pass rate per dataset."""

        def read_layers(name: str) -> Layers:
            bronze_df = self.bronze(name).read(ARRIVAL_ORDER_DDL).drop("seq")
            quarantine_df = self.silver.quarantine(name).read(
                "quarantine_reason string"
            )
            return Layers(bronze_df, self.silver_tables[name], quarantine_df)

        datasets = map_concurrently(self.spark, self.sources, read_layers)
        metrics_df = write_quality_report(self.spark, datasets, self.quality_path)
        return {row.dataset: row.pass_rate for row in metrics_df.collect()}

    def _raw_reports(self, source: str) -> RawReports:
        bronze_log = self.bronze(source)
        schema = SOURCES[source].schema
        bronze_stream = stream_files(self.spark, f"{bronze_log.path}/*.parquet", schema)
        return RawReports(bronze_stream, partial(bronze_log.read_days, schema))

    def _tested_tables(self) -> dict[str, DataFrame]:
        return dict(self.warehouse)

    def _marts(self) -> dict[str, Callable[[], DataFrame]]:
        """Return mart builders by name. The daily report deduplicates flights across providers."""
        return {
            DAILY_REPORT: lambda: quality_trends(DailySums(self).refresh().by("hour"))
        }


class FullBatchRun(BatchRun):
    """Batch pipeline that adds weather, forecasts, NOTAMs, fuel, passengers, airports and routes."""

    sources = tuple(SOURCES)
    star_tables = (
        *BatchRun.star_tables,
        "dim_airport",
        "dim_route",
        "dim_fuel",
        "fact_notams",
    )

    def load_silver(self) -> dict[str, int]:
        counts = super().load_silver()
        snapshot_df = self.silver.load_new(
            self._raw.stream("airport_records"), SnapshotAirports()
        )
        downloaded_df = self.silver_tables[DownloadedAirports.name].drop("seq")
        airports = union_all(
            [snapshot_df, downloaded_df.join(snapshot_df, "airport_icao", "left_anti")]
        )
        return counts | {
            "airports": self.silver_tables.table("airports").replace(airports).count()
        }

    def load_warehouse(self) -> list[str]:
        # The fact table's seq is a collector log offset, which NOTAMs parsed from responses lack.
        overrides = {"notams": self.silver_tables["notams"].drop("seq")}
        return refresh_warehouse(
            self.silver_tables,
            self.warehouse,
            completed=overrides,
            names=self.star_tables,
        )

    def overview(self) -> DataFrame:
        """Union the six main tables, with a subject and a primary measure for each row."""
        silver, gold = self.silver_tables, self.gold
        timestamp_renames = {"observed_at": "event_at", "valid_at": "event_at"}
        tables = {
            "silver_weather": (silver["weather"], "station_icao", "temperature_c"),
            "silver_forecasts": (
                silver["weather_forecast"],
                "station_icao",
                "temperature_c",
            ),
            "silver_airports": (silver["airports"], "airport_icao", "latitude_deg"),
            "dim_route": (self.warehouse["dim_route"], "origin", "distance_km"),
            "official_traffic": (
                gold["official_traffic"],
                "airport_icao",
                "passengers_12m",
            ),
            "weather_impact_asof": (
                gold["weather_impact_asof"],
                "weather_condition",
                "avg_delay_minutes",
            ),
        }
        labelled_dfs = (
            df.withColumnsRenamed(timestamp_renames).selectExpr(
                "*",
                f"'{name}' AS table_name",
                f"{subject} AS subject",
                f"{measure} AS measure",
            )
            for name, (df, subject, measure) in tables.items()
        )
        return union_all(conform_to_schema(df, OVERVIEW_SCHEMA) for df in labelled_dfs)

    def _tested_tables(self) -> dict[str, DataFrame]:
        return super()._tested_tables() | {"weather": self.silver_tables["weather"]}

    def _marts(self) -> dict[str, Callable[[], DataFrame]]:
        silver = self.silver_tables
        airports = self.warehouse["dim_airport"]
        flights = silver["flights"]
        return super()._marts() | {
            "official_traffic": lambda: official_traffic(
                silver["official_passengers"], airports
            ),
            "weather_impact_asof": lambda: weather_impact_asof(
                flights, silver["weather"]
            ),
            "notice_summary": lambda: plan_mart("notice_summary", self.warehouse),
            "fuel_price_series": lambda: plan_mart("fuel_price_series", self.warehouse),
        }
