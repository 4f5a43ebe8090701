"""Scheduled pipeline that loads bus messages through every layer into the serving copies."""

from collections import ChainMap
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from flightmarts.bronze.drain import BusArchive
from flightmarts.enrichment.emissions import add_fuel_rates
from flightmarts.enrichment.lookups import AircraftLookups
from flightmarts.marts.daily_sums import DailySums
from flightmarts.marts.gold import refresh_gold
from flightmarts.plans.steps import run_steps
from flightmarts.quality.audit import Audit, Outcomes, RawReports, any_failed
from flightmarts.quality.gate import RULES
from flightmarts.quality.report import Layers, write_quality_report
from flightmarts.serving.copy import ServingCopy
from flightmarts.serving.mirrors import Target, publish_lake
from flightmarts.session import map_concurrently
from flightmarts.silver.airports import Airports
from flightmarts.silver.flights import Flights
from flightmarts.silver.notices import Notices
from flightmarts.silver.positions import Positions
from flightmarts.silver.published import OfficialPassengers
from flightmarts.silver.side_sources import SIDE_SOURCES
from flightmarts.silver.store import SilverStore
from flightmarts.silver.weather import Forecasts, Weather
from flightmarts.sources.bus import decode_messages
from flightmarts.sources.raw import RawZone
from flightmarts.storage.files import utc_now
from flightmarts.storage.lake import Lake
from flightmarts.streaming.live_state import filter_live_positions
from flightmarts.warehouse.dimensions import with_specifications
from flightmarts.warehouse.star import refresh_warehouse

# Datasets that bypass the message bus, with the raw tables that serve as their Bronze layer.
OFF_BUS_DATASETS = {
    "airports": (Airports(), "airport_records"),
    "notams": (Notices(), "notice_reports"),
    "official_passengers": (OfficialPassengers(), "official_passengers"),
}


class LakeCycle(Lake):
    """Lake pipeline at ``path`` that ingests bus messages and slowly changing raw tables.

    Every step reads the previous step's persisted output and is idempotent, so an interrupted
    run can simply restart from the beginning. Results are published to the primary serving copy
    and any ``mirrors``. Failed quality checks are only reported, unless a copy is ``strict``.
    """

    def __init__(
        self,
        raw: RawZone,
        path: str,
        strict: bool = False,
        mirrors: Sequence[Target] = (),
    ):
        super().__init__(raw.spark, path)
        self._raw = raw
        self.bronze = BusArchive(self.spark, path)
        self.silver = SilverStore(self.spark, path)
        self.sums = DailySums(self)
        self.audit = Audit(self.spark, f"{path}/audit")
        self.serving = ServingCopy(self.spark, f"{path}/serving")
        self._targets = [Target("primary", self.serving.path, strict=strict), *mirrors]

    def run(
        self, messages: DataFrame | None = None, now: datetime | None = None
    ) -> dict[str, Any]:
        """Run one cycle and return its report.

        ``messages`` is the message bus stream and defaults to the raw ``bus_messages`` table.
        """
        now, outcomes = now or utc_now(), {}
        if messages is None:
            messages = self._raw.stream("bus_messages")

        def run_checks() -> Outcomes:
            raw_reports = {name: self._raw_reports(name) for name in RULES}
            outcomes.update(
                self.audit.run({**self.warehouse, **self.gold}, raw_reports)
            )
            return outcomes

        steps = {
            "bronze": lambda: {"batches": self.bronze.drain(messages)},
            "silver": self.load_silver,
            "warehouse": lambda: self.load_warehouse(now),
            "gold": self.build_marts,
            "quality": self.report_quality,
            "checks": run_checks,
            "publish": lambda: self.publish(now, outcomes),
        }
        return run_steps(steps, self.run_reports)

    def load_silver(self) -> list[str]:
        """Merge new Bronze data into Silver for every dataset."""
        positions = Positions(AircraftLookups.from_registers(self._raw))
        bus_datasets = {
            dataset.name: dataset
            for dataset in (Flights(), Weather(), Forecasts(), positions)
        }

        def load_dataset(name: str) -> None:
            if name in OFF_BUS_DATASETS:
                dataset, raw_table = OFF_BUS_DATASETS[name]
                self.silver.load_new(self._raw.stream(raw_table), dataset)
            elif name in SIDE_SOURCES:
                self.silver.load_new(self.bronze.stream(name), SIDE_SOURCES[name])
            else:
                self.silver.load_new(
                    decode_messages(self.bronze.stream(name), name), bus_datasets[name]
                )

        return sorted(
            map_concurrently(
                self.spark,
                [*bus_datasets, *SIDE_SOURCES, *OFF_BUS_DATASETS],
                load_dataset,
            )
        )

    def load_warehouse(self, now: datetime) -> list[str]:
        """Enrich the sparse fleet records from the bus, then load Silver changes into the warehouse."""
        silver = self.silver_tables
        enriched_tables = {
            "aircraft": with_specifications(
                silver["aircraft"], self._raw.table("aircraft_types")
            ),
            "emissions": add_fuel_rates(silver["emissions"]),
        }
        return refresh_warehouse(silver, self.warehouse, now, enriched_tables)

    def build_marts(self) -> list[str]:
        """Aggregate flights for changed days and rebuild the marts whose inputs have changed."""
        versions = self.silver_tables.versions() | self.warehouse.versions()
        tables = ChainMap(self.warehouse, self.silver_tables)
        return refresh_gold(tables, versions, self.gold, self.sums.refresh())

    def report_quality(self) -> dict[str, float | None]:
        """Write the quality report and return the pass rate per dataset."""

        def read_layers(name: str) -> Layers:
            # The lake's logs store each record once, so row counts can come from Parquet footers.
            archived_df = self.bronze.dataset(name).drop("seq")
            bronze_df = (
                self._raw.table(OFF_BUS_DATASETS[name][1])
                if name in OFF_BUS_DATASETS
                else archived_df
            )
            quarantine_df = self.silver.quarantine(name).read(
                "quarantine_reason string"
            )
            return Layers(bronze_df, self.silver_tables[name], quarantine_df)

        datasets = map_concurrently(self.spark, self.silver_tables, read_layers)
        metrics_df = write_quality_report(self.spark, datasets, self.quality_path)
        return {row.dataset: row.pass_rate for row in metrics_df.collect()}

    def publish(self, now: datetime, outcomes: Outcomes) -> dict[str, Any]:
        """Attempt to publish the audited data to every serving copy and return each result."""
        live_positions = filter_live_positions(self.silver_tables["positions"])
        checks_failed = any_failed(outcomes)
        return publish_lake(
            self,
            live_positions,
            self._targets,
            now,
            checks_failed,
            self.sums.by("status"),
        )

    def _raw_reports(self, name: str) -> RawReports:
        return RawReports(
            self.bronze.stream(name),
            lambda days: decode_messages(self.bronze.dataset(name, days), name),
        )
