"""Lazy views of every layer over the raw tables, for queries that need no persisted state.

Spark optimises the whole plan, so column pruning and predicate pushdown apply across layers.
"""

from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from flightmarts.enrichment.emissions import emission_factors
from flightmarts.enrichment.lookups import AircraftLookups
from flightmarts.marts.flights import real_flights
from flightmarts.marts.gold import MARTS, plan_mart
from flightmarts.session import map_concurrently
from flightmarts.silver.airports import Airports
from flightmarts.silver.flights import Flights
from flightmarts.silver.notices import Notices
from flightmarts.silver.positions import Positions, is_valid_position
from flightmarts.silver.published import OfficialPassengers, Routes
from flightmarts.silver.side_sources import SIDE_SOURCES
from flightmarts.silver.weather import Forecasts, Weather
from flightmarts.sources.bus import decode_messages, route_messages
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.streaming.live_state import live_aircraft
from flightmarts.warehouse import facts
from flightmarts.warehouse.dimensions import fleet
from flightmarts.warehouse.star import TABLES, plan_table


class LazyTables(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames, each built on first access."""

    def __init__(
        self, spark: SparkSession, planners: Mapping[str, Callable[[], DataFrame]]
    ):
        self._spark = spark
        self._planners = planners
        self._planned: dict[str, DataFrame] = {}

    def compute(self, *names: str) -> None:
        """Materialise the named tables so that subsequent plans reuse the results."""
        self._planned.update(
            map_concurrently(
                self._spark, names, lambda name: truncate_lineage(self[name])
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._planned:
            self._planned[name] = self._planners[name]()
        return self._planned[name]

    def __contains__(self, name: object) -> bool:
        return name in self._planners

    def __iter__(self) -> Iterator[str]:
        return iter(self._planners)

    def __len__(self) -> int:
        return len(self._planners)


class Views:
    """The ``silver``, ``warehouse`` and ``marts`` tables derived from a raw zone."""

    def __init__(self, raw: RawZone):
        self.raw = raw

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create views over the raw tables in ``data_dir``."""
        return cls(RawZone(spark, data_dir))

    @cached_property
    def lookups(self) -> AircraftLookups:
        """Static lookup tables for position enrichment."""
        return AircraftLookups.from_registers(self.raw)

    @cached_property
    def silver(self) -> LazyTables:
        """The cleaned, current records of each dataset."""
        read_raw = self.raw.table
        from_tables = {
            "flights": lambda: Flights().current(read_raw("flight_reports")),
            "weather": lambda: Weather().current(read_raw("weather_reports")),
            "positions": lambda: Positions(self.lookups).current(
                read_raw("position_reports")
            ),
            "airports": lambda: Airports().current(read_raw("airport_records")),
            "routes": lambda: Routes().current(read_raw("route_records")),
            "notams": lambda: Notices().current(read_raw("notice_reports")),
            "official_passengers": lambda: OfficialPassengers().current(
                read_raw("official_passengers")
            ),
            "aircraft": lambda: fleet(read_raw("aircraft_types")),
            "emissions": lambda: emission_factors(read_raw("aircraft_types")),
        }
        from_bus = {
            "weather_forecast": self._forecasts,
            "weather_taf": partial(self._side_source, "weather_taf"),
            "holidays": partial(self._side_source, "holidays"),
            "fuel": partial(self._side_source, "fuel"),
        }
        return LazyTables(self.raw.spark, from_tables | from_bus)

    @cached_property
    def warehouse_sources(self) -> Mapping[str, DataFrame]:
        """Silver inputs to the warehouse, with positions (the largest) limited to the last hour."""
        overrides = LazyTables(self.raw.spark, {"positions": self._recent_positions})
        return ChainMap(overrides, self.silver)

    @cached_property
    def warehouse(self) -> LazyTables:
        """The star schema tables, plus two additional mart inputs."""
        star_planners = {name: partial(self._star_table, name) for name in TABLES}
        extra_planners = {
            "real_flights": lambda: real_flights(self.warehouse["fact_flights"]),
            "official_passengers": lambda: self.silver["official_passengers"],
        }
        return LazyTables(self.raw.spark, star_planners | extra_planners)

    @cached_property
    def marts(self) -> LazyTables:
        """The Gold marts."""
        planners = {name: partial(plan_mart, name, self.warehouse) for name in MARTS}
        return LazyTables(self.raw.spark, planners)

    @cached_property
    def live_aircraft(self) -> DataFrame:
        """Live aircraft state as of the latest position report."""
        return live_aircraft(
            self.raw.table("position_reports"), self.raw.now("position_reports")
        )

    def messages(self, dataset: str) -> DataFrame:
        """Return the bus messages for a dataset, including duplicates."""
        return route_messages(self.raw.table("bus_messages"), [dataset])

    def _recent_positions(self) -> DataFrame:
        reports = self.raw.table("position_reports").where(is_valid_position())
        return truncate_lineage(
            Positions(self.lookups).current(facts.filter_last_hour(reports))
        )

    def _forecasts(self) -> DataFrame:
        return Forecasts().current(
            decode_messages(self.messages(Forecasts.name), Forecasts.name)
        )

    def _side_source(self, name: str) -> DataFrame:
        return SIDE_SOURCES[name].current(self.messages(name))

    def _star_table(self, name: str) -> DataFrame:
        now = self.raw.clock("flight_reports") if name == "dim_date" else None
        return plan_table(self.raw.spark, name, self.warehouse_sources, now)
