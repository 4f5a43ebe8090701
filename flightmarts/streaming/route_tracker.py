"""Streaming live map that uses route history to infer destinations of cruising aircraft."""

from pyspark.sql import DataFrame, SparkSession

from flightmarts.enrichment.lookups import AircraftLookups
from flightmarts.enrichment.positions import enrich_positions
from flightmarts.enrichment.routes import resolve_routes
from flightmarts.functions.text import first_word, normalise_code
from flightmarts.session import run_concurrently
from flightmarts.storage.table import Table
from flightmarts.streaming.job import StreamJob
from flightmarts.streaming.live_state import LivePositions
from flightmarts.streaming.route_memory import RouteMemory


class RouteTracker(StreamJob):
    """Updates route history and live positions per micro-batch, then rebuilds the map table.

    Route history is retained after an aircraft expires. Only the origin-destination pairs of
    active callsigns are read from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookups: AircraftLookups,
        airports: DataFrame,
    ):
        super().__init__(spark, path)
        self._lookups = lookups
        self._airports = airports
        self._memory = RouteMemory(spark, f"{path}/memory", airports)
        self._positions = LivePositions(spark, f"{path}/positions")
        self._map = Table(spark, f"{path}/map")

    def store(self, batch_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self._memory.store(self._memory.prepare(batch_df)),
            lambda: self._positions.store(self._positions.prepare(batch_df)),
        )
        live_df = self._positions.result()
        route_pairs_df = self._memory.pairs_of(
            live_df.select(normalise_code("callsign").alias("callsign"))
        )
        enriched_df = resolve_routes(
            enrich_positions(live_df, self._lookups, self._airports), route_pairs_df
        )
        self._map.replace(
            enriched_df.select(
                "icao24",
                "callsign",
                "latitude",
                "longitude",
                "collected_at",
                "seq",
                "route_origin",
                "route_destination",
                "route",
                "route_source",
                "operator_name",
                "type_name",
                first_word("type_name").alias("manufacturer"),
                "aircraft_class",
                "co2_kg_per_hour",
            )
        )

    def result(self) -> DataFrame:
        return self._map.read()
