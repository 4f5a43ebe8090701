"""Streaming job that turns provider responses into live position state and published messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.enrichment.lookups import AircraftLookups
from flightmarts.enrichment.positions import enrich_positions
from flightmarts.functions.times import MICROSECOND_TIMESTAMP_FORMAT
from flightmarts.operators.conform import to_schema
from flightmarts.operators.dedup import keep_first
from flightmarts.providers.positions import parse_position_sightings
from flightmarts.providers.responses import filter_by_feeds
from flightmarts.session import run_concurrently
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Table
from flightmarts.streaming.job import StreamJob
from flightmarts.streaming.positions import sample_window

MESSAGE_SCHEMA = """
    icao24 string, window_start timestamp_ntz, collected_at timestamp_ntz, data_source string,
    callsign string, registration string, aircraft_type string, category string, latitude double,
    longitude double, altitude double, velocity double, heading double, vertical_rate double,
    on_ground boolean, squawk string, operator_name string, aircraft_class string,
    co2_kg_per_hour double, co2_estimated boolean, phase string, route string
"""

_JSON_OPTIONS = {"timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT}
_DEDUP_KEY = ("key", "window_start")


class LiveCollector(StreamJob):
    """Deduplicates positions from both providers, then enriches and publishes them.

    Messages are stored like a compacted topic: JSON values keyed by ``icao24``, keeping the latest
    per five-minute window. ``forward`` (e.g. a Kafka writer) receives each batch at least once.
    Precedence is persisted so that a poll split across two batches deduplicates consistently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookups: AircraftLookups,
        airports: DataFrame,
        forward: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(spark, path)
        self._lookups = lookups
        self._airports = airports
        self._forward = forward
        self._live = Table(spark, f"{path}/live")
        self._published = Table(spark, f"{path}/published", cluster_by="window_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_by_feeds(stream, "adsb", "states")

    def store(self, batch_df: DataFrame) -> None:
        positions = parse_position_sightings(batch_df).withColumn(
            "window_start", sample_window()
        )
        deduplicated_df = keep_first(
            positions, ["icao24", "window_start"], _preference_order()
        )
        reports = truncate_lineage(
            enrich_positions(deduplicated_df, self._lookups, self._airports).select(
                *to_schema(MESSAGE_SCHEMA).names, "precedence"
            )
        )
        run_concurrently(
            self.spark, lambda: self._keep_live(reports), lambda: self._publish(reports)
        )

    def result(self) -> DataFrame:
        """Return the published reports, parsed from JSON."""
        report = F.from_json("value", MESSAGE_SCHEMA, _JSON_OPTIONS)
        return self._published.read().select(F.inline(F.array(report)))

    def live_state(self) -> DataFrame:
        """Return the latest enriched position for each aircraft."""
        return self._live.read().drop("window_start", "precedence")

    def _keep_live(self, reports: DataFrame) -> None:
        self._live.merge(
            keep_first(reports, ["icao24"], _preference_order()),
            ["icao24"],
            _preference_order(),
        )

    def _publish(self, reports: DataFrame) -> None:
        value = F.to_json(F.struct(*reports.drop("precedence").columns), _JSON_OPTIONS)
        messages = reports.select(
            F.col("icao24").alias("key"),
            value.alias("value"),
            "window_start",
            "collected_at",
            "precedence",
        )
        self._published.merge(messages, _DEDUP_KEY, _preference_order())
        if self._forward:
            self._forward(
                self._published.read_keys(messages, _DEDUP_KEY).select("key", "value")
            )


def _preference_order() -> list[Column]:
    return [F.desc("collected_at"), F.desc("precedence")]
