"""Hourly departure delays per airport, updated incrementally as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.functions.delays import cancelled_count, is_late
from flightmarts.functions.times import hour_start
from flightmarts.operators.dedup import keep_first
from flightmarts.operators.joins import (
    collect_distinct_dates,
    null_safe_semi_join,
    null_safe_anti_join,
)
from flightmarts.silver.flights import Flights
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Table
from flightmarts.streaming.job import StreamJob
from flightmarts.warehouse import facts

BOARD_KEY_COLUMNS = ("departure_icao", "departure_hour")


def aggregate_hourly_delays(flights_df: DataFrame) -> DataFrame:
    """Aggregate flight counts and delays by departure airport and ``departure_hour``."""
    return (
        flights_df.dropna(subset=BOARD_KEY_COLUMNS)
        .groupBy(*BOARD_KEY_COLUMNS)
        .agg(
            F.count("*").alias("flights"),
            cancelled_count().alias("cancelled_flights"),
            F.count_if(is_late()).alias("delayed_flights"),
            F.avg("delay_minutes").alias("avg_delay_minutes"),
        )
    )


class DelayBoard(StreamJob):
    """Stores each flight's preferred version and recomputes only the groups a batch affects.

    A correction can move a flight to another airport or hour, so its previous group is
    recomputed too.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._rules = Flights()
        self._flights = Table(spark, f"{path}/flights", cluster_by="filed_at")
        self._board = Table(spark, f"{path}/board", cluster_by="departure_hour")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(self._rules.is_valid())

    def store(self, batch_df: DataFrame) -> None:
        flights_df = facts.flights(self._rules.current(batch_df)).select(
            "flight_id",
            "departure_icao",
            "arrival_icao",
            "status",
            "delay_minutes",
            hour_start("scheduled_departure").alias("departure_hour"),
            F.coalesce("scheduled_departure", "collected_at").alias("filed_at"),
            "collected_at",
            "seq",
        )
        updates_df = truncate_lineage(flights_df)
        if self._flights.version() is None:
            self._board.replace(aggregate_hourly_delays(updates_df))
            self._flights.replace(updates_df)
        else:
            self._correct(updates_df)

    def result(self) -> DataFrame:
        return self._board.read()

    def _correct(self, updates_df: DataFrame) -> None:
        keys = self._rules.keys
        previous_df = truncate_lineage(self._flights.read_keys(updates_df, keys))
        current_df = truncate_lineage(
            keep_first(previous_df.unionByName(updates_df), keys, self._rules.prefer())
        )
        affected_groups_df = (
            previous_df.unionByName(current_df)
            .select(*BOARD_KEY_COLUMNS)
            .dropna()
            .distinct()
        )
        candidates_df = self._flights.read_days(
            collect_distinct_dates(affected_groups_df, "departure_hour")
        )
        existing_df = null_safe_semi_join(
            candidates_df, affected_groups_df, BOARD_KEY_COLUMNS
        )
        merged_df = null_safe_anti_join(existing_df, current_df, keys).unionByName(
            current_df
        )
        # Write the board first: until the flights are committed, a replayed batch can still find
        # the groups that their previous versions belonged to.
        self._board.upsert(
            aggregate_hourly_delays(merged_df),
            BOARD_KEY_COLUMNS,
            withdrawn=affected_groups_df,
        )
        self._flights.upsert(current_df, keys)
