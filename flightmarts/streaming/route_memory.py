"""Incremental route learning from the position stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.enrichment.legs import LEG_INPUT_COLUMNS, estimate_legs
from flightmarts.enrichment.routes import (
    ANCHOR_TTL_HOURS,
    SIGHTING_COLUMNS,
    count_route_pairs,
    sightings,
    sessionise_sightings,
)
from flightmarts.functions.times import to_utc_date, hours
from flightmarts.operators.dedup import drop_exact_duplicates
from flightmarts.operators.joins import broadcast_if_small, collect_distinct_dates
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Table
from flightmarts.streaming.job import StreamJob


class RouteMemory(StreamJob):
    """Stores each sighting with the route pair it completed, and daily pair counts per callsign.

    A late sighting can split or invalidate later pairs that were already counted. Its callsign is
    therefore re-sessionised from the start of the session (``stay``) containing the sighting, and
    the daily counts are recomputed from the sighting's date onward.
    """

    def __init__(self, spark: SparkSession, path: str, airports: DataFrame):
        super().__init__(spark, path)
        self._airports = airports
        self._traced = Table(spark, f"{path}/sightings", cluster_by="collected_at")
        self._daily = Table(spark, f"{path}/daily_pairs")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", "collected_at", "callsign", *LEG_INPUT_COLUMNS)

    def store(self, batch_df: DataFrame) -> None:
        new_df = drop_exact_duplicates(
            sightings(estimate_legs(batch_df, self._airports))
        )
        if self._traced.version() is None:
            self._daily.replace(
                _aggregate_daily_pairs(
                    self._traced.replace(sessionise_sightings(new_df))
                )
            )
            return
        new_df = truncate_lineage(new_df)
        changes_df = _get_earliest_per_callsign(new_df, F.col("collected_at"))
        sessionised_df = sessionise_sightings(
            drop_exact_duplicates(new_df.unionByName(self._context(changes_df)))
        )
        self._traced.upsert(_from(sessionised_df, changes_df), ["collected_at", "seq"])
        day_starts_df = changes_df.withColumn(
            "since", to_utc_date("since").cast("timestamp_ntz")
        )
        recomputed_df = _aggregate_daily_pairs(self._stored_from(day_starts_df))
        existing_df = self._daily.read_keys(
            changes_df, ["callsign"], recomputed_df.schema
        )
        unchanged_df = existing_df.join(changes_df, "callsign").where(
            F.col("day") < to_utc_date("since")
        )
        daily_counts_df = unchanged_df.select(*recomputed_df.columns).unionByName(
            recomputed_df
        )
        self._daily.upsert(daily_counts_df, ["callsign"], withdrawn=changes_df)

    def result(self) -> DataFrame:
        return _aggregate_pair_totals(self._daily.read())

    def pairs_of(self, callsigns_df: DataFrame) -> DataFrame:
        """Return the rows of ``result`` for the given callsigns."""
        return _aggregate_pair_totals(self._daily.read_keys(callsigns_df, ["callsign"]))

    def _context(self, changes_df: DataFrame) -> DataFrame:
        """Read the sightings of all sessions within the anchor TTL before a change, or later."""
        lookback_df = changes_df.withColumn(
            "since", F.col("since") - hours(ANCHOR_TTL_HOURS)
        )
        session_starts_df = _get_earliest_per_callsign(
            self._stored_from(lookback_df), F.col("stay.collected_at")
        )
        return self._stored_from(session_starts_df).select(*SIGHTING_COLUMNS)

    def _stored_from(self, start_times_df: DataFrame) -> DataFrame:
        start_date = min(collect_distinct_dates(start_times_df, "since"), default=None)
        return _from(self._traced.read_since(start_date), start_times_df)


def _aggregate_daily_pairs(sessionised_df: DataFrame) -> DataFrame:
    return count_route_pairs(sessionised_df, to_utc_date("collected_at").alias("day"))


def _aggregate_pair_totals(daily_counts_df: DataFrame) -> DataFrame:
    first_seen = F.min(F.struct("first_seen_at", "first_seq"))
    return daily_counts_df.groupBy("callsign", "origin", "destination").agg(
        F.sum("times_seen").alias("times_seen"),
        first_seen["first_seen_at"].alias("first_seen_at"),
        first_seen["first_seq"].alias("first_seq"),
    )


def _get_earliest_per_callsign(df: DataFrame, timestamp_col: Column) -> DataFrame:
    """Return the earliest timestamp for each callsign as ``since``."""
    return broadcast_if_small(
        df.groupBy("callsign").agg(F.min(timestamp_col).alias("since"))
    )


def _from(df: DataFrame, start_times_df: DataFrame) -> DataFrame:
    """Return the rows at or after ``since`` for each callsign in ``start_times_df``."""
    return (
        df.join(start_times_df, "callsign")
        .where("collected_at >= since")
        .select(*df.columns)
    )
