"""State for the live map and live flight list: the latest unexpired report per key."""

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.functions.times import (
    TimestampLike,
    hours,
    to_timestamp_column,
    seconds,
    seconds_between,
)
from flightmarts.operators.dedup import keep_latest
from flightmarts.silver.positions import LatestPositions
from flightmarts.storage.table import Table
from flightmarts.streaming.job import StreamJob

POSITION_MAX_AGE_SECONDS = 120

FLIGHT_MAX_AGE_HOURS = 12
FLIGHT_LIST_SIZE = 20_000
FLIGHT_LIST_COLUMNS = (
    "flight_id",
    "callsign",
    "departure_icao",
    "arrival_icao",
    "status",
    "delay_minutes",
    "data_source",
    "collected_at",
    "seq",
)


def live_aircraft(reports_df: DataFrame, now: TimestampLike) -> DataFrame:
    """Return each aircraft's latest valid report from the last two minutes, with its age.

    An aircraft is live if and only if it has a fresh report, so stale reports are filtered out
    before the shuffle.
    """
    is_fresh = F.col("collected_at") >= to_timestamp_column(now) - seconds(
        POSITION_MAX_AGE_SECONDS
    )
    latest_df = LatestPositions().current(reports_df.where(is_fresh))
    return latest_df.withColumn(
        "age_seconds", seconds_between("collected_at", to_timestamp_column(now))
    )


def filter_live_positions(positions_df: DataFrame) -> DataFrame:
    """Filter the latest positions to those still live as of the maximum ``collected_at``."""
    cutoff = positions_df.agg(
        F.max("collected_at") - seconds(POSITION_MAX_AGE_SECONDS)
    ).scalar()
    return positions_df.where(F.col("collected_at") >= cutoff)


def live_flights(
    reports_df: DataFrame, now: TimestampLike, size: int = FLIGHT_LIST_SIZE
) -> DataFrame:
    """Return the latest raw report for the ``size`` most recent flights of the last twelve hours."""
    is_fresh = F.col("collected_at") >= to_timestamp_column(now) - hours(
        FLIGHT_MAX_AGE_HOURS
    )
    latest_df = keep_latest(
        reports_df.where(is_fresh & (F.col("flight_id") != "")), ["flight_id"]
    )
    return latest_df.orderBy(F.desc("collected_at"), "flight_id").limit(size)


class LiveState(StreamJob):
    """Expires state relative to the maximum event time seen, including that of invalid reports.

    This high-water mark never decreases, so evicted rows cannot become live again and only live
    rows are stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._state = Table(spark, f"{path}/state")

    @abstractmethod
    def live(self, reports_df: DataFrame, now: datetime | None) -> DataFrame:
        """Return the reports that are live as of ``now``."""

    def store(self, batch_df: DataFrame) -> None:
        timestamps = (self._clock(), batch_df.agg(F.max("collected_at")).first()[0])
        now = max(filter(None, timestamps), default=None)
        reports_df = (
            self._state.read(batch_df.schema)
            .select(*batch_df.columns)
            .unionByName(batch_df)
        )
        self._state.replace(
            self.live(reports_df, now), notes={"now": now and now.isoformat()}
        )

    def result(self) -> DataFrame:
        return self._state.read()

    def _clock(self) -> datetime | None:
        version = self._state.version()
        timestamp = version and version.notes["now"]
        return timestamp and datetime.fromisoformat(timestamp)


class LivePositions(LiveState):
    """Incrementally maintains ``live_aircraft`` from the stream of position reports."""

    def live(self, reports_df: DataFrame, now: datetime | None) -> DataFrame:
        return live_aircraft(reports_df, now)


class LiveFlights(LiveState):
    """Incrementally maintains ``live_flights`` from the stream of flight reports."""

    def __init__(self, spark: SparkSession, path: str, size: int = FLIGHT_LIST_SIZE):
        super().__init__(spark, path)
        self._size = size

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*FLIGHT_LIST_COLUMNS)

    def live(self, reports_df: DataFrame, now: datetime | None) -> DataFrame:
        return live_flights(reports_df, now, self._size)
