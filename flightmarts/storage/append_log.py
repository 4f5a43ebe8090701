"""An append-only table that deduplicates redelivered records."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmarts.functions.times import MICROSECOND_TIMESTAMP_FORMAT, to_utc_date
from flightmarts.operators.conform import create_empty_df, to_schema
from flightmarts.operators.dealing import DayPartitioner
from flightmarts.operators.dedup import drop_exact_duplicates
from flightmarts.operators.joins import collect_distinct_dates
from flightmarts.storage.files import Folder
from flightmarts.storage.table import COMPRESSION

_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class AppendLog:
    """A log of immutable files containing records keyed by ``seq``.

    Incoming rows are deduplicated against the stored files. This is exact for arbitrarily late
    data, avoids an unbounded state store, and makes a partially written batch safe to replay.
    The log stores the date of ``collected_at`` as ``date_column``. Duplicates share the same
    date, so only stored rows for the dates in the batch are checked.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        date_column: str = "collected_date",
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self._spark = spark
        self.path = path
        self._date_column = date_column
        self._partition_by = list(partition_by)
        self._format = file_format

    def exists(self) -> bool:
        """Return whether the log has ever been written to."""
        return Folder(self._spark, self.path).exists()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all records using ``schema``. The result is empty before the first write."""
        schema = to_schema(schema)
        if not self.exists():
            return create_empty_df(self._spark, schema)
        return self._spark.read.load(self.path, self._format, schema).select(
            *schema.names
        )

    def read_days(self, schema: StructType | str, dates: Sequence[date]) -> DataFrame:
        """Read records for ``dates``, listing only those partitions if partitioned by date."""
        schema = to_schema(schema)
        if self._date_column not in self._partition_by:
            log_df = self.read(StructType(list(schema)).add(self._date_column, "date"))
            return log_df.where(F.col(self._date_column).isin(list(dates))).select(
                *schema.names
            )
        partition_paths = self._folders_of(dates)
        if not partition_paths:
            return create_empty_df(self._spark, schema)
        pruned_df = self._spark.read.load(
            partition_paths, self._format, schema, basePath=self.path
        )
        return pruned_df.select(*schema.names)

    def unseen(self, batch_df: DataFrame, *, by_day: bool = False) -> DataFrame:
        """Return the deduplicated rows that are not already in the log.

        With ``by_day``, the deduplication shuffle also partitions the rows by day for ``append``.
        """

        def exclude_existing(df: DataFrame) -> DataFrame:
            if not self.exists():
                return df
            existing_df = self.read_days(
                batch_df.select("seq").schema,
                collect_distinct_dates(batch_df, "collected_at"),
            )
            return df.join(existing_df, "seq", "left_anti").select(*batch_df.columns)

        if by_day:
            partitioner = DayPartitioner.of(
                batch_df, "collected_at", ["seq", "collected_at"]
            )
            return partitioner.deduplicate(
                exclude_existing(batch_df), lambda df, _keys: drop_exact_duplicates(df)
            )
        return exclude_existing(drop_exact_duplicates(batch_df))

    def append(self, df: DataFrame, *, by_day: bool = False) -> None:
        """Append rows that are known to be new.

        Set ``by_day`` to skip rebalancing when the rows are already partitioned by day.
        """
        df = df.withColumn(self._date_column, to_utc_date("collected_at"))
        if self._partition_by and not by_day:
            df = df.hint("rebalance", *self._partition_by)
        options = {
            "compression": COMPRESSION if self._format == "parquet" else "none",
            "timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT,
            # With the default attempt ID, a commit would also publish files staged by a killed job.
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31),
        }
        with _unsorted_writes(df.sparkSession) if by_day else nullcontext():
            df.write.save(
                self.path, self._format, "append", self._partition_by, **options
            )

    def add(self, df: DataFrame) -> None:
        """Deduplicate the rows and append those not already in the log."""
        self.append(self.unseen(df))

    def _folders_of(self, dates: Sequence[date]) -> list[str]:
        parents = [Folder(self._spark, self.path)]
        for _ in range(self._partition_by.index(self._date_column)):
            paths = [
                f"{parent.path}/{name}" for parent in parents for name in parent.names()
            ]
            parents = [Folder(self._spark, path) for path in paths]
        names = [f"{self._date_column}={day}" for day in dates]
        return [
            f"{parent.path}/{name}"
            for parent in parents
            for name in names
            if parent.exists(name)
        ]


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers so that tasks writing a single partition skip the sort.

    The setting is session-wide while the context is active. Each stream has its own session.
    """
    previous_value = spark.conf.get(_CONCURRENT_WRITERS_SETTING)
    spark.conf.set(_CONCURRENT_WRITERS_SETTING, max(int(previous_value), 2))
    try:
        yield
    finally:
        spark.conf.set(_CONCURRENT_WRITERS_SETTING, previous_value)
