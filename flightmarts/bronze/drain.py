"""Ingest the message bus into one Bronze dataset per record type."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.session import run_concurrently
from flightmarts.sources.bus import route_messages
from flightmarts.sources.raw import stream_files
from flightmarts.sources.schemas import RAW_TABLE_SCHEMAS
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.files import Folder
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.streaming.runner import run_batches

MESSAGE_SCHEMA = RAW_TABLE_SCHEMAS["bus_messages"]


class BusArchive:
    """Bronze layer of the lake at ``path``, storing each message once as Parquet and JSON Lines.

    Both copies use the layout ``bronze/<format>/dataset=<name>/ingestion_date=<date>``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._progress = f"{path}/progress/bronze"
        self._attempts = Folder(spark, f"{self._progress}/attempts")
        self._parquet, self._lines = (
            AppendLog(
                spark,
                f"{path}/bronze/{file_format}",
                date_column="ingestion_date",
                partition_by=("dataset", "ingestion_date"),
                file_format=file_format,
            )
            for file_format in ("parquet", "json")
        )

    def drain(self, messages: DataFrame) -> int:
        """Ingest all available messages since the last checkpoint and return the batch count."""
        return run_batches(messages, f"{self._progress}/stream", self._store)

    def read(self) -> DataFrame:
        """Read all stored messages."""
        stored = self._parquet.read(
            f"{MESSAGE_SCHEMA}, dataset string, ingestion_date date"
        )
        # Partition values cannot be empty, so an empty topic is read back as a null dataset.
        return stored.withColumn("dataset", F.coalesce("dataset", "topic"))

    def dataset(self, name: str, days: Sequence[date] | None = None) -> DataFrame:
        """Read one dataset's messages, optionally filtered to the given ingestion dates."""
        date_column = "ingestion_date"
        log = AppendLog(
            self._spark,
            self._folder_of(name),
            date_column=date_column,
            partition_by=[date_column],
        )
        return (
            log.read(MESSAGE_SCHEMA)
            if days is None
            else log.read_days(MESSAGE_SCHEMA, days)
        )

    def stream(self, name: str) -> DataFrame:
        """Read one dataset's messages as a stream, even if the dataset is still empty."""
        return stream_files(self._spark, f"{self._folder_of(name)}/*", MESSAGE_SCHEMA)

    def _folder_of(self, name: str) -> str:
        return f"{self._parquet.path}/dataset={name}"

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        routed = route_messages(batch)
        if self._attempts.exists(str(batch_id)):
            # An earlier attempt may have written to only one sink, so deduplicate against each.
            self._lines.add(routed)
            self._parquet.add(routed)
            return
        self._attempts.write_text(str(batch_id), "")
        new_messages = truncate_lineage(self._parquet.unseen(routed))
        run_concurrently(
            self._spark,
            lambda: self._lines.append(new_messages),
            lambda: self._parquet.append(new_messages),
        )
