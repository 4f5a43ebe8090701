"""Bronze jobs that read a raw folder and write to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmarts.bronze.drain import BusArchive
from flightmarts.sources.raw import RawZone
from flightmarts.storage.scratch import new_scratch_path


def bus_drain_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message bus into one Bronze dataset per record type."""
    archive = BusArchive(spark, new_scratch_path(spark))
    archive.drain(RawZone(spark, data_dir).stream("bus_messages"))
    return archive.read().select(
        "seq", "topic", "dataset", "ingestion_date", "payload", "collected_at"
    )
