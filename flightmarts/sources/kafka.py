"""Kafka source and sink for the message bus. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.functions.times import session_tz_to_utc

TOPICS = ("positions", "flights", "weather", "fuel", "reference")

_MAX_TOPICS = 16
_MAX_PARTITIONS = 4096


def read_bus(
    spark: SparkSession, options: Mapping[str, str], topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Read ``topics`` as a stream of bus messages. ``options`` sets the brokers and credentials."""
    read_options = {
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        **options,
    }
    return to_bus_messages(
        spark.readStream.format("kafka").options(**read_options).load(), topics
    )


def to_bus_messages(kafka_df: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Convert Kafka records to the ``bus_messages`` schema.

    ``seq`` combines offset, topic and partition, so it is unique, stable across replays and
    increasing within a key. To preserve this, add new topics only at the end of ``topics``.
    """
    if len(topics) > _MAX_TOPICS:
        raise ValueError(f"sequence numbers have room for {_MAX_TOPICS} topics")
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic")) - 1
    partition = F.when(
        F.col("partition") < _MAX_PARTITIONS, F.col("partition")
    ).otherwise(
        F.raise_error(f"sequence numbers have room for {_MAX_PARTITIONS} partitions")
    )
    return kafka_df.select(
        (
            (F.col("offset") * _MAX_TOPICS + topic_index) * _MAX_PARTITIONS + partition
        ).alias("seq"),
        session_tz_to_utc("timestamp").alias("collected_at"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def write_bus(messages: DataFrame, options: Mapping[str, str], topic: str) -> None:
    """Write the ``key`` and ``value`` columns to a Kafka topic."""
    messages.select("key", "value").write.format("kafka").options(
        **options, topic=topic
    ).save()
