"""Message bus monitoring: volume and freshness per dataset."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmarts.functions.times import to_utc_date, seconds_between
from flightmarts.operators.joins import collect_distinct_dates
from flightmarts.session import run_concurrently
from flightmarts.sources.bus import with_dataset
from flightmarts.storage.append_log import AppendLog
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Table
from flightmarts.streaming.job import StreamJob
from flightmarts.streaming.live_state import POSITION_MAX_AGE_SECONDS


class FeedHealth(StreamJob):
    """Tracks exact message and distinct key counts. The status is ok while positions are fresh.

    Skipped messages belong to no dataset, but still advance the event time used to measure age.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._seen = AppendLog(
            spark, f"{path}/seen", date_column="day", partition_by=["day"]
        )
        self._days = Table(spark, f"{path}/days")
        self._keys = Table(spark, f"{path}/keys")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        day = to_utc_date("collected_at").alias("day")
        return with_dataset(stream_df).select(
            "seq", "dataset", "msg_key", "collected_at", day
        )

    def store(self, batch_df: DataFrame) -> None:
        messages_df = truncate_lineage(batch_df)
        run_concurrently(
            self.spark,
            lambda: self._recount_days(messages_df),
            lambda: self._add_keys(messages_df),
        )

    def result(self) -> DataFrame:
        totals_df = (
            self._days.read()
            .groupBy("dataset")
            .agg(
                F.sum("messages").alias("messages"),
                F.max("updated_at").alias("updated_at"),
            )
        )
        key_counts_df = (
            self._keys.read()
            .groupBy("dataset")
            .agg(F.count("*").alias("distinct_keys"))
        )
        global_window = Window.partitionBy()
        age = seconds_between("updated_at", F.max("updated_at").over(global_window))
        is_live = (F.col("dataset") == "positions") & (
            F.col("age_seconds") <= POSITION_MAX_AGE_SECONDS
        )
        status = F.when(F.bool_or(is_live).over(global_window), "ok").otherwise(
            "degraded"
        )
        return (
            totals_df.join(key_counts_df, "dataset", "left")
            .fillna(0, ["distinct_keys"])
            .select(
                "dataset",
                "messages",
                "distinct_keys",
                "updated_at",
                age.alias("age_seconds"),
            )
            .withColumn("feed_status", status)
            .where(F.col("dataset").isNotNull())
        )

    def _recount_days(self, messages_df: DataFrame) -> None:
        """Recompute counts for the batch's dates. Unlike incrementing them, this is idempotent."""
        entries_df = messages_df.drop("msg_key")
        self._seen.add(entries_df)
        daily_counts_df = (
            self._seen.read_days(
                entries_df.schema, collect_distinct_dates(entries_df, "day")
            )
            .groupBy("dataset", "day")
            .agg(
                F.count("*").alias("messages"),
                F.max("collected_at").alias("updated_at"),
            )
        )
        self._days.upsert(daily_counts_df, ["dataset", "day"])

    def _add_keys(self, messages_df: DataFrame) -> None:
        keys_df = messages_df.select("dataset", "msg_key").dropna()
        self._keys.add_unseen(keys_df, keys_df.columns)
