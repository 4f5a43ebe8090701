"""Distinct aircraft counts per position source over time, used to detect source outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.functions.text import non_empty
from flightmarts.functions.times import hour_start
from flightmarts.storage.scratch import truncate_lineage
from flightmarts.storage.table import Table
from flightmarts.streaming.job import StreamJob

KEYS = ("data_source", "window_start")


class SourceCoverage(StreamJob):
    """Maintains a HyperLogLog sketch of distinct aircraft per source and hour.

    Sketches merge like sets, so late reports are always counted and duplicates have no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._hours = Table(spark, f"{path}/sketches")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "data_source",
            hour_start("collected_at").alias("window_start"),
            non_empty(F.upper(F.trim("icao24"))).alias("address"),
            "collected_at",
        )

    def store(self, batch_df: DataFrame) -> None:
        sketches_df = batch_df.groupBy(*KEYS).agg(
            F.hll_sketch_agg("address").alias("sketch"),
            F.max("collected_at").alias("last_report_at"),
        )
        sketches_df = truncate_lineage(sketches_df)
        merged_df = (
            sketches_df.unionByName(
                self._hours.read_keys(sketches_df, KEYS, sketches_df.schema)
            )
            .groupBy(*KEYS)
            .agg(
                F.hll_union_agg("sketch").alias("sketch"),
                F.max("last_report_at").alias("last_report_at"),
            )
        )
        self._hours.upsert(merged_df, KEYS)

    def result(self) -> DataFrame:
        aircraft_count = F.hll_sketch_estimate("sketch").alias("aircraft")
        return self._hours.read().select(*KEYS, aircraft_count, "last_report_at")
