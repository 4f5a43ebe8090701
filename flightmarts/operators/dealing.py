"""Partitioning strategies that let two operations share one shuffle."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.times import to_utc_date
from flightmarts.storage.scratch import truncate_lineage

# Keys are counted in a fixed number of hash buckets, so the cost is independent of cardinality.
KEY_BUCKETS = 1024

# Minimum excess rows for a bucket to be hot. Fewer cannot overload a task, even on small inputs.
MIN_HOT_ROWS = 1000

_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class DayPartitioner:
    """Partitions rows by day and key, so that the same task can deduplicate and write them.

    Shuffling by key alone spreads each day across all partitions, requiring a second shuffle to
    avoid one file per partition and day. Instead, each day gets dedicated partitions, sized to
    Spark's advisory partition size. Row counts only affect partitioning, never which rows are kept.
    """

    keys: tuple[str, ...]
    count: int
    task: Column
    is_repeated: Column

    @classmethod
    def of(cls, rows: DataFrame, time_column: str, keys: Sequence[str]) -> Self:
        """Build from row counts per day and key bucket. Rows with equal keys must share a day."""
        # Rows with a null date are assigned to epoch day 0.
        epoch_day = F.coalesce(F.unix_date(to_utc_date(time_column)), F.lit(0))
        bucketed_df = rows.select(
            epoch_day.alias("_day"), _bucket(keys).alias("_bucket"), *keys
        )
        counts = (
            bucketed_df.groupingSets([["_day"], ["_bucket"]], "_day", "_bucket")
            .agg(F.count("*"), F.approx_count_distinct(F.hash(*keys), 0.1))
            .collect()
        )
        rows_per_partition = _rows_per_task(rows)
        partitions_per_day = {
            day: math.ceil(size / rows_per_partition)
            for day, _, size, _ in counts
            if day is not None
        }
        duplicate_heavy_buckets = [
            bucket
            for _, bucket, size, distinct_keys in counts
            if bucket is not None and size > 2 * distinct_keys + MIN_HOT_ROWS
        ]

        def lookup_by_day(values: Iterable[int]) -> Column:
            entries = [
                F.lit(item)
                for entry in zip(partitions_per_day, values, strict=True)
                for item in entry
            ]
            return F.create_map(*entries).cast("map<int,int>")[epoch_day]

        *offsets, num_partitions = accumulate(partitions_per_day.values(), initial=0)
        partition_id = lookup_by_day(offsets) + F.pmod(
            F.hash(*keys), lookup_by_day(partitions_per_day.values())
        )
        return cls(
            tuple(keys),
            max(num_partitions, 1),
            partition_id,
            _bucket(keys).isin(duplicate_heavy_buckets),
        )

    def deduplicate(
        self, rows: DataFrame, dedup_fn: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Repartition the rows passed to ``of``, or a subset, and apply ``dedup_fn(rows, keys)``.

        Buckets that are mostly duplicates, such as those with a hot key, are deduplicated first
        in a regular shuffle, to which each input partition sends one row per key.
        """
        deduplicated_df = dedup_fn(rows.where(self.is_repeated), self.keys)
        rows = rows.where(~self.is_repeated).unionByName(deduplicated_df)
        partitioned_df = rows.withColumn("_task", self.task).repartitionById(
            self.count, "_task"
        )
        return dedup_fn(partitioned_df, [*self.keys, "_task"]).drop("_task")


def apply_partitioned_by_keys(
    rows: DataFrame, keys: Sequence[str], transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by key, then apply a transform that explodes and regroups rows within each key.

    Hot keys skip the repartition, so the transform's own shuffle spreads them over finer groups.
    """
    rows = truncate_lineage(rows)
    bucket_sizes = dict(rows.groupBy(_bucket(keys)).count().collect())
    skew_threshold = 2 * sum(bucket_sizes.values()) / KEY_BUCKETS + MIN_HOT_ROWS
    hot_buckets = [
        bucket for bucket, size in bucket_sizes.items() if size > skew_threshold
    ]
    is_hot = _bucket(keys).isin(hot_buckets)
    non_skewed_df = transform_fn(rows.where(~is_hot).repartition(*keys))
    return (
        non_skewed_df.unionByName(transform_fn(rows.where(is_hot)))
        if hot_buckets
        else non_skewed_df
    )


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))


def _rows_per_task(rows: DataFrame) -> int:
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return math.ceil(advisory_bytes / (_BYTES_PER_VALUE * len(rows.columns)))
