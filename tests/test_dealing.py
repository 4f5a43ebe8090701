"""Tests that partitions stay small and hold a single day, even with date and key skew."""

import pytest
from pyspark.sql import functions as F

from flightmarts.functions.times import to_timestamp_column
from flightmarts.operators import dealing
from flightmarts.operators.dealing import DayPartitioner, apply_partitioned_by_keys
from flightmarts.operators.dedup import keep_latest
from tests.support import (
    TASK_BYTES_SETTING,
    at,
    get_shuffle_columns,
    collect_sorted_tuples,
)

KEYS = ["key", "collected_at"]


def records(spark, num_rows, key_expr="id", day="0"):
    return spark.range(num_rows, numPartitions=4).select(
        F.col("id").alias("seq"),
        F.expr(key_expr).alias("key"),
        (to_timestamp_column(at()) + F.make_dt_interval(F.expr(day))).alias(
            "collected_at"
        ),
    )


@pytest.mark.parametrize("count", [10_000, 30_000])
def test_partitions_per_day_scale_with_data_size(spark, setting, count):
    setting(TASK_BYTES_SETTING, 48_000)
    df = records(spark, count, day="int(least(id % 10, 2))")

    deduplicated_df = DayPartitioner.of(df, "collected_at", KEYS).deduplicate(
        df, keep_latest
    )

    partition_sizes = collect_sorted_tuples(
        deduplicated_df.groupBy(F.spark_partition_id(), "collected_at").count()
    )
    assert [partition_id for partition_id, _, _ in partition_sizes] == list(
        range(count // 1000)
    )
    assert max(size for _, _, size in partition_sizes) < 1200
    assert len(get_shuffle_columns(deduplicated_df, "seq")) == 1


@pytest.mark.parametrize(
    ("key", "least", "most"),
    [
        ("id", 0, 0),
        ("if(id % 5 = 0, null, id)", 6000, 7000),
        ("id % 1000", 30_000, 30_000),
    ],
)
def test_only_heavily_duplicated_keys_are_pre_aggregated(
    spark, monkeypatch, key, least, most
):
    monkeypatch.setattr(dealing, "KEY_BUCKETS", 32)
    monkeypatch.setattr(dealing, "MIN_HOT_ROWS", 100)
    df = records(spark, 30_000, key)

    partitioner = DayPartitioner.of(df, "collected_at", KEYS)

    assert least <= df.where(partitioner.is_repeated).count() <= most
    assert collect_sorted_tuples(
        partitioner.deduplicate(df, keep_latest)
    ) == collect_sorted_tuples(keep_latest(df, KEYS))


def test_transform_input_is_colocated_by_key_except_for_hot_keys(spark):
    df = records(spark, 30_000, "if(id % 5 = 0, null, id % 3000)")

    partitioned_df = apply_partitioned_by_keys(
        df,
        ["key"],
        lambda subset_df: subset_df.withColumn("at", F.spark_partition_id()),
    )

    partition_counts_df = partitioned_df.groupBy("key").agg(
        F.count_distinct("at").alias("tasks")
    )
    hot_bucket = df.where("key IS NULL").select(dealing._bucket(["key"])).first()[0]
    hot_bucket_keys_df = partition_counts_df.where(
        dealing._bucket(["key"]) == hot_bucket
    )
    assert collect_sorted_tuples(partition_counts_df.where("tasks > 1")) == [
        (key, 4) for key, _ in collect_sorted_tuples(hot_bucket_keys_df)
    ]
    assert partitioned_df.count() == 30_000
