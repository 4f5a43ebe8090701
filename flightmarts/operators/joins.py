"""Null-safe joins and size-checked broadcasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.times import to_utc_date
from flightmarts.storage.scratch import truncate_lineage

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_VALUE = 16


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup that grows with the data, and broadcast it if it fits in ``max_bytes``.

    Larger lookups fall back to a shuffle join, where adaptive query execution splits skewed keys.
    """
    df = truncate_lineage(df)
    row_bytes = sum(
        _estimate_value_bytes(F.col(name), dtype) for name, dtype in df.dtypes
    )
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing hot keys to be split across tasks.

    Adaptive query execution only optimizes a skew join if both sides come directly from a shuffle.
    Wrapping the keys in a no-op expression stops Spark from reusing the aggregate's partitioning.
    """
    rekeyed_df = aggregate_df.withColumns({key: F.greatest(key, key) for key in keys})
    return df.join(rekeyed_df, list(keys), how)


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the left rows that have a matching key on the right. Null keys compare equal."""
    return _filter_by_keys(left_df, right_df, keys, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the left rows that have no matching key on the right. Null keys compare equal."""
    return _filter_by_keys(left_df, right_df, keys, "left_anti")


def collect_distinct_values(df: DataFrame, column: Column) -> set:
    """Collect the distinct values of a low-cardinality column, such as a date or a directory."""
    return {value for (value,) in df.select(column).distinct().collect()}


def collect_distinct_dates(df: DataFrame, time_column: str) -> list[date]:
    """Collect the sorted, distinct non-null dates, for use in partition pruning.

    Spark skips partitions and row groups for a filter on literal dates, but not for one on
    ``timestamp_ntz``.
    """
    return sorted(collect_distinct_values(df, to_utc_date(time_column)) - {None})


def _estimate_value_bytes(value: Column, dtype: str) -> Column:
    """Estimate a value's in-memory size in a broadcast, erring on the high side."""
    if dtype in ("string", "binary"):
        payload_bytes = F.octet_length(value)
    elif dtype.startswith(("array", "map", "struct")):
        # A one-digit number and its comma are two characters of JSON but eight bytes in memory.
        payload_bytes = 4 * F.octet_length(F.to_json(value)).cast("bigint")
    else:
        payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + _BYTES_PER_VALUE


def _filter_by_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(
        *(F.col(key).alias(f"_other_{key}") for key in keys)
    )
    return left_df.join(
        right_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys],
        how,
    )
