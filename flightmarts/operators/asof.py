"""As-of join: match each row to the record with the same key that is closest in time."""

from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName, to_column
from flightmarts.functions.times import to_epoch_millis
from flightmarts.operators.conform import union_all
from flightmarts.operators.ordered import OrderedGroups, last_non_null, next_non_null

# Time bucket width as a multiple of the tolerance. At this width, about one record in twelve is
# replicated to an adjacent bucket.
TOLERANCES_PER_BUCKET = 24


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    *,
    keys: tuple[ColumnOrName, str],
    times: tuple[ColumnOrName, str],
    alias: str,
    direction: Literal["backward", "forward", "nearest"] = "backward",
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add each left row's matching right row as the struct column ``alias``, or null if unmatched.

    ``keys`` and ``times`` are (left, right) pairs. Right rows must be unique by key and time. An
    equal timestamp matches in every direction; if two rows are equally near, the earlier is used.
    ``tolerance`` is inclusive. Null keys and timestamps never match.

    Both sides are unioned and sorted by time per key, then right rows are forward- or back-filled.
    No candidate pairs are generated, so the work is linear in the input. A tolerance allows
    splitting each key into independent time buckets; groups still too large for one task are
    range-partitioned.
    """
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(f"unknown direction {direction!r}")
    (left_key, right_key), (left_time, right_time) = keys, times
    keyed_left_df = left_df.withColumns(
        {"_key": to_column(left_key), "_time": to_column(left_time)}
    )
    keyed_right_df = right_df.dropna(subset=[right_key, right_time]).select(
        F.col(right_key).alias("_key"),
        F.col(right_time).alias("_time"),
        F.struct(*right_df.drop(right_key).columns).alias("_record"),
    )
    right_tiebreaker = F.lit(1 if direction == "forward" else -1)
    timeline_df = union_all(
        [
            keyed_left_df.withColumns(
                {"_period": _assign_time_bucket(tolerance), "_tie": F.lit(0)}
            ),
            keyed_right_df.withColumns(
                {
                    "_period": _explode_candidate_buckets(tolerance),
                    "_tie": right_tiebreaker,
                }
            ),
        ]
    )
    candidates = {}
    if direction != "forward":
        candidates["_earlier"] = last_non_null("_record")
    if direction != "backward":
        candidates["_later"] = next_non_null("_record")
    filled_groups = OrderedGroups.of(
        timeline_df, ["_key", "_period"], ["_time", "_tie"]
    ).scan(**candidates)

    def abs_time_diff(record: Column) -> Column:
        return F.abs(record[right_time] - F.col("_time"))

    closest = F.coalesce(*candidates)
    if direction == "nearest":
        earlier, later = map(F.col, candidates)
        closest = F.when(
            abs_time_diff(later) < abs_time_diff(earlier), later
        ).otherwise(closest)
    match = F.col(alias)
    is_valid_match = (
        F.col("_time").isNotNull()
        if tolerance is None
        else abs_time_diff(match) <= F.lit(tolerance)
    )
    matched_df = filled_groups.rows().where("_tie = 0").withColumn(alias, closest)
    return matched_df.select(
        *left_df.columns, F.when(is_valid_match, match).alias(alias)
    )


def _period(time: Column, tolerance: timedelta) -> Column:
    bucket_width = max(tolerance * TOLERANCES_PER_BUCKET, timedelta(hours=1))
    return F.floor(to_epoch_millis(time) / (bucket_width // timedelta(milliseconds=1)))


def _assign_time_bucket(tolerance: timedelta | None) -> Column:
    """Return the time bucket; rows with a null key or time use their partition ID to avoid skew."""
    bucket = F.lit(0) if tolerance is None else _period(F.col("_time"), tolerance)
    cannot_match = F.col("_key").isNull() | F.col("_time").isNull()
    return F.when(cannot_match, F.spark_partition_id()).otherwise(bucket)


def _explode_candidate_buckets(tolerance: timedelta | None) -> Column:
    if tolerance is None:
        return F.lit(0)
    time, interval = F.col("_time"), F.lit(tolerance)
    return F.explode(
        F.sequence(
            _period(time - interval, tolerance), _period(time + interval, tolerance)
        )
    )
