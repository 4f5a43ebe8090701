"""Window calculations over ordered groups of any size.

A window sorts each group in a single task, which fails when the data is skewed towards one
airport, airline or default transponder code. ``OrderedGroups`` computes group sizes first.
Groups within the size limit use a regular window. Oversized groups are range-partitioned into
consecutive slices; each slice gets its own window, and one summary row per slice carries the
running value over to subsequent slices. Both paths give the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName, to_column
from flightmarts.operators.conform import create_small_df, union_all
from flightmarts.operators.joins import (
    broadcast_if_small,
    null_safe_semi_join,
    null_safe_anti_join,
)
from flightmarts.storage.scratch import truncate_lineage

MAX_GROUP_ROWS_SETTING = "spark.flightmarts.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Above this many oversized groups, collecting their keys is not worthwhile and all rows are sliced.
MAX_LISTED_GROUPS = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate framed from one end of a group to ``reach`` rows past the current row."""

    value: Column
    adds: bool
    reach: int = Window.currentRow
    backwards: bool = False

    def over(
        self, partition_keys: Sequence[ColumnOrName], order: Sequence[str]
    ) -> Column:
        """Build the window expression for this aggregate."""
        direction = F.desc if self.backwards else F.asc
        window = Window.partitionBy(*partition_keys).orderBy(*map(direction, order))
        agg_expr = (
            F.sum(self.value) if self.adds else F.last(self.value, ignorenulls=True)
        )
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, self.reach))


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum the non-null values up to and including the current row."""
    return RunningAggregate(to_column(value), adds=True)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum the non-null values of the entire group."""
    return RunningAggregate(
        to_column(value), adds=True, reach=Window.unboundedFollowing
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def last_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value at or before the current row (forward fill)."""
    return RunningAggregate(to_column(value), adds=False)


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value strictly before the current row."""
    return RunningAggregate(to_column(value), adds=False, reach=-1)


def next_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the first non-null value at or after the current row (backward fill)."""
    return RunningAggregate(to_column(value), adds=False, backwards=True)


def previous_row(*columns: str) -> RunningAggregate:
    """Return the given columns of the previous row as a struct, or null for a group's first row."""
    return previous_non_null(F.struct(*columns))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (nulls compare equal), sorted ascending by ``order`` in each group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Compute group sizes and slice the groups that exceed ``spark.flightmarts.maxGroupRows``.

        The rows are checkpointed, as they are read more than once; pass only the columns needed.
        """
        spark = rows.sparkSession
        rows = truncate_lineage(rows)
        max_group_rows = int(
            spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
        )
        sizes_df = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
        oversized_groups = (
            sizes_df.where(F.col("_size") > max_group_rows)
            .limit(MAX_LISTED_GROUPS + 1)
            .collect()
        )
        if not oversized_groups:
            return cls(tuple(keys), tuple(order), rows, None)
        unsliced_df = None
        if keys and len(oversized_groups) <= MAX_LISTED_GROUPS:
            hot_keys_df = F.broadcast(
                create_small_df(spark, oversized_groups, sizes_df.schema)
            )
            unsliced_df = null_safe_anti_join(rows, hot_keys_df, keys)
            rows = null_safe_semi_join(rows, hot_keys_df, keys)
        return cls(
            tuple(keys), tuple(order), unsliced_df, _slice(rows, [*keys, *order])
        )

    def scan(self, within: Sequence[str] = (), **aggregates: RunningAggregate) -> Self:
        """Add one column per aggregate, using ``within`` as additional window partition keys."""
        group_keys = [*self.keys, *within]
        unsliced_df, sliced_df = self.whole, self.sliced
        if unsliced_df is not None:
            window_exprs = {
                name: agg.over(group_keys, self.order)
                for name, agg in aggregates.items()
            }
            unsliced_df = unsliced_df.withColumns(window_exprs)
        if sliced_df is not None:
            sliced_df = _scan_slices(
                truncate_lineage(sliced_df), group_keys, aggregates
            )
        return replace(self, whole=unsliced_df, sliced=sliced_df)

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> Self:
        """Filter rows or add columns between two scans, without recomputing group sizes."""
        unsliced_df, sliced_df = (
            None if df is None else transform_fn(df) for df in (self.whole, self.sliced)
        )
        return replace(self, whole=unsliced_df, sliced=sliced_df)

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        dfs = (df for df in (self.whole, self.sliced) if df is not None)
        return union_all(df.drop("_slice", "_place") for df in dfs)


def _slice(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows, adding a slice ID and a globally increasing row ID.

    Range bounds are sampled, so the IDs are only stable once the rows have been checkpointed.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )


def _scan_slices(
    rows: DataFrame, group_keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    # Null struct fields compare equal, so a single struct join key is null-safe.
    keyed_df = rows.withColumn(
        "_group", F.struct(*group_keys) if group_keys else F.lit(0)
    )
    slice_keys = ["_slice", "_group"]
    carryover_df = (
        keyed_df.groupBy(*slice_keys)
        .agg(*(_summarize_slice(agg).alias(name) for name, agg in aggregates.items()))
        .withColumn("_slices", F.count("*").over(Window.partitionBy("_group")))
        .where("_slices > 1")
        .withColumns(
            {
                f"_carried_{name}": _carry_across_slices(agg, name)
                for name, agg in aggregates.items()
            }
        )
        .drop("_slices", *aggregates)
    )
    # Hash partitioning would put several slices into one task and leave other tasks idle.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial_df = keyed_df.repartitionById(num_partitions, "_slice").withColumns(
        {name: agg.over(slice_keys, ["_place"]) for name, agg in aggregates.items()}
    )
    combined_exprs = {
        name: _combine(agg, F.col(name), F.col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    joined_df = partial_df.join(
        broadcast_if_small(carryover_df), slice_keys, "left"
    ).withColumns(combined_exprs)
    return joined_df.select(*partial_df.drop("_group").columns)


def _summarize_slice(agg: RunningAggregate) -> Column:
    """Return the partial aggregate that a slice contributes to the group's other slices."""
    if agg.adds:
        return F.sum(agg.value)
    boundary_fn = F.min_by if agg.backwards else F.max_by
    return boundary_fn(agg.value, F.when(agg.value.isNotNull(), F.col("_place")))


def _carry_across_slices(agg: RunningAggregate, summary_column: str) -> Column:
    """Compute each slice's carryover by applying the aggregate to its group's slice summaries."""
    frame_end = agg.reach if agg.reach == Window.unboundedFollowing else -1
    return replace(agg, value=F.col(summary_column), reach=frame_end).over(
        ["_group"], ["_slice"]
    )


def _combine(agg: RunningAggregate, partial: Column, carryover: Column) -> Column:
    if agg.reach == Window.unboundedFollowing:
        return F.coalesce(carryover, partial)
    return (
        F.coalesce(partial + carryover, partial, carryover)
        if agg.adds
        else F.coalesce(partial, carryover)
    )
