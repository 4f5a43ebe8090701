"""Exact percentiles without holding a group in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.operators.ordered import OrderedGroups, group_sum, running_sum


def with_cumulative_counts(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    populations: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative and total counts that ``percentile`` needs to a histogram.

    The histogram has one row per key and value, and ``populations`` maps each population name to
    its frequency column. Spark's built-in ``percentile`` buffers all distinct values of a group;
    cumulative counts avoid that.
    """
    is_not_null = F.col(value_column).isNotNull()
    weights = {
        name: F.when(is_not_null, weight) for name, weight in populations.items()
    }
    counts = {}
    for name in populations:
        counts[f"_{name}_through"] = running_sum(name)
        counts[f"_{name}_size"] = group_sum(name)
    return (
        OrderedGroups.of(histogram_df.withColumns(weights), keys, [value_column])
        .scan(**counts)
        .rows()
    )


def percentile(value_column: str, population: str, fraction: float) -> Column:
    """Return an aggregate for the linearly interpolated value at position ``fraction * (n - 1)``.

    Apply it to the output of ``with_cumulative_counts``.
    """
    position = (F.col(f"_{population}_size") - 1) * fraction

    def value_at(index: Column) -> Column:
        return F.min(
            F.when(F.col(f"_{population}_through") > index, F.col(value_column))
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
