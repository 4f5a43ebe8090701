"""Top-N ranking and argmin/argmax aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName, to_column


def rank_top_n(
    df: DataFrame, n: int, order: Sequence[ColumnOrName], rank: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows in the given order, ranked from 1.

    Each partition emits only its local top rows, and the ranking window sees at most ``n`` rows.
    """
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def arg_max(label: ColumnOrName, value: ColumnOrName) -> Column:
    """Return an aggregate for the label with the maximum non-null value (smallest label on ties)."""
    return arg_min(label, -to_column(value))


def arg_min(label: ColumnOrName, value: ColumnOrName) -> Column:
    """Return an aggregate for the label with the minimum non-null value (smallest label on ties)."""
    sort_key = F.struct(
        to_column(value).alias("value"), to_column(label).alias("subject")
    )
    return F.min(F.when(to_column(value).isNotNull(), sort_key))["subject"]
