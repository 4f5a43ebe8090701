"""Deduplication operators that keep one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName


def latest_first_order() -> list[Column]:
    """Return the default deduplication order: latest collection time, then latest ingested."""
    return [F.desc("collected_at"), F.desc("seq")]


def keep_first(
    rows: DataFrame, keys: Sequence[ColumnOrName], prefer: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, ordered by ``prefer``. Null keys compare equal.

    Spark plans this as a window group limit on both sides of the shuffle: each input partition
    sends at most one row per key, so a hot key costs no more than any other. Unlike ``max_by``
    over a struct, it also lets downstream projections prune columns from the scan.
    """
    # Lead with a hash: IDs often share their first bytes, defeating Spark's fast prefix comparison.
    row_number = F.row_number().over(
        Window.partitionBy(F.hash(*keys), *keys).orderBy(*prefer)
    )
    return (
        rows.withColumn("_preference", row_number)
        .where("_preference = 1")
        .drop("_preference")
    )


def keep_latest(rows: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return the most recently collected row for each key."""
    return keep_first(rows, keys, latest_first_order())


def drop_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Drop duplicates caused by at-least-once delivery. Rows with the same ``seq`` are identical.

    Comparing all columns is equivalent to comparing ``seq``, and runs as a hash aggregation with
    a map-side combine before the shuffle.
    """
    return rows.distinct()
