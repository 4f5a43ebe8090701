"""Column expressions for half-open ranges ``[start, end)`` within a document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_spans(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent and overlapping ranges into a sorted ``spans`` array per key."""
    starts, ends = F.col("starts"), F.col("ends")
    bounds = ranges.groupBy(*keys).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    bounds = bounds.select(
        *keys,
        F.sort_array("ranges.start").alias("starts"),
        F.sort_array("ranges.end").alias("ends"),
    )
    # With starts and ends sorted independently, a start after the previous end indicates a gap.
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return bounds.select(*keys, spans.alias("spans"))


def empty_spans() -> Column:
    """Return a typed empty span array for documents with no matches."""
    return F.array().cast("array<struct<start: int, end: int>>")


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda total, span: total + (span.end - span.start))
