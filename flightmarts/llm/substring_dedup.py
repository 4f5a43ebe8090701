"""Exact substring deduplication across documents, using partitioned suffix arrays.

A *window* is the first ``min_bytes`` bytes of a suffix. Equal windows are adjacent in a suffix
array, but the array for a corpus does not fit in one task, so suffixes are partitioned by content:

1. A window's *anchor* is its minimizer, the substring with the smallest hash. Equal windows have
   equal anchors, so a window whose anchor occurs in no other text is unique and is never shuffled.
2. Consecutive windows with the same anchor are shuffled together as one *segment* of text.
3. Each bucket of anchors first sorts whole segments, which finds the bulk of any duplicate, then
   sorts the inner suffixes of the remaining segments to find its exact boundaries.

Segments are also deduplicated within each batch before the shuffle, so even a passage found in a
third of the corpus is sent once per batch. Windows of a skewed (``crowded``) anchor are partitioned
individually by a hash of their full text. A repeated character or short pattern produces identical
consecutive segments. These are collapsed into the first, whose ``echo`` field holds the number of
bytes by which they extend past its end.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.llm.arrays import (
    Ragged,
    mark_run_starts,
    sliding_uint64_view,
    splitmix64_mix,
    lengths_to_offsets,
    reduce_over_runs,
    ranges,
)
from flightmarts.llm.corpus import KEY_COLUMNS, to_keyed_documents
from flightmarts.llm.shared_keys import find_shared_keys
from flightmarts.llm.spans import total_span_length, merge_spans, empty_spans
from flightmarts.llm.suffix_sort import MAX_DEPTH, Suffixes, build_suffix_array
from flightmarts.llm.tasks import (
    Batches,
    Columns,
    chunk_by_bytes,
    map_groups,
    map_partitions,
    materialize,
    split_text_batches,
)
from flightmarts.operators.joins import broadcast_if_small, join_aggregate

MIN_BYTES = 50
SKEW_THRESHOLD_TEXTS = 1 << 14
SEGMENTS_PER_BUCKET = 1 << 16

_RANGES_SCHEMA = "doc_rank bigint, text_key int, start int, end int"
_SEGMENTS_SCHEMA = (
    f"bucket int, {_RANGES_SCHEMA}, anchor int, lead smallint, text binary"
)

_TILE_SIZE = 1 << 16
_SLICE_BYTES = 1 << 19
_HELD_BYTES = 12 << 20
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_NO_WINDOW = np.uint64(2**64 - 1)


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    skew_threshold: int = SKEW_THRESHOLD_TEXTS,
) -> DataFrame:
    """Remove long substrings that already occur in an earlier document.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` and ``kept``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs in a document with a smaller id. Matching uses the original input. ``spans`` holds the
    maximal removed ranges. ``kept`` is the remaining text, as binary because a range may end inside
    a character. ``skew_threshold`` affects only partitioning, never the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    so duplicate rows are preserved. A null id is treated as the largest id.
    """
    if not 8 <= min_bytes <= MAX_DEPTH // 2:
        raise ValueError(f"min_bytes must lie between 8 and {MAX_DEPTH // 2}")
    texts = to_keyed_documents(documents)
    long_texts = texts.where(F.octet_length("text") >= min_bytes)
    versions = _versions(long_texts)
    copy_ranges = versions.where("is_copy").select(
        *KEY_COLUMNS, F.lit(0).alias("start"), "end"
    )
    duplicate_ranges = _find_duplicate_ranges(
        long_texts, versions, min_bytes, skew_threshold
    )
    duplicate_spans = materialize(
        merge_spans(duplicate_ranges.union(copy_ranges), KEY_COLUMNS)
    )

    texts_with_spans = texts.join(duplicate_spans, KEY_COLUMNS, "left").withColumn(
        "spans", F.coalesce("spans", empty_spans())
    )
    return texts_with_spans.withColumn("bytes", F.col("text").cast("binary")).select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        total_span_length(F.col("spans")).alias("n_removed"),
        "spans",
        _remove_spans(F.col("bytes"), F.col("spans")).alias("kept"),
    )


def _versions(texts: DataFrame) -> DataFrame:
    """Return distinct documents, flagging exact copies of an earlier one for full removal."""
    digests = texts.select(
        *KEY_COLUMNS,
        F.xxhash64("text").alias("owner"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("end"),
    )
    digests = materialize(digests.distinct())
    first_ranks = digests.groupBy("digest").agg(F.min("doc_rank").alias("first_rank"))
    is_copy = (F.col("doc_rank") > F.col("first_rank")).alias("is_copy")
    return materialize(
        join_aggregate(digests, first_ranks, ["digest"]).select(
            *KEY_COLUMNS, "owner", "end", is_copy
        )
    )


def _find_duplicate_ranges(
    texts: DataFrame, versions: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Find byte ranges of distinct texts that also occur under a smaller id. Ranges may overlap."""

    def extract_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, Ragged]:
        data = Ragged.from_binary(batch["text"])
        starts, *_, anchors = _find_anchor_runs(data, window)
        anchors_by_text = Ragged(anchors, np.searchsorted(starts, data.offsets))
        return batch["owner"].to_numpy(), anchors_by_text.distinct()

    total_bytes = versions.agg(F.sum("end")).first()[0] or 0
    hashed_texts = texts.select(F.xxhash64("text").alias("owner"), "text")
    bytes_per_anchor = (window - _anchor_bytes(window)) // 2 + 1
    shared_anchors = materialize(
        find_shared_keys(hashed_texts, extract_anchors, total_bytes // bytes_per_anchor)
    )

    text_anchors = shared_anchors.select("owner", F.explode("keys").alias("anchor"))
    skewed_anchors = (
        text_anchors.groupBy("anchor").count().where(F.col("count") > skew_threshold)
    )
    skewed_by_text = text_anchors.join(
        broadcast_if_small(skewed_anchors), "anchor", "left_semi"
    )
    skewed_by_text = skewed_by_text.groupBy("owner").agg(
        F.collect_list("anchor").alias("crowded")
    )
    candidates = shared_anchors.join(skewed_by_text, "owner", "left").join(
        versions.where("NOT is_copy"), "owner"
    )
    candidates = materialize(candidates.select(*KEY_COLUMNS, "keys", "crowded"))

    estimated_segments = candidates.agg(F.sum(F.size("keys"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(
        shuffle_partitions, math.ceil(estimated_segments / SEGMENTS_PER_BUCKET)
    )
    candidate_texts = texts.drop("doc_id").join(candidates, KEY_COLUMNS)
    segments = map_partitions(
        candidate_texts, partial(_partition_segments, window, buckets), _SEGMENTS_SCHEMA
    )
    return map_groups(
        segments, "bucket", partial(_find_bucket_duplicates, window), _RANGES_SCHEMA
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the bytes covered by ``spans`` removed."""
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(F.length(data)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


@dataclass(frozen=True)
class _Segments:
    """Segments of ``data``, stored as parallel arrays.

    ``at`` is a segment's offset in ``data``, ``start`` is its offset in its document, and ``lead``
    is the offset of the anchor within the segment.
    """

    data: np.ndarray
    at: np.ndarray
    length: np.ndarray
    echo: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray
    doc_rank: np.ndarray
    text_key: np.ndarray
    start: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.RecordBatch) -> Self:
        texts = Ragged.from_binary(rows["text"])
        numeric_columns = (
            rows[name].to_numpy() for name in ("anchor", "lead", *KEY_COLUMNS, "start")
        )
        repeat_bytes = rows["end"].to_numpy() - rows["start"].to_numpy() - texts.lengths
        return cls(
            texts.values,
            texts.offsets[:-1],
            texts.lengths,
            repeat_bytes.astype(np.int32),
            *numeric_columns,
        )

    @property
    def end(self) -> np.ndarray:
        """End offsets including collapsed repeats, which are under a window apart (so no gaps)."""
        return self.start + self.length + self.echo

    def take(self, selection: np.ndarray) -> Self:
        return type(self)(
            self.data, *(getattr(self, f.name)[selection] for f in fields(self)[1:])
        )

    def split(self, window: int, mask: np.ndarray | bool = True) -> Self:
        """Split the segments selected by ``mask`` into individual windows."""
        counts = np.where(mask, self.length - window + 1, 1)
        truncated = replace(self, length=np.where(mask, window, self.length))
        exploded = truncated.take(np.repeat(np.arange(len(counts)), counts))
        shift = ranges(0, counts)
        return replace(
            exploded,
            at=exploded.at + shift,
            lead=exploded.lead - shift,
            start=exploded.start + shift,
        )

    def repeated(self) -> np.ndarray:
        """Flag segments that also occur in a document with a smaller rank, using a suffix array."""
        group_keys = splitmix64_mix(self.anchor) + self.lead.astype(np.uint64)
        order, is_run_start = build_suffix_array(
            Suffixes(self.data, self.at, self.length), group_keys
        )
        ranks = self.doc_rank[order]
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = ranks > reduce_over_runs(np.minimum, ranks, is_run_start)
        return is_duplicate

    def contested(self) -> np.ndarray:
        """Flag segments whose anchor occurs in documents with different ranks."""
        order = np.argsort(self.anchor)
        is_shared = np.empty(len(self.anchor), bool)
        is_run_start = mark_run_starts(self.anchor[order])
        is_shared[order] = reduce_over_runs(
            np.logical_or,
            mark_run_starts(self.doc_rank[order]) & ~is_run_start,
            is_run_start,
        )
        return is_shared

    def byte_ranges(self) -> Columns:
        """Return the covered byte ranges, merging each segment that continues the previous one."""
        end = self.end
        is_range_start = mark_run_starts(self.doc_rank, self.text_key)
        is_range_start[1:] |= (self.start[1:] > end[:-1]) | (
            self.start[1:] < self.start[:-1]
        )
        range_ends = np.maximum.reduceat(end, np.flatnonzero(is_range_start))
        return {
            name: getattr(self, name)[is_range_start]
            for name in (*KEY_COLUMNS, "start")
        } | {"end": range_ends}

    def to_rows(self, buckets: int) -> Columns:
        text = Ragged(
            self.data[ranges(self.at, self.length)], lengths_to_offsets(self.length)
        )
        return {
            name: getattr(self, name) for name in (*KEY_COLUMNS, "start", "end", "lead")
        } | {
            "bucket": (self.anchor >> 32) % buckets,
            "anchor": self.anchor.astype(np.int32),
            "text": text.to_binary(),
        }


def _partition_segments(
    window: int, buckets: int, batches: Batches
) -> Iterator[Columns]:
    """Bucket segments with shared anchors. Duplicates within a batch are emitted without text."""
    for batch in split_text_batches(batches, _SLICE_BYTES):
        segments = _find_shared_segments(batch, window)
        is_duplicate = segments.repeated()
        unresolved = np.flatnonzero(~is_duplicate)
        for tile_start in range(0, len(unresolved), _TILE_SIZE):
            yield segments.take(
                unresolved[tile_start : tile_start + _TILE_SIZE]
            ).to_rows(buckets)
        duplicates = segments.take(is_duplicate).byte_ranges()
        null_columns = dict.fromkeys(
            ("anchor", "lead", "text"), pa.nulls(len(duplicates["end"]))
        )
        yield duplicates | null_columns | {
            "bucket": splitmix64_mix(duplicates["doc_rank"] ^ duplicates["end"])
            % buckets
        }


def _find_shared_segments(batch: pa.RecordBatch, window: int) -> _Segments:
    def is_in_column(anchors: np.ndarray, name: str) -> np.ndarray:
        mask = pc.is_in(pa.array(anchors.view(np.int64)), batch[name].flatten())
        return mask.to_numpy(zero_copy_only=False)

    texts = Ragged.from_binary(batch["text"])
    runs = _find_anchor_runs(texts, window)
    is_shared = is_in_column(runs[-1], "keys")
    data_offsets, window_counts, anchor_offsets, repeat_bytes, anchor_hashes = (
        values[is_shared] for values in runs
    )
    row_indices = np.searchsorted(texts.offsets, data_offsets, side="right") - 1
    doc_keys = (batch[name].to_numpy()[row_indices] for name in KEY_COLUMNS)
    lengths = window_counts + window - 1
    starts = data_offsets - texts.offsets[row_indices]
    segments = _Segments(
        texts.values,
        data_offsets,
        lengths,
        repeat_bytes,
        anchor_hashes,
        anchor_offsets,
        *doc_keys,
        starts,
    )
    segments = segments.split(window, is_in_column(anchor_hashes, "crowded"))
    is_skewed = is_in_column(segments.anchor, "crowded")
    segments.anchor[is_skewed] = _hash_at(texts.values, segments.at[is_skewed], window)
    segments.lead[is_skewed] = 0
    return segments


def _find_bucket_duplicates(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield ranges of duplicate segments chunk by chunk, then of duplicate windows in the rest.

    The chunk size grows with the retained rows, to avoid sorting the same segments many times.
    """
    retained, chunk_bytes = [], _HELD_BYTES
    while chunk := next(chunk_by_bytes(batches, chunk_bytes), None):
        rows = pa.concat_batches([*retained, *chunk])
        known_duplicates, rows = rows.filter(rows["text"].is_null()), rows.filter(
            rows["text"].is_valid()
        )
        yield {name: known_duplicates[name] for name in (*KEY_COLUMNS, "start", "end")}
        segments = _Segments.from_rows(rows)
        is_duplicate = segments.repeated()
        yield segments.take(is_duplicate).byte_ranges()
        retained = [rows.filter(pa.array(~is_duplicate))]
        chunk_bytes = max(_HELD_BYTES, retained[0].nbytes)
    for segments in map(_Segments.from_rows, retained):
        windows = segments.take(segments.contested()).split(window)
        yield windows.take(windows.repeated()).byte_ranges()


def _anchor_bytes(window: int) -> int:
    """Return the anchor length, about half a window.

    Shorter anchors match by chance, and longer ones change too often between adjacent windows.
    """
    return 8 * max(1, window // 16)


def _find_anchor_runs(texts: Ragged, window: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows with the same anchor.

    Returns each run's start offset, window count, anchor offset, extra bytes covered by collapsed
    repeats, and anchor hash.
    """
    anchor_size = _anchor_bytes(window)
    tail_lengths = np.minimum(texts.lengths, window - 1)
    invalid_starts = ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
    runs = [np.zeros((4, 0), np.int64)]
    for tile_start in range(0, len(texts.values) - window + 1, _TILE_SIZE):
        minimizers = _find_window_minimizers(
            texts.values[tile_start : tile_start + _TILE_SIZE + window - 1],
            anchor_size,
            window,
        )
        low, high = np.searchsorted(
            invalid_starts, [tile_start, tile_start + len(minimizers)]
        )
        minimizers[invalid_starts[low:high] - tile_start] = _NO_WINDOW
        run_starts = np.flatnonzero(mark_run_starts(minimizers))
        anchor_offsets = minimizers[run_starts].astype(np.uint32) - run_starts
        tile_runs = np.stack(
            [
                tile_start + run_starts,
                np.diff(run_starts, append=len(minimizers)),
                anchor_offsets,
            ]
        )
        runs.append(
            _collapse_repeated_runs(
                texts.values, tile_runs[:, minimizers[run_starts] != _NO_WINDOW], window
            )
        )
    starts, window_counts, anchor_offsets, repeat_bytes = np.concatenate(runs, axis=1)
    return (
        starts,
        window_counts,
        anchor_offsets,
        repeat_bytes,
        _hash_at(texts.values, starts + anchor_offsets, anchor_size),
    )


def _collapse_repeated_runs(
    data: np.ndarray, runs: np.ndarray, window: int
) -> np.ndarray:
    """Collapse adjacent byte-identical runs into the first, recording the extra bytes covered."""
    starts, window_counts, anchor_offsets = runs
    candidates = np.flatnonzero(
        ~mark_run_starts(
            window_counts, anchor_offsets, sliding_uint64_view(data)[starts]
        )
    )
    candidates = candidates[
        starts[candidates] == starts[candidates - 1] + window_counts[candidates - 1]
    ]
    lengths = window_counts[candidates] + window - 1
    mismatches = (
        data[ranges(starts[candidates], lengths)]
        != data[ranges(starts[candidates - 1], lengths)]
    )
    keep_mask = np.ones(len(starts), bool)
    keep_mask[candidates] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths)[:-1]
    )
    repeat_bytes = (
        np.add.reduceat(window_counts, np.flatnonzero(keep_mask))
        - window_counts[keep_mask]
    )
    return np.vstack([runs[:, keep_mask], repeat_bytes])


def _find_window_minimizers(data: np.ndarray, size: int, window: int) -> np.ndarray:
    """Return each window's ``size``-byte minimizer, packed as hash (high 32 bits) and position."""
    words = np.ascontiguousarray(sliding_uint64_view(data))
    n_positions = len(data) - size + 1
    minimizers = np.zeros(n_positions, np.uint64)
    for offset in range(0, size, 8):
        minimizers += words[offset : offset + n_positions]
        minimizers *= 0x9E3779B97F4A7C15
    minimizers &= _HIGH_32_BITS_MASK
    minimizers |= np.arange(n_positions, dtype=np.uint64)
    width, n_candidates = 1, window - size + 1
    while step := min(width, n_candidates - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    return minimizers


def _hash_at(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a well-mixed hash of the ``size`` bytes at each start. ``size`` must be at least 8."""
    words = sliding_uint64_view(data)
    hashes = np.ones(len(starts), np.uint64)
    for offset in [*range(0, size - 8, 8), size - 8]:
        hashes = splitmix64_mix(hashes + words[starts + offset])
    return hashes
