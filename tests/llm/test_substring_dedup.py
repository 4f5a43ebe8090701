"""Tests for hash-based suffix sorting and substring deduplication against naive references."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmarts.llm import substring_dedup
from flightmarts.llm.arrays import Ragged
from flightmarts.llm.queries import repeated_passages
from flightmarts.llm.substring_dedup import remove_duplicate_substrings
from flightmarts.llm.suffix_sort import Suffixes, build_suffix_array
from tests.llm.corpora import (
    documents,
    replace_random_words,
    build_edge_case_documents,
    generate_text,
)
from tests.support import get_sample_dir, collect_sorted_tuples


def reference_substring_dedup(rows, window_size=50):
    """Yield (doc_id, byte count, removed byte count, removed span count, kept bytes) per row."""
    docs = [
        (doc_id, 2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - window_size + 1):
            min_rank_by_window.setdefault(data[start : start + window_size], rank)
    for doc_id, rank, data in docs:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if min_rank_by_window[data[start : start + window_size]] < rank:
                removed_mask[start : start + window_size] = True
        n_spans = np.count_nonzero(np.diff(removed_mask, prepend=False) & removed_mask)
        yield doc_id, len(data), removed_mask.sum(), n_spans, np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()


# With base 1 the hash is the sum of the bytes, which forces collisions and exercises verification.
@pytest.mark.parametrize("base", [1, 0x9E3779B97F4A7C15])
@given(text=st.text("ab\x00", min_size=1, max_size=90), depth=st.integers(1, 30))
@settings(database=None, deadline=None)
def test_suffixes_are_sorted_within_their_groups(base, text, depth):
    data, starts = text.encode(), np.arange(len(text))
    lengths = np.minimum(len(data) - starts, depth)
    suffixes = Suffixes(np.frombuffer(data, np.uint8), starts, lengths)
    suffix_array, differs_from_previous = build_suffix_array(suffixes, starts % 2, base)
    actual = [
        (start % 2, data[start : start + depth]) for start in suffix_array.tolist()
    ]
    assert sorted(suffix_array.tolist()) == starts.tolist() and actual == sorted(actual)
    assert differs_from_previous.tolist() == [
        a != b for a, b in zip([None, *actual], actual)
    ]


@pytest.mark.parametrize(
    ("size", "crowded", "partitions"), [(50, 9999, 1), (50, 3, 8), (9, 5, 3)]
)
def test_removed_bytes_match_reference(spark, size, crowded, partitions):
    passage = generate_text(1, 40)
    texts = [
        f"{generate_text(seed, seed % 9)} {passage} {generate_text(-seed, seed % 5)}"
        for seed in range(2, 30)
    ]
    texts += [
        replace_random_words(generate_text(50, 120), seed, 3) for seed in range(12)
    ]
    texts += [generate_text(seed, 150, vocabulary=2) for seed in range(10)]
    texts += [
        passage[:49],
        passage[:50],
        passage[60:90],
        passage[90:120],
        "é" * 40,
        "aé" * 30,
    ]
    texts += [
        "è" + "é" * 30 + "è",
        generate_text(60, 20) * 3,
        generate_text(905, 60_000)[60_000:140_000],
    ]
    rows = [
        (i * 37 % 101, text) for i, text in enumerate(texts)
    ] + build_edge_case_documents()
    actual = remove_duplicate_substrings(
        documents(spark, rows, partitions), size, crowded
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for row in actual
    ) == Counter(reference_substring_dedup(rows, size))


@pytest.mark.parametrize(
    ("size", "crowded", "partitions"), [(50, 9999, 8), (50, 2, 1), (9, 3, 3)]
)
def test_periodic_text_deduplication_matches_reference(
    spark, size, crowded, partitions
):
    texts = ["=" * 70_000 + "!" + "=" * 70_000]
    for period in (1, 2, 3, 7, 26, 27, 28):
        run = (generate_text(period, 9)[:period] * 600)[:600]
        texts += [
            run[1:51],
            run[:49],
            f"<{run[:58]}>",
            run,
            f"{run[:301]}?{run[302:]}",
            run[5:],
        ]
    rows = [(i * 29 % 47, text) for i, text in enumerate(texts)]
    actual = remove_duplicate_substrings(
        documents(spark, rows, partitions), size, crowded
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for row in actual
    ) == Counter(reference_substring_dedup(rows, size))


@pytest.mark.parametrize("pattern", ["x", "-=", "na na hey "])
def test_long_periodic_text_produces_few_segments(pattern):
    text = Ragged.from_binary(pa.array([pattern * (1_000_000 // len(pattern))]))
    starts, window_counts, _, repeat_counts, _ = substring_dedup._find_anchor_runs(
        text, 50
    )
    assert len(starts) < 100 and (window_counts + repeat_counts).sum() == 1_000_000 - 49


def test_finds_duplicates_across_bucket_chunks(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_HELD_BYTES", 1)
    common_columns = {
        "text_key": [0],
        "start": [0],
        "end": [9],
        "anchor": [1],
        "lead": [1],
    }
    segments = [
        (5, b"012345678"),
        (3, b"012345678"),
        (4, b"012345678"),
        (1, b"01234567x"),
    ]
    batches = (
        pa.record_batch(common_columns | {"doc_rank": [rank], "text": [text]})
        for rank, text in segments
    )
    duplicates = map(pa.table, substring_dedup._find_bucket_duplicates(8, batches))
    ranges = [
        row
        for table in duplicates
        for row in collect_sorted_tuples(table, "doc_rank", "start", "end")
    ]
    assert sorted(ranges) == [(3, 0, 8), (4, 0, 9), (5, 0, 9)]


def test_empty_input_produces_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_reference_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.01")
    rows = collect_sorted_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*fields, sha256(kept_bytes).hexdigest())
        for *fields, kept_bytes in reference_substring_dedup(rows)
    ]
    assert collect_sorted_tuples(repeated_passages(spark, sample_dir)) == expected
