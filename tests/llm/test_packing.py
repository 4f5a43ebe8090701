"""Tests for first-fit decreasing bin packing and the document-to-sequence round trip."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightmarts.llm.packing import BinCapacityTree, assemble_sequences, pack_documents
from flightmarts.llm.queries import packed_pieces
from flightmarts.llm.tokenizing import Encoding
from tests.llm.corpora import (
    documents,
    build_edge_case_documents,
    generate_text,
    get_tokenizer_path,
)
from tests.support import get_sample_dir, collect_sorted_tuples

END_ID, PAD_ID = 2, 99_999


def encoding():
    return Encoding.from_file(get_tokenizer_path("word_bpe_49k"), END_ID)


@given(st.lists(st.integers(1, 20), max_size=70))
@settings(database=None, deadline=None)
def test_capacity_tree_selects_first_fit_bin(sizes):
    tree = BinCapacityTree(len(sizes), 20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_every_token_is_packed_exactly_once(spark):
    rows = [
        (seed, generate_text(seed, 3 * seed)) for seed in range(50)
    ] + build_edge_case_documents()
    pieces_df = pack_documents(
        documents(spark, rows), encoding(), length=200, group_bytes=100_000
    ).cache()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"
        )
        starts = range(0, len(token_ids), 200)
        expected.update(
            (doc_id, start, len(token_ids), token_ids[start : start + 200].tobytes())
            for start in starts
        )
    assert (
        Counter(
            collect_sorted_tuples(pieces_df, "doc_id", "start", "doc_tokens", "ids")
        )
        == expected
    )

    sequence_bytes = defaultdict(bytes)
    for sequence_id, offset, token_ids in collect_sorted_tuples(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        assert 4 * offset == len(sequence_bytes[sequence_id])
        sequence_bytes[sequence_id] += token_ids
    for row in assemble_sequences(pieces_df, PAD_ID, 200).collect():
        padding = (
            [] if row.n_tokens.bit_count() == 1 else [PAD_ID] * (200 - row.n_tokens)
        )
        assert row.n_tokens <= 200
        assert (
            row.ids
            == sequence_bytes.pop(row.sequence_id) + np.array(padding, "<u4").tobytes()
        )
    assert not sequence_bytes


def test_grouping_depends_on_seed_not_partitioning(spark):
    rows = [(seed, generate_text(seed, 20)) for seed in range(80)]
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            pack_documents(
                documents(spark, rows, partitions), encoding(), 256, 2000, seed
            )
        )
        for partitions, seed in ((1, 0), (4, 0), (4, 1))
    )
    assert baseline == repartitioned != reseeded


def test_duplicate_rows_do_not_skew_groups(spark):
    pieces_df = pack_documents(
        documents(spark, [(1, "same")] * 2000), encoding(), group_bytes=14_000
    )
    group_sizes = Counter(
        sequence_id >> 32
        for (sequence_id,) in collect_sorted_tuples(pieces_df, "sequence_id")
    )
    assert len(group_sizes) == 10 and max(group_sizes.values()) < 300


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), encoding()), PAD_ID
        ).count()
        == 0
    )


def test_padding_is_below_one_percent_on_sample_data(spark):
    pieces = collect_sorted_tuples(
        packed_pieces(spark, get_sample_dir("sf0.01")), "sequence_id", "length"
    )
    assert sum(length for _, length in pieces) > 0.99 * 4096 * len(dict(pieces))
