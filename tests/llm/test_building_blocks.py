"""Tests for word hashing, shared keys, connected components and joins on document keys."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmarts.llm import shared_keys
from flightmarts.llm.arrays import Ragged, splitmix64_mix
from flightmarts.llm.components import connected_components
from flightmarts.llm.corpus import semi_join_keys, to_keyed_documents, anti_join_keys
from flightmarts.llm.tasks import split_text_batches
from flightmarts.llm.words import Words, build_shingle_sets
from flightmarts.operators.conform import create_small_df
from tests.llm.corpora import documents, shingle_set, tokenize_on_whitespace
from tests.support import collect_sorted_tuples

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\x00 \t\n\x1c\u00a0", max_size=60), max_size=6
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = Words.of(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    words = [word for text in texts for word in tokenize_on_whitespace(text)]
    assert hashes.lengths.tolist() == [
        len(tokenize_on_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(TEXTS, st.integers(1, 5))
@settings(database=None, deadline=None)
def test_shingle_set_sizes_match_reference(texts, shingle_size):
    set_ids, shingle_sets = build_shingle_sets(
        pa.array(texts, pa.string()), shingle_size
    )
    expected = [frozenset(shingle_set(text, shingle_size)) for text in texts]
    assert shingle_sets.lengths.tolist() == list(map(len, expected))
    assert len(set(set_ids)) == len(set(expected))


def test_split_text_batches_limits_size_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    slices = [part["text"].to_pylist() for part in split_text_batches(iter([batch]), 4)]
    assert slices == [["aa", None, "bb"], ["c" * 9], ["d"]]


def test_hot_key_is_sent_to_its_hash_bucket_once_per_batch():
    keys = splitmix64_mix(
        np.column_stack([np.full(1000, 7), np.arange(10, 1010)]).ravel()
    )
    blocks = shared_keys._partition_by_key(
        np.arange(1000), Ragged(keys, np.arange(0, 2001, 2)), 997
    )
    bucket_keys = blocks["keys"][blocks["bucket"].tolist().index(keys[0] % 997)].as_py()
    assert np.count_nonzero(np.frombuffer(bucket_keys, np.uint64) == keys[0]) == 1


def test_finds_shared_keys_across_bucket_chunks(monkeypatch):
    monkeypatch.setattr(shared_keys, "_HELD_BYTES", 1)
    blocks = [
        pa.record_batch(
            [[np.int64(values).tobytes()] for values in block], ["keys", "owners"]
        )
        for block in [([5, 6], [1, 1]), ([7, 6], [2, 1]), ([5, 8], [3, 3]), ([5], [4])]
    ]
    shared_batches = map(
        pa.record_batch, shared_keys._find_shared_in_bucket(1, iter(blocks))
    )
    (keys_by_owner,) = map(pa.table, shared_keys._group_keys_by_owner(shared_batches))
    assert collect_sorted_tuples(keys_by_owner) == [(1, [5]), (3, [5]), (4, [5])]


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 800))]
    edges += [(7000, 7000), (7001, None), (None, None), (900, 500)]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 800), 900]
    ]
    assert collect_sorted_tuples(components_df) == expected


def test_document_keys_distinguish_rows_with_duplicate_or_null_ids(spark):
    rows = [(1, "a"), (1, "b"), (None, "a"), (2**63 - 1, "a"), (2, None), (2, None)]
    docs_df = documents(spark, rows)
    keys_df = to_keyed_documents(documents(spark, [(1, "a"), (None, "a"), (2, None)]))
    assert Counter(
        collect_sorted_tuples(semi_join_keys(docs_df, keys_df), "doc_id", "text")
    ) == Counter([(1, "a"), (None, "a"), (2, None), (2, None)])
    assert collect_sorted_tuples(
        anti_join_keys(docs_df, keys_df), "doc_id", "text"
    ) == [(1, "b"), (2**63 - 1, "a")]
    assert anti_join_keys(docs_df, keys_df).columns == docs_df.columns
