"""Tests for tokenization, perfect hashing and the shard file round trip."""

import zlib
from collections import Counter
from contextlib import closing
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from flightmarts.llm import tokenizing
from flightmarts.llm.perfect_hash import PerfectHash
from flightmarts.llm.queries import token_shard_contents
from flightmarts.llm.token_shards import Shard, TokenShards
from flightmarts.llm.tokenizing import Encoding
from flightmarts.operators.conform import create_small_df
from tests.llm.corpora import (
    documents,
    build_edge_case_documents,
    generate_text,
    get_tokenizer_path,
)
from tests.support import get_sample_dir, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\u0085\x1c\u0301'.1aΣж中😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer_and_encoding(name):
    return Tokenizer.from_file(get_tokenizer_path(name)), Encoding.from_file(
        get_tokenizer_path(name), 0
    )


def get_reference_token_ids(text, name="byte_bpe_50k"):
    return [
        *tokenizer_and_encoding(name)[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
@settings(max_examples=400, database=None, deadline=None)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    token_ids = tokenizer_and_encoding(name)[1].encode(pa.array(texts, pa.string()))
    assert token_ids.to_lists().to_pylist() == [
        get_reference_token_ids(text, name) for text in texts
    ]


def test_encoding_handles_full_cache_and_ids_above_uint16(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 500)
    encoding = Encoding.from_file(get_tokenizer_path("byte_bpe_50k"), 70_000)
    for text in (generate_text(seed, 200, 150) for seed in range(5)):
        assert encoding.encode(
            pa.array([text])
        ).values.tolist() == get_reference_token_ids(text)[:-1] + [70_000]


def test_encodes_full_text_when_tokenizer_does_not_support_chunking():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k"))
    tokenizer.normalizer = normalizers.Prepend("_")
    token_ids = (
        Encoding(tokenizer.to_str(), 0).encode(pa.array(["one two three"])).values
    )
    assert token_ids.tolist() == [*tokenizer.encode("one two three").ids, 0]


@pytest.mark.parametrize("size", [0, 1, 2, 63, 100_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.column_stack([np.arange(size) // 2 - 5, np.arange(size) % 2])
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys).tolist()) == list(range(size))
    assert perfect_hash.words.nbytes * 8 <= 3.5 * size + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 2), np.int64))


def test_shard_round_trip_and_lookup_by_doc_id(spark, tmp_path):
    rows = [
        (3 * seed, generate_text(seed, seed)) for seed in range(60)
    ] + build_edge_case_documents()
    encoding = tokenizer_and_encoding("byte_bpe_50k")[1]
    shards = TokenShards.write(
        documents(spark, rows), str(tmp_path), encoding, shard_tokens=900
    )

    def collect_token_rows(df):
        return Counter(
            (r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in df.collect()
        )

    assert collect_token_rows(shards.read()) == Counter(
        (doc_id, *get_reference_token_ids(text)) for doc_id, text in rows
    )
    sorted_rows = shards.read().orderBy("start").collect()
    manifest = sorted(shards.manifest.collect())
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in sorted_rows] == non_null_ids + [None] * 3
    payload = np.concatenate(
        [np.fromfile(tmp_path / f"{row.name}.ids", "<u2") for row in manifest]
    )
    assert len(manifest) > 3
    for row in sorted_rows:
        assert (
            payload[row.start : row.start + row.n_tokens].astype("<u4").tobytes()
            == row.ids
        )

    lookup_ids = [30, 30, 31, 9004, 9005, 2**63 - 1, None]
    matches_df = shards.look_up(
        create_small_df(spark, zip(lookup_ids), "doc_id bigint")
    )
    assert collect_token_rows(matches_df) == Counter(
        (doc_id, *get_reference_token_ids(text))
        for doc_id, text in rows
        if doc_id in lookup_ids[:-1]
    )
    with closing(Shard(str(tmp_path), manifest[0].name)) as shard:
        assert shard.get(6).tolist() == get_reference_token_ids(generate_text(2, 2))
        assert all(shard.get(missing_id) is None for missing_id in range(1, 3000, 3))
    with pytest.raises(FileExistsError):
        TokenShards.write(documents(spark, rows), str(tmp_path), encoding)


def test_empty_input_produces_no_shards(spark, tmp_path):
    encoding = tokenizer_and_encoding("byte_bpe_50k")[1]
    shards = TokenShards.write(documents(spark, []), tmp_path.as_uri(), encoding)
    assert (
        shards.read().count()
        == shards.look_up(documents(spark, [(1, "")])).count()
        == 0
    )


def test_token_shard_contents_query_matches_reference_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.001")
    offset = 0
    expected = []
    for doc_id, text in collect_sorted_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        token_ids = np.array(get_reference_token_ids(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert collect_sorted_tuples(token_shard_contents(spark, sample_dir)) == expected
