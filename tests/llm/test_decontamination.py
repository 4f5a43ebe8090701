"""Tests for the positional index and benchmark decontamination against a brute-force scan."""

import re
from collections import Counter

import duckdb
import pytest

from flightmarts.llm.decontamination import find_contamination
from flightmarts.llm.positional_index import PositionalIndex
from flightmarts.llm.queries import benchmark_overlap
from flightmarts.llm.statements import BENCHMARK_OVERLAP_SQL
from flightmarts.operators.conform import create_small_df
from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    build_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_table, get_sample_dir, collect_sorted_tuples


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(text, items):
    doc_words, hit_positions, matched_ids = words(text), set(), set()
    for item_id, item_text in items:
        item_words = words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for start in (
            i for i in range(len(doc_words)) if tuple(doc_words[i : i + n]) in ngrams
        ):
            hit_positions |= set(range(start, start + n))
            matched_ids.add(item_id)
    n_spans = sum(position - 1 not in hit_positions for position in hit_positions)
    return (
        len(doc_words),
        len(hit_positions),
        n_spans,
        tuple(sorted(matched_ids - {None})),
    )


def find_nearest_phrase_end(doc_words, start, phrase):
    remaining = iter(enumerate(doc_words[start:], start + 1))
    ends = [
        next((end for end, word in remaining if word == term), None) for term in phrase
    ]
    return ends[-1] if doc_words[start] == phrase[0] else None


def test_contamination_matches_brute_force(spark):
    item_words = generate_text(1, 30).split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (3, "Short, one!"),
        (4, "漢字"),
    ]
    items += [
        (3, "Short, one!"),
        (5, None),
        (6, "?!"),
        (None, generate_text(903, 30)),
        (7, "la " * 12),
    ]
    items += [(8, generate_text(901, 15)), (9, generate_text(7, 14, vocabulary=2))]
    rows = [
        (1, "; ".join(item_words).upper()),
        (2, " ".join(item_words[:9] + ["gap"] + item_words[9:18])),
        (3, " ".join(item_words[:10] + ["gap"] + item_words[18:])),
        (4, "la " * 9),
        (5, "la " * 25),
        *((10 + seed, generate_text(seed, 300, vocabulary=2)) for seed in range(8)),
        *build_edge_case_documents(),
    ]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, len(row.spans), tuple(row.item_ids))
        for row in actual
    ) == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_phrases_within_slop(spark, tmp_path, slop):
    rows = [(seed, generate_text(seed, 60, vocabulary=4)) for seed in range(6)]
    phrases = [
        (length, words(generate_text(50 + length, length, vocabulary=4)))
        for length in (1, 2, 4, 5)
    ]
    PositionalIndex.build(documents(spark, rows + rows[:1]), str(tmp_path / "index"))
    query_phrases = [*phrases, (8, []), (9, ["absent", "w1o"])]
    matches_df = PositionalIndex(spark, str(tmp_path / "index")).search(
        create_small_df(spark, query_phrases, "phrase_id bigint, words array<string>"),
        slop,
    )
    assert collect_sorted_tuples(matches_df, "phrase_id", "doc_id", "start", "end") == [
        (phrase_id, doc_id, start, end)
        for phrase_id, phrase in phrases
        for doc_id, text in rows
        for start in range(60)
        if (end := find_nearest_phrase_end(words(text), start, phrase))
        and end - start <= len(phrase) + slop
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a b")])).count()
        == 0
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_tuples(result_df, "n_words", "n_hit", "item_ids") == [
        (2, 0, [])
    ]


def test_benchmark_overlap_matches_reference_sql(spark):
    sample_dir = get_sample_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_overlap(spark, sample_dir), expected)
