"""Tests for the exact Jaccard join and MinHash against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations, product

import pytest

from flightmarts.llm import linking
from flightmarts.llm.jaccard_join import (
    build_adaptive_prefixes,
    drop_near_duplicates,
    jaccard_components,
    find_jaccard_links,
)
from flightmarts.llm.minhash import (
    MinHash,
    fingerprint,
    estimate_jaccard,
    near_duplicate_classes,
)
from flightmarts.llm.queries import minhash_classes, similar_documents
from flightmarts.operators.conform import create_small_df
from tests.llm.corpora import (
    brute_force_components,
    documents,
    replace_random_words,
    build_edge_case_documents,
    generate_text,
    shingle_set,
    get_min_ids,
)
from tests.support import get_sample_dir, collect_sorted_tuples


def corpus():
    """Build rows with a near-threshold cluster, sliding windows, boilerplate and boundary cases."""
    base_text = generate_text(1, 70)
    chain_words = generate_text(2, 200).split()
    boilerplate = generate_text(3, 60)
    texts = [replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 130, 5)]
    texts += [f"{boilerplate} {generate_text(seed, seed)}" for seed in range(4, 30)]
    texts += [
        generate_text(40, 84),
        generate_text(40, 104),
        generate_text(41, 84),
        generate_text(41, 105),
    ]
    texts += [generate_text(seed, 8, vocabulary=2) for seed in range(60)]
    return [
        (i * 37 % 1009, text) for i, text in enumerate(texts)
    ] + build_edge_case_documents()


@pytest.mark.parametrize(("percent", "size"), [(80, 5), (55, 3)])
def test_components_match_brute_force(spark, percent, size):
    rows = corpus()
    component_ids = get_min_ids(rows, brute_force_components(rows, percent, size))
    expected = [
        (doc_id, len(shingle_set(text, size)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    components_df = jaccard_components(documents(spark, rows), percent, size)
    assert Counter(collect_sorted_tuples(components_df)) == Counter(expected)


def test_links_and_link_counts_match_brute_force(spark):
    def is_similar(a, b):
        return bool(overlap := len(a & b)) and 180 * overlap >= 80 * (len(a) + len(b))

    rows = [(doc_id, frozenset(shingle_set(text))) for doc_id, text in corpus()]
    members_df, pairs_df = find_jaccard_links(documents(spark, corpus()))

    expected_counts = [
        (doc_id, len(a), sum(is_similar(a, b) for _, b in rows) - bool(a))
        for doc_id, a in rows
    ]
    assert Counter(
        collect_sorted_tuples(members_df, "doc_id", "n_shingles", "n_links")
    ) == Counter(expected_counts)
    sets_by_doc = {(doc_id, len(shingles)): shingles for doc_id, shingles in rows}
    sets_by_id = {
        set_id: sets_by_doc[doc_id, size]
        for doc_id, set_id, size, _ in collect_sorted_tuples(members_df)
    }
    expected_pairs = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(sorted(sets_by_id.items()), 2)
        if is_similar(a, b)
    ]
    assert (
        sorted(
            (*sorted(set_ids), similarity)
            for *set_ids, similarity in collect_sorted_tuples(pairs_df)
        )
        == expected_pairs
    )


def test_empty_input_produces_no_links(spark):
    assert [df.count() for df in find_jaccard_links(documents(spark, []))] == [0, 0]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = linking._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", verify_spy)
    rows = [
        (seed, replace_random_words(generate_text(1, 150), seed, 1) + f" own{seed}")
        for seed in range(1500)
    ]
    assert set(
        collect_sorted_tuples(
            jaccard_components(documents(spark, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 20 * len(rows)


@pytest.mark.parametrize("operator", [jaccard_components, near_duplicate_classes])
def test_pairs_just_below_threshold_avoid_pairwise_shingle_lookups(
    spark, monkeypatch, operator
):
    pair_counts = []
    original_verify = linking._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", verify_spy)
    # Synthetic template with two fields. Texts that share one field have 79% Jaccard similarity.
    template = " ".join(f"form{i}" for i in range(26))
    field_values = list(product(range(24), repeat=2))
    texts = [
        f"{template} a{x} b{x} c{x} d{x} e{y} f{y} g{y} h{y}" for x, y in field_values
    ]
    rows = [
        *enumerate(texts),
        *((1000 + doc_id, f"{texts[doc_id]} more") for doc_id in range(0, 576, 48)),
    ]
    kwargs = {"shingle_words": 1}
    if operator is near_duplicate_classes:
        kwargs = {"family": MinHash(**kwargs)}
    result_df = operator(documents(spark, rows), **kwargs)
    assignments = sorted(
        collect_sorted_tuples(result_df, "doc_id", result_df.columns[-1])
    )
    assert assignments == [(doc_id, doc_id % 1000) for doc_id, _ in rows]
    assert sum(pair_counts) < 60 * len(rows)


@pytest.mark.parametrize("needs", [1, 2])
def test_finds_sparse_links_among_pairs_just_below_threshold(spark, needs):
    # Sets of 45 shingles need an overlap of 40 to link. All pairs share 39; edge endpoints share 40.
    edges = [(node, node + 1) for node in range(0, 300, 10)] + [(1, 2), (2, 299)]
    set_rows = [
        (
            node,
            45,
            [
                *range(-39, 0),
                *(1024 * i for i, edge in enumerate(edges) if node in edge),
            ],
        )
        for node in range(300)
    ]
    sets_df = create_small_df(
        spark, set_rows, "set_id bigint, size bigint, shingles array<bigint>"
    )
    posting_lists = [range(300), *(edges if needs == 2 else [])]
    posting_rows = [
        (token, node, 45, needs)
        for token, nodes in enumerate(posting_lists)
        for node in nodes
    ]
    postings_df = create_small_df(
        spark, posting_rows, "token bigint, set_id bigint, size bigint, needs int"
    )
    expected = [(node + 1, node) for node in range(0, 300, 10)] + [(2, 0), (299, 0)]
    assert sorted(
        collect_sorted_tuples(linking.cluster_similar_sets(postings_df, sets_df, 80))
    ) == sorted(expected)


def test_prefix_is_extended_only_while_posting_lists_are_short(spark):
    rare = [(set_id, 10, list(range(10))) for set_id in (1, 2)]
    mixed = [(set_id, 10, [20, 21, 22, *range(30, 37)]) for set_id in (3, 4)]
    common = [(set_id, 10, list(range(30, 40))) for set_id in range(5, 200)]
    schema = "set_id bigint, size bigint, shingles array<bigint>"
    prefixes_df = build_adaptive_prefixes(
        create_small_df(spark, rare + mixed + common, schema), 80
    )
    prefix_lengths_df = (
        prefixes_df.where("set_id IN (1, 3)").groupBy("set_id", "needs").count()
    )
    assert collect_sorted_tuples(prefix_lengths_df) == [(1, 4, 6), (3, 1, 3)]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (5, generate_text(1, 90)),
        (3, replace_random_words(generate_text(1, 90), 0, 1)),
        *build_edge_case_documents(),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    dropped_rows = Counter(rows) - Counter(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    )
    assert Counter(doc_id for doc_id, _ in dropped_rows.elements()) == Counter(
        [5, None, 9004, 9006, 2**63 - 1]
    )
    assert (
        deduplicated_df.columns == documents(spark, []).columns
        and deduplicated_df.count() == len(rows) - 5
    )


def test_signatures_estimate_jaccard_similarity(spark):
    base_text = generate_text(1, 40_000, 10**6)
    pairs = [
        (base_text, replace_random_words(base_text, 0, n_edits))
        for n_edits in (0, 500, 3000, 10_000)
    ]
    pairs += [(base_text, generate_text(2, 400)), ("A  b", "a b")]
    pairs_df = create_small_df(spark, [*pairs, (None, " ")], "one string, other string")
    left_sig = MinHash().signature("one")
    right_sig = MinHash().signature("other")
    estimates_df = pairs_df.select(
        estimate_jaccard(left_sig, right_sig),
        fingerprint(left_sig),
        fingerprint(right_sig),
    )
    *rows, blank_row = estimates_df.collect()
    assert tuple(blank_row) == (1, "f" * 1024, "f" * 1024)
    for texts, (estimate, left_fingerprint, right_fingerprint) in zip(
        pairs, rows, strict=True
    ):
        a, b = map(shingle_set, texts)
        assert estimate == pytest.approx(len(a & b) / len(a | b), abs=0.12)
        assert (left_fingerprint == right_fingerprint) == (a == b)


def test_lsh_banding_matches_brute_force(spark):
    rows = corpus()
    class_ids = get_min_ids(rows, brute_force_components(rows))
    classes_df = near_duplicate_classes(documents(spark, rows), band_rows=4)
    assert Counter(collect_sorted_tuples(classes_df)) == Counter(
        (doc_id, class_id) for (doc_id, _), class_id in zip(rows, class_ids)
    )


def test_minhash_matches_exact_jaccard_on_sample_data(spark):
    exact_components = collect_sorted_tuples(
        similar_documents(spark, get_sample_dir("sf0.01")), "doc_id", "component_id"
    )
    assert (
        collect_sorted_tuples(minhash_classes(spark, get_sample_dir("sf0.01")))
        == exact_components
    )
    assert any(doc_id != component_id for doc_id, component_id in exact_components)


@pytest.mark.parametrize("operator", [jaccard_components, near_duplicate_classes])
def test_empty_input_produces_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
