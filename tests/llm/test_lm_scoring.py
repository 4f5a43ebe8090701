"""Tests for the GRU language model and document scoring."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from flightmarts.llm.descent import Adam
from flightmarts.llm.gru import EOS_TOKEN_ID, Gru, GruConfig, windows
from flightmarts.llm.lm_scoring import LanguageModel, TrainingConfig
from flightmarts.llm.queries import language_model_scores
from tests.llm.corpora import (
    documents,
    build_edge_case_documents,
    generate_text,
    tokenize_on_whitespace,
)
from tests.support import get_sample_dir, collect_sorted_tuples

SHAPE = GruConfig((0, 1, 4, 9), embedding=3, hidden=5)


def build_random_network():
    n_weights = sum(map(math.prod, SHAPE.matrices))
    return Gru(SHAPE, np.random.default_rng(0).normal(0, 0.7, n_weights))


def build_unigram_scorer(training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*tokenize_on_whitespace(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        token_counts = [
            counts[token] for token in [*tokenize_on_whitespace(text), None]
        ]
        log_likelihood = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(log_likelihood, rel=1e-9),
        )

    return score, counts.total()


def test_backpropagation_matches_finite_differences():
    network = build_random_network()
    stream = np.array([3, 8, 1, EOS_TOKEN_ID, 5, 5, 2, 7, 4, 6, EOS_TOKEN_ID])
    window = next(windows(stream, np.array([0, 6, 11]), steps=6))
    hidden_state = np.random.default_rng(1).normal(size=(SHAPE.hidden, 2))

    def loss(delta):
        return Gru(SHAPE, network.weights + delta).gradient(window, hidden_state)[0]

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in np.eye(len(network.weights)) * 1e-6
    ]
    assert network.gradient(window, hidden_state)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_factored_softmax_sums_to_one():
    streams = (np.array([4, 2, token, EOS_TOKEN_ID]) for token in range(9))
    probabilities = [
        math.exp(build_random_network().log_likelihoods(stream, 8)[2])
        for stream in streams
    ]
    assert sum(probabilities) == pytest.approx(1, abs=1e-6)


def test_hidden_state_persists_across_windows_and_resets_between_documents():
    network = build_random_network()
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, 9, length), EOS_TOKEN_ID)
        for length in [300, *range(4)] * 200
    ]
    unbatched = np.concatenate(
        [network.log_likelihoods(sequence, 1000) for sequence in sequences[:10]]
    )
    batched = network.log_likelihoods(np.concatenate(sequences), 7)
    assert batched[: len(unbatched)] == pytest.approx(unbatched, abs=1e-5)


def test_network_learns_long_range_dependency():
    keys = np.random.default_rng(3).integers(2, 4, 60_000)
    stream = np.concatenate([[key, 1, 1, 1, 1, key + 4, EOS_TOKEN_ID] for key in keys])
    network = Gru.untrained(
        GruConfig(SHAPE.class_starts, 8, 12), np.bincount(stream, None, 9) + 1, 0
    )
    optimizer = Adam(network.weights)
    for _ in range(3):
        network.learn(stream, 14, optimizer, 0.03)
    target_log_likelihoods = network.log_likelihoods(stream[:700], 3)[5::7]
    assert np.exp(target_log_likelihoods).min() > 0.9


def test_scores_edge_cases_when_most_token_counts_require_a_join(spark):
    training_rows = [
        (seed, generate_text(seed, 200, 300)) for seed in range(20)
    ] + build_edge_case_documents()[:12]
    rows = training_rows[:3] + build_edge_case_documents()
    config = TrainingConfig(modelled_tokens=10, listed_tokens=60, phases=((1, 0.0),))
    model = LanguageModel.fit(documents(spark, training_rows), config)
    unigram_scorer, n_training_tokens = build_unigram_scorer(
        text for _, text in training_rows
    )
    assert model.vocabulary.value.n_tokens == n_training_tokens
    assert 12 < len(model.vocabulary.value.hashes) <= 62

    actual = model.score(documents(spark, rows)).collect()
    expected = [(doc_id, *unigram_scorer(text)) for doc_id, text in rows]
    for row in actual:
        expected.remove((row.doc_id, row.n_tokens, row.n_known, row.base_score))
        # With a learning rate of zero, the network remains equivalent to the unigram model.
        assert row.score == pytest.approx(row.base_score, rel=1e-5)
    assert not expected


def test_fit_and_score_handle_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    (row,) = model.score(documents(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert math.isfinite(row.score)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    sample_dir = get_sample_dir("sf0.01")
    texts = dict(
        collect_sorted_tuples(
            pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    unigram_scorer, n_training_tokens = build_unigram_scorer(
        texts[doc_id] for doc_id in texts.keys() - held_out_ids
    )
    rows = language_model_scores(spark, sample_dir).collect()
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            n_training_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == unigram_scorer(
            texts[row.doc_id]
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
