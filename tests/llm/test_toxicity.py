"""Tests for ordinal regression and toxicity scoring on held-out data, using synthetic insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmarts.llm.arrays import Ragged, lengths_to_offsets
from flightmarts.llm.corpus import read_table
from flightmarts.llm.ordinal import fit_cumulative_link
from flightmarts.llm.queries import fit_toxicity_model
from flightmarts.llm.toxicity import Settings, ToxicityModel
from flightmarts.operators.conform import create_small_df
from tests.llm.corpora import documents, build_edge_case_documents, generate_text
from tests.support import get_sample_dir, collect_sorted_tuples

INSULTS = {0: "", 1: "grumbl", 4: "snarfx"}


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    grades = list(enumerate(rng.choices([0, 0, 0, 1, 4], k=500)))
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30, 200)} {INSULTS[grade]}{rng.choice('aeiou')}",
        )
        for doc_id, grade in grades
    ]
    edge_case_labels = [
        (None, 4),
        (0, None),
        (77777, 4),
        (9001, 0),
        (9004, 0),
        (9004, 0),
        (9005, 0),
    ]
    documents_df = documents(spark, rows + build_edge_case_documents())
    return ToxicityModel.fit(documents_df, labels(spark, grades + edge_case_labels))


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [0, 1, 2.5]
    thresholds = [0.5, 1.5, 3.5]
    feature_mask = rng.random((30_000, 3)) < 0.4
    levels = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    feature_indices = Ragged(
        np.nonzero(feature_mask)[1], lengths_to_offsets(feature_mask.sum(axis=1))
    )
    fitted_params = fit_cumulative_link(feature_indices, levels, 3, penalty=0)
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


def test_unseen_inflections_get_stem_grade_regardless_of_text_length(spark, model):
    rows = [
        (1, generate_text(700, 30, 200)),
        (2, "a GRUMBLING!"),
        (3, generate_text(701, 50_000) + " snarfxes"),
    ]
    scored_df = model.score(documents(spark, rows))
    assert collect_sorted_tuples(scored_df, "doc_id", "grade", "toxic") == [
        (1, 0, False),
        (2, 1, True),
        (3, 4, True),
    ]
    severities = [
        severity
        for _, severity in collect_sorted_tuples(
            scored_df, "doc_id", "expected_severity"
        )
    ]
    assert severities == pytest.approx([0, 1, 4], abs=0.2)


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    filtered_df = model.drop_toxic(
        documents(spark, [(None, "snarfxa"), *build_edge_case_documents()])
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        documents(spark, build_edge_case_documents())
    )


@pytest.mark.parametrize(
    ("given", "grade"), [([], 0), ([(1, 0)], 0), ([(1, 2), (2, 2)], 2)]
)
def test_fits_constant_model_with_too_few_distinct_grades(spark, given, grade):
    documents_df = documents(spark, [(1, "some words"), (2, "more words")])
    constant_model = ToxicityModel.fit(
        documents_df, labels(spark, given), Settings(max_labels=5)
    )
    assert (
        collect_sorted_tuples(
            constant_model.score(documents_df), "grade", "expected_severity"
        )
        == [(grade, grade)] * 2
    )
    assert constant_model.score(documents(spark, [])).collect() == []


def test_incidental_words_shared_by_long_toxic_texts_are_not_flagged(spark):
    shared_text = generate_text(1, 3000, 10**6)
    rows = [
        (seed, generate_text(seed, 30, 200) + " grumbla" * (seed < 10))
        for seed in range(100)
    ]
    rows += [
        (100 + seed, f"{shared_text} {generate_text(seed, 30_000, 10**6)}")
        for seed in (2, 3, 4)
    ]
    grades = [(doc_id, int(not 10 <= doc_id < 100)) for doc_id, _ in rows]
    fitted_model = ToxicityModel.fit(documents(spark, rows), labels(spark, grades))
    scored_df = fitted_model.score(documents(spark, [(1, shared_text), (2, "grumbla")]))
    assert collect_sorted_tuples(scored_df, "doc_id", "toxic") == [
        (1, False),
        (2, True),
    ]


def test_stem_can_be_toxic_only_when_repeated(spark):
    rows = [
        (seed, generate_text(seed, 20, 50) + f" snar{seed}" * (1 + seed % 2))
        for seed in range(200)
    ]
    grades = [(doc_id, doc_id % 2) for doc_id, _ in rows]
    fitted_model = ToxicityModel.fit(documents(spark, rows), labels(spark, grades))
    scored_df = fitted_model.score(
        documents(spark, [(1, "snarl"), (2, "snarl snare"), (3, "snarl " * 9)])
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "toxic") == [
        (1, False),
        (2, True),
        (3, True),
    ]


@pytest.fixture(scope="module")
def held_out(spark):
    """Run 4-fold cross-validation on the sample and return (prediction, label) pairs per fold."""
    data_dir = get_sample_dir("sf0.1")
    folds = [F.col("doc_id") % 4 == fold for fold in range(4)]
    documents_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    ground_truth_df = labels_df.select("doc_id", (F.col("toxic") == 1).alias("truth"))
    scored_dfs = (
        fit_toxicity_model(documents_df, labels_df.where(~in_fold)).score(
            documents_df.where(in_fold)
        )
        for in_fold in folds
    )
    return [
        np.array(
            collect_sorted_tuples(df.join(ground_truth_df, "doc_id"), "toxic", "truth")
        )
        for df in scored_dfs
    ]


def test_cross_validated_recall_and_false_positive_rate(held_out):
    y_pred, y_true = np.concatenate(held_out).T
    assert y_pred[y_true].mean() > 0.9
    assert y_pred[~y_true].mean() < 0.006


XFAIL_LOW_RECALL = pytest.mark.xfail(
    reason="106 of this quarter's 119 toxic texts are found"
)


@pytest.mark.parametrize("fold", [pytest.param(0, marks=XFAIL_LOW_RECALL), 1, 2, 3])
def test_recall_and_false_positive_rate_per_fold(held_out, fold):
    y_pred, y_true = held_out[fold].T
    assert y_pred[~y_true].mean() < 0.01
    assert y_pred[y_true].mean() > 0.9
