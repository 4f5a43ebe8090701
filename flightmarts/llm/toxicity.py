"""Document toxicity scoring using ordinal regression on word and word-stem features."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName
from flightmarts.functions.numbers import weighted_mean
from flightmarts.llm.arrays import (
    Ragged,
    mark_run_starts,
    splitmix64_mix,
    lengths_to_offsets,
)
from flightmarts.llm.corpus import KEY_COLUMNS, to_keyed_documents
from flightmarts.llm.minhash import MinHash
from flightmarts.llm.ordinal import fit_cumulative_link, compute_grade_probabilities
from flightmarts.llm.tasks import Columns, map_texts, materialize, apply_text_udf
from flightmarts.llm.words import LETTERS_AND_DIGITS, Words
from flightmarts.operators.joins import broadcast_if_small

# Word prefixes of these lengths are also features, so unseen inflections of known insults match.
STEM_BYTES = (4, 5, 6, 7, 8)

# A stem emits one feature per count threshold reached, since a single occurrence may be noise.
STEM_COUNTS = (1, 2, 4)

# Minimum factor by which a feature must raise the odds of toxicity. With many labels, common words
# become statistically significant through language or length, but have little predictive value.
MIN_ODDS_RATIO = 4

# A word is a marker if at least this fraction of the labelled texts containing it are toxic.
MARKER_PURITY = 0.9

# Weights are quantized to multiples of a power of two, so their sums are order-independent.
_WEIGHT_STEPS = 1024

_PREDICTION = "struct<toxic: boolean, toxic_probability: double, grade: int, expected_severity: double>"


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters.

    Training uses a deterministic pseudo-random sample of at most ``max_labels`` labelled documents,
    with near-duplicates removed. The top ``max_features`` features are selected from those found
    in at least ``min_texts`` toxic texts, with unusually long texts down-weighted.
    ``marker_steps`` can refine binary labels: a toxic text gains one grade for each of these
    thresholds that its distinct marker word count reaches.
    """

    max_labels: int = 50_000
    max_features: int = 4096
    min_texts: int = 2
    penalty: float = 0.1
    marker_steps: tuple[int, ...] = ()


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with 64-bit hashed features and thresholds between adjacent ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, settings: Settings = Settings()
    ) -> Self:
        """Train on ``labels`` (``doc_id``, ``grade``), where 0 is clean and higher is more toxic.

        Labels with nulls or no matching document are ignored. Duplicate ids use the highest grade.
        With a single grade, the model always predicts that grade; with no labels, it predicts 0.
        """
        examples = _sample_examples(documents, labels, settings.max_labels)
        features = _select_features(examples, settings)

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            indices = _get_feature_indices(batch["text"], features)
            return {"grade": batch["grade"], "present": indices.to_binary()}

        table = map_texts(examples, encode_batch, "grade int, present binary").toArrow()
        table = table.sort_by([("grade", "ascending"), ("present", "ascending")])
        if not len(table):
            return cls(features, np.zeros(0), np.zeros(0), np.zeros(1, np.int32))
        feature_indices = Ragged.from_binary(table["present"].combine_chunks(), "i4")
        refined_grades = _refine_grades(
            table["grade"].to_numpy(), feature_indices, features, settings.marker_steps
        )
        grades, levels = np.unique(refined_grades, return_inverse=True)
        weights, thresholds = fit_cumulative_link(
            feature_indices, levels, len(features), settings.penalty
        )
        return cls(
            features[weights > 0],
            weights[weights > 0],
            thresholds,
            grades.astype(np.int32),
        )

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of ``toxic``, ``toxic_probability``, ``grade`` and ``expected_severity``.

        ``grade`` is the median of the predicted distribution (the lower grade on a tie), and
        ``toxic`` is true if it is above 0. Text is not truncated, and adding text never lowers a
        score. Null is treated as empty text, which gets the lowest possible score.
        """
        return apply_text_udf(text, self._predict, _PREDICTION)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``predict`` fields per row, including duplicate or null ids."""
        predictions = documents.select(
            "doc_id", self.predict("text").alias("prediction")
        )
        return predictions.select("doc_id", "prediction.*")

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out rows predicted to be ``toxic``, preserving all columns."""
        return documents.where(~self.predict("text").toxic)

    def _predict(self, texts: pa.Array) -> pa.Array:
        feature_indices = _get_feature_indices(texts, self.features)
        scores = feature_indices.with_values(
            self.weights[feature_indices.values]
        ).sums()
        probabilities = compute_grade_probabilities(scores, self.thresholds)
        median_grade = self.grades[np.searchsorted(self.thresholds, scores)]
        prediction = {
            "toxic": median_grade > 0,
            "toxic_probability": np.minimum(probabilities @ (self.grades > 0), 1),
            "grade": median_grade,
            "expected_severity": probabilities @ self.grades,
        }
        return pa.record_batch(prediction).to_struct_array()


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample at most ``max_labels`` training examples (``text``, ``grade``)."""
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("grade").cast("int")
    ).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched_labels = max_grades.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    labelled = to_keyed_documents(documents).join(F.broadcast(sample), "doc_id")
    labelled = materialize(
        labelled.withColumns(
            {
                "family": MinHash(1).signature("text")[0],
                "row": F.monotonically_increasing_id(),
            }
        )
    )
    # Remove near-duplicates so harmless words in a widely copied toxic text do not look toxic.
    representatives = labelled.groupBy("family", "grade").agg(
        F.min(F.struct(*KEY_COLUMNS, "row")).alias("first")
    )
    selected_ids = (
        representatives.orderBy(F.xxhash64("family"), "grade")
        .limit(max_labels)
        .select("first.row")
    )
    return labelled.join(broadcast_if_small(selected_ids), "row", "left_semi").select(
        "text", "grade"
    )


def _select_features(examples: DataFrame, settings: Settings) -> np.ndarray:
    """Select features with a toxic rate above the base rate, ranked by log-likelihood ratio."""

    def count_features(batch: pa.RecordBatch) -> Columns:
        feature_groups = [
            group.distinct() for group in _extract_features(batch["text"])
        ]
        codes, features = pd.factorize(
            np.concatenate([group.values for group in feature_groups])
        )
        row_indices = np.concatenate([group.row_numbers() for group in feature_groups])
        weights = batch["weight"].to_numpy()[row_indices]
        is_toxic = batch["grade"].to_numpy()[row_indices] > 0
        text_counts = np.bincount(codes, weights)
        toxic_counts = np.bincount(codes, weights * is_toxic)
        return {"feature": features, "texts": text_counts, "toxic": toxic_counts}

    examples = _add_sample_weights(examples)
    base_rate = examples.agg(
        weighted_mean((F.col("grade") > 0).cast("double"), "weight")
    ).first()[0]
    if base_rate is None or base_rate == 0:
        return np.zeros(0, np.int64)
    counts = (
        map_texts(
            examples, count_features, "feature bigint, texts double, toxic double"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    toxic_count = F.col("toxic")
    toxic_rate = F.col("toxic") / F.col("texts")
    clean_term = (F.col("texts") - toxic_count) * F.log(
        F.try_divide(1 - toxic_rate, F.lit(1 - base_rate))
    )
    log_likelihood_ratio = toxic_count * F.log(toxic_rate / base_rate) + F.coalesce(
        clean_term, F.lit(0)
    )
    meets_odds_ratio = toxic_rate * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * (
        1 - toxic_rate
    )
    candidates = counts.where((toxic_count >= settings.min_texts) & meets_odds_ratio)
    top_features = candidates.orderBy(log_likelihood_ratio.desc(), "feature").limit(
        settings.max_features
    )
    return np.array(
        [row.feature for row in top_features.select("feature").collect()], np.int64
    )


def _add_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a sample ``weight`` column: 1 up to the median text length, decreasing beyond it.

    A long text is weak evidence for any single word. Without down-weighting, rare words that
    happen to appear in a few long toxic texts would outrank actual insults.
    """
    length = F.greatest(F.length("text"), F.lit(1))
    median_length = examples.agg(F.median(length)).first()[0] or 1
    scaled_weight = F.ceil(_WEIGHT_STEPS * F.least(median_length / length, F.lit(1)))
    return examples.withColumn("weight", scaled_weight / _WEIGHT_STEPS)


def _extract_features(texts: pa.Array) -> list[Ragged]:
    """Extract hashed features for each text. Word hashes are odd and stem hashes are even."""
    words = Words.of(texts, LETTERS_AND_DIGITS)
    word_hashes = words.hashes()
    prefixes = words.starts.with_values(words.heads(8))
    feature_groups = [word_hashes.with_values(word_hashes.values.view(np.int64) | 1)]
    for size in STEM_BYTES:
        stems = prefixes.where(words.lengths >= size)
        stems, counts = _count_hashes(
            stems.with_values(splitmix64_mix(stems.values & (256**size - 1)))
        )
        for min_count in STEM_COUNTS:
            frequent_stems = stems.where(counts >= min_count)
            feature_groups.append(
                frequent_stems.with_values(
                    splitmix64_mix(frequent_stems.values + min_count).view(np.int64)
                    & -2
                )
            )
    return feature_groups


def _count_hashes(hashes: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct hashes in each row and their occurrence counts."""
    codes, _ = pd.factorize(hashes.values + hashes.row_numbers().view(np.uint64))
    return hashes.where(mark_run_starts(np.maximum.accumulate(codes))), np.bincount(
        codes
    )


def _get_feature_indices(texts: pa.Array, features: np.ndarray) -> Ragged:
    """Return the indices of the ``features`` present in each text."""
    vocabulary, packed_pairs = pd.Index(features), []
    for group in _extract_features(texts):
        indices = vocabulary.get_indexer(group.values)
        matches = group.with_values(indices).where(indices >= 0)
        packed_pairs.append(matches.row_numbers() << 32 | matches.values)
    packed_pairs = np.sort(np.concatenate(packed_pairs))
    packed_pairs = packed_pairs[mark_run_starts(packed_pairs)]
    feature_counts = np.bincount(packed_pairs >> 32, minlength=len(texts))
    return Ragged(packed_pairs.astype(np.int32), lengths_to_offsets(feature_counts))


def _refine_grades(
    grades: np.ndarray,
    feature_indices: Ragged,
    features: np.ndarray,
    marker_steps: tuple[int, ...],
) -> np.ndarray:
    """Raise each toxic text's grade by one for every marker word count threshold it reaches."""
    text_counts = np.bincount(feature_indices.values, minlength=len(features))
    toxic_counts = np.bincount(
        feature_indices.values, feature_indices.spread(grades > 0), len(features)
    )
    is_marker = (features % 2 == 1) & (
        toxic_counts >= MARKER_PURITY * (text_counts + 0.5)
    )
    marker_counts = feature_indices.where(is_marker[feature_indices.values]).lengths
    return grades + (grades > 0) * np.searchsorted(
        marker_steps, marker_counts, side="right"
    )
