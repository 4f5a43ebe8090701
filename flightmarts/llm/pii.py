"""PII detection and masking using weak supervision, with no labelled examples.

The labelers in ``pii_labelers`` vote on every candidate span in the corpus.
Expectation-maximisation estimates each labeler's reliability from their agreement rates (Dawid and
Skene, 1979). The weighted votes then provide pseudo-labels for training a logistic classifier. The
classifier also uses shape and context features, so it can score spans where all labelers abstain.
"""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName
from flightmarts.llm.arrays import Ragged
from flightmarts.llm.descent import Adam
from flightmarts.llm.ordinal import sigmoid
from flightmarts.llm.pii_labelers import (
    KINDS,
    LABELERS,
    Candidate,
    find_candidate_spans,
)
from flightmarts.llm.tasks import (
    Columns,
    decode_texts,
    map_texts,
    materialize,
    apply_text_udf,
)

MAX_EXAMPLES = 50_000

# Prior probability that a candidate is PII. It is below 0.5, so a tie leaves the text unmasked.
PRIOR = 0.4

# Smoothing prior: each labeler starts with this accuracy over this many pseudo-votes.
PRIOR_RELIABILITY = 0.8
PRIOR_PSEUDO_COUNT = 20

_EM_STEPS = 200
_CLASSIFIER_STEPS = 200
_SHRINKAGE = 0.05

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_()}
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, base: boolean>>"


class Span(NamedTuple):
    """A PII span covering code points ``[start, end)``."""

    kind: str
    start: int
    end: int
    base: bool


@dataclass(frozen=True)
class PiiDetector:
    """Holds the estimated labeler ``reliabilities`` and the span classifier trained from them."""

    reliabilities: dict[str, float]
    vote_weights: tuple[float, ...]
    feature_weights: dict[str, float]

    @classmethod
    def fit(cls, documents: DataFrame, max_examples: int = MAX_EXAMPLES) -> Self:
        """Estimate labeler reliabilities from all candidate spans and train the classifier.

        The classifier is trained on a deterministic pseudo-random sample of at most
        ``max_examples`` distinct candidates. With no candidates, it uses the prior reliabilities.
        """
        schema = "votes array<tinyint>, features array<string>, spans bigint"
        span_counts = materialize(map_texts(documents.select("text"), _tally, schema))
        # Safe to collect: there are at most 3 ** len(LABELERS) vote patterns.
        vote_patterns = sorted(
            span_counts.groupBy("votes").agg(F.sum("spans")).collect()
        )
        reliabilities = estimate_reliabilities(
            np.array([votes for votes, _ in vote_patterns]).reshape(-1, len(LABELERS)),
            np.array([count for _, count in vote_patterns]),
        )
        examples = (
            span_counts.where(F.exists("votes", lambda vote: vote != 0))
            .drop("spans")
            .distinct()
        )
        sample = (
            examples.orderBy(F.xxhash64("votes", "features"))
            .limit(max_examples)
            .toArrow()
        )
        vote_weights, feature_weights = _train_classifier(
            sample, _log_odds(reliabilities)
        )
        labeler_names = (labeler.__name__ for labeler in LABELERS)
        return cls(
            dict(zip(labeler_names, reliabilities.tolist())),
            vote_weights,
            feature_weights,
        )

    def spans(self, text: ColumnOrName) -> Column:
        """Return all PII spans (``kind``, ``start``, ``end``, ``base``), sorted by start and kind.

        Well-formed emails, IP addresses, card numbers and phone numbers are ``base`` spans. They
        are always included and may overlap across kinds. The classifier adds only non-overlapping
        spans, preferring the earliest and then the longest. Null text yields an empty array.
        """

        def find_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(self.find, decode_texts(texts)), pa.list_(_SPAN_ARROW_TYPE)
            )

        return apply_text_udf(text, find_batch, _SPANS_SCHEMA)

    def masked(self, text: ColumnOrName) -> Column:
        """Replace each PII span with a tag such as ``[EMAIL]``, preserving nulls.

        Overlapping spans are merged and use the first span's tag.
        """

        def mask_batch(texts: pa.Array) -> pa.Array:
            masked = [
                _mask_spans(text, self.find(text)) for text in decode_texts(texts)
            ]
            is_null = texts.is_null().to_numpy(zero_copy_only=False)
            return pa.array(masked, pa.string(), mask=is_null)

        return apply_text_udf(text, mask_batch, "string")

    def find(self, text: str) -> list[Span]:
        """Find the PII spans in a single string. See ``spans`` for the rules."""
        spans, accepted = [], []
        for span in find_candidate_spans(text):
            if span.is_base:
                spans.append(Span(span.kind, span.start, span.end, True))
            elif self._accepts(span):
                accepted.append(Span(span.kind, span.start, span.end, False))
        if accepted:
            is_covered = np.zeros(len(text), bool)
            for span in spans:
                is_covered[span.start : span.end] = True
            for span in sorted(
                accepted, key=lambda span: (span.start, -span.end, span.kind)
            ):
                if not is_covered[span.start : span.end].any():
                    is_covered[span.start : span.end] = True
                    spans.append(span)
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def _accepts(self, span: Candidate) -> bool:
        vote_score = sum(
            weight * vote
            for weight, vote in zip(self.vote_weights, _apply_labelers(span))
        )
        feature_score = sum(
            self.feature_weights.get(name, 0) for name in _extract_features(span)
        )
        return _log_odds(PRIOR) + vote_score + feature_score > 0


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and counts.

    Labeler errors are assumed to be independent. The E-step infers each pattern's probability of
    being PII; the M-step computes each labeler's expected agreement with the true label.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    # Ignore single-vote patterns: they are uninformative and only reinforce the current estimate.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_EM_STEPS):
        pii_probs = sigmoid(_log_odds(PRIOR) + votes @ _log_odds(reliabilities))[
            :, None
        ]
        correct_votes = counts @ (
            pii_probs * (votes > 0) + (1 - pii_probs) * (votes < 0)
        )
        total_votes = counts @ (votes != 0)
        reliabilities = (correct_votes + PRIOR_RELIABILITY * PRIOR_PSEUDO_COUNT) / (
            total_votes + PRIOR_PSEUDO_COUNT
        )
    return reliabilities


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _apply_labelers(span: Candidate) -> tuple[int, ...]:
    return tuple(labeler(span) for labeler in LABELERS)


def _extract_features(span: Candidate) -> tuple[str, ...]:
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d]+", "a", span.text))
    features = {
        "kind": "",
        "shape": shape[:8],
        "size": len(span.text).bit_length(),
        "before": "".join(span.before[-1:]),
        "after": "".join(span.after),
    }
    return tuple(f"{span.kind} {name} {value}" for name, value in features.items())


def _tally(batch: pa.RecordBatch) -> Columns:
    candidates = (
        span
        for text in decode_texts(batch["text"])
        for span in find_candidate_spans(text)
    )
    counts = Counter(
        (_apply_labelers(span), _extract_features(span)) for span in candidates
    )
    return {
        "votes": [votes for votes, _ in counts],
        "features": [features for _, features in counts],
        "spans": list(counts.values()),
    }


def _train_classifier(
    sample: pa.Table, labeler_log_odds: np.ndarray
) -> tuple[tuple[float, ...], dict[str, float]]:
    """Fit a logistic regression to each example's most likely label, weighted by confidence.

    L2 regularisation shrinks vote weights towards the labelers' log odds and feature weights
    towards zero.
    """
    if not len(sample):
        return tuple(labeler_log_odds.tolist()), {}
    votes = (
        sample["votes"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    feature_names = sample["features"].combine_chunks()
    encoded = feature_names.flatten().dictionary_encode()
    feature_ids = Ragged(encoded.indices.to_numpy(), feature_names.offsets.to_numpy())
    pii_probs = sigmoid(_log_odds(PRIOR) + votes @ labeler_log_odds)
    labels = pii_probs > 0.5
    sample_weights = np.abs(2 * pii_probs - 1) / len(sample)

    prior_weights = np.append(labeler_log_odds, np.zeros(len(encoded.dictionary)))
    weights = prior_weights.copy()
    vote_weights, feature_weights = np.split(weights, [len(labeler_log_odds)])
    optimizer = Adam(weights)
    for step in range(_CLASSIFIER_STEPS):
        logits = (
            _log_odds(PRIOR)
            + votes @ vote_weights
            + feature_ids.with_values(feature_weights[feature_ids.values]).sums()
        )
        errors = sample_weights * (sigmoid(logits) - labels)
        gradient = np.append(
            errors @ votes, np.bincount(feature_ids.values, feature_ids.spread(errors))
        )
        gradient += _SHRINKAGE * (weights - prior_weights)
        optimizer.step(gradient, 0.05 * (1 - step / _CLASSIFIER_STEPS))
    return tuple(vote_weights.tolist()), dict(
        zip(encoded.dictionary.to_pylist(), feature_weights.tolist())
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
