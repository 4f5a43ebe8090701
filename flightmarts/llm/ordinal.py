"""Cumulative-link (proportional odds) regression on sparse binary features (McCullagh, 1980).

A row's score is the sum of its feature weights, and ``P(grade <= k) = sigmoid(t[k] - score)``.
All thresholds ``t`` share the same score, so the cumulative probabilities never cross.
"""

import numpy as np

from flightmarts.llm.arrays import Ragged
from flightmarts.llm.descent import Adam

TRAINING_STEPS = 400
INITIAL_LEARNING_RATE = 0.3


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def compute_grade_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a probability matrix with one row per score and one column per grade."""
    return np.diff(sigmoid(thresholds - scores[:, None]), axis=1, prepend=0, append=1)


def fit_cumulative_link(
    features: Ragged, labels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, with an L1 weight ``penalty``.

    ``features`` holds each row's feature indices, and ``labels`` must include every integer from 0
    to its maximum. Weights are constrained to be non-negative, so that padding a row with benign
    content cannot lower its score.
    """
    n_thresholds = int(labels.max(initial=0))
    # Parameter layout: weights, the first threshold, then the log gaps between thresholds.
    parameters = np.zeros(n_features + n_thresholds)
    weights = parameters[:n_features]
    spacing = parameters[n_features:]
    if n_thresholds == 0:
        return weights, spacing
    optimizer = Adam(parameters, memory=0.95)
    row_indices = features.row_numbers()
    for step in range(TRAINING_STEPS):
        gaps = np.exp(spacing[1:])
        bounds = np.concatenate([[-np.inf], _spacing_to_thresholds(spacing), [np.inf]])
        scores = features.with_values(weights[features.values]).sums()
        lower_cdf = sigmoid(bounds[labels] - scores)
        upper_cdf = sigmoid(bounds[labels + 1] - scores)
        likelihood = np.maximum(upper_cdf - lower_cdf, 1e-12)
        grad_score = 1 - upper_cdf - lower_cdf
        grad_upper = -upper_cdf * (1 - upper_cdf) / likelihood
        grad_bounds = np.bincount(labels + 1, grad_upper, n_thresholds + 2)
        grad_bounds += np.bincount(labels, -grad_score - grad_upper, n_thresholds + 2)
        grad_spacing = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(1, gaps)
        grad_weights = (
            np.bincount(features.values, grad_score[row_indices], n_features) + penalty
        )
        optimizer.step(
            np.append(grad_weights, grad_spacing),
            INITIAL_LEARNING_RATE * (1 - step / TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights, _spacing_to_thresholds(spacing)


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))
