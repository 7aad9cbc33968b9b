"""Convert model scores to probabilities: sigmoid, softmax and isotonic calibration."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A monotonically increasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Fit isotonic regression with the pool adjacent violators algorithm. With no examples, every score maps to 0.5.

    Interpolating between the pools' mean scores preserves the ranking of scores that a step function would tie.
    """
    if not len(scores):
        return IsotonicCalibrator(np.zeros(1), np.full(1, 0.5))
    unique_scores, inverse_indices, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for count, positives, score_sum in zip(
        counts, np.bincount(inverse_indices, labels), unique_scores * counts
    ):
        while pools and pools[-1][1] * count >= positives * pools[-1][0]:
            count, positives, score_sum = np.add(
                pools.pop(), (count, positives, score_sum)
            )
        pools.append((count, positives, score_sum))
    counts, positives, score_sums = np.array(pools).T
    return IsotonicCalibrator(score_sums / counts, positives / counts)
