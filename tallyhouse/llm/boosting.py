"""Gradient-boosted trees with logistic loss, for a bounded sample with a few dozen dense features.

The trees are stored as plain arrays, so inference can run in the same task that computes the features.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.calibration import IsotonicCalibrator, fit_isotonic, sigmoid

_NUM_BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``l2`` regularizes leaf values, and ``least_rows`` is the minimum examples per leaf."""

    trees: int = 50
    depth: int = 3
    rate: float = 0.2
    l2: float = 1.0
    least_rows: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row. Node ``i`` routes to ``2i + 2`` above its threshold, else to ``2i + 1``."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of ``examples``."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.cuts.shape[1]
        nodes = np.zeros((len(examples), len(tree_indices)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                examples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_indices, nodes])
        return self.base + self.leaves[tree_indices, nodes - num_internal_nodes].sum(
            axis=1
        )


@dataclass(frozen=True)
class CalibratedTrees:
    trees: TreeEnsemble
    calibration: IsotonicCalibrator

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        return self.calibration(self.trees.margins(examples))


def fit_calibrated_trees(
    examples: np.ndarray, labels: np.ndarray, folds: np.ndarray, params: BoostingParams
) -> tuple[CalibratedTrees, np.ndarray]:
    """Fit an ensemble on all examples and calibrate it on out-of-fold predictions.

    Also returns the calibrated out-of-fold probabilities, for choosing a decision threshold.
    """
    margins = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        margins[held_out] = fit_trees(
            examples[~held_out], labels[~held_out], params
        ).margins(examples[held_out])
    calibrator = fit_isotonic(margins, labels)
    return CalibratedTrees(fit_trees(examples, labels, params), calibrator), calibrator(
        margins
    )


def fit_trees(
    examples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Grow each tree level-wise from gradient histograms, and compute its leaf values with a Newton step."""
    bin_edges = np.array([_compute_bin_edges(values) for values in examples.T])
    bins = np.column_stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, examples.T)]
    )
    base_margin = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    margins = np.full(len(labels), base_margin)
    trees = []
    for _ in range(params.trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes, features, thresholds = np.zeros(len(labels), np.intp), [], []
        for level in range(params.depth):
            split_features, split_bins = _find_best_splits(
                bins, nodes, 2**level, gradients, hessians, params
            )
            features.extend(split_features)
            thresholds.extend(bin_edges[split_features, split_bins])
            nodes = 2 * nodes + (
                bins[np.arange(len(nodes)), split_features[nodes]] > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**params.depth)
            for weights in (gradients, hessians)
        )
        leaf_values = -params.rate * gradient_sums / (hessian_sums + params.l2)
        margins += leaf_values[nodes]
        trees.append((features, thresholds, leaf_values))
    return TreeEnsemble(base_margin, *map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges, at midpoints between distinct values. Unused bins end at infinity."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.concatenate([midpoints, np.full(_NUM_BINS - len(midpoints), np.inf)])


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left bin for each node in a level. With no gain, all bins go left."""
    shape = (num_nodes, bins.shape[1], _NUM_BINS)
    flat_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * _NUM_BINS + bins
    ).ravel()

    def sum_by_child(weights: np.ndarray | None) -> np.ndarray:
        repeated_weights = None if weights is None else np.repeat(weights, shape[1])
        left_sums = (
            np.bincount(flat_indices, repeated_weights, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
        )
        return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])

    scores = (sum_by_child(gradients) ** 2 / (sum_by_child(hessians) + params.l2)).sum(
        axis=0
    )
    gains = np.where(
        sum_by_child(None).min(axis=0) >= params.least_rows,
        scores - scores[:, :, -1:],
        0,
    ).reshape(num_nodes, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), _NUM_BINS - 1),
        _NUM_BINS,
    )
