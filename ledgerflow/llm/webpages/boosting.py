"""Histogram-based gradient-boosted trees for binary classification, fitted on a bounded sample."""

from dataclasses import dataclass

import numpy as np

from ledgerflow.llm.training import sigmoid

_BINS = 32
_LEARNING_RATE = 0.3
_RIDGE = 5.0
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row, in 1-indexed heap layout."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, x: np.ndarray, labels: np.ndarray, num_trees: int = 60, depth: int = 6
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the log loss, sampling half of the features for each tree."""
        edges = np.quantile(x, np.arange(_BINS) / (_BINS - 1), axis=0, method="lower").T
        binned = np.array(
            [e.searchsorted(values) for e, values in zip(edges, x.T)], np.uint8
        )
        shape = num_trees, 1 << depth
        model = cls(np.zeros(shape, int), np.zeros(shape, np.float32), np.zeros(shape))
        log_odds = np.zeros(len(x))
        rng = np.random.default_rng(0)
        for tree in range(num_trees):
            probs = sigmoid(log_odds)
            residual, hessian = labels - probs, probs * (1 - probs)
            subset = rng.permutation(len(edges))[
                : max(1, int(_FEATURE_FRACTION * len(edges)))
            ]
            node_ids = np.zeros(len(x), int)
            for level in range(depth):
                width = 1 << level
                best, split_bin = _find_best_splits(
                    binned[subset], node_ids, width, residual, hessian
                )
                feature = subset[best]
                model.features[tree, width : 2 * width] = feature
                model.thresholds[tree, width : 2 * width] = edges[feature, split_bin]
                goes_right = (
                    binned[feature[node_ids], np.arange(len(x))] > split_bin[node_ids]
                )
                node_ids = 2 * node_ids + goes_right
            res_sum, hess_sum = (
                np.bincount(node_ids, w, 1 << depth) for w in (residual, hessian)
            )
            model.leaves[tree] = _LEARNING_RATE * res_sum / (hess_sum + _RIDGE)
            log_odds += model.leaves[tree, node_ids]
        return model

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each row of the feature matrix."""
        values = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        total = np.zeros(len(x))
        num_leaves = self.leaves.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            idx = np.ones(len(x), int)
            for _ in range(num_leaves.bit_length() - 1):
                idx = 2 * idx + (
                    values.take(row_offsets + features.take(idx)) > thresholds.take(idx)
                )
            total += leaves.take(idx - num_leaves)
        return total


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    width: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-side bin of the highest-gain split per node in a level."""
    node_offsets = node_ids * _BINS
    histograms = [
        [
            np.bincount(indices, weights, width * _BINS)
            for weights in (residual, hessian)
        ]
        for indices in (node_offsets + bins for bins in binned)
    ]
    left = np.reshape(histograms, (len(binned), 2, width, _BINS)).cumsum(axis=3)
    right = left[..., -1:] - left
    gain = sum(side[:, 0] ** 2 / (side[:, 1] + _RIDGE) for side in (left, right))
    return np.divmod(gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1), _BINS)
