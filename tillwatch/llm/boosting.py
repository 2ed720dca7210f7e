"""Gradient-boosted trees for binary classification, with isotonic calibration.

Both models are fitted on a bounded dense feature matrix and are small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HISTOGRAM_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Tree:
    """A complete binary decision tree. Rows go right when the feature exceeds the threshold."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        rows = np.arange(len(features))
        node = np.zeros(len(features), np.int64)
        for feature, threshold in self.levels:
            node = 2 * node + (features[rows, feature[node]] > threshold[node])
        return self.leaves[node]


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble that predicts the log-odds of the positive class."""

    base: float
    trees: list[Tree]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        base_margins = np.full(len(features), self.base)
        return sum((tree.predict(features) for tree in self.trees), base_margins)


@dataclass(frozen=True)
class GradientBoosting:
    """Second-order gradient boosting with logistic loss and quantile histogram splits.

    Each tree samples a random ``feature_share`` of the features, so no single feature dominates.
    """

    trees: int = 80
    depth: int = 3
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_weight: float = 0.5
    feature_share: float = 0.7
    seed: int = 0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit to 0/1 labels. If a class is missing, the model predicts the smoothed base rate."""
        base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return TreeEnsemble(base, [])
        cuts = np.array([_bin_thresholds(values) for values in features.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(cuts, features.T)])
        rng = np.random.default_rng(self.seed)
        margins, trees = np.full(len(labels), base), []
        for _ in range(self.trees):
            probs = sigmoid(margins)
            feature_subset = rng.permutation(len(cuts))[
                : int(np.ceil(self.feature_share * len(cuts)))
            ]
            trees.append(
                self._grow(
                    binned, cuts, feature_subset, labels - probs, probs * (1 - probs)
                )
            )
            margins += trees[-1].predict(features)
        return TreeEnsemble(base, trees)

    def _grow(
        self,
        binned: np.ndarray,
        cuts: np.ndarray,
        feature_subset: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> Tree:
        rows, node, levels = (
            np.arange(len(hessians)),
            np.zeros(len(hessians), np.int64),
            [],
        )
        for depth in range(self.depth):
            gains = np.zeros((2**depth, len(cuts), HISTOGRAM_BINS))
            for feature in feature_subset:
                bin_ids = node * HISTOGRAM_BINS + binned[feature]
                gains[:, feature] = self._gains(bin_ids, depth, residuals, hessians)
            feature, cut = np.divmod(
                gains.reshape(2**depth, -1).argmax(axis=1), HISTOGRAM_BINS
            )
            cut[gains.max(axis=(1, 2)) <= 0] = HISTOGRAM_BINS - 1
            levels.append((feature, cuts[feature, cut]))
            node = 2 * node + (binned[feature[node], rows] > cut[node])
        resid_sum, hess_sum = (
            np.bincount(node, terms, 2**self.depth) for terms in (residuals, hessians)
        )
        return Tree(levels, self.learning_rate * resid_sum / (hess_sum + self.ridge))

    def _gains(
        self,
        bin_ids: np.ndarray,
        depth: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Compute the split gain (loss reduction) for each node and cut point of one feature."""
        left_resid, left_hess = (
            np.bincount(bin_ids, terms, HISTOGRAM_BINS << depth)
            .reshape(-1, HISTOGRAM_BINS)
            .cumsum(axis=1)
            for terms in (residuals, hessians)
        )
        total_resid = left_resid[:, -1:]
        total_hess = left_hess[:, -1:]
        gains = (
            left_resid**2 / (left_hess + self.ridge)
            + (total_resid - left_resid) ** 2 / (total_hess - left_hess + self.ridge)
            - total_resid**2 / (total_hess + self.ridge)
        )
        return gains * (
            np.minimum(left_hess, total_hess - left_hess) >= self.min_leaf_weight
        )


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return bin thresholds at midpoints between adjacent values, padded with infinity."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) >= HISTOGRAM_BINS:
        midpoints = np.quantile(
            midpoints, np.linspace(0, 1, HISTOGRAM_BINS - 1), method="nearest"
        )
    return np.pad(
        midpoints, (0, HISTOGRAM_BINS - len(midpoints)), constant_values=np.inf
    )


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear map from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit by pooling adjacent violators.

        Each pool becomes a single point, so interpolating between pools preserves the ranking.
        """
        values, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[np.ndarray] = []
        for pool in np.column_stack(
            (counts, np.bincount(inverse, labels), values * counts)
        ):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        pool_sizes, positives, margin_sums = np.array(pools or [(1.0, 0.0, 0.0)]).T
        return cls(margin_sums / pool_sizes, positives / pool_sizes)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)
