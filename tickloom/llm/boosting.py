"""Gradient-boosted trees for binary classification, stored as flat node arrays.

Splits are chosen from histograms by the second-order gain of Chen and Guestrin, "XGBoost: A Scalable Tree Boosting
System" (2016). Fitting uses a bounded in-memory sample; the fitted forest is small enough to serialize with a task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BINS = 128


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``ridge`` is the L2 penalty, which shrinks the values of leaves with little data."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    min_leaf_rows: int = 3
    min_gain: float = 1.0
    ridge: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A fitted tree ensemble. A row goes to ``children[node, 1]`` if its ``feature`` exceeds the ``threshold``.

    Each leaf is its own child, so all rows can traverse the trees in ``depth`` vectorized steps.
    """

    intercept: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized across rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, goes_right.astype(np.intp)]
        return sigmoid(self.intercept + self.value[nodes].sum(axis=1))

    def paths(self) -> Iterator[list[tuple[int, bool, float]]]:
        """Yield the decision path to each non-root node as (feature, exceeds threshold, threshold) steps."""
        queue = [(root, []) for root in self.roots]
        while queue:
            node, parent_path = queue.pop(0)
            for goes_right, child in enumerate(self.children[node]):
                if child != node:
                    path = [
                        *parent_path,
                        (
                            int(self.feature[node]),
                            bool(goes_right),
                            float(self.threshold[node]),
                        ),
                    ]
                    queue.append((child, path))
                    yield path


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
    constraints: Sequence[int] | None = None,
) -> Forest:
    """Fit boosted trees by minimizing the logistic loss on ``labels``, which lie between 0 and 1.

    ``constraints`` sets a monotonic constraint on the probability for each feature: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. The constraints hold for all inputs, not just the training data.
    """
    builder = _TreeBuilder(rows, params, np.array(constraints or [0] * rows.shape[1]))
    intercept = prior_log_odds(labels)
    margins, roots = np.full(len(rows), intercept), []
    for _ in range(params.trees):
        probabilities = sigmoid(margins)
        root, values = builder.add_tree(
            labels - probabilities, probabilities * (1 - probabilities)
        )
        roots.append(root)
        margins += values
    feature, threshold, children, value = map(np.array, zip(*builder.nodes))
    return Forest(
        intercept, params.depth, np.array(roots), feature, threshold, children, value
    )


class _TreeBuilder:
    """Builds trees from binned features, storing all nodes in one list of (feature, threshold, children, value)."""

    def __init__(
        self, rows: np.ndarray, params: BoostingParams, constraints: np.ndarray
    ):
        self.growth, self.directions = params, constraints
        self.edges = [_bin_edges(column) for column in rows.T]
        self.bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, rows.T)
            ]
        )
        self.nodes = []

    def add_tree(
        self, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Grow a tree and return its root index and the leaf value for each row.

        Low-gain splits are post-pruned, because they may lead to high-gain splits where features interact.
        """
        values = np.zeros(len(residuals))

        def build_node(
            row_indices: np.ndarray, depth: int, low: float, high: float
        ) -> tuple[int, float]:
            node = len(self.nodes)
            node_stats = (residuals[row_indices], hessians[row_indices])
            value = self.growth.learning_rate * float(
                self._best_value(node_stats[0].sum(), node_stats[1].sum(), low, high)[0]
            )
            self.nodes.append((0, np.inf, (node, node), value))
            if depth < self.growth.depth and (
                split := self._best_split(row_indices, *node_stats, low, high)
            ):
                feature, split_bin, midpoint, gain = split
                # To enforce monotonicity, the midpoint bounds one subtree's values above and the other's below.
                direction = self.directions[feature]
                goes_right = self.bins[feature, row_indices] > split_bin
                child_bounds = (
                    [(low, midpoint), (midpoint, high)][::direction]
                    if direction
                    else [(low, high)] * 2
                )
                subtrees = [
                    build_node(row_indices[mask], depth + 1, *bounds)
                    for mask, bounds in zip((~goes_right, goes_right), child_bounds)
                ]
                children, child_gains = zip(*subtrees)
                if (net_gain := gain - self.growth.min_gain + sum(child_gains)) > 0:
                    self.nodes[node] = (
                        feature,
                        self.edges[feature][split_bin],
                        children,
                        value,
                    )
                    return node, net_gain
                del self.nodes[node + 1 :]
            values[row_indices] = value
            return node, 0

        return build_node(np.arange(len(values)), 0, -np.inf, np.inf)[0], values

    def _best_split(
        self,
        row_indices: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float, float] | None:
        """Return the best split as (feature, last left bin, mean child value, gain), or None if no gain is positive."""
        node_bins = self.bins[:, row_indices]
        histograms = [
            [np.bincount(bins, weights, BINS) for bins in node_bins]
            for weights in (None, residuals, hessians)
        ]
        left = np.cumsum(histograms, axis=2)
        total = left[:, :, -1:]
        right = total - left
        (left_value, left_gain), (right_value, right_gain), (_, parent_gain) = (
            self._best_value(sums[1], sums[2], low, high)
            for sums in (left, right, total)
        )
        is_valid = np.minimum(left[0], right[0]) >= max(1, self.growth.min_leaf_rows)
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, -np.inf)
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 0:
            return None
        return (
            int(best[0]),
            int(best[1]),
            (left_value[best] + right_value[best]) / 2,
            gains[best],
        )

    def _best_value(
        self, residual_sum: np.ndarray, hessian_sum: np.ndarray, low: float, high: float
    ) -> tuple:
        """Return the Newton step, clipped to the bounds, and the resulting loss reduction."""
        regularized_hessian = hessian_sum + self.growth.ridge
        value = np.clip(residual_sum / regularized_hessian, low, high)
        return value, value * residual_sum - regularized_hessian * value**2 / 2


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the midpoints between quantiles, so a split in a gap between two classes leaves a margin on both sides."""
    quantiles = (
        np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
        if len(column)
        else column
    )
    return (quantiles[1:] + quantiles[:-1]) / 2
