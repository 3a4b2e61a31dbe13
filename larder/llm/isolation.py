"""Isolation forest (Liu, Ting and Zhou, 2008): detects outliers as points isolated by few random splits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def expected_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of `n_points` points."""
    return 2 * float(np.sum(1 / np.arange(2, n_points + 1)))


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest stored as arrays with one row per tree, where node n has children 2n and 2n + 1.

    Thresholds at and below a leaf are infinite, so its points go left to the last level, which indexes the path
    lengths in `paths`.
    """

    features: np.ndarray
    splits: np.ndarray
    paths: np.ndarray
    points_per_tree: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        feature_weights: np.ndarray,
        n_trees: int = 200,
        points_per_tree: int = 32,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on its own subsample, choosing split features in proportion to the positive `feature_weights`.

        Subsamples are small because outliers tend to cluster and would mask each other in a large sample.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        max_leaves = 1 << max(sample_size - 1, 0).bit_length()
        forest = cls(
            np.zeros((n_trees, max_leaves), int),
            np.full((n_trees, max_leaves), np.inf),
            np.zeros((n_trees, max_leaves)),
            sample_size,
        )
        for tree in range(n_trees if sample_size else 0):
            forest._grow(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                feature_weights,
                rng,
            )
        return forest

    @property
    def _height(self) -> int:
        return self.splits.shape[1].bit_length() - 1

    def _grow(
        self,
        tree: int,
        node: int,
        points: np.ndarray,
        feature_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        depth = node.bit_length() - 1
        splittable = np.flatnonzero(np.ptp(points, axis=0)) if len(points) else []
        if depth == self._height or not len(splittable):
            leftmost_leaf = (node << self._height - depth) - (1 << self._height)
            self.paths[tree, leftmost_leaf] = depth + expected_path_length(len(points))
            return
        feature = self.features[tree, node] = rng.choice(
            splittable,
            p=feature_weights[splittable] / feature_weights[splittable].sum(),
        )
        values = points[:, feature]
        threshold = self.splits[tree, node] = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, points[values <= threshold], feature_weights, rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], feature_weights, rng)

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: near 1 for outliers (short paths), about 0.5 or less for inliers."""
        if self.points_per_tree < 2:
            return np.full(len(points), 0.5)
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.splits, self.paths
        ):
            nodes = np.ones(len(points), int)
            for _ in range(self._height):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_path_length += path_lengths[nodes - len(path_lengths)]
        return 2 ** (
            -total_path_length
            / len(self.paths)
            / expected_path_length(self.points_per_tree)
        )
