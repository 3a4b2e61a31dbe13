"""Search multiple tree leaves in one task, so that each probe is shuffled once rather than once per leaf.

Items have a `leaf` column. The task selects the leaves for each probe and returns only the top-k hits across them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.functions.numbers import SCORE_SCALE
from larder.operators.search import tiles

# Leaf search scores only a fraction of each tile, so both tile dimensions can be scaled up by this factor.
_TILE_SCALE = 16

# Maximum number of scores in memory at once, and minimum number of new hits buffered before trimming.
_SCORES, _NEW_HITS = 1 << 18, 200_000


class TopKAccumulator:
    """Tracks each probe's running top-k hits as tile indices, and the minimum scores (`floors`) new hits must reach."""

    def __init__(self, probes: pa.Table) -> None:
        self._ids = probes["id"]
        self._wants = probes["want"].to_numpy()
        has_min_scores = "floor" in probes.column_names
        self.floors = (
            probes["floor"].to_numpy().copy()
            if has_min_scores
            else np.full(len(probes), tiles.NO_MIN_SCORE)
        )
        self._hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._new = 0

    def offer(
        self, probe_indices: np.ndarray, item_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add the top hits from a probe-by-item score matrix. `item_indices` must be in ascending order."""
        k_values = np.minimum(self._wants[probe_indices], len(item_indices))
        for k in np.unique(k_values):
            same_k = np.flatnonzero(k_values == k)
            rows, columns = tiles.top_k_indices(
                scores[same_k], int(k), self.floors[probe_indices[same_k]]
            )
            self._hits.append(
                (
                    probe_indices[same_k[rows]],
                    item_indices[columns],
                    scores[same_k[rows], columns],
                )
            )
            self._new += len(rows)
        if self._new > max(_NEW_HITS, len(self._hits[0][0])):
            self.trim()

    def trim(self) -> None:
        """Keep each probe's top `want` hits, breaking ties by lowest item index, and raise `floors` for full lists."""
        if not self._new:
            return
        probe_indices, item_indices, scores = map(np.concatenate, zip(*self._hits))
        order = np.lexsort(
            (item_indices, -np.rint(scores * SCORE_SCALE), probe_indices)
        )
        sorted_probes = probe_indices[order]
        remaining_slots = (
            self._wants[sorted_probes]
            - 1
            - np.arange(len(order))
            + np.searchsorted(sorted_probes, sorted_probes)
        )
        top_k = order[remaining_slots >= 0]
        kth = order[remaining_slots == 0]
        self.floors[probe_indices[kth]] = np.maximum(
            self.floors[probe_indices[kth]], scores[kth]
        )
        self._hits, self._new = [
            (probe_indices[top_k], item_indices[top_k], scores[top_k])
        ], 0

    def as_hits(self, items: pa.Table) -> pa.Table:
        """Return the final top-k hits as a table of `query_id`, `item_id` and `score`."""
        self.trim()
        probe_indices, item_indices, scores = self._hits[0]
        return pa.table(
            {
                "query_id": self._ids.take(probe_indices),
                "item_id": items["id"].take(item_indices),
                "score": scores,
            }
        )


def group_indices_by_leaf(items: pa.Table) -> list[np.ndarray]:
    """Return the item indices of each leaf, in ascending order."""
    codes = items["leaf"].combine_chunks().dictionary_encode().indices.to_numpy()
    return np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )


def iter_row_batches(rows: np.ndarray, scores_per_row: int) -> Iterator[np.ndarray]:
    """Yield batches of rows sized to fit the `_SCORES` limit, with at least one row per batch."""
    batch_size = max(_SCORES // scores_per_row, 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def nearest_leaves(
    points: np.ndarray, vectors: np.ndarray, leaves: list[np.ndarray], k: int
) -> np.ndarray:
    """Return a leaf-by-point boolean mask of each point's `k` nearest leaves, by cosine similarity to their centroids."""
    centroids = np.array([vectors[leaf].sum(axis=0) for leaf in leaves])
    centroids /= np.where(
        (norms := np.linalg.norm(centroids, axis=1, keepdims=True)) > 0, norms, 1
    )
    mask = np.zeros((len(leaves), len(points)), bool)
    k = min(k, len(leaves))
    for batch in iter_row_batches(np.arange(len(points)), len(leaves)):
        mask[
            np.argpartition(points[batch] @ centroids.T, -k, axis=1)[:, -k:],
            batch[:, None],
        ] = True
    return mask


def top_k_in_leaves(
    probes: DataFrame, items: DataFrame, search_fn: Callable[..., None]
) -> DataFrame:
    """Call `search_fn` with each tile's probes, items and `TopKAccumulator`, and return the accumulated hits.

    Each item must have exactly one vector.
    """

    def search_tile(tile_probes: pa.Table, tile_items: pa.Table) -> pa.Table:
        tile_items = tile_items.sort_by("id")
        accumulator = TopKAccumulator(tile_probes)
        if len(tile_probes) and len(tile_items):
            search_fn(tile_probes, tile_items, accumulator)
        return accumulator.as_hits(tile_items)

    search_columns = (
        "cell",
        "id",
        "dims",
        "weights",
        "want",
        "floor",
        "tags",
        "leaf",
        "band",
    )
    probes, items = (
        df.select(*(name for name in search_columns if name in df.columns))
        for df in (probes, items)
    )
    return tiles.in_tiles(
        probes,
        items,
        search_tile,
        "query_id string, item_id string, score double",
        _TILE_SCALE,
    )
