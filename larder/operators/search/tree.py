"""Hierarchical k-means trees that partition cells of any size into leaves of vectors with similar directions.

Tree depth grows with cell size, so leaf size stays roughly constant. A beam search that follows a fixed number of
nearest centroids therefore scores about the same number of items per probe regardless of cell size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    least,
    lit,
    pmod,
    regexp_replace,
    row_number,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from larder.operators.joins import skew_join
from larder.operators.ranking import top_per_group, group_window
from larder.operators.search.tiles import (
    NO_MIN_SCORE,
    in_tiles,
    make_inner_product_scorer,
    to_matrix,
)
from larder.sources.scratch import IterationCheckpoint, materialize

_KMEANS_STEPS = 10
_TARGETS_TYPE = ArrayType(StructType().add("cell", "string").add("appeal", "double"))

# Each split is fitted on this many sample groups of up to 1,000 rows, using their most frequent dimensions.
# All rows are then assigned to a child.
_SAMPLE_GROUPS, _CENTRE_DIMENSIONS = 4, 256


@dataclass(frozen=True)
class TreeShape:
    """Tree parameters: rows per leaf, beam width for approximate search and maximum branching factor."""

    cell_rows: int = 256
    beam: int = 16
    max_children: int = 128

    def depth(self, row_count: int) -> int:
        """Return the number of split levels needed for a cell with `row_count` rows."""
        return ceil(log(max(row_count / self.cell_rows, 1), self.max_children))


def _kmeans(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("draw")
    dims, dim_counts = pc.value_counts(pc.list_flatten(sample["dims"])).flatten()
    axes = dims.take(
        np.argsort(-dim_counts.to_numpy(), kind="stable")[:_CENTRE_DIMENSIONS]
    )
    points = to_matrix(sample, axes)
    centroids = sums = points[: sample["children"][0].as_py()]
    for _ in range(_KMEANS_STEPS):
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        labels = (points @ centroids.T).argmax(axis=1)
        sums = np.eye(len(centroids))[labels].T @ points
    cell = sample["cell"][0].as_py()
    cluster_ids = np.unique(labels)
    return pa.table(
        {
            "cell": [cell] * len(cluster_ids),
            "id": [f"{cell}/{child}" for child in cluster_ids],
            "dims": pa.array(
                [axes.to_pylist()] * len(cluster_ids), pa.list_(axes.type)
            ),
            "weights": pa.array(
                centroids[cluster_ids].tolist(), pa.list_(pa.float64())
            ),
        }
    )


def _fit_centroids(items: DataFrame, shape: TreeShape, levels_left: int) -> DataFrame:
    """Fit the child centroids of each `cell` and return them as vectors whose `id` is the child's cell."""
    child_count = least(
        F.ceil((F.count("*") / shape.cell_rows) ** (1 / levels_left)),
        lit(shape.max_children),
    )
    hashed = items.select(
        "cell", "dims", "weights", xxhash64("id", "cell").alias("draw")
    )
    sample = top_per_group(
        hashed.withColumn("group", pmod("draw", _SAMPLE_GROUPS)),
        ["cell", "group"],
        ["draw"],
        1000,
    )
    schema = f"cell string, id string, dims {items.schema['dims'].dataType.simpleString()}, weights array<double>"
    training_df = skew_join(
        sample, items.groupBy("cell").agg(child_count.alias("children")), "cell"
    )
    return materialize(training_df.groupBy("cell").applyInArrow(_kmeans, schema))


def route_to_children(
    df: DataFrame,
    children: DataFrame,
    score_fn: Callable[[pa.Table, pa.Table], np.ndarray],
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Replicate each row to the children of its `cell` with a non-NaN score, storing the score in `appeal`."""
    schema = StructType(list(df.schema)).add("_targets", _TARGETS_TYPE)

    def assign_targets(tile: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        scores = (
            score_fn(tile, candidates)
            if len(tile) and len(candidates)
            else np.zeros((len(tile), 0))
        )
        row_indices, child_indices = np.nonzero(~np.isnan(scores))
        targets = pa.StructArray.from_arrays(
            [
                candidates["id"].combine_chunks().take(child_indices),
                scores[row_indices, child_indices],
            ],
            ["cell", "appeal"],
        )
        offsets = np.searchsorted(row_indices, np.arange(len(tile) + 1)).astype(
            np.int32
        )
        projected = tile.select(schema.fieldNames()[:-1])
        return projected.append_column(
            "_targets", pa.ListArray.from_arrays(offsets, targets)
        )

    routed = write(in_tiles(df, children, assign_targets, schema))
    return (
        routed.drop("cell", "appeal").select("*", inline("_targets")).drop("_targets")
    )


def closeness(count: int, tile: pa.Table, centres: pa.Table) -> np.ndarray:
    cosines = make_inner_product_scorer(centres)(tile)
    is_pruned = np.argsort(np.argsort(-cosines, axis=1, kind="stable"), axis=1) >= count
    if "floor" in tile.column_names:
        is_pruned[tile["floor"].to_numpy() == NO_MIN_SCORE] = False
    return np.where(is_pruned, np.nan, cosines)


@dataclass(frozen=True)
class CellTree:
    """A k-means tree, with `items` assigned to leaf cells and each level's centroids in `centres`."""

    items: DataFrame
    centres: list[DataFrame]
    beam: int

    @classmethod
    def grow(
        cls,
        items: DataFrame,
        shape: TreeShape,
        checkpoint: IterationCheckpoint | None = None,
    ) -> CellTree:
        """Split every `cell` of a materialized vector table. Each level replaces the previous one in `checkpoint`."""
        max_cell_rows = (
            items.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
        )
        centroids = []
        checkpoint = checkpoint or IterationCheckpoint(items.sparkSession)
        for levels_left in range(shape.depth(max_cell_rows), 0, -1):
            centroids.append(_fit_centroids(items, shape, levels_left))
            items = route_to_children(
                items, centroids[-1], partial(closeness, 1), checkpoint.replace
            )
        return cls(items, centroids, shape.beam)

    def most_leaves(self) -> int:
        """Return the maximum number of leaves under any root cell."""
        if not self.centres:
            return 1
        root = regexp_replace("id", rf"(/\d+){{{len(self.centres)}}}$", "")
        return self.centres[-1].groupBy(root).count().agg(F.max("count")).first()[0]

    def to_nearest_leaves(self, probes: DataFrame) -> DataFrame:
        """Replicate each probe to the `beam` nearest leaves of its cell.

        A probe with fewer than k hits (`floor` is `NO_MIN_SCORE`) goes to every leaf so it can fill its top k.
        """
        probes = probes.withColumn("_root", col("cell"))
        needs_more_hits = (
            col("floor") == NO_MIN_SCORE if "floor" in probes.columns else lit(False)
        )
        rank = row_number().over(
            group_window("id", "_root").orderBy(desc("appeal"), "cell")
        )
        for level, centroids in enumerate(self.centres):
            probes = route_to_children(probes, centroids, partial(closeness, self.beam))
            if level:
                ranked = probes.withColumn("_place", rank)
                probes = materialize(
                    ranked.filter(needs_more_hits | (col("_place") <= self.beam)).drop(
                        "_place"
                    )
                )
        return probes.drop("_root")
