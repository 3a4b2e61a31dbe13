"""Norm-based pruning for top-k inner product search.

An inner product is at most the product of the two norms. Scoring a probe against the highest-norm items in its cell
gives a minimum score, and therefore a minimum norm below which items can be pruned (Teflioudi et al., "LEMP: Fast
Retrieval of Large Entries in a Matrix Product", 2015). The remaining items are bucketed into bands of similar norm.
Exact search scans every unpruned band. Approximate search scans only the nearest leaves of each such band's
`CellTree`, which bounds the work per probe regardless of item count. When these trees are deep, adjacent bands are
grouped into a shard (the `shelf` column), so a probe is shuffled once per shard instead of per band, level and leaf.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    regexp_replace,
    sequence,
    try_divide,
    when,
)

from larder.functions.numbers import SCORE_TOLERANCE, holds, coalesce_zero
from larder.operators.joins import skew_join, union_by_name
from larder.operators.passes import KeyShard, run_in_passes, shares
from larder.operators.ranking import top_per_group
from larder.operators.search.leaves import (
    TopKAccumulator,
    top_k_in_leaves,
    iter_row_batches,
    group_indices_by_leaf,
    nearest_leaves,
)
from larder.operators.search.tiles import (
    NO_MIN_SCORE,
    top_k_in_cells,
    keep_top_k,
    make_inner_product_scorer,
    to_matrix,
    with_min_scores,
)
from larder.operators.search.tree import CellTree, TreeShape
from larder.parallel import run_concurrently
from larder.sources.scratch import materialize

# Norms decrease by this factor from one band to the next; the last band holds all remaining items.
_BAND_FACTOR, _LAST_BAND = 1.5, 24

# Size of a cell's head: its highest-norm items, which are searched first.
HEAD_ROWS = 999

_SHARD_ROWS = 100_000

# A probe's replicas and hits are many times its own size, so probes are processed in passes of about this many.
_PROBES_PER_PASS = 150_000


def _band(norm: Column) -> Column:
    log_ratio = when(norm > 0, log(_BAND_FACTOR, col("_edge_length") / norm))
    return least(log_ratio, lit(_LAST_BAND)).cast("int")


def _band_cell(band: Column | str) -> Column:
    return concat_ws("#", "cell", band)


@dataclass(frozen=True)
class TailItems:
    """The `items` outside the head, keyed by norm band; `edges` holds each cell's highest-norm tail item."""

    items: DataFrame
    edges: DataFrame
    tree: CellTree | None = None

    def clustered(self, shape: TreeShape | None) -> TailItems:
        """Cluster each band into leaves for approximate search, or return the tail unchanged if `shape` is None."""
        if shape is None:
            return self
        tree = CellTree.grow(self.items, shape)
        return TailItems(tree.items, self.edges, tree)

    def route(self, probes: DataFrame, min_norm: Column) -> DataFrame:
        """Replicate each probe to every band that can reach `min_norm`, or to its nearest leaves if clustered."""
        eligible = skew_join(probes, self.edges.drop("_edge_id"), "cell").filter(
            min_norm <= col("_edge_length")
        )
        bands = eligible.withColumn("_band", explode(sequence(lit(0), _band(min_norm))))
        routed = bands.withColumn("cell", _band_cell("_band")).drop(
            "_edge_length", "_band"
        )
        return self.tree.to_nearest_leaves(materialize(routed)) if self.tree else routed


def split_by_norm(
    items: DataFrame, head_rows: int = HEAD_ROWS
) -> tuple[DataFrame, TailItems | None]:
    """Split materialized items by norm (`length`) into the head of each `cell` and the tail (None if empty)."""
    large_cells = items.groupBy("cell").count().filter(col("count") > head_rows)
    if large_cells.isEmpty():
        return items, None
    large_cell_items = skew_join(
        items.select("cell", "length", "id"), large_cells, "cell", "left_semi"
    )
    top_by_norm = top_per_group(
        large_cell_items, ["cell"], [desc("length"), desc("id")], head_rows + 1
    )
    edges = top_by_norm.filter(col("rank") > head_rows).select("cell", "length", "id")
    edges = materialize(edges.toDF("cell", "_edge_length", "_edge_id"))
    joined = skew_join(items, edges, "cell", "left")
    norm = col("length")
    edge_norm = col("_edge_length")
    is_tail = holds(
        (norm < edge_norm) | ((norm == edge_norm) & (col("id") <= col("_edge_id")))
    )
    return joined.filter(~is_tail), TailItems(
        joined.filter(is_tail).withColumn("cell", _band_cell(_band(norm))), edges
    )


def _search_shard(
    beam: int, probes: pa.Table, items: pa.Table, leaders: TopKAccumulator
) -> None:
    """Search the `beam` nearest leaves of every band up to each probe's `band`, or all leaves until it has k hits."""
    axes = pc.unique(pc.list_flatten(items["dims"]))
    probe_matrix = to_matrix(probes, axes)
    item_matrix = to_matrix(items, axes)
    leaves = group_indices_by_leaf(items)
    max_bands = probes["band"].to_numpy()
    item_bands = items["band"].to_numpy()
    tags = [
        table.select(["tags"]).combine_chunks()
        for table in (probes, items)
        if "tags" in items.column_names
    ]
    for band in np.unique(item_bands):
        rows = np.flatnonzero(max_bands >= band)
        band_leaves = [leaf for leaf in leaves if item_bands[leaf[0]] == band]
        probe_masks = nearest_leaves(
            probe_matrix[rows], item_matrix, band_leaves, beam
        ) | (leaders.floors[rows] == NO_MIN_SCORE)
        for leaf, probe_mask in zip(band_leaves, probe_masks):
            count_shared_tags = (
                make_inner_product_scorer(tags[1].take(leaf), "tags", None)
                if tags and probe_mask.any()
                else None
            )
            for batch in iter_row_batches(rows[probe_mask], len(leaf)):
                scores = probe_matrix[batch] @ item_matrix[leaf].T
                has_candidates = (
                    scores.max(axis=1) >= leaders.floors[batch] - SCORE_TOLERANCE
                )
                batch = batch[has_candidates]
                scores = scores[has_candidates]
                if count_shared_tags and len(batch):
                    np.putmask(
                        scores, count_shared_tags(tags[0].take(batch)) > 0, -np.inf
                    )
                leaders.offer(batch, leaf, scores)


def _top_k_in_shards(probes: DataFrame, tail: TailItems, min_norm: Column) -> DataFrame:
    """Return hits from the nearest leaves of every band in the clustered tail that can reach `min_norm`."""
    root = regexp_replace("cell", r"#\d+(/\d+)*$", "")
    items = tail.items.withColumns(
        {"leaf": col("cell"), "cell": root, "band": _band(col("length"))}
    )
    running_count = F.sum("count").over(Window.partitionBy("cell").orderBy("band"))
    numbered = (
        items.groupBy("cell", "band")
        .count()
        .withColumn("number", floor(running_count / _SHARD_ROWS))
    )
    first_band = F.min("band").over(Window.partitionBy("cell", "number"))
    shards = materialize(numbered.select("cell", "band", first_band.alias("shelf")))

    shard_starts = tail.edges.drop("_edge_id").join(
        shards.filter(col("band") == col("shelf")).drop("band"), "cell"
    )
    eligible = skew_join(probes, shard_starts, "cell").filter(
        min_norm <= col("_edge_length")
    )
    routed = eligible.withColumn("band", _band(min_norm)).filter(
        col("shelf") <= col("band")
    )
    sharded_items = skew_join(items, shards, ["cell", "band"])
    sides = (
        df.withColumn("cell", _band_cell("shelf")) for df in (routed, sharded_items)
    )
    return top_k_in_leaves(*sides, partial(_search_shard, tail.tree.beam))


def _top_k_allowed(
    probes: DataFrame,
    head: DataFrame,
    tail: TailItems | None,
    count: int,
    exclusions: DataFrame | None,
) -> DataFrame:
    def drop_excluded(hits: DataFrame) -> DataFrame:
        return (
            hits
            if exclusions is None
            else hits.join(exclusions, ["query_id", "item_id"], "left_anti")
        )

    head_hits = keep_top_k(drop_excluded(top_k_in_cells(probes, head)), count)
    if not tail:
        return head_hits
    head_hits = materialize(head_hits)
    min_norm = coalesce_zero(try_divide(col("floor") - SCORE_TOLERANCE, "length"))
    probes = with_min_scores(probes, head_hits, count)
    if tail.tree and len(tail.tree.centres) > 1:
        tail_hits = _top_k_in_shards(probes, tail, min_norm)
    else:
        tail_hits = top_k_in_cells(tail.route(probes, min_norm), tail.items)
    return keep_top_k(union_by_name(head_hits, drop_excluded(tail_hits)), count)


def search_by_norm(
    probes: DataFrame,
    items: DataFrame,
    count: int,
    shape: TreeShape | None = None,
    head_rows: int = HEAD_ROWS,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Return the top `count` items in each probe's cell, omitting the query-item pairs in `exclusions`.

    The search is exact unless `shape` is given. `probes` and `items` must be materialized inputs for `top_k_in_cells`
    with a norm in `length`, such that no score exceeds the product of the two norms.
    """
    spark = items.sparkSession
    head, tail = split_by_norm(items, head_rows)
    if tail:
        head, tail = run_concurrently(
            spark, partial(materialize, head), partial(tail.clustered, shape)
        )

    def search(shard: KeyShard) -> DataFrame:
        return _top_k_allowed(
            shard.of(probes, "id"),
            head,
            tail,
            count,
            exclusions and shard.of(exclusions, "query_id"),
        )

    return run_in_passes(spark, shares(probes.count(), _PROBES_PER_PASS), search)
