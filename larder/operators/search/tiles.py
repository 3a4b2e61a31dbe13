"""Score each cell's probes against its items in tiles of bounded size.

Regardless of cell size, a task processes one tile at a time and returns only the top matches for each probe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from larder.functions.numbers import SCORE_SCALE, SCORE_TOLERANCE
from larder.operators.joins import skew_join, union_by_name
from larder.operators.ranking import best_first, top_per_group
from larder.parallel import group_round_robin, shuffle_partition_count
from larder.sources.scratch import materialize

TILE_PROBES, TILE_ITEMS = 2048, 8192

# Minimum score (`floor`) for a probe that has fewer than k hits so far.
NO_MIN_SCORE = float("-inf")

# Number of probes scored at once, which limits a tile's score matrix to 16 MB.
_CHUNK_SIZE = 256

# If the items span at most this many distinct dimensions, their dense matrix is built once per tile.
_MAX_DENSE_DIMENSIONS = 512


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns to a 128-bit string key, which is cheaper to shuffle and join on than arrays."""
    return concat_ws(":", *(F.hex(xxhash64(lit(seed), *columns)) for seed in (1, 2)))


def padded_k(count: int, max_excluded: Column) -> Column:
    """Return how many hits to fetch if up to `max_excluded` are dropped later, rounded up so probes can share work."""
    return (count + F.pow(2, ceil(log2(max_excluded + 0.75))) - 1).cast("bigint")


def in_tiles(
    probes: DataFrame,
    items: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    scale: int = 1,
) -> DataFrame:
    """Apply `kernel` per tile, with each probe-item pair in a `cell` appearing in exactly one tile.

    Both DataFrames are read twice, so they should be cheap to compute from materialized tables.
    `scale` multiplies both tile dimensions.
    """
    sides = union_by_name(
        probes.select("cell", lit(1).alias("probe")),
        items.select("cell", lit(1).alias("item")),
    )
    grid = sides.groupBy("cell").agg(
        ceil(F.count("probe") / (scale * TILE_PROBES)).alias("_probe_parts"),
        ceil(F.count("item") / (scale * TILE_ITEMS)).alias("_item_parts"),
    )
    grid = materialize(grid.filter(least("_probe_parts", "_item_parts") > 0))

    spark = probes.sparkSession
    tile_id = (
        F.hash("cell") + col("_probe_part") * col("_item_parts") + col("_item_part")
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        tiled = (
            skew_join(df, grid, "cell")
            .withColumn(f"_{side}_part", pmod(xxhash64("id"), f"_{side}_parts"))
            .withColumn(
                f"_{other_side}_part",
                explode(sequence(lit(0), col(f"_{other_side}_parts") - 1)),
            )
            .select(*df.columns, tile_id)
        )
        return group_round_robin(
            tiled.toDF(*df.columns, "_tile"),
            "_tile",
            shuffle_partition_count(spark),
            "cell",
        )

    return (
        group_by_tile(probes, "probe", "item")
        .cogroup(group_by_tile(items, "item", "probe"))
        .applyInArrow(kernel, schema)
    )


def to_matrix(
    rows: pa.Table, axes: pa.Array, dims: str = "dims", weights: str | None = "weights"
) -> np.ndarray:
    """Convert sparse vectors to a dense matrix over `axes`; if `weights` is None, present entries are 1."""
    dim_lists = rows[dims].combine_chunks()
    column_indices = (
        pc.index_in(pc.list_flatten(dim_lists), axes).fill_null(len(axes)).to_numpy()
    )
    matrix = np.zeros((len(rows), len(axes) + 1), np.float64 if weights else np.float32)
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(dim_lists).to_numpy()
    )
    matrix[row_indices, column_indices] = (
        pc.list_flatten(rows[weights]).to_numpy() if weights else 1
    )
    return matrix[:, :-1]


def make_inner_product_scorer(
    items: pa.Table, dims: str = "dims", weights: str | None = "weights"
) -> Callable[[pa.Table], np.ndarray]:
    """Return a function that computes the inner products of a batch of probes with all `items`."""
    item_axes = pc.unique(pc.list_flatten(items[dims]))
    if len(item_axes) <= _MAX_DENSE_DIMENSIONS:
        matrix = to_matrix(items, item_axes, dims, weights)
        return lambda probes: to_matrix(probes, item_axes, dims, weights) @ matrix.T

    def score_on_probe_axes(probes: pa.Table) -> np.ndarray:
        axes = pc.unique(pc.list_flatten(probes[dims]))
        return (
            to_matrix(probes, axes, dims, weights)
            @ to_matrix(items, axes, dims, weights).T
        )

    return score_on_probe_axes


def _nth_highest(scores: np.ndarray, place: int) -> np.ndarray:
    index = -min(place, scores.shape[1])
    return np.partition(scores, index, axis=1)[:, index]


def top_k_indices(
    scores: np.ndarray, k: int, min_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top `k` scores that meet its minimum; ties go to the lower column."""
    width = scores.shape[1]
    mask = scores > (min_scores - SCORE_TOLERANCE)[:, None]
    rows_over_k = np.flatnonzero(np.count_nonzero(mask, axis=1) > k)
    sort_keys = np.rint(scores[rows_over_k] * SCORE_SCALE) - np.arange(width) / width
    mask[rows_over_k] &= sort_keys >= _nth_highest(sort_keys, k)[:, None]
    return np.divmod(np.flatnonzero(mask), width)


def _iter_probe_chunks(probes: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    probes = probes.combine_chunks()
    k_values = probes["want"].to_numpy()
    for k in np.unique(k_values):
        indices = np.flatnonzero(k_values == k)
        for start in range(0, len(indices), _CHUNK_SIZE):
            yield int(k), probes.take(indices[start : start + _CHUNK_SIZE])


def _top_k_in_tile(probes: pa.Table, items: pa.Table) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.string(), "item_id": pa.string(), "score": pa.float64()}
    )
    results = [schema.empty_table()]
    if not len(items):
        return results[0]
    items = items.sort_by("id").combine_chunks()
    ids = items["id"].chunk(0).dictionary_encode()
    item_offsets = np.flatnonzero(np.diff(ids.indices.to_numpy(), prepend=-1))
    score = make_inner_product_scorer(items)
    count_shared_tags = (
        make_inner_product_scorer(items, "tags", None)
        if "tags" in items.column_names
        else None
    )
    for k, chunk in _iter_probe_chunks(probes):
        scores = score(chunk)
        if count_shared_tags:
            np.putmask(scores, count_shared_tags(chunk) > 0, -np.inf)
        if len(item_offsets) < len(items):
            scores = np.maximum.reduceat(scores, item_offsets, axis=1)
        min_scores = (
            chunk["floor"].to_numpy()
            if "floor" in chunk.column_names
            else _nth_highest(scores, k)
        )
        rows, columns = top_k_indices(scores, k, min_scores)
        hits = [
            chunk["id"].take(rows),
            ids.dictionary.take(columns),
            scores[rows, columns],
        ]
        results.append(pa.table(hits, schema=schema))
    return pa.concat_tables(results)


def top_k_in_cells(probes: DataFrame, items: DataFrame) -> DataFrame:
    """Return candidate hits that include the top `want` items in each probe's `cell`.

    An item with several vectors in a cell gets its maximum score. If the DataFrames have `tags`, pairs
    that share a tag are excluded. If probes have a `floor`, lower scores are filtered out.
    """
    input_columns = ("cell", "id", "dims", "weights", "want", "floor", "tags")
    probes, items = (
        df.select(*(name for name in input_columns if name in df.columns))
        for df in (probes, items)
    )
    return in_tiles(
        probes, items, _top_k_in_tile, "query_id string, item_id string, score double"
    )


def keep_top_k(hits: DataFrame, count: int) -> DataFrame:
    """Return the top `count` hits per query with their `rank`. Query-item pairs in `hits` must be unique."""
    return top_per_group(hits, ["query_id"], best_first("score", "item_id"), count)


def with_min_scores(queries: DataFrame, top_hits: DataFrame, count: int) -> DataFrame:
    """Add `floor`, the minimum score an item needs to enter each query's current top `count`."""
    min_scores = top_hits.filter(col("rank") == count).select(
        col("query_id").alias("id"), col("score").alias("floor")
    )
    return queries.join(min_scores, "id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_MIN_SCORE))
    )
