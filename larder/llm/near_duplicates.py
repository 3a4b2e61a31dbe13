"""Near-duplicate detection with an exact Jaccard similarity join on word shingles, using parity sketches.

`candidates` builds groups of texts that cover all similar pairs. This module splits each group into tiles of bounded
size, prunes most pairs in a tile by the Hamming distance of their sketches, and verifies the rest on shingle sets.

A group too large for one tile is usually a single near-duplicate cluster. Two rounds of random tiling connect such a
cluster in linear time. Only texts outside the group's largest component are then compared with all the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from larder.llm.batches import map_column
from larder.llm.bloom import bloom_left_join
from larder.llm.candidates import (
    build_candidate_groups,
    find_isolated_texts,
    find_candidate_texts,
)
from larder.llm.components import connected_components, relabel
from larder.llm.corpus import text_digest, unique_column_name, text_or_empty
from larder.llm.sketches import Similarity
from larder.llm.staging import materialize_narrow, staged
from larder.operators.joins import skew_join
from larder.operators.ranking import group_window
from larder.sources.scratch import materialize

# Target texts per block; a tile has one or two blocks. Every _BYTES_PER_TEXT bytes count as one extra text.
BLOCK_TEXTS = 1024
_BYTES_PER_TEXT = 2048

_LINK_DTYPE = np.dtype(
    [("one", np.int64), ("other", np.int64), ("jaccard", np.float64)]
)


@dataclass(frozen=True)
class _Verifier:
    """Finds similarity edges in the output of `find_candidate_texts`.

    Finds all edges if `every_pair` is set, and otherwise enough to give the same connected components.
    """

    texts: DataFrame
    similarity: Similarity
    block_texts: int
    every_pair: bool

    def links(self) -> DataFrame:
        """Return edges as nodes `a` and `b` with their `jaccard` similarity. May contain duplicate pairs."""
        weights = self.texts.select(
            "node", (1 + octet_length("text") / _BYTES_PER_TEXT).alias("weight")
        )
        members = self._written(
            skew_join(
                build_candidate_groups(self.texts, self.similarity), weights, "node"
            )
        )
        block_counts = members.groupBy("group").agg(
            self._blocks(lit(True)).alias("blocks")
        )
        members = self._written(
            skew_join(members, block_counts, "group").withColumn("class", col("node"))
        )

        replicated = members.withColumn(
            "draw", explode(sequence(lit(1), least("blocks", lit(2))))
        )
        tile = struct("draw", pmod(xxhash64("node", "draw"), "blocks").alias("block"))
        edges = self._in_tiles(
            replicated.withColumns(
                {"tile": tile, "asks": lit(True), "answers": lit(True)}
            )
        )
        oversized_groups = members.filter(col("blocks") > 1).drop("blocks")
        if oversized_groups.isEmpty():
            return edges
        isolated = find_isolated_texts(
            self.texts.join(oversized_groups, "node", "left_semi"), self.similarity
        )
        oversized_groups = oversized_groups.join(isolated, "node", "left_anti")
        if not self.every_pair:
            oversized_groups = relabel(
                oversized_groups, "class", connected_components(edges.select("a", "b"))
            )
        return edges.union(
            self._in_tiles(self._outsiders_with_all(self._written(oversized_groups)))
        )

    @cached_property
    def _size(self) -> int:
        return self.texts.count()

    def _written(self, members: DataFrame) -> DataFrame:
        return materialize_narrow(members, self._size)

    def _blocks(self, condition: Column) -> Column:
        blocks_by_weight = ceil(
            F.sum(when(condition, col("weight"))) / self.block_texts
        )
        return least(blocks_by_weight, count_if(condition))

    def _outsiders_with_all(self, members: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks in a group, unless both are in its largest component."""
        component_sizes = members.groupBy("group", "class").count()
        largest = component_sizes.groupBy("group").agg(
            F.max(struct("count", "class"))["class"].alias("largest")
        )
        members = self._written(skew_join(members, largest, "group"))
        is_outside = col("class") != col("largest")
        block_counts = members.groupBy("group").agg(
            self._blocks(is_outside).alias("outer"),
            self._blocks(~is_outside).alias("inner"),
        )
        n_outer = col("outer")
        n_inner = col("inner")
        node_hash = xxhash64("node")
        assignments = (
            skew_join(members, block_counts.filter(n_outer > 0), "group")
            .withColumn(
                "own",
                when(is_outside, pmod(node_hash, n_outer)).otherwise(
                    n_outer + pmod(node_hash, n_inner)
                ),
            )
            .withColumn(
                "met",
                explode(
                    sequence(
                        lit(0), n_outer + when(is_outside, n_inner).otherwise(0) - 1
                    )
                ),
            )
        )
        block, other_block = col("own"), col("met")
        tile = struct(
            least(block, other_block).alias("asking"),
            greatest(block, other_block).alias("answering"),
        )
        return assignments.withColumns(
            {
                "tile": tile,
                "asks": block <= other_block,
                "answers": block >= other_block,
            }
        )

    def _in_tiles(self, assignments: DataFrame) -> DataFrame:
        similarity = self.similarity
        every_pair = self.every_pair

        def verify_tile(tile: pa.Table) -> pa.Table:
            nodes, components, is_query, is_target = (
                tile[name].to_numpy() for name in ("node", "class", "asks", "answers")
            )
            shingle_sets = similarity.sets(tile["text"].combine_chunks())
            edges = np.fromiter(
                similarity.links(
                    shingle_sets,
                    is_query,
                    is_target,
                    None if every_pair else components,
                ),
                _LINK_DTYPE,
            )
            return pa.table(
                {
                    "a": nodes[edges["one"]],
                    "b": nodes[edges["other"]],
                    "jaccard": edges["jaccard"].copy(),
                }
            )

        rows = assignments.select("group", "tile", "node", "class", "asks", "answers")
        tiles = skew_join(rows, self.texts.select("node", "text"), "node").groupBy(
            "group", "tile"
        )
        return materialize(
            tiles.applyInArrow(verify_tile, "a long, b long, jaccard double")
        )


def _cluster_texts(
    docs: DataFrame, similarity: Similarity, block_texts: int
) -> DataFrame:
    """Return each candidate text's `digest` and `class`, a struct of its cluster's `number` and `smallest_id`."""
    with staged(docs.sparkSession) as persist_result:
        texts = find_candidate_texts(docs, similarity)
        edges = _Verifier(texts, similarity, block_texts, every_pair=False).links()
        components = connected_components(edges.select("a", "b"))
        clustered = relabel(
            texts.select("digest", "doc_id", col("node").alias("number")),
            "number",
            components,
        )
        clustered = materialize_narrow(clustered, texts.count())
        min_ids = clustered.groupBy("number").agg(F.min("doc_id").alias("smallest_id"))
        with_min_ids = skew_join(clustered, min_ids, "number")
        return persist_result(
            with_min_ids.select(
                "digest", struct("number", "smallest_id").alias("class")
            )
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest id in its connected component) for each input row.

    Texts that are null or have no words match nothing, long texts are not truncated, and the threshold is inclusive.
    Edges connect texts rather than ids, so rows with duplicate or null ids are each clustered by their own text, and
    null ids are ignored when taking the minimum. Other columns are ignored, empty input gives empty output, and
    `block_texts` only affects task size.
    """
    n_shingles = map_column(
        text_or_empty(),
        lambda: lambda texts: pa.array(similarity.sets(texts).sizes),
        "long",
    )
    shingle_counts = docs.select(
        "doc_id", text_digest().alias("digest"), n_shingles.alias("n_shingles")
    )
    clustered = skew_join(
        shingle_counts, _cluster_texts(docs, similarity, block_texts), "digest", "left"
    )
    return clustered.select(
        "doc_id",
        "n_shingles",
        coalesce("class.smallest_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per `cluster_near_duplicates` cluster. Columns are unchanged."""
    cluster_col = unique_column_name(docs, "class")
    rank_col = unique_column_name(docs, "rank")
    clustered = bloom_left_join(
        docs, text_digest(), _cluster_texts(docs, similarity, block_texts), cluster_col
    )
    cluster_id = col(cluster_col)["number"]
    row_number = F.row_number().over(
        group_window(f"{cluster_col}.number").orderBy(asc_nulls_last("doc_id"), "text")
    )
    representatives = (
        clustered.filter(cluster_id.isNotNull())
        .withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return representatives.union(clustered.filter(cluster_id.isNull())).drop(
        cluster_col
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = BLOCK_TEXTS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from exact duplicates to their representative.

    The pairs have `first_id`, `second_id` and `jaccard`. The second DataFrame maps each row's `doc_id` to the
    `representative_id` of its text. Unlike cluster assignments, the number of pairs is quadratic in cluster size.
    """
    with staged(docs.sparkSession) as persist_result:
        texts = find_candidate_texts(docs, similarity)
        edges = _Verifier(texts, similarity, block_texts, every_pair=True).links()
        edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b"), "jaccard"
        ).distinct()
        for endpoint in "ab":
            edges = skew_join(
                edges,
                texts.select("node", "doc_id").toDF(endpoint, f"{endpoint}_id"),
                endpoint,
            )
        ids = array_sort(array("a_id", "b_id"))
        pairs = persist_result(
            edges.select(ids[0].alias("first_id"), ids[1].alias("second_id"), "jaccard")
        )
        representatives = persist_result(
            texts.select("digest", col("doc_id").alias("representative_id"))
        )
    id_mapping = skew_join(
        docs.select("doc_id", text_digest().alias("digest")),
        representatives,
        "digest",
        "left",
    )
    return pairs, id_mapping.select(
        "doc_id", coalesce("representative_id", "doc_id").alias("representative_id")
    )
