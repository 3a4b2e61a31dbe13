"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the member of its neighbourhood with the lowest random priority. This removes
a constant fraction of the nodes on any graph, so even a long chain converges in O(log n) iterations. High-degree
nodes only go through partial aggregations and skew joins, and each iteration is materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from larder.llm.staging import materialize_narrow, staged
from larder.operators.joins import skew_join


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compute_merges(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(c, lit(seed)).alias("draw"), col(c).alias("node"))
            for c in "ab"
        )
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its component id. Nodes without a component keep their own id."""
    joined = skew_join(
        df, components.select("node", "component").toDF(column, "_to"), column, "left"
    )
    return joined.withColumn(column, coalesce("_to", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for an undirected edge list given as two columns of the same sortable type.

    Each component is labelled with one of its node ids. Self-loops and edges with a null endpoint are ignored.
    `edges` is read twice, so it should be cheap to compute from a materialized table.
    """
    with staged(edges.sparkSession) as persist_result:
        remaining, merge_history = (
            materialize_narrow(_simplify_edges(edges.toDF("a", "b")), edges.count()),
            [],
        )
        while num_edges := remaining.count():
            merge_history.append(
                merges := materialize_narrow(
                    _compute_merges(remaining, len(merge_history)), 2 * num_edges
                )
            )
            remaining = materialize_narrow(
                _simplify_edges(relabel(relabel(remaining, "a", merges), "b", merges)),
                num_edges,
            )
        components = (
            merge_history.pop()
            if merge_history
            else remaining.toDF("node", "component")
        )
        for previous_merges in reversed(merge_history):
            components = relabel(previous_merges, "component", components)
        return persist_result(components)
