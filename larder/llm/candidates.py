"""Near-duplicate candidate generation using a pigeonhole join on parity sketches. Every similar pair shares a group.

Pairs are never enumerated, so the cost stays linear regardless of how many texts share a key.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)

from larder.llm.batches import map_slices, run_indices
from larder.llm.bloom import BloomFilter
from larder.llm.corpus import text_digest, text_or_empty
from larder.llm.sketches import Similarity
from larder.llm.staging import materialize_narrow, switched_on
from larder.operators.joins import skew_join
from larder.operators.ranking import top_per_group
from larder.sources.scratch import materialize

# The first join extends the minimum pigeonhole prefix by one part per this many, and requires more matches in return.
_PARTS_PER_EXTRA = 5

# Which rows of a hot key are marked `settled` depends on row order. Checksums let Spark detect if a task retry differs.
_SHUFFLE_CHECKSUM_CONFIGS = (
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


def _compute_prefix_parts(
    similarity: Similarity, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Emit each shingle set's prefix keys and the number of matches it requires (`needs`).

    Sets that differ in k parts must agree in n of their first k + n parts.
    """
    sets = similarity.sets(docs["text"])
    parts = similarity.parts(sets)
    extra_parts, partner_extra_parts = (
        similarity.most_different(sizes)[parts.owner] // _PARTS_PER_EXTRA + 1
        for sizes in (sets.sizes, similarity.least_shared(sets.sizes))
    )
    in_prefix = parts.place < parts.differ + extra_parts
    keys = parts.key[in_prefix]
    min_matches = np.minimum(partner_extra_parts, parts.filled - parts.differ)[
        in_prefix
    ]
    # Two rows in a slice prove that a key is shared. The rest can go to any partition, which spreads out hot keys.
    order = np.argsort(keys)
    known_shared = np.zeros(len(keys), bool)
    known_shared[order[2:]] = keys[order[2:]] == keys[order[:-2]]
    text_hashes = docs["tag"].take(parts.owner[in_prefix])
    return pa.record_batch(
        {"key": keys, "tag": text_hashes, "needs": min_matches, "settled": known_shared}
    )


def find_candidate_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return distinct texts that may have an exact or near duplicate: `node`, `digest`, `text` and smallest `doc_id`.

    This is the only step that shuffles data for every document.
    """
    hashed_docs = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "tag", xxhash64("text")
    )
    schema = "key long, tag long, needs long, settled boolean"
    parts = map_slices(
        hashed_docs.drop("doc_id"),
        lambda: partial(_compute_prefix_parts, similarity),
        schema,
    )
    salted_key = when(
        col("settled"), xxhash64(monotonically_increasing_id())
    ).otherwise(col("key"))
    counted = parts.withColumn("key", salted_key).withColumn(
        "holders", count("*").over(Window.partitionBy("key"))
    )
    is_match = col("settled") | (col("holders") > 1) | (col("needs") <= 0)
    match_counts = counted.filter(is_match).groupBy("tag", "needs").count()
    with switched_on(docs.sparkSession, *_SHUFFLE_CHECKSUM_CONFIGS):
        candidate_hashes = materialize(
            match_counts.filter(col("count") >= col("needs")).select("tag")
        )

    candidates, _ = BloomFilter.of(candidate_hashes, "tag").split(hashed_docs, "tag")
    deduped = top_per_group(
        candidates.withColumn("digest", text_digest()),
        ["digest"],
        [asc_nulls_last("doc_id")],
        1,
    )
    node_id = monotonically_increasing_id().alias("node")
    return materialize(
        deduped.join(candidate_hashes, "tag", "left_semi").select(
            node_id, "digest", "text", "doc_id"
        )
    )


def _compute_all_parts(similarity: Similarity, texts: pa.RecordBatch) -> pa.RecordBatch:
    """Emit every key, with the number of keys its set can drop (`spare`) without losing the pigeonhole guarantee."""
    parts = similarity.parts(similarity.sets(texts["text"]))
    # Similar sets that agree only in empty parts are both sparse, so they use their band number as a fallback key.
    sparse_indices = np.flatnonzero((parts.filled <= parts.differ) & (parts.place == 0))
    row_indices = np.concatenate([np.arange(len(parts.key)), sparse_indices])
    return pa.record_batch(
        {
            "node": texts["node"].take(parts.owner[row_indices]),
            "band": parts.band[row_indices],
            "spare": np.maximum(parts.filled - parts.differ - 1, 0)[row_indices],
            "key": np.concatenate([parts.key, parts.band[sparse_indices]]),
        }
    )


def _find_shared_keys(parts: DataFrame) -> DataFrame:
    key_counts = parts.groupBy("key").agg(
        count("*").alias("holders"), F.min("node").alias("leader")
    )
    return key_counts.filter(col("holders") > 1)


def build_candidate_groups(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return distinct (`group`, `node`) rows for the output of `find_candidate_texts`.

    Each text drops up to `spare` of its most frequent keys, which come from common passages. Texts that share a
    remaining key form a group. Each group is labelled with the smallest neighbour of its smallest node, which merges
    the thousands of keys shared by one cluster of similar texts.
    """
    schema = "node long, band long, spare long, key long"
    parts = map_slices(
        texts.select("node", "text"),
        lambda: partial(_compute_all_parts, similarity),
        schema,
    )
    frequencies = materialize(_find_shared_keys(parts).drop("leader"))
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("holders"), "key"
    )
    ranked = parts.join(frequencies, "key").withColumn(
        "rank", row_number().over(frequency_window)
    )
    probes = materialize(
        ranked.filter(col("rank") > col("spare")).select("key", "node")
    )

    leaders = materialize_narrow(
        _find_shared_keys(probes).drop("holders"), num_probes := probes.count()
    )
    members = materialize_narrow(
        probes.join(leaders, "key").select("leader", "node").distinct(), num_probes
    )
    group_ids = members.groupBy("node").agg(F.min("leader")).toDF("leader", "group")
    return skew_join(members, group_ids, "leader").select("group", "node").distinct()


def find_isolated_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `node` of each text with too many unshared shingles to be similar to any other input text."""

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.sets(batch["text"])
        row_indices = run_indices(sets.sizes)
        max_unshared = sets.sizes - similarity.least_shared(sets.sizes)
        return pa.record_batch(
            {
                "token": sets.tokens.view(np.int64),
                "node": batch["node"].take(row_indices),
                "allowed": max_unshared[row_indices],
            }
        )

    shingles = map_slices(
        texts.select("node", "text"),
        lambda: explode_shingles,
        "token long, node long, allowed long",
    )
    shingle_counts = shingles.groupBy("token").agg(
        count("*"), F.min("node"), F.min("allowed")
    )
    unshared = shingle_counts.toDF("token", "holders", "node", "allowed").filter(
        col("holders") == 1
    )
    return (
        unshared.groupBy("node", "allowed")
        .count()
        .filter(col("count") > col("allowed"))
        .select("node")
    )
