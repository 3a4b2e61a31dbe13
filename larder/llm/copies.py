"""Two-pass exact deduplication that shuffles only the rows whose hash may be duplicated.

The first pass builds a Bloom filter of hashes that occur more than once. In the second, rows that miss the filter
are unique and skip the shuffle; the rest are compared by full SHA-256. Only built-in SQL functions are used.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. The longest
original text is kept, with ties broken by smallest `doc_id`, nulls last. Fully identical rows are reduced to one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    sha2,
    struct,
)

from larder.llm.bloom import MAX_WORDS, BloomFilter, bloom_left_join
from larder.llm.corpus import WHITESPACE, unique_column_name, text_or_empty
from larder.operators.ranking import group_window
from larder.sources.scratch import materialize


def fingerprint() -> Column:
    """Return the hex-encoded SHA-256 of a document's text with whitespace removed."""
    normalized = reduce(
        lambda text, char: replace(text, lit(char), lit("")),
        WHITESPACE,
        text_or_empty(),
    )
    return sha2(normalized, 256)


def _dedup_sort_key() -> Column:
    """Return a sort key that puts the row to keep first: longest text, then smallest `doc_id`, nulls last."""
    return struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Other input columns are ignored. Texts are read once and never truncated. Empty input returns no rows.
    """
    priority = struct(
        _dedup_sort_key().alias("preference"),
        monotonically_increasing_id().alias("row"),
    )
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint().alias("text_sha256"), priority.alias("claim")
        )
    )
    duplicate_filter = BloomFilter.of_repeats(
        fingerprints, "text_sha256", max_filter_words
    )
    candidates, _ = duplicate_filter.split(fingerprints, "text_sha256")
    groups = candidates.groupBy("text_sha256").agg(
        struct(F.min("claim").alias("best"), count("*").alias("size"))
    )
    canonical = coalesce("group.best", "claim")
    return bloom_left_join(
        fingerprints, col("text_sha256"), groups, "group", duplicate_filter
    ).select(
        "doc_id",
        canonical["preference"]["doc_id"].alias("keep_id"),
        coalesce("group.size", lit(1)).alias("group_size"),
        (canonical["row"] == col("claim.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Drop exact duplicates, preserving all input columns regardless of their names."""
    sha_col = unique_column_name(docs, "sha")
    rank_col = unique_column_name(docs, "rank")
    hashed_docs = docs.withColumn(sha_col, fingerprint())
    duplicate_filter = BloomFilter.of_repeats(
        materialize(hashed_docs.select(sha_col)), sha_col, max_filter_words
    )
    candidates, unique_docs = duplicate_filter.split(hashed_docs, sha_col)
    # Each task shuffles only its top-ranked row per group, so a very large duplicate group does not cause skew.
    ranked = candidates.withColumn(
        rank_col, row_number().over(group_window(sha_col).orderBy(_dedup_sort_key()))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .union(unique_docs)
        .drop(sha_col)
    )
