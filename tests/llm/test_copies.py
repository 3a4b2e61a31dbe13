"""Tests for exact deduplication and the Bloom filters it uses."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import explode, lit, sequence

from larder.llm import queries, queries_sql
from larder.llm.bloom import MAX_WORDS, BloomFilter
from larder.llm.copies import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    CONFLICTING_COLUMN_NAMES,
    assert_matches_sql,
    make_df,
    with_conflicting_columns,
)

WHITESPACE_DOCS = [
    (5, "a b"),
    (4, "ab"),
    (7, "a\tb"),
    (None, "a\nb"),
    (8, "a\xa0b"),
    (9, None),
    (3, ""),
    (2, "z"),
    (2, "z"),
]


def test_report_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.exact_dedup(spark, corpus), queries_sql.EXACT_DEDUP, corpus
    )


@pytest.mark.parametrize("filter_words", [1, MAX_WORDS])
def test_keeps_longest_text_then_lowest_id_for_any_filter_size(spark, filter_words):
    docs = with_conflicting_columns(make_df(spark, WHITESPACE_DOCS))
    result_df = find_exact_duplicates(docs, filter_words)
    retained_df = result_df.filter("kept").select("doc_id", "keep_id", "group_size")
    assert_rows_equal(retained_df, [(5, 5, 4), (8, 8, 1), (3, 3, 2), (2, 2, 2)])
    assert result_df.count() == len(WHITESPACE_DOCS)
    extra_values = (None, None, None, *["mine"] * len(CONFLICTING_COLUMN_NAMES))
    expected = [(5, "a b"), (8, "a\xa0b"), (3, ""), (2, "z")]
    assert_rows_equal(
        drop_exact_duplicates(docs, filter_words),
        [(*row, *extra_values) for row in expected],
    )


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    # Key k occurs k times, which overflows the 4-bit counters.
    repeated_df = (
        spark.range(2, 70).select("id", explode(sequence(lit(1), "id"))).select("id")
    )
    df = spark.range(100, 50_000).union(repeated_df).union(spark.range(100, 3000))
    candidates_df, unique_df = BloomFilter.of_repeats(df, "id").split(df, "id")
    assert unique_df.filter("id < 3000").isEmpty()
    assert candidates_df.filter("id >= 3000").count() < 1500


def test_bloom_filter_respects_max_words(spark):
    bloom = BloomFilter.of(spark.range(20_000), "id", max_words=100)
    assert bloom.words.count() <= 100
    assert bloom.split(spark.range(20_000), "id")[1].isEmpty()


def test_unique_rows_are_not_shuffled(spark):
    df = spark.range(1000)
    _, unique_df = BloomFilter.of_repeats(df, "id").split(df, "id")
    assert (
        "hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )
