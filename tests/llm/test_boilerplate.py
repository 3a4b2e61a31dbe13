"""Tests for removing boilerplate lines shared across many sites."""

from __future__ import annotations

from pyspark.sql.functions import col, concat, lit, xxhash64

from larder.llm import queries, queries_sql
from larder.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.comparing import assert_rows_equal
from tests.llm.making import assert_matches_sql, make_df, with_conflicting_columns

PAGES = [
    (1, "Menu\nfirst\n\nour own footer", "en", "a"),
    (2, "second\n  Menu\r\nour own footer\nMenu", "en", "a"),
    (3, "Menu", "en", "b"),
    (3, "Menu", "en", "b"),
    (None, "\nMenu\nour own footer", "en", None),
    (5, "Menu\nour own footer", "en", "c"),
    (6, None, None, "c"),
]


def test_report_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.line_dedup(spark, corpus), queries_sql.LINE_DEDUP, corpus
    )


def test_threshold_counts_distinct_sites_not_pages(spark):
    docs_df = with_conflicting_columns(make_df(spark, PAGES))
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.columns == [*docs_df.columns, "lines_removed"]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_chars", "lines_removed", "cut_places"),
        [
            (1, "first\n\nour own footer", 21, 1, "mine"),
            (2, "second\nour own footer", 21, 2, "mine"),
            (3, "", 0, 1, "mine"),
            (3, "", 0, 1, "mine"),
            (None, "\nour own footer", 15, 1, "mine"),
            (5, "our own footer", 14, 1, "mine"),
            (6, None, None, 0, "mine"),
        ],
    )


def test_keep_first_retains_line_in_first_document(spark):
    cleaned_df = remove_boilerplate(make_df(spark, PAGES), min_sites=3, keep_first=True)
    assert_rows_equal(
        cleaned_df.filter(col("text").contains("Menu")).select("doc_id"), [(1,)]
    )


def test_threshold_is_exact_with_low_precision_sketches(spark):
    # Line n appears on n sites.
    texts = {
        site: "\n".join(f"line {n}" for n in range(site, 601)) for site in range(1, 601)
    }
    docs_df = make_df(
        spark, [(site, text, "en", f"s{site}") for site, text in texts.items()]
    )
    boilerplate_df = find_boilerplate_lines(docs_df, min_sites=200, sketch_bits=7)
    lines_df = spark.range(1, 601).withColumn(
        "line_hash", xxhash64(concat(lit("line "), "id"))
    )
    rows = boilerplate_df.join(lines_df, "line_hash").collect()
    assert sorted(row.id for row in rows) == list(range(200, 601))
    assert all(row.sites == row.id for row in rows if row.is_exact)
    assert any(row.sites != row.id for row in rows if not row.is_exact)
