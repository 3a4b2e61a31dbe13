"""Tests for quality statistics against a pure-Python reference, and for the isolation forest on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from larder.llm import queries
from larder.llm.corpus import read_table
from larder.llm.isolation import IsolationForest
from larder.llm.quality import QualityModel, assess_quality, compute_rule_statistics
from larder.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    make_df,
    random_text,
    read_document_texts,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(doc_id: int | None, text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_report_matches_brute_force(spark, corpus):
    report = queries.quality_rules(spark, corpus)
    assert_rows_equal(
        report.select(*COUNT_COLUMNS),
        [expected_counts(*row) for row in read_document_texts(corpus)],
    )
    assert report.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_repeats_are_per_document_and_only_base_rules_apply_without_labels(spark):
    texts = ["a b c", "a b c", "a a a a", "a", "a", "a a", "x\n \nx\n \nx "]
    texts += [random_text(1, 49), random_text(1, 50), "#$ " * 9 + random_text(2, 50)]
    assessed_df = assess_quality(
        with_conflicting_columns(make_df(spark, enumerate(texts))).coalesce(1),
        make_df(spark, [], "labels"),
    )
    expected = [expected_counts(*row) for row in enumerate(texts)]
    assert_rows_equal(
        assessed_df.select(*COUNT_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_separates_low_and_high_quality_held_out_documents(spark, larger_dir):
    docs, labels = (
        read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    assessed_df = assess_quality(docs, labels.filter("doc_id % 2 = 0")).filter(
        "NOT base_failed"
    )
    rows = assessed_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    retention_rates = {
        quality: np.mean([row.kept for row in rows if row.quality == quality])
        for quality in (0, 1)
    }
    assert retention_rates[0] <= 0.1 and retention_rates[1] >= 0.98


def test_quality_filter_matches_predictions_and_reads_each_text_once(spark, corpus):
    docs = with_conflicting_columns(
        read_table(spark, corpus, "documents")
    ).withColumnRenamed("count", "counts")
    statistics = materialize(compute_rule_statistics(docs))
    model = QualityModel.fit(statistics, read_table(spark, corpus, "labels"))
    filtered_df = model.drop_junk(docs)
    assert filtered_df.columns == docs.columns
    expected = [
        (row.doc_id, "mine") for row in model.judge(statistics).filter("kept").collect()
    ]
    assert_rows_equal(filtered_df.select("doc_id", "counts"), expected)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2 and "Exchange" not in plan


def test_isolation_forest_scores_outliers_higher():
    points = np.random.default_rng(0).normal(size=(500, 3))
    forest = IsolationForest.fit(points, np.ones(3))
    center_score, edge_score, outlier_score = forest.anomaly(
        np.array([[0, 0, 0], [0, 0, 6.0], [6, -6, 6]])
    )
    assert (
        center_score < edge_score < outlier_score and center_score < 0.5 < outlier_score
    )
    assert (
        IsolationForest.fit(np.ones((40, 2)), np.ones(2))
        .anomaly(np.ones((1, 2)))
        .round(6)
        == 0.5
    )
