"""Tests for license scanning against a brute-force comparison of every block with every template."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import inline

from larder.llm import queries
from larder.llm.license_notices import PHRASES, TEMPLATES
from larder.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    make_df,
    random_text,
    read_document_texts,
    with_conflicting_columns,
)


def tokenize_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def find_license_notices(text: str, templates, threshold: str) -> list[tuple]:
    words = tokenize_words(text)
    tokenized_templates = [
        (label, tokenize_words(template)) for label, template in templates
    ]
    stride = max(len(template_words) for _, template_words in tokenized_templates)
    notices = set()
    for start in range(0, max(len(words) - stride, 1), stride):
        block = words[start : start + 2 * stride]
        for label, template_words in tokenized_templates:
            if (
                containment := Fraction(
                    len(set(template_words) & set(block)), len(set(template_words))
                )
            ) >= Fraction(threshold):
                notices.add((start, start + len(block), label, float(containment)))
    return sorted(notices)


def expected_report_row(doc_id: int | None, text: str) -> tuple:
    words = tokenize_words(text)
    notices = find_license_notices(text, TEMPLATES, "0.9")
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    mentions = [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in mentions]
    mention_labels = {label for _, label in mentions}
    labels = ",".join(sorted(mention_labels | {notice[2] for notice in notices}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    score = max((notice[3] for notice in notices), default=0.0)
    return (
        doc_id,
        len(words),
        len(mentions),
        *start_bounds,
        ",".join(sorted(mention_labels)),
        labels,
        score,
    )


def test_report_matches_brute_force(spark, corpus):
    report = queries.license_scan(spark, corpus)
    assert_rows_equal(
        report, [expected_report_row(*row) for row in read_document_texts(corpus)]
    )
    assert "Python" not in report._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("threshold", ["0.6", "0.8", "1"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(5)
    templates = [
        (f"t{i}", random_text(i, rng.randint(1, 14), vocabulary=30)) for i in range(12)
    ]
    docs = [
        (doc_id, random_text(100 + doc_id, rng.randint(0, 90), vocabulary=34))
        for doc_id in range(150)
    ]
    scanned_df = scan_licenses(
        make_df(spark, docs), templates, threshold=float(threshold)
    )
    notices_df = scanned_df.select("doc_id", inline("notices"))
    expected = [
        (doc_id, *notice)
        for doc_id, text in docs
        for notice in find_license_notices(text, templates, threshold)
    ]
    assert len(expected) > 50
    assert_rows_equal(notices_df, expected)


def test_detects_rewrapped_and_edited_notice_in_long_text(spark):
    notice = """/* REDISTRIBUTION and use in source and object forms, with or without
     * modification, are permitted provided that the following conditions are met: */"""
    docs = enumerate(
        [
            f"{random_text(1, 5000)} {notice} {random_text(2, 50)}",
            "CC-BY, cc by; MIT licensed. İMIT license",
            None,
        ],
        1,
    )
    scanned_df = scan_licenses(with_conflicting_columns(make_df(spark, docs)))
    expected = [(1, ["bsd"], []), (2, ["cc-by"], [0, 2]), (3, [], [])]
    assert_rows_equal(scanned_df.select("doc_id", "labels", "mentions.word"), expected)
