"""Tests for secret scanning against reference regular expressions. All credentials here are synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql.functions import inline

from larder.llm import queries
from larder.llm.automata import infer_automaton
from larder.llm.credentials import PLACEHOLDER, SecretScanner
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    make_df,
    random_text,
    read_document_texts,
    with_conflicting_columns,
    write_corpus,
)

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
)
HEX = "0123456789abcdef"


def random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def expected_report_row(doc_id: int | None, text: str) -> tuple:
    matches_by_rule = [
        [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        for kind, pattern, min_length in REFERENCE_RULES
    ]
    spans = ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(
            sum(matches_by_rule, []), key=lambda span: span[1]
        )
    )
    return doc_id, *map(len, matches_by_rule), sha256(spans.encode()).hexdigest(), spans


def test_report_matches_reference_rules_and_ignores_clean_text(spark, corpus):
    assert_rows_equal(
        queries.secret_scan(spark, corpus),
        [expected_report_row(*row) for row in read_document_texts(corpus)],
    )


def test_rule_boundary_cases(spark, tmp_path):
    texts = [
        f"😀é API_KEY' : \"{'ab12' * 6}\" apikey=short token=token=abcdef ſecret=abcdefg to\N{KELVIN SIGN}en=abcdefg",
        f"{'AKIA' + 'B' * 15} {'AKIA' * 5} {'f' * 23}X{'0' * 24} password=\nabcdefg",
    ]
    report = queries.secret_scan(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert_rows_equal(
        report.drop("spans"),
        [expected_report_row(*row)[:-1] for row in enumerate(texts)],
    )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # The keys are synthetic. In the second text the keyword begins inside a run of hex digits.
    texts = ["é token = 'abcdef'", f"{'0' * 23}apikey={'f' * 24}"]
    spans = ["assign:2:17", "hex:0:24,assign:23:54,hex:30:54"]
    report = queries.secret_scan(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    expected = [
        (doc_id, sha256(doc_spans.encode()).hexdigest())
        for doc_id, doc_spans in enumerate(spans)
    ]
    assert_rows_equal(report.select("doc_id", "base_sha256"), expected)


def test_inferred_formats_detect_credentials_without_keywords(spark):
    def make_license_key(seed: int) -> str:
        return "zq_" + random_string(seed, string.ascii_letters + string.digits, 22)

    training_texts = [
        f"{random_text(seed, 30)} password={random_string(seed, HEX, 18)} internationalisation"
        for seed in range(200)
    ]
    examples = [("vendor", make_license_key(seed)) for seed in range(200)]
    known_secrets_df = spark.createDataFrame(
        [*examples, (None, None)], "kind string, value string"
    )
    scanner = SecretScanner.fit(
        make_df(spark, enumerate(training_texts)), known_secrets_df
    )

    secrets = [random_string(seed, HEX, 18) for seed in range(900, 950)] + [
        make_license_key(seed) for seed in range(900, 950)
    ]
    non_secrets = [
        "4000123412341234",
        "counterrevolutionaries",
        "AbstractFactoryBuilder",
        "user/profile/settings",
    ]
    non_secrets.append("2025-07-13T10-00-00")
    scanned_df = scanner.scan(
        with_conflicting_columns(
            make_df(
                spark, enumerate(f"see {token} here" for token in secrets + non_secrets)
            )
        )
    )
    detections = {
        row.doc_id: row
        for row in scanned_df.select("doc_id", inline("secrets")).collect()
    }
    assert len(detections) >= 0.95 * len(secrets) and max(detections) < len(secrets)
    assert all(
        row[1:4] == ("inferred", 4, 4 + len(secrets[doc_id]))
        for doc_id, row in detections.items()
    )


@pytest.mark.parametrize(
    "layout", ["{:.12}", "eyJ{:.9}.{:.14}.{:.22}"], ids=["short", "dotted"]
)
def test_fully_redacts_short_and_dotted_credentials_without_keywords(spark, layout):
    # The keys are synthetic.
    def make_key(seed: int) -> str:
        return layout.format(
            *(
                random_string(3 * seed + part, string.ascii_letters + string.digits, 22)
                for part in range(3)
            )
        )

    training_texts = [
        f"{random_text(seed, 60)}. Visit www.example.org, token={make_key(seed)}"
        for seed in range(300)
    ]
    scanner = SecretScanner.fit(make_df(spark, enumerate(training_texts)))

    templates = ["see {} here", "it is {}.", "see...{}", "id={}&page=2"] * 25
    secret_texts = [
        template.format(make_key(1000 + seed))
        for seed, template in enumerate(templates)
    ]
    clean_texts = [
        "Yesterday neighbourhood shoppers waited.",
        "docs.example.com",
        "version 10.12.2025",
        "4000123412",
    ]
    redacted = dict(
        scanner.redact(make_df(spark, enumerate(secret_texts + clean_texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert (
        sum(
            redacted[i] == template.format(PLACEHOLDER)
            for i, template in enumerate(templates)
        )
        >= 95
    )
    assert [
        redacted[len(secret_texts) + i] for i in range(len(clean_texts))
    ] == clean_texts


def test_learns_separators_from_known_credentials(spark):
    # The keys are synthetic.
    keys = [
        f"zq:{random_string(seed, HEX, 6)}^{random_string(-seed, HEX, 4)}"
        for seed in range(1, 202)
    ]
    docs = make_df(spark, [(1, f"use {keys[0]} here"), (2, random_text(2, 200))])
    known_secrets_df = spark.createDataFrame(
        [("vendor", key) for key in keys[1:]], "kind string, value string"
    )
    detections_df = (
        SecretScanner.fit(docs.filter("doc_id = 2"), known_secrets_df)
        .scan(docs)
        .select("doc_id", inline("secrets"))
    )
    assert_rows_equal(detections_df.drop("bits"), [(1, "inferred", 4, 18)])


def test_redacts_overlapping_secrets_once(spark):
    text = f'é token = "x{random_string(1, HEX, 40)}" and {"AKIA" + "Z" * 16}.'
    docs = with_conflicting_columns(
        make_df(spark, [(1, text), (2, None), (3, "clean")])
    )
    redacted_df = SecretScanner.fit(docs).redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        (1, 'é token = "[REDACTED]" and [REDACTED].', 38),
        (2, None, None),
        (3, "clean", 5),
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_state_merging_preserves_prefix_and_turns_repetition_into_loop():
    rng = random.Random(1)
    lengths = [1 + int(rng.expovariate(0.2)) for _ in range(1000)]
    automaton = infer_automaton(
        "id-" + random_string(seed, string.digits, length)
        for seed, length in enumerate(lengths)
    )
    assert len(automaton.states) == 5
    assert all(
        math.isclose(sum(2**log_prob for log_prob, _ in transitions.values()), 1)
        for transitions in automaton.states
    )
    assert (
        automaton.log_likelihood("id-" + "7" * 200)
        > -math.inf
        == automaton.log_likelihood("id-7a")
    )
    assert automaton.log_likelihood("id-77") > automaton.log_likelihood("xy-77") + 15
