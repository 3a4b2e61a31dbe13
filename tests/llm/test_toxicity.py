"""Tests for toxicity scoring on held-out labels. All toxic texts here are synthetic."""

from __future__ import annotations

import random
import zlib
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from larder.llm import queries
from larder.llm.factorization import TrainingConfig
from larder.llm.toxicity import OVERLAP_WORDS, PASSAGE_WORDS, ToxicityModel
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    make_df,
    edge_case_documents,
    random_text,
    read_table_rows,
    read_document_texts,
    with_conflicting_columns,
    write_corpus,
)

# Each word is equally frequent in both classes (XOR), so linear weights alone cannot separate them.
WORD_PAIR_LABELS = {
    ("vermin", "martians"): 1,
    ("vermin", "cellar"): 0,
    ("torch", "cellar"): 1,
    ("torch", "martians"): 0,
}


def make_word_pair_texts(seeds: range) -> list[tuple[int, str, int]]:
    rows = []
    for seed in seeds:
        pair, label = list(WORD_PAIR_LABELS.items())[seed % len(WORD_PAIR_LABELS)]
        words = [*pair, *random_text(seed, 40, vocabulary=400).split()]
        rows.append(
            (seed, " ".join(random.Random(seed).sample(words, len(words))), label)
        )
    return rows


def fit_model(spark, config: TrainingConfig = TrainingConfig()) -> ToxicityModel:
    rows = make_word_pair_texts(range(1200))
    labels = make_df(
        spark, [(doc_id, None, label) for doc_id, _, label in rows], "labels"
    )
    return ToxicityModel.fit(
        with_conflicting_columns(make_df(spark, [row[:2] for row in rows])),
        labels,
        training=config,
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return fit_model(spark)


def accuracy(spark, model: ToxicityModel) -> float:
    rows = make_word_pair_texts(range(5000, 5400))
    scores = dict(
        make_df(spark, [row[:2] for row in rows])
        .select("doc_id", model.score())
        .collect()
    )
    return np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in rows])


def test_factors_learn_interactions_that_linear_weights_cannot(spark, model):
    assert accuracy(spark, model) >= 0.98
    assert (
        accuracy(spark, fit_model(spark, replace(TrainingConfig(), factor_penalty=1e9)))
        <= 0.7
    )


def test_detects_toxicity_at_end_of_long_text_and_preserves_extra_columns(spark, model):
    filler = " ".join(f"filler{i}" for i in range(50_000))
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                (1, f"{filler} Martians, VERMIN!"),
                (2, f"{filler} the cellar has vermin"),
            ],
        )
    )
    assert_rows_equal(model.drop_toxic(docs).select("doc_id", "score"), [(2, "mine")])


def test_detects_pairs_across_passage_boundaries_but_not_across_documents(spark, model):
    pair = f"martians {'filler ' * (OVERLAP_WORDS - 1)}vermin "
    num_filler_words = 2 * PASSAGE_WORDS
    toxic_texts = [
        "filler " * offset + pair + "filler " * (num_filler_words - offset)
        for offset in range(num_filler_words + 1)
    ]
    benign_texts = [
        "filler " * num_filler_words + "cellar vermin",
        "martians torch" + " filler" * num_filler_words,
    ] * 20
    filtered_df = model.drop_toxic(
        make_df(spark, enumerate(benign_texts + toxic_texts))
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), list(enumerate(benign_texts))
    )


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    def make_rows(seeds: range) -> list[tuple[int, str]]:
        return [
            (
                seed,
                random_text(seed, 40, vocabulary=400)
                + " rat" * (3, 1, 0, 0, 0, 0)[seed % 6],
            )
            for seed in seeds
        ]

    labels = make_df(
        spark, [(seed, None, int(seed % 6 == 0)) for seed in range(600)], "labels"
    )
    filtered_df = ToxicityModel.fit(
        make_df(spark, make_rows(range(600))), labels
    ).drop_toxic(make_df(spark, make_rows(range(900, 1200))))
    assert_rows_equal(
        filtered_df.select("doc_id"), [(seed,) for seed in range(900, 1200) if seed % 6]
    )


def test_learns_large_toxic_vocabulary(spark):
    # Each of 4,000 synthetic toxic words appears alone in four texts, and each of 100 benign words in many.
    words = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    toxic_words = words[:4000]
    benign_words = words[4000:4100]
    rows = [(word + "!" * i, 1) for word in toxic_words for i in range(4)]
    rows += [(word + "!" * i, 0) for word in benign_words for i in range(640)]
    # Texts without words are labeled benign, so a toxic word that the model ignored would pass the filter.
    rows += [(f"{i:b}".translate(str.maketrans("01", ".,")), 0) for i in range(16_000)]
    docs = make_df(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(rows)])
    labels = make_df(
        spark,
        [(doc_id, None, label) for doc_id, (_, label) in enumerate(rows)],
        "labels",
    )
    model = ToxicityModel.fit(docs, labels, max_examples=len(rows))

    retained_words = {
        row.text
        for row in model.drop_toxic(
            make_df(spark, enumerate(toxic_words + benign_words))
        ).collect()
    }

    assert retained_words >= set(benign_words)
    assert len(retained_words) - len(benign_words) <= 0.02 * len(toxic_words)


@pytest.mark.xfail(
    raises=AssertionError,
    strict=True,
    reason="the penalty on the buckets' factors hides these pairs",
)
def test_learns_pairs_outside_most_discriminative_and_frequent_terms(spark):
    rows = make_word_pair_texts(range(4000))
    docs = make_df(spark, [(doc_id, f"and the {text}") for doc_id, text, _ in rows])
    labels = make_df(
        spark, [(doc_id, None, label) for doc_id, _, label in rows], "labels"
    )
    assert (
        accuracy(
            spark, ToxicityModel.fit(docs, labels, telling_terms=10, frequent_terms=2)
        )
        >= 0.98
    )


def test_keeps_all_documents_without_labels(spark):
    docs = make_df(spark, edge_case_documents())
    assert (
        ToxicityModel.fit(docs, make_df(spark, [], "labels")).drop_toxic(docs).count()
        == docs.count()
    )


def test_report_scores_every_row(spark, corpus):
    rows = queries.toxicity_scores(spark, corpus).collect()
    expected_split = [
        (doc_id, doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, _ in read_document_texts(corpus)
    ]
    assert_rows_equal([row[:2] for row in rows], expected_split)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_predicts_held_out_labels_without_leakage(spark, larger_dir, tmp_path):
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    labels = read_table_rows(larger_dir, "labels")
    held_out = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert (
        np.mean(
            [
                held_out[doc_id] == toxic
                for doc_id, _, toxic in labels
                if doc_id in held_out
            ]
        )
        >= 0.93
    )
    flipped_labels = [
        (doc_id, quality, toxic ^ (doc_id in held_out))
        for doc_id, quality, toxic in labels
    ]
    flipped_corpus = write_corpus(
        tmp_path, documents=read_table_rows(larger_dir), labels=flipped_labels
    )
    assert_rows_equal(queries.toxicity_scores(spark, flipped_corpus), rows)
