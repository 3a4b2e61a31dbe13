"""Tests for the parity-sketch similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import queries
from larder.llm.candidates import build_candidate_groups, find_candidate_texts
from larder.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from larder.llm.sketches import Similarity, build_folded_sketches
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    replace_random_words,
    make_df,
    edge_case_documents,
    random_text,
    read_document_texts,
    with_conflicting_columns,
)


def shingles(text: str, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def brute_force_similar_pairs(
    shingle_sets: list[set], threshold: str
) -> list[tuple[int, int, float]]:
    overlaps = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    ]
    scores = [
        (a, b, Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    ]
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scores
        if jaccard >= Fraction(threshold)
    ]


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    for a, b, _ in brute_force_similar_pairs(shingle_sets, "0.75"):
        for i in (merged := clusters[a] | clusters[b]):
            clusters[i] = merged
    cluster_doc_ids = [
        [docs[i][0] for i in cluster if docs[i][0] is not None] for cluster in clusters
    ]
    return [
        (doc[0], len(shingle_set), min(doc_ids, default=None))
        for doc, shingle_set, doc_ids in zip(docs, shingle_sets, cluster_doc_ids)
    ]


def borderline_texts() -> list[str]:
    """Return text variants around the threshold and band limits, a similarity chain, and texts sharing one passage."""
    rng, texts = random.Random(7), []
    for group_id, size in enumerate([7, 8, 12, 20, 36, 37, 68, 70, 132, 140, 260]):
        words = random_text(group_id, size * 2).split()
        limit = 4 + (size - 4) * 4 // 3
        texts += [
            " ".join(words[:length]) for length in {size, size + 1, limit, limit + 1}
        ]
        texts += [
            replace_random_words(" ".join(words[:size]), 1 + size // 40, seed)
            for seed in range(group_id * 10, group_id * 10 + 3)
        ]
    texts += [
        replace_random_words(random_text(50, 150), rng.randint(1, 4), 1000 + seed)
        for seed in range(90)
    ]
    texts += [
        " ".join(random_text(51, 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    texts += [
        f"{random_text(52, 60)} {random_text(2000 + seed, rng.randint(5, 40))}"
        for seed in range(90)
    ]
    rng.shuffle(texts)
    return texts


def test_report_matches_brute_force(spark, corpus):
    assert_rows_equal(
        queries.jaccard_join(spark, corpus),
        brute_force_clusters(read_document_texts(corpus)),
    )


def test_tiling_large_groups_preserves_clusters(spark):
    docs = list(enumerate(borderline_texts()))
    assert_rows_equal(
        cluster_near_duplicates(make_df(spark, docs), block_texts=6),
        brute_force_clusters(docs),
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.75"), (2, "0.6")])
def test_finds_all_similar_pairs(spark, width, threshold):
    texts = borderline_texts()
    docs = make_df(spark, [*enumerate(texts), (5000, texts[3])])
    pairs, members = find_similar_pairs(
        docs, Similarity(width, float(threshold)), block_texts=25
    )
    assert_rows_equal(
        pairs,
        brute_force_similar_pairs([shingles(text, width) for text in texts], threshold),
    )
    assert_rows_equal(members.filter("doc_id <> representative_id"), [(5000, 3)])


def test_matches_sets_with_no_identical_nonempty_part(spark):
    similarity = Similarity(words=1)
    words = [f"w{i}" for i in range(3000)]
    lowest_token_indices = np.argsort(similarity.sets(pa.array(words)).tokens)[:4]
    texts = [" ".join(words[i] for i in lowest_token_indices[:size]) for size in (3, 4)]
    assert set(similarity.parts(similarity.sets(pa.array(texts))).filled) == {1}
    assert_rows_equal(
        cluster_near_duplicates(make_df(spark, enumerate(texts)), similarity),
        [(0, 3, 0), (1, 4, 0)],
    )


def test_keeps_one_row_per_cluster(spark):
    rows = edge_case_documents()
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (0, rows[0][1].upper() + " more")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = (0, 2, 3, 4, 5, 6, 7, 8, 9, 9, None, -10)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "class"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_large_cluster_produces_few_candidate_rows_per_text(spark):
    near_duplicates = [
        replace_random_words(random_text(1, 200), 2, seed) for seed in range(1500)
    ]
    dissimilar_texts = [
        f"{random_text(2, 60)} {random_text(10 + seed, 200)}" for seed in range(1500)
    ]
    candidates = find_candidate_texts(
        make_df(spark, enumerate(near_duplicates + dissimilar_texts)), Similarity()
    )
    assert (
        len(near_duplicates)
        <= build_candidate_groups(candidates, Similarity()).count()
        <= 2 * len(near_duplicates)
    )


def test_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    texts = [
        replace_random_words(random_text(1, 300), edits, edits) for edits in range(30)
    ]
    sketches = build_folded_sketches(Similarity().sets(pa.array(texts)))
    distances = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    differences = np.array([len(shingles(text) ^ shingles(texts[0])) for text in texts])
    assert np.all(distances <= differences) and np.all(distances >= 0.8 * differences)
