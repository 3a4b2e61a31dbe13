"""Tests for chunking against the tokenizers library, and for bin packing against lower bounds and exact optima."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import pmod, xxhash64
from tokenizers import Tokenizer

from larder.llm import queries
from larder.llm.bins import best_fit_decreasing, lower_bound
from larder.llm.corpus import resolve_tokenizer_path
from larder.llm.packing import pack
from larder.llm.pieces import split_into_pieces
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    make_df,
    random_text,
    read_document_texts,
    with_conflicting_columns,
)


def expected_chunks(
    docs: list[tuple], tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    rows = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            rows.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk := token_ids[start : start + capacity]),
                    chunk.tobytes(),
                )
            )
    return rows


def count_sequences(placements: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@cache
def fewest_bins(lengths: tuple[int, ...], capacity: int, room: int = 0) -> int:
    bin_counts = []
    for i, length in enumerate(lengths):
        remaining = (capacity if length > room else room) - length
        bin_counts.append(
            (length > room)
            + fewest_bins(lengths[:i] + lengths[i + 1 :], capacity, remaining)
        )
    return min(bin_counts, default=0)


def test_report_matches_reference_token_ids_and_packs_tightly(spark, corpus):
    rows = queries.best_fit_packing(spark, corpus).collect()
    chunks = expected_chunks(read_document_texts(corpus), "word_bpe_49k.json", 2048)
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        count_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_every_chunk(spark, name, by_word):
    docs = [
        *enumerate("a " * num_words for num_words in (0, 14, 15, 16, 31, 32)),
        (7, random_text(1, 99)),
    ]
    docs.append((8, "x<|endoftext|> 2^8 \N{COMBINING ACUTE ACCENT} ΣΑΣ \xa0"))
    chunks = split_into_pieces(
        with_conflicting_columns(make_df(spark, docs)),
        resolve_tokenizer_path(name),
        capacity=16,
        by_word=by_word,
    )
    expected = expected_chunks(docs, name, 16)
    assert_rows_equal(chunks, expected)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in pack(chunks, capacity=16).sequences().collect()
        for doc_id, start, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 16])
    ]
    assert_rows_equal(unpacked, [(chunk[0], chunk[4]) for chunk in expected])


def test_exchanges_reduce_optimality_gap_and_certificates_match_placements(spark):
    chunks = with_conflicting_columns(
        spark.range(1500).select((pmod(xxhash64("id"), 80) + 21).alias("length"))
    )
    sequence_counts, gaps = [], []
    for exchanges in (0, 4):
        packing = pack(chunks, capacity=100, partition_pieces=60, exchanges=exchanges)
        rows, certificates = (
            packing.placements.collect(),
            packing.certificates.collect(),
        )
        sequence_counts.append(count_sequences(rows, 100))
        gaps.append([row.sequences - row.lower_bound for row in certificates])
        assert len(rows) == 1500 and {row.item for row in rows} == {"mine"}
        assert (
            sum(row.sequences for row in certificates)
            + sum(row.length == 100 for row in rows)
            == sequence_counts[-1]
        )
    assert (
        sequence_counts[1] < sequence_counts[0]
        and sum(gaps[1]) < sum(gaps[0])
        and min(gaps[0] + gaps[1]) == 0
    )


def test_optimum_is_between_lower_bound_and_best_fit():
    rng, num_above_volume_bound = random.Random(2), 0
    for _ in range(300):
        capacity = rng.randint(5, 40)
        lengths = np.array(
            sorted(rng.randint(1, capacity) for _ in range(rng.randint(1, 8)))
        )
        bound = lower_bound(lengths, capacity)
        num_bins = len(set(best_fit_decreasing(lengths, capacity)[0]))
        assert bound <= fewest_bins(tuple(lengths.tolist()), capacity) <= num_bins
        num_above_volume_bound += bound > -(-lengths.sum() // capacity)
    assert num_above_volume_bound > 30


def test_best_fit_selects_fullest_bin_with_enough_space():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            spark.createDataFrame([(None,), (0,), (5,), (11,)], "length int"),
            capacity=10,
        )
