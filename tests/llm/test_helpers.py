"""Tests for batch slicing, the word cache, string hashing, sampling and staging."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, lit, repeat

from larder.llm.batches import (
    SLICE_BYTES,
    WordCache,
    TokenizedTexts,
    hash_strings,
    map_column,
)
from larder.llm.sampling import random_sample
from larder.llm.staging import staged
from larder.sources.scratch import materialize
from tests.llm.making import random_text


def test_slices_are_bounded_and_preserve_row_alignment(spark):
    def compute_lengths(texts: pa.Array) -> pa.Array:
        row_bytes = pc.binary_length(texts).cast(pa.int64())
        return pa.StructArray.from_arrays(
            [row_bytes, pa.repeat(pc.sum(row_bytes), len(row_bytes))],
            ["own", "of_slice"],
        )

    docs = spark.range(3000, numPartitions=1).withColumn(
        "text", repeat(lit("x"), col("id").cast("int"))
    )
    rows = docs.select(
        "id",
        map_column(col("text"), lambda: compute_lengths, "own long, of_slice long"),
    ).collect()
    assert all(
        row_id == row_bytes and slice_bytes < SLICE_BYTES + 3000
        for row_id, (row_bytes, slice_bytes) in rows
    )


def test_word_cache_avoids_recomputation_and_is_correct_after_eviction():
    cache_misses = []

    def encode_code_points(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(map(ord, word)) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_code_points, capacity=50)
    for seed in range(20):
        texts = [
            "always " + random_text(seed, 30, vocabulary=200),
            "",
            random_text(seed + 1, 5),
        ]
        expected = [list(map(ord, text.replace(" ", ""))) for text in texts]
        assert (
            cache.encode(TokenizedTexts.of_texts(pa.array(texts))).to_pylist()
            == expected
        )
    assert cache_misses.count("always") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_hashes_distinguish_anagrams_and_padding_and_ignore_array_offset():
    strings = pa.array(
        ["", "\0", "\0\0", "ab", "ba", "ab\0", *map(str, range(100_000))]
    )
    hashes = hash_strings(strings)
    assert len(set(hashes.tolist())) == len(strings)
    assert hash_strings(strings[3:9]).tolist() == hashes[3:9].tolist()


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        random_sample(spark.range(20_000, numPartitions=num_partitions), 100).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 100
    assert random_sample(spark.range(30), 100).count() == 30


def test_staged_keeps_results_deletes_intermediates_and_restores_config(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with staged(spark) as persist_result:
        intermediate_df = materialize(spark.range(5))
        files = intermediate_df.inputFiles()
        result_df = persist_result(intermediate_df)
    assert result_df.count() == 5 and not any(
        Path(urlparse(uri).path).exists() for uri in files
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )
