"""Arrow helpers for processing text within a task: size-bounded slicing, tokenization and hashing on flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use about 20x the memory of the input text, so Arrow batches are sliced to this size.
SLICE_BYTES = 1 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]
BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def _iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `slice_bytes` bytes (elements, for lists). A single value is never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(mark_run_starts(run_offsets(sizes)[:-1] // slice_bytes))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_column(
    column: Column, func_factory: Callable[[], ArrayFunction], return_type: str
) -> Column:
    """Apply an Arrow function to a column slice by slice. `func_factory` creates the function once per task."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        func = func_factory()
        for values in arrays:
            yield from (func(values[row_slice]) for row_slice in _iter_slices(values))
            _release_memory()

    return arrow_udf(apply, return_type)(column)


def map_slices(
    df: DataFrame,
    func_factory: Callable[[], BatchFunction],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_column`, but for functions that map a batch with a `text` column to any number of rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        func = func_factory()
        for batch in batches:
            yield from (
                func(batch[row_slice])
                for row_slice in _iter_slices(batch["text"], slice_bytes)
            )
            _release_memory()

    return df.mapInArrow(apply, schema)


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Given the sizes of consecutive runs, return each run's start offset followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Given the sizes of consecutive runs, return the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Given the sizes of consecutive runs, return each element's position within its run."""
    offsets = run_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from the previous element."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(sizes), pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def flatten_string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and each string's byte length. The input must have no nulls."""
    _, offsets_buffer, data_buffer = (
        binary := strings.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit tabulation hashes by summing one pseudorandom value per (position, byte) pair."""
    data, sizes = flatten_string_bytes(strings)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(positions_in_runs(sizes) << 8 | data))]
    )
    return mix64(np.diff(prefix_sums[run_offsets(sizes)]))


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed only once."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build from one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        counts = np.diff(
            run_offsets(non_empty)[run_offsets(word_lists.value_lengths().to_numpy())]
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TokenizedTexts:
        """Build by splitting texts on ASCII whitespace. The input must have no nulls."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(run_offsets(word_values)[run_offsets(self.counts)])

    def expand(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Look up each word's list by vocabulary index and concatenate the results into one list per text."""
        per_word = vocab_lists.take(self.codes)
        return to_list_array(
            per_word.flatten(), self.totals(per_word.value_lengths().to_numpy())
        )


class WordCache:
    """Cache of token ids by word. When full, it evicts the newer half, which tends to hold the rarer words."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 400_000
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, tokenized: TokenizedTexts) -> pa.ListArray:
        """Return the token ids of each text, encoding only the words that are not cached."""
        vocabulary = tokenized.vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            uncached_words = vocabulary.take(misses)
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        encoded = tokenized.expand(self._ids.take(cache_indices))
        if len(self._words) > self._capacity:
            self._words, self._ids = (
                self._words[: self._capacity // 2],
                self._ids[: self._capacity // 2],
            )
        return encoded
