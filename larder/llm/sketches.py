"""Task-local computation of shingle sets and their parity sketches.

A parity sketch is a bit vector in which each token of a set flips the bit selected by its hash. Tokens shared by
two sets cancel out, so the Hamming distance of two sketches is at most the size of the sets' symmetric difference.

* For candidate generation, a sketch has 2^64 bits and is split into sparse parts. A part's join key is the XOR of
  the positions of its set bits. Sets that differ in at most k tokens differ in at most k parts, so by the
  pigeonhole principle they match on at least one of any k + 1.
* To filter the candidate pairs from the join, sketches are folded to a few bits per token and compared by popcount.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.batches import (
    TokenizedTexts,
    hash_strings,
    mix64,
    run_offsets,
    run_indices,
    positions_in_runs,
    mark_run_starts,
)

# Extra parts ensure that even very small sets almost always have enough non-empty parts.
_EXTRA_PARTS = 128
_FOLDED_BITS_PER_TOKEN = 8


class TokenSets(NamedTuple):
    """Sets of 64-bit tokens concatenated into a flat array, each sorted in ascending order."""

    tokens: np.ndarray
    sizes: np.ndarray


class SetParts(NamedTuple):
    """Parallel arrays with one entry per non-empty sketch part.

    `owner` is the set index, `band` the size band and `key` the join key. `place` is the part's position among the
    set's `filled` non-empty parts, and `differ` is the maximum number of parts in which a similar set can differ.
    """

    owner: np.ndarray
    band: np.ndarray
    key: np.ndarray
    place: np.ndarray
    filled: np.ndarray
    differ: np.ndarray


def _band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def build_folded_sketches(sets: TokenSets) -> np.ndarray:
    """Return the folded parity sketches as one row of 64-bit words per set."""
    num_words = int(sets.sizes.max(initial=0)) * _FOLDED_BITS_PER_TOKEN // 64 + 1
    sketches = np.zeros(len(sets.sizes) * num_words, np.uint64)
    word_indices = run_indices(sets.sizes) * num_words + (
        (sets.tokens >> np.uint64(6)) % np.uint64(num_words)
    ).astype(np.int64)
    np.bitwise_xor.at(
        sketches, word_indices, np.uint64(1) << (sets.tokens & np.uint64(63))
    )
    return sketches.reshape(-1, num_words)


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their sets of `words`-word shingles is at least `threshold`.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size yields one shingle,
    and a text without words yields none. Shingles are identified by 64-bit hashes.
    """

    words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0.5 and at most 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum token overlap between a set of each size and any similar set."""
        numerator, denominator = self._ratio
        return -(-sizes * numerator // denominator)

    def most_different(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any similar set."""
        numerator, denominator = self._ratio
        return sizes * (denominator - numerator) // numerator

    def sets(self, texts: pa.Array) -> TokenSets:
        """Compute the set of shingle hashes for each text. `texts` must not contain nulls."""
        words = TokenizedTexts.of_texts(pc.ascii_lower(texts))
        padding = self.words - 1
        # Zero-pad the end of each text so that a short text still forms one complete shingle.
        starts = run_offsets(words.counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        hashes = hash_strings(words.vocabulary)[words.codes]
        padded[np.arange(len(hashes)) + padding * run_indices(words.counts)] = hashes
        windows = np.zeros(starts[-1], np.uint64)
        for shift in range(self.words):
            windows = mix64(windows + padded[shift : shift + len(windows)])
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        tokens = windows[np.repeat(starts[:-1], counts) + positions_in_runs(counts)]
        set_ids = run_indices(counts)
        for start, stop in pairwise(run_offsets(counts).tolist()):
            tokens[start:stop].sort()
        is_first = mark_run_starts(set_ids, tokens)
        return TokenSets(
            tokens[is_first], np.bincount(set_ids[is_first], minlength=len(texts))
        )

    def parts(self, sets: TokenSets) -> SetParts:
        """Compute each set's sketch parts for its own size band and, if a similar set could be there, the band below.

        The lower band is needed because a pair is joined in the band of its smaller set.
        """
        bands = _band(sets.sizes)
        needs_lower_band = _band(self.least_shared(sets.sizes)) < bands
        lower_band_sets = TokenSets(
            sets.tokens[np.repeat(needs_lower_band, sets.sizes)],
            sets.sizes * needs_lower_band,
        )
        return SetParts(
            *map(
                np.concatenate,
                zip(
                    self._parts_in(bands, sets),
                    self._parts_in(bands - needs_lower_band, lower_band_sets),
                ),
            )
        )

    def _parts_in(self, bands: np.ndarray, sets: TokenSets) -> SetParts:
        numerator, denominator = self._ratio
        max_sizes = (1 << bands) - 1
        part_counts = (
            self.most_different(max_sizes) * numerator // (2 * numerator - denominator)
            + _EXTRA_PARTS
        )
        set_ids = run_indices(sets.sizes)
        part_ids = (sets.tokens >> np.uint64(33)).astype(np.int64) * part_counts[
            set_ids
        ] >> 31
        starts = np.flatnonzero(mark_run_starts(set_ids, part_ids))
        set_ids, nonempty_counts = set_ids[starts], np.bincount(
            set_ids[starts], minlength=len(bands)
        )
        keys = np.bitwise_xor.reduceat(sets.tokens, starts) ^ mix64(bands)[set_ids]
        max_diffs = self.most_different(np.minimum(sets.sizes, max_sizes))
        return SetParts(
            set_ids,
            bands[set_ids],
            keys.view(np.int64),
            positions_in_runs(nonempty_counts),
            nonempty_counts[set_ids],
            max_diffs[set_ids],
        )

    def links(
        self,
        sets: TokenSets,
        is_probe: np.ndarray,
        is_indexed: np.ndarray,
        component_ids: np.ndarray | None,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each similar pair of a probe set and an indexed set, with its Jaccard index.

        If `component_ids` gives the known connected components, only pairs that link two components are verified.
        """
        numerator, denominator = self._ratio
        sketches = build_folded_sketches(sets)
        tokens = np.split(sets.tokens, run_offsets(sets.sizes)[1:-1])
        is_eligible = is_indexed.copy()
        labels = (
            np.arange(len(is_probe)) if component_ids is None else component_ids.copy()
        )
        for probe in np.flatnonzero(is_probe).tolist():
            is_eligible[probe] = False
            max_diffs = (
                (sets.sizes + sets.sizes[probe])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            candidates = np.flatnonzero(
                is_eligible
                & (labels != labels[probe])
                & (abs(sets.sizes - sets.sizes[probe]) <= max_diffs)
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
                axis=1
            )
            for candidate in candidates[distances <= max_diffs[candidates]].tolist():
                if labels[candidate] == labels[probe]:
                    continue
                intersection_size = len(
                    np.intersect1d(tokens[probe], tokens[candidate], assume_unique=True)
                )
                union_size = (
                    len(tokens[probe]) + len(tokens[candidate]) - intersection_size
                )
                if intersection_size * denominator >= union_size * numerator:
                    yield probe, candidate, intersection_size / union_size
                    if component_ids is not None:
                        labels[labels == labels[candidate]] = labels[probe]
