"""Bloom filters implemented with built-in SQL functions, used to let non-matching rows skip a shuffle.

A key's hash selects a 64-bit word and one bit in each of the word's four fields. The words are stored in a
broadcast table of at most `max_words` rows. Overloading a filter raises its false positive rate, which hurts
performance but never changes a result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from larder.llm.corpus import unique_column_name
from larder.llm.staging import materialize_narrow

# About 150 MB when broadcast. The false positive rate is 1% at 20 million keys and one in six at 60 million.
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_FIELDS = 4
_LANES = 15
_COUNTER_BITS = 4


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def _hash_to_lanes(key_hash: Column) -> list[Column]:
    return [pmod(xxhash64(key_hash, lit(field)), _LANES) for field in range(_FIELDS)]


def _build_mask(key_hash: Column) -> Column:
    return reduce(
        add,
        (
            _bit(lane + field * _LANES)
            for field, lane in enumerate(_hash_to_lanes(key_hash))
        ),
    )


def _repeated_lanes_mask(counters: Column) -> Column:
    """Return a bitmask with a bit set for each packed counter that is at least two."""
    high_bits_mask = (1 << _COUNTER_BITS) - 2
    repeat_flags = (
        counters.bitwiseAND(high_bits_mask << lane * _COUNTER_BITS) != 0
        for lane in range(_LANES)
    )
    return reduce(
        add, (flag.cast("long") * (1 << lane) for lane, flag in enumerate(repeat_flags))
    )


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column | str, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter of all keys in a materialized DataFrame."""
        key_hash = xxhash64(key)
        return cls._folded(
            df.select(key_hash.alias("word"), _build_mask(key_hash).alias("bits")),
            max_words,
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column | str, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter of the duplicate keys in a materialized DataFrame.

        First aggregates a counting Bloom filter with one word per row, where each field packs fifteen counters into
        one integer. Counters that reach two become set bits. Only the few words with a bit in every field are kept.
        """
        size = _next_power_of_two(df.count())
        key_hash = col("hash")
        counters = [
            try_sum(_bit(lane * _COUNTER_BITS)) for lane in _hash_to_lanes(key_hash)
        ]
        repeats = reduce(
            add,
            (
                shiftleft(_repeated_lanes_mask(field), i * _LANES)
                for i, field in enumerate(counters)
            ),
        )
        # If a counter may have overflowed, fall back to setting the bits of every key in the word.
        bits = when(count("*") < 1 << _COUNTER_BITS, repeats).otherwise(
            bit_or(_build_mask(key_hash))
        )
        words = df.select(xxhash64(key).alias("hash")).groupBy(
            pmod(key_hash, size).alias("word")
        )
        fields = [
            shiftright("bits", field * _LANES) % (1 << _LANES)
            for field in range(_FIELDS)
        ]
        words = words.agg(bits.alias("bits")).filter(least(*fields) > 0)
        return cls._folded(materialize_narrow(words, size), min(size, max_words))

    @classmethod
    def _folded(cls, words: DataFrame, max_words: int) -> BloomFilter:
        """Compact sparse words by ORing them together. All sizes are powers of two, so lookups remain valid."""
        size = min(
            _next_power_of_two(words.count() // _KEYS_PER_WORD),
            1 << max_words.bit_length() - 1,
        )
        folded = words.groupBy(pmod("word", size).alias("word")).agg(
            bit_or("bits").alias("bits")
        )
        return cls(materialize_narrow(folded, size), size)

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        hash_col, word_col, bits_col = (
            unique_column_name(df, f"bloom_{name}") for name in ("hash", "word", "bits")
        )
        probed = df.withColumn(hash_col, xxhash64(key)).join(
            broadcast(self.words.toDF(word_col, bits_col)),
            pmod(hash_col, self.size) == col(word_col),
            "left",
        )
        is_hit = (
            bit_count(coalesce(bits_col, lit(0)).bitwiseAND(_build_mask(col(hash_col))))
            == _FIELDS
        )
        return probed.filter(is_hit).drop(hash_col, word_col, bits_col), probed.filter(
            ~is_hit
        ).drop(hash_col, word_col, bits_col)


def bloom_left_join(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    output_col: str,
    bloom: BloomFilter | None = None,
) -> DataFrame:
    """Left join to a lookup table, shuffling only rows that may match and allowing skewed keys to be split.

    `lookup` has two columns, a unique key and a value; the value is added as `output_col`. `bloom` must contain all
    keys of `lookup`. If omitted, it is built from `lookup`, which should then be materialized.
    """
    candidates, unmatched = (bloom or BloomFilter.of(lookup, lookup.columns[0])).split(
        df.drop(output_col), key
    )
    left_key = unique_column_name(df, f"{output_col}_own_key")
    right_key = unique_column_name(df, f"{output_col}_other_key")
    # Adding the hash to the join key forces dedicated shuffles, which adaptive query execution can split on skew.
    condition = (col(left_key) == col(right_key)) & (
        xxhash64(left_key) == xxhash64(right_key)
    )
    joined = (
        candidates.withColumn(left_key, key)
        .join(lookup.toDF(right_key, output_col), condition, "left")
        .drop(left_key, right_key)
    )
    return joined.union(unmatched.withColumn(output_col, lit(None)))
