"""Document quality filtering with two fixed rules and an isolation forest over text statistics.

The forest gives each document an anomaly score, regardless of the type of defect. Labels are used to weight the
features for splitting and to calibrate the threshold that misclassifies the fewest labelled documents.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    struct,
    try_divide,
)

from larder.llm.batches import (
    TokenizedTexts,
    flatten_string_bytes,
    map_column,
    run_offsets,
    run_indices,
)
from larder.llm.corpus import WHITESPACE, unique_column_name, text_or_empty
from larder.llm.isolation import IsolationForest
from larder.llm.sampling import random_sample
from larder.operators.joins import skew_join
from larder.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MAX_EXAMPLES = 10_000

# Maximum fraction of documents labelled good that the calibrated threshold may reject.
MAX_LOSS = 0.01

# Character classes to count, keyed by statistic name.
_COUNTED_CHARS = {
    "n_symbols": "#*$%&|<>",
    "n_upper": string.ascii_uppercase,
    "n_punctuation": string.punctuation,
}
_STATISTICS = (
    "n_words",
    "word_chars",
    *_COUNTED_CHARS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)

_THRESHOLD_STEPS = 1000


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of non-negative 32-bit codes in order of first appearance."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of words in repeated trigrams. Codes are unique per text, so no repeat spans two texts."""
    trigrams = _encode_pairs(
        _encode_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(word_codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _compute_text_stats(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of_texts(texts)
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    word_codes, line_codes = (
        _encode_pairs(run_indices(tokens.counts), tokens.codes)
        for tokens in (words, lines)
    )
    is_nonblank = (
        pc.binary_length(pc.ascii_trim(lines.vocabulary, WHITESPACE)).to_numpy()[
            lines.codes
        ]
        > 0
    )
    vocab_bytes, byte_lengths = flatten_string_bytes(words.vocabulary)

    def count_chars(characters: str) -> np.ndarray:
        is_match = np.isin(np.arange(256), list(characters.encode()))[vocab_bytes]
        return words.totals(
            np.diff(run_offsets(is_match)[run_offsets(byte_lengths)])[words.codes]
        )

    columns = [
        words.counts,
        words.totals(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
        *map(count_chars, _COUNTED_CHARS.values()),
        lines.totals(is_nonblank),
        lines.totals(is_nonblank & ~_is_first_occurrence(line_codes)),
        words.totals(_in_repeated_window(word_codes)),
        words.totals(_is_first_occurrence(word_codes)),
    ]
    return pa.StructArray.from_arrays(columns, _STATISTICS)


def _text_stats_column() -> Column:
    return map_column(
        text_or_empty(),
        lambda: _compute_text_stats,
        ", ".join(f"{name} long" for name in _STATISTICS),
    )


def _fails_rules(counts: Column) -> Column:
    word_count = counts["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
    )


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, exact full-text counts and `base_failed` for each input row.

    Words are split on ASCII whitespace; null text has none. `n_lines` counts non-blank lines and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts the words in trigrams that occur more than once.
    `base_failed` flags texts with fewer than MIN_WORDS words or over MAX_REPEATED_PERCENT of them in such trigrams.
    """
    statistics = docs.select("doc_id", _text_stats_column().alias("counts"))
    return statistics.select(
        "doc_id", "counts.*", _fails_rules(col("counts")).alias("base_failed")
    )


def _build_features(counts: Column) -> Column:
    """Build the feature vector from ratios only, since length alone does not indicate low quality."""
    ratio_fields = [
        ("word_chars", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_upper", "word_chars"),
        ("n_punctuation", "word_chars"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
    ]
    lexical_diversity = try_divide(
        log1p(counts["n_distinct_words"]), log1p(counts["n_words"])
    )
    ratios = [
        try_divide(counts[numerator], counts[denominator])
        for numerator, denominator in ratio_fields
    ]
    return array(*(coalesce(value, lit(0.0)) for value in [lexical_diversity, *ratios]))


def _compute_split_weights(points: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Weight each feature by how often bad documents fall outside the typical range of good documents."""
    if is_good.all() or not is_good.any():
        return np.ones(points.shape[-1])
    low, high = np.quantile(points[is_good], [0.005, 0.995], axis=0)
    return ((points[~is_good] < low) | (points[~is_good] > high)).mean(axis=0) + 0.02


def _calibrate_threshold(scored: DataFrame, max_loss: float) -> float:
    """Return the median of the `anomaly` thresholds that minimize errors against `is_good`, subject to `max_loss`."""
    bucket = floor(col("anomaly") * _THRESHOLD_STEPS).alias("step")
    good_counts, bad_counts = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for row in scored.groupBy(bucket, "is_good").count().collect():
        (good_counts if row.is_good else bad_counts)[row.step] = row["count"]
    if not good_counts.any() or not bad_counts.any():
        return math.inf
    false_rejects = good_counts.sum() - run_offsets(good_counts)
    false_accepts = run_offsets(bad_counts)
    errors = np.where(
        false_rejects <= max_loss * good_counts.sum(),
        false_rejects + false_accepts,
        np.inf,
    )
    best_buckets = np.flatnonzero(errors == errors.min())
    return best_buckets[len(best_buckets) // 2].item() / _THRESHOLD_STEPS


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float = math.inf

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_loss: float = MAX_LOSS,
    ) -> QualityModel:
        """Fit on materialized `compute_rule_statistics` output and labels of `doc_id` and `quality` (1 good, 0 bad).

        Only labelled documents that pass the fixed rules are used. The forest is trained on a random sample of at
        most `max_examples` of them, and the threshold is calibrated on all. Null labels are ignored, and conflicting
        labels count as bad. Unless both classes are present, the forest rejects nothing.
        """
        valid_labels = labels.dropna(subset=["doc_id", "quality"])
        doc_labels = valid_labels.groupBy("doc_id").agg(
            (F.min("quality") > 0).alias("is_good")
        )
        labelled = materialize(
            skew_join(
                statistics.filter(~col("base_failed")), doc_labels, "doc_id"
            ).distinct()
        )
        features = _build_features(struct(*_STATISTICS)).alias("features")
        sample = (
            random_sample(labelled, max_examples).select(features, "is_good").collect()
        )
        points = np.array([row.features for row in sample])
        is_good = np.array([row.is_good for row in sample], bool)
        model = cls(
            IsolationForest.fit(points, _compute_split_weights(points, is_good))
        )
        return replace(
            model, threshold=_calibrate_threshold(model.judge(labelled), max_loss)
        )

    def _anomaly(self, counts: Column) -> Column:
        def score_batch(features: pa.Array) -> pa.Array:
            return pa.array(
                self.forest.anomaly(
                    features.flatten().to_numpy().reshape(len(features), -1)
                )
            )

        return map_column(_build_features(counts), lambda: score_batch, "double")

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add `anomaly` and `kept` (passes both the fixed rules and the forest) to `compute_rule_statistics` output."""
        scored = statistics.withColumn("anomaly", self._anomaly(struct(*_STATISTICS)))
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("anomaly") < self.threshold)
        )

    def drop_junk(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that `judge` would keep, without a shuffle. Preserves all columns regardless of name.

        Each row is evaluated on its own full text, so duplicate rows get the same result and ids may be null. Null
        and empty texts are dropped, as are scores equal to the threshold. Empty input produces an empty result.
        """
        counts_col = unique_column_name(docs, "counts")
        is_kept = ~_fails_rules(col(counts_col)) & (
            self._anomaly(col(counts_col)) < self.threshold
        )
        return (
            docs.withColumn(counts_col, _text_stats_column())
            .filter(is_kept)
            .drop(counts_col)
        )


def assess_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute statistics, fit a model and score all documents. Returns one row per input row, or none for empty input.

    Rows with a null or duplicate id are evaluated on their own text, and other columns are ignored.
    """
    statistics = materialize(compute_rule_statistics(docs))
    return QualityModel.fit(statistics, labels).judge(statistics)
