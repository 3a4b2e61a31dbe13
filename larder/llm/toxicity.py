"""Toxicity scoring with a factorization machine over hashed terms.

Terms are lowercased words and their prefixes, which serve as language-independent stems. The most label-informative
and the most frequent terms get dedicated parameters. All others are hashed into shared buckets, since any term may
matter, if only through a pairwise interaction, such as an insult next to the name of a group. The full text is split
into overlapping passages and takes the maximum passage score, so surrounding clean text neither dilutes toxic
content nor accumulates into a false positive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    pmod,
    xxhash64,
)

from larder.llm.batches import (
    TokenizedTexts,
    hash_strings,
    to_list_array,
    map_column,
    map_slices,
    run_offsets,
    run_indices,
    positions_in_runs,
)
from larder.llm.corpus import text_or_empty
from larder.llm.factorization import FactorizationMachine, TrainingConfig
from larder.llm.sampling import random_sample
from larder.llm.staging import staged
from larder.operators.joins import skew_join
from larder.sources.scratch import materialize

MAX_EXAMPLES = 20_000
TELLING_TERMS, FREQUENT_TERMS = 2048, 1024
THRESHOLD = 0.5
PASSAGE_WORDS = 256

# Each passage overlaps the next by this many words, so a short sentence always appears intact in some passage.
OVERLAP_WORDS = 16

_STEM_LENGTHS = (4, 6)
_MIN_WEIGHT_SCALE = 0.003

# Bucket IDs follow the term IDs, and the combined range must fit in a 16-bit integer.
_BUCKETS = 1 << 14

# A single offensive word may be incidental, but repetition is a stronger signal, so terms whose weight scale
# exceeds _REPEATED_LEEWAY are counted up to _REPEATS times.
_REPEATED_LEEWAY, _REPEATS = 0.5, 3


def _extract_terms(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into alphanumeric tokens and return them with one row of term hashes per vocabulary entry."""
    chunks = TokenizedTexts.of_texts(texts)
    subtokens = TokenizedTexts.of_lists(
        pc.split_pattern_regex(pc.utf8_lower(chunks.vocabulary), r"[^\pL\pM\pN]+")
    )
    codes = chunks.expand(to_list_array(subtokens.codes, subtokens.counts))
    vocabulary = subtokens.vocabulary
    lengths = pc.utf8_length(vocabulary).to_numpy()
    stems = [
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, size)) + (lengths > size)
        for size in _STEM_LENGTHS
    ]
    words = TokenizedTexts(
        vocabulary,
        codes.flatten().to_numpy(),
        codes.value_lengths().to_numpy().astype(np.int64),
    )
    return words, np.column_stack([hash_strings(vocabulary), *stems]).view(np.int64)


def _build_term_pairs(
    group_ids: np.ndarray, term_ids: np.ndarray, repeats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each word's group ID with its non-negative term IDs, sorted, capping duplicates at the term's `repeats`."""
    pairs, counts = np.unique(
        (group_ids[:, None] << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    pairs = np.repeat(pairs, np.minimum(counts, repeats[pairs & 0xFFFFFFFF]))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_terms(examples: pa.RecordBatch) -> pa.RecordBatch:
    words, hashes = _extract_terms(examples["text"])
    terms, term_ids = np.unique(hashes, return_inverse=True)
    text_ids, term_ids = _build_term_pairs(
        run_indices(words.counts), term_ids[words.codes], np.ones(len(terms), int)
    )
    is_toxic = examples["toxic"].to_numpy()[text_ids] == 1
    toxic_counts, clean_counts = (
        np.bincount(term_ids[mask], minlength=len(terms))
        for mask in (is_toxic, ~is_toxic)
    )
    return pa.record_batch(
        {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
    )


def _encode_passages(
    terms: np.ndarray, repeats: np.ndarray, texts: pa.Array
) -> pa.ListArray:
    """Split each text into equal-length passages, encoded as indices into `terms` or bucket IDs for other terms."""
    words, hashes = _extract_terms(texts)
    term_ids = (
        pc.index_in(hashes.ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )
    term_ids = np.where(term_ids >= 0, term_ids, len(terms) + hashes % _BUCKETS)
    # A short word equals its stem, so mask the stem to avoid double counting.
    term_ids[:, 1:][hashes[:, 1:] == hashes[:, :1]] = -1
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = run_indices(words.counts)
    passage_ids = (
        run_offsets(counts)[text_ids]
        + positions_in_runs(words.counts) * counts[text_ids] // words.counts[text_ids]
    )
    before = slice(-OVERLAP_WORDS)
    after = slice(OVERLAP_WORDS, None)
    tail_indices = np.flatnonzero(
        (passage_ids[before] != passage_ids[after])
        & (text_ids[before] == text_ids[after])
    )
    codes = np.concatenate([words.codes, words.codes[tail_indices + OVERLAP_WORDS]])
    passage_ids, term_ids = _build_term_pairs(
        np.concatenate([passage_ids, passage_ids[tail_indices]]),
        term_ids[codes],
        repeats,
    )
    return to_list_array(
        to_list_array(
            term_ids.astype(np.int16), np.bincount(passage_ids, minlength=counts.sum())
        ),
        counts,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a random sample of the distinct labelled texts. Only the sampled texts are shuffled."""
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    hashed_docs = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "tag", xxhash64("text")
    )
    is_toxic = (F.max("toxic") > 0).cast("int").alias("toxic")
    hash_labels = materialize(
        skew_join(hashed_docs.drop("text"), doc_labels, "doc_id")
        .groupBy("tag")
        .agg(is_toxic)
    )
    sampled_labels = random_sample(hash_labels, max_examples)
    return materialize(
        hashed_docs.join(broadcast(sampled_labels), "tag")
        .select("text", "toxic")
        .distinct()
    )


def _log_likelihood_ratio(num_toxic: int, num_clean: int) -> Column:
    """Return the log-likelihood ratio of a term's `toxic` and `clean` counts against independence from the label."""

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        total = greatest(toxic + clean, lit(1))
        return sum(
            count * log(greatest(count, lit(1)) / total) for count in (toxic, clean)
        )

    toxic, clean = col("toxic"), col("clean")
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        num_toxic - toxic, num_clean - clean
    )
    return alt_log_likelihood - log_likelihood(lit(num_toxic), lit(num_clean))


def _select_terms(
    examples: DataFrame, telling_terms: int, frequent_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the terms with dedicated parameters, and the weight scales (terms first, then buckets).

    A term's scale grows with the magnitude of its log-odds ratio, and is near zero if the association could arise
    by chance given the number of terms tested. Each bucket takes the maximum scale of its terms.
    """
    num_texts, num_toxic = examples.agg(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()
    counts = map_slices(
        examples, lambda: _count_terms, "term long, toxic long, clean long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    frequency = col("toxic") + col("clean")
    counts = counts.filter(frequency > 1).withColumn(
        "association", _log_likelihood_ratio(num_toxic, num_texts - num_toxic)
    )
    counts = materialize(counts)
    toxic_prior = (num_toxic + 1) / (num_texts + 2)
    log_odds_ratio = log(
        (col("toxic") / toxic_prior + 1) / (col("clean") / (1 - toxic_prior) + 1)
    )
    confidence = least(col("association") / math.log(counts.count() + 2), lit(1))
    counts = counts.withColumn("leeway", log_odds_ratio**2 * confidence**4)

    most_informative = (
        counts.orderBy(desc("association"), "term").limit(telling_terms).collect()
    )
    most_frequent = (
        counts.orderBy(frequency.desc(), "term").limit(frequent_terms).collect()
    )
    selected_rows = sorted({*most_informative, *most_frequent})
    terms = np.array([row.term for row in selected_rows], np.int64)
    selected_terms = examples.sparkSession.createDataFrame(pa.table({"term": terms}))
    remaining_terms = counts.join(broadcast(selected_terms), "term", "left_anti")
    bucket_scales = dict(
        remaining_terms.groupBy(pmod("term", _BUCKETS)).agg(F.max("leeway")).collect()
    )
    scales = [row.leeway for row in selected_rows] + [
        bucket_scales.get(bucket, 0.0) for bucket in range(_BUCKETS)
    ]
    return terms, np.array(scales) + _MIN_WEIGHT_SCALE


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with its selected term hashes and per-passage count limits for each term or bucket."""

    terms: np.ndarray
    repeats: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        training: TrainingConfig = TrainingConfig(),
        telling_terms: int = TELLING_TERMS,
        frequent_terms: int = FREQUENT_TERMS,
    ) -> ToxicityModel:
        """Train on a random sample of at most `max_examples` distinct texts that have a `toxic` label of 0 or 1.

        Null labels and IDs are ignored, and a text with conflicting labels is treated as toxic. With no toxic
        examples, every score stays below THRESHOLD. The `telling_terms` most informative and `frequent_terms` most
        frequent terms get dedicated parameters. The rest share hash buckets, whose interactions need far more
        evidence, so increase `frequent_terms` if rare words matter only in pairwise interactions.
        """
        with staged(docs.sparkSession):
            examples = _sample_examples(docs, labels, max_examples)
            terms, weight_scales = _select_terms(
                examples, telling_terms, frequent_terms
            )
            repeats = np.where(weight_scales > _REPEATED_LEEWAY, _REPEATS, 1)
            passages = map_column(
                col("text"),
                lambda: partial(_encode_passages, terms, repeats),
                "array<array<short>>",
            )
            sample = examples.select(
                xxhash64("text").alias("draw"), passages.alias("passages"), "toxic"
            ).toArrow()
        sample = sample.sort_by("draw")
        features = sample["passages"].combine_chunks()
        targets = sample["toxic"].to_numpy()
        # Buckets form enough spurious interactions to overfit the training texts. The evidence for these grows with
        # the square root of the number of texts, so regularization of the bucket factors grows at the same rate.
        factor_scales = np.repeat(
            [1.0, 1 / math.sqrt(len(targets) + 1)], [len(terms), _BUCKETS]
        )
        return cls(
            terms,
            repeats,
            FactorizationMachine.fit(
                features, targets, weight_scales, training, factor_scales
            ),
        )

    def score(self) -> Column:
        """Return a score from 0 to 1 based only on each row's full `text`. Null text is scored as empty text."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(
                    _encode_passages(self.terms, self.repeats, texts)
                )
            )

        return map_column(text_or_empty(), lambda: predict_batch, "double")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns regardless of their names.

        Each row is scored on its own text, of any length, so duplicate rows get the same result and IDs may be null.
        A score equal to the threshold counts as toxic. Empty input yields an empty result.
        """
        return docs.filter(self.score() < threshold)
