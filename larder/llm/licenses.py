"""License scans: the places that name a license, and the blocks of text that contain a license's notice.

Notices are found by an exact set-similarity join between blocks and templates, after Xiao et al. (2008), so that
rewrapped, reordered and lightly edited ones count. A block matches if it holds at least `threshold` of a template's
distinct words. With words ordered from rare to frequent in the whole corpus, three filters spare nearly all
comparisons and lose no match:

* prefix: the block holds one of the template's rarest words, of which a match cannot miss all;
* length: the block has as many template words as the match needs;
* position: enough words remain on both sides after the first one that they share.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case. Blocks are twice as long
as the longest template and overlap by half, so every passage of a template's length lies inside one of them.
All is built-in SQL.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from larder.llm.corpus import text_digest, text_or_empty
from larder.llm.license_notices import PHRASES, TEMPLATES
from larder.llm.staging import staged
from larder.operators.joins import skew_join
from larder.session import single_row_df
from larder.sources.scratch import materialize

CONTAINMENT_THRESHOLD = 0.9

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class _Template(NamedTuple):
    label: str
    words: list[str]
    needed: int


def _tokenize_wording(wording: str) -> list[str]:
    words = [
        word for word in re.split(_SEPARATORS, wording.translate(_TO_LOWER)) if word
    ]
    if not words:
        raise ValueError(f"{wording!r} has no words to look for")
    return words


def _tokenize_docs(docs: DataFrame) -> DataFrame:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    words = array_remove(split(lowered, _SEPARATORS), "")
    # Behind a generator the text is split once; the optimizer would copy a plain column into each of its uses.
    return docs.select(
        "doc_id",
        text_digest().alias("digest"),
        explode_outer(array(words)).alias("words"),
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Every place where a phrase's words stand in a row, as `word` and `label`."""
    wordings = [(_tokenize_wording(phrase), label) for phrase, label in phrases.items()]
    openers = [wording[0] for wording, _ in wordings]
    starts = array_compact(
        transform(words, lambda word, place: when(word.isin(openers), place))
    )

    def starting_at(place: Column) -> Column:
        found = [
            when(
                F.slice(words, place + 1, len(wording)) == lit(wording),
                struct(place, lit(label)),
            )
            for wording, label in wordings
        ]
        return array_compact(
            array(*found).cast("array<struct<word: long, label: string>>")
        )

    return flatten(transform(starts, starting_at))


def _blocks(
    docs: DataFrame, templates: list[_Template], vocabulary: list[str]
) -> DataFrame:
    """Each block's range of words and its `tokens`: those of its words that occur in some template."""
    stride = max(len(template.words) for template in templates)
    size = F.size("words")
    starts = sequence(lit(0), greatest(size - stride - 1, lit(0)), lit(stride))

    def block(start: Column) -> Column:
        tokens = F.filter(
            F.slice("words", start + 1, 2 * stride), lambda word: word.isin(vocabulary)
        )
        end = F.least(start + 2 * stride, size)
        return struct(
            start.alias("start"),
            end.alias("end"),
            array_distinct(tokens).alias("tokens"),
        )

    return _tokenize_docs(docs).select("digest", inline_outer(transform(starts, block)))


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by the number of blocks that hold them."""
    frequency = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda token: frequency.get(token, 0))


def _match_templates(
    blocks: DataFrame, templates: list[_Template], order: list[str]
) -> DataFrame:
    """Each matching pair of a block and a template, once."""
    rank = {token: place for place, token in enumerate(order)}
    ordered = [
        template._replace(words=sorted(set(template.words), key=rank.get))
        for template in templates
    ]
    rows = [
        struct(
            lit(label).alias("label"),
            lit(words).alias("template"),
            lit(needed).alias("needed"),
        )
        for label, words, needed in ordered
    ]
    needed = col("needed")
    block_size = F.size("tokens")
    template_size = F.size("template")
    index = single_row_df(blocks.sparkSession).select(inline(array(*rows)))
    index = index.select(
        "*",
        posexplode(F.slice("template", 1, template_size - needed + 1)).alias(
            "rank", "token"
        ),
    )

    indexed = sorted(
        {
            token
            for _, words, least in ordered
            for token in words[: len(words) - least + 1]
        }
    )
    least_needed = min(template.needed for template in templates)
    probes = (
        blocks.filter(
            (block_size >= least_needed)
            & exists("tokens", lambda token: token.isin(indexed))
        )
        .withColumn("tokens", array_intersect(lit(order), "tokens"))
        .select(
            "*",
            posexplode(F.slice("tokens", 1, block_size - least_needed + 1)).alias(
                "place", "token"
            ),
        )
    )
    candidates = (
        probes.join(broadcast(index), "token")
        .filter(block_size >= needed)
        .filter(
            F.least(block_size - col("place"), template_size - col("rank")) >= needed
        )
    )
    shared = array_intersect("template", "tokens")
    return candidates.filter(
        (get(shared, 0) == col("token")) & (F.size(shared) >= needed)
    ).select(
        "digest",
        "start",
        "end",
        "label",
        (F.size(shared) / template_size).alias("containment"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """One row per input row with doc_id, n_words, mentions, notices and labels. Other columns are ignored.

    `templates` are pairs of a label and a wording. `mentions` lists `word` and `label` for each place of a phrase;
    `notices` lists `start`, `end`, `label` and `containment` for each matching block; both count words from 0.
    `labels` is the sorted set of both. A null or empty text has empty lists, a text of any length is scanned
    whole, and rows with a null or repeated id are each judged by their own text. No documents give no rows.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "a scan needs a template, and a threshold above 0 and at most 1"
        )
    share = Fraction(str(threshold))
    worded = [(label, _tokenize_wording(wording)) for label, wording in templates]
    parsed = [
        _Template(label, words, math.ceil(share * len(set(words))))
        for label, words in worded
    ]
    vocabulary = sorted({word for _, words in worded for word in words})

    with staged(docs.sparkSession) as keep:
        blocks = materialize(_blocks(docs, parsed, vocabulary))
        matches = _match_templates(
            blocks, parsed, _sort_by_block_frequency(blocks, vocabulary)
        )
        notice = struct("start", "end", "label", "containment")
        notices = keep(
            matches.groupBy("digest").agg(
                sort_array(collect_set(notice)).alias("notices")
            )
        )

    words = col("words")
    named = _tokenize_docs(docs).select(
        "doc_id",
        "digest",
        F.size(words).cast("long").alias("n_words"),
        _find_mentions(words, phrases).alias("mentions"),
    )
    scanned = skew_join(named, notices, "digest", "left").withColumn(
        "notices", coalesce("notices", array())
    )
    labels = sort_array(array_union("mentions.label", "notices.label"))
    return scanned.select(
        "doc_id", "n_words", "mentions", "notices", labels.alias("labels")
    )
