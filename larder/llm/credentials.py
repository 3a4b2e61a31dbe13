"""Secret scanning with regex rules and learned credential formats.

Regex rules detect credentials with a recognizable keyword or pattern. Their matches, plus an optional table of known
credentials, are the labelled examples used to infer one probabilistic automaton per kind. Every long token in the
corpus is then scored by its log-likelihood ratio between the best format and a background model, which detects the
same kinds of credential where no rule matches. If some examples are short or contain separators (*joiners*) such as
dots, which would otherwise end a token, short and compound tokens are also scored, against their own background model.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode_outer,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    when,
)

from larder.llm.automata import (
    BOUNDARY_CHAR,
    Automaton,
    build_bigram_automaton,
    infer_automaton,
    compute_length_corrections,
)
from larder.llm.batches import map_column, map_slices
from larder.llm.corpus import text_or_empty, with_text
from larder.llm.sampling import random_sample
from larder.llm.staging import staged
from larder.sources.scratch import materialize

# Regex for each kind, in order of precedence. The only capture group is the secret.
RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_SECRET_LENGTH = 6

# Kind assigned to secrets detected by a learned format rather than a rule.
INFERRED = "inferred"
MIN_BITS = 16.0
PLACEHOLDER = "[REDACTED]"

MAX_EXAMPLES = 1000
MAX_EXAMPLE_LENGTH = 128

_ALPHABET = string.ascii_letters + string.digits + "+/_-=."
_PLAIN, _LONG = r"A-Za-z0-9+/_\-", 16
_TOKEN_PATTERN = rf"(?<![{_PLAIN}])[{_PLAIN}]{{{_LONG},}}={{0,2}}"
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
        }
    )
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int


def _find_rule_matches(kind: str, text: str) -> Iterator[re.Match]:
    return (
        match
        for match in re.finditer(RULES[kind], text, re.ASCII)
        if len(match[1]) >= MIN_SECRET_LENGTH
    )


def _find_candidate_spans(texts: pa.Array) -> Iterator[tuple[str, list[_Span]]]:
    """Yield each text with its candidate spans: rule matches, then long tokens they do not fully cover."""
    # Prefilter with Arrow's fast regex engine, so few texts need Python's, which reports offsets in code points.
    may_match = [
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in RULES.values()
    ]
    for text, *flags in zip(texts.to_pylist(), *may_match):
        spans = [
            _Span(kind, *match.span(1))
            for kind, flag in zip(RULES, flags)
            if flag
            for match in _find_rule_matches(kind, text)
        ]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        tokens = (match.span() for match in re.finditer(_TOKEN_PATTERN, text))
        yield text, spans + [
            _Span(INFERRED, start, end)
            for start, end in tokens
            if covered.find(0, start, end) >= 0
        ]


def _count_values_and_bigrams(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Count rule-matched values by kind, and character bigrams of the other long tokens under a null kind."""
    value_counts, tokens = Counter(), []
    for text, spans in _find_candidate_spans(docs["text"]):
        for kind, start, end in spans:
            if kind == INFERRED:
                tokens.append(text[start:end])
            else:
                value_counts[kind, text[start:end]] += 1
    bigrams = Counter(
        pairwise(BOUNDARY_CHAR + "".join(token + BOUNDARY_CHAR for token in tokens))
    )
    rows = [(*key, count) for key, count in value_counts.items()] + [
        (None, a + b, count) for (a, b), count in bigrams.items()
    ]
    row_type = pa.struct(
        {"kind": pa.string(), "value": pa.string(), "count": pa.int64()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _extract_separators(value: Column) -> Column:
    """Extract the characters that would end a plain token, ignoring whitespace and trailing padding."""
    return regexp_extract_all(
        regexp_replace(value, "={1,2}$", ""), lit(rf"[^{_PLAIN}\s]"), 0
    )


@dataclass(frozen=True)
class SecretShape:
    """Summary of examples: minimum length, all separators, leading or trailing ones, and max separators per value."""

    shortest: int
    joiners: str
    outer_joiners: str
    most_joiners: int

    @classmethod
    def around(cls, shapes: Collection[SecretShape]) -> SecretShape | None:
        """Merge shapes into one that covers them all, or return None if long plain tokens already do."""
        min_length = min([_LONG, *(shape.shortest for shape in shapes)])
        separators = "".join(
            sorted({separator for shape in shapes for separator in shape.joiners})
        )
        if min_length == _LONG and not separators:
            return None
        outer_separators = "".join(
            sorted({separator for shape in shapes for separator in shape.outer_joiners})
        )
        return cls(
            min_length,
            separators,
            outer_separators,
            max(shape.most_joiners for shape in shapes),
        )

    def runs(self, text: str) -> Iterator[re.Match]:
        """Find contiguous runs of plain characters, padding and separators long enough to contain a token."""
        return re.finditer(
            rf"[{_PLAIN}={re.escape(self.joiners)}]{{{self.shortest},}}", text
        )

    def tokens(self, run: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of the short or compound tokens in a run.

        A separator may also be punctuation between a credential and adjacent words, so substrings between
        separators are candidate tokens, as is the whole run.
        """
        split_points = [match.start() for match in re.finditer(rf"[^{_PLAIN}]", run)]
        starts = [0, *(offset + 1 for offset in split_points)]
        ends = [*split_points, len(run)]
        spans = {
            (0, len(run)),
            (len(run) - len(run.lstrip(self.joiners)), len(run.rstrip(self.joiners))),
        }
        for i, start in enumerate(starts):
            for end in ends[i : i + self.most_joiners + 1]:
                padding = run.startswith("=", end) + run.startswith("==", end)
                spans |= {(start, end), (start, end + padding)}
        inner_separators = set(self.joiners) - set(self.outer_joiners)
        for start, end in sorted(spans):
            if (
                end - start < self.shortest
                or run[start] in inner_separators
                or run[end - 1] in inner_separators - {"="}
            ):
                continue
            if not re.fullmatch(_TOKEN_PATTERN, run[start:end]):
                yield start, end


def _compute_shapes(examples: DataFrame) -> dict[str, SecretShape]:
    value, separator = col("value"), col("joiner")
    outer_separator = when(
        value.startswith(separator) | value.endswith(separator), separator
    )
    separator_aggs = (
        array_join(sort_array(collect_set(chars)), "")
        for chars in (separator, outer_separator)
    )
    by_kind = examples.withColumn(
        "joiner", explode_outer(_extract_separators(value))
    ).groupBy("kind")
    rows = by_kind.agg(
        F.min(length(value)), *separator_aggs, F.max(size(_extract_separators(value)))
    ).collect()
    return {kind: SecretShape(*fields) for kind, *fields in rows}


def _count_other_bigrams(outline: SecretShape, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Count character bigrams in the short or compound tokens outside rule matches."""
    run_counts, bigrams = Counter(), Counter()
    for text, spans in _find_candidate_spans(docs["text"]):
        rule_matches = sorted(
            ((*span, None) for span in spans if span.kind != INFERRED),
            key=lambda span: span[1],
        )
        run_counts.update(
            run[0] for run in outline.runs(_redact_text(text, rule_matches, " "))
        )
    for run, count in run_counts.items():
        for start, end in outline.tokens(run):
            for a, b in pairwise(BOUNDARY_CHAR + run[start:end] + BOUNDARY_CHAR):
                bigrams[a + b] += count
    return pa.record_batch(
        [list(bigrams), list(bigrams.values())],
        pa.schema({"value": pa.string(), "count": pa.int64()}),
    )


def _redact_text(
    text: str, secrets: list[tuple], placeholder: str = PLACEHOLDER
) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _drop_nested_secrets(secrets: list[tuple]) -> list[tuple]:
    """Drop inferred secrets contained in another secret and sort the rest by start offset."""
    nested, max_end = set(), 0
    for secret in sorted(secrets, key=lambda secret: (secret[1], -secret[2])):
        if secret[0] == INFERRED and secret[2] <= max_end:
            nested.add(secret)
        max_end = max(max_end, secret[2])
    return sorted(
        (secret for secret in secrets if secret not in nested),
        key=lambda secret: secret[1],
    )


def _extend_to_keywords(text: str, secrets: list[tuple]) -> list[tuple]:
    """Extend rule-matched secrets to the start of the full match, then sort by start offset and precedence."""
    kinds = RULES.keys() & {secret[0] for secret in secrets}
    precedence = [*RULES, INFERRED]
    starts = {
        (kind, match.start(1)): match.start()
        for kind in kinds
        for match in _find_rule_matches(kind, text)
    }
    extended = (
        (kind, starts.get((kind, start), start), *rest)
        for kind, start, *rest in secrets
    )
    return sorted(extended, key=lambda secret: (secret[1], precedence.index(secret[0])))


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector with a format and shape per credential kind, plus background models of the corpus's tokens.

    `ordinary` models long plain tokens. `others` models short or compound ones, which are mostly words and would
    dominate a shared model. Short tokens carry little evidence, so `length_bits` adds a per-kind length correction.
    """

    formats: dict[str, Automaton]
    outlines: dict[str, SecretShape]
    length_bits: dict[str, list[float]]
    ordinary: Automaton
    others: Automaton
    min_bits: float = MIN_BITS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        known_secrets: DataFrame | None = None,
        max_examples: int = MAX_EXAMPLES,
        min_bits: float = MIN_BITS,
    ) -> SecretScanner:
        """Fit on the rule matches in `docs` and on `known_secrets`, which has `kind` and `value` columns.

        Background models use all documents. Each format is inferred from a random sample of at most `max_examples`
        distinct values of up to MAX_EXAMPLE_LENGTH characters. Without examples, only the rules apply.
        """
        with staged(docs.sparkSession):
            texts = docs.select(text_or_empty().alias("text"))
            counts = materialize(
                map_slices(
                    texts,
                    lambda: _count_values_and_bigrams,
                    "kind string, value string, count long",
                )
            )
            bigrams = (
                counts.filter(col("kind").isNull())
                .groupBy("value")
                .sum("count")
                .collect()
            )
            labelled = counts.select("kind", "value")
            if known_secrets is not None:
                labelled = labelled.union(known_secrets.select("kind", "value"))
            examples = materialize(
                labelled.dropna()
                .filter(length("value").between(1, MAX_EXAMPLE_LENGTH))
                .distinct()
            )
            formats = {}
            length_bits = {}
            shapes = _compute_shapes(examples)
            for kind in shapes:
                sample = random_sample(
                    examples.filter(col("kind") == kind), max_examples
                ).collect()
                formats[kind] = infer_automaton(row.value for row in sample)
                length_bits[kind] = compute_length_corrections(
                    formats[kind], (row.value for row in sample), _LONG
                )
            other_bigrams, alphabet = [], _ALPHABET
            if shape := SecretShape.around(shapes.values()):
                # Few words are as long as most credentials, so include shorter ones in the background model.
                background_shape = replace(
                    shape, shortest=min(shape.shortest, MIN_SECRET_LENGTH)
                )
                other_counts = map_slices(
                    texts,
                    lambda: partial(_count_other_bigrams, background_shape),
                    "value string, count long",
                )
                other_bigrams = other_counts.groupBy("value").sum("count").collect()
                alphabet = "".join(dict.fromkeys(_ALPHABET + shape.joiners))
        plain_model = build_bigram_automaton(dict(bigrams), _ALPHABET)
        other_model = build_bigram_automaton(dict(other_bigrams), alphabet)
        return cls(formats, shapes, length_bits, plain_model, other_model, min_bits)

    def _likelihood(self, kind: str, value: str) -> float:
        length_correction = (
            self.length_bits[kind][len(value)] if len(value) < _LONG else 0.0
        )
        return self.formats[kind].log_likelihood(value) + length_correction

    def bits(self, value: str) -> float:
        """Return the value's log2 likelihood ratio between the best credential format and the background model."""
        kinds = (
            kind
            for kind, shape in self.outlines.items()
            if len(value) >= min(shape.shortest, _LONG)
        )
        best = max((self._likelihood(kind, value) for kind in kinds), default=-math.inf)
        if best == -math.inf:
            return best
        return best - (
            self.ordinary if re.fullmatch(_TOKEN_PATTERN, value) else self.others
        ).log_likelihood(value)

    def _secrets_in_run(self, outline: SecretShape, run: str) -> list[tuple]:
        scored = (
            (start, end, self.bits(run[start:end]))
            for start, end in outline.tokens(run)
        )
        return [token for token in scored if token[-1] >= self.min_bits]

    def _secrets(self, texts: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
        shape = SecretShape.around(self.outlines.values())
        scan_run = cache(partial(self._secrets_in_run, shape))
        for text, spans in _find_candidate_spans(texts):
            scored = [(*span, self.bits(text[span.start : span.end])) for span in spans]
            secrets = [
                secret
                for secret in scored
                if secret[0] != INFERRED or secret[-1] >= self.min_bits
            ]
            for run in shape.runs(text) if shape else ():
                for start, end, bits in scan_run(run[0]):
                    secrets.append(
                        (INFERRED, run.start() + start, run.start() + end, bits)
                    )
            yield text, _drop_nested_secrets(secrets)

    def scan(self, docs: DataFrame, with_keywords: bool = False) -> DataFrame:
        """Add or replace the `secrets` column, keeping all rows and other columns.

        Entries have `kind`, `start`, `end` and `bits`, sorted by start and then by RULES order. Offsets are in code
        points and `end` is exclusive. Null or empty text gives an empty array, and long texts are not truncated. An
        assignment's span covers only its value, or the full match from the keyword on if `with_keywords` is set.
        """

        def find_secrets(texts: pa.Array) -> pa.Array:
            results = self._secrets(texts)
            return pa.array(
                [
                    _extend_to_keywords(text, secrets) if with_keywords else secrets
                    for text, secrets in results
                ],
                _SECRETS_TYPE,
            )

        return_type = (
            "array<struct<kind: string, start: long, end: long, bits: double>>"
        )
        return docs.withColumn(
            "secrets", map_column(text_or_empty(), lambda: find_secrets, return_type)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace secrets with PLACEHOLDER, merging overlaps, and recompute `n_chars`. Null text stays null."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted = [
                _redact_text(text, secrets) if secrets else None
                for text, secrets in self._secrets(texts)
            ]
            return pa.array(redacted, pa.string())

        return with_text(
            docs,
            coalesce(
                map_column(text_or_empty(), lambda: redact_batch, "string"), "text"
            ),
        )
