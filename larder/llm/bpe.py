"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark task.

Text is pre-tokenized into words with a regex, and each distinct word in a task is expanded to one row per byte. A
recursive query joins these rows to the merge table and merges each word's leftmost lowest-rank pair until no
mergeable pair remains. Decoding converts ids back to bytes with an ordered aggregation. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from larder.llm.batches import (
    WordCache,
    TokenizedTexts,
    flatten_string_bytes,
    to_list_array,
    map_column,
    run_indices,
    positions_in_runs,
)
from larder.llm.corpus import unique_column_name, text_or_empty

# Pre-tokenization pattern for GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches characters newer than Arrow's Unicode tables. Regex engines disagree on whether they are letters or digits.
_RECENT_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"

# The query is quadratic in word length, so longer words use the equivalent heap-based implementation.
MAX_SQL_WORD_LENGTH = 256

# Bytes are hex-encoded so that DuckDB can slice and aggregate them. A token's id is its rank.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS next_token, whole.id AS merged
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = whole.hex[:cut]
JOIN vocabulary AS tail ON tail.hex = whole.hex[cut + 1:]
"""

# Each row is a token spanning bytes `start` to `stop`. A merge drops the pair's left row and extends its right row.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT
        word,
        if(start = best.middle, best.first, start),
        stop,
        if(start = best.middle, best.merged, token),
        if(stop = best.first, best.merged, next_token),
        best.merged IS NULL
    FROM state
    LEFT JOIN (
        SELECT
            word,
            min(merged) AS merged,
            (min(merged::BIGINT << 31 | start) & 2147483647)::INTEGER AS first,
            (min(merged::BIGINT << 31 | stop) & 2147483647)::INTEGER AS middle
        FROM state JOIN merges USING (token, next_token)
        GROUP BY word
    ) AS best USING (word)
    WHERE NOT done AND start IS DISTINCT FROM best.first
)
SELECT word, token FROM state WHERE done ORDER BY word, start
"""

DECODE_IDS_SQL = """
SELECT text, unhex(string_agg(coalesce(hex, error('unknown token id')), '' ORDER BY place)) AS bytes
FROM text_ids LEFT JOIN vocabulary USING (id)
GROUP BY text
"""


def merge_on_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one word to token ids in O(n log n), using a heap of candidate pairs and skipping stale entries."""
    size = len(word)
    ends = {start: start + 1 for start in range(size)}
    starts = {stop + 1: stop for stop in range(size)}
    heap = []

    def push_pair(start: int, stop: int) -> None:
        if (rank := ranks.get(word[start:stop])) is not None:
            heapq.heappush(heap, (rank, start, stop))

    for start in range(size - 1):
        push_pair(start, start + 2)
    while heap:
        _, start, stop = heapq.heappop(heap)
        if ends.get(middle := ends.get(start)) != stop:
            continue
        del ends[middle], starts[middle]
        ends[start], starts[stop] = stop, start
        if start > 0:
            push_pair(starts[start], stop)
        if stop < size:
            push_pair(start, ends[stop])
    return [ranks[word[start:stop]] for start, stop in ends.items()]


class _TaskCodec:
    """Task-local codec backed by an in-memory DuckDB database that holds the vocabulary and merge table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._splitter = Split(Regex(pattern), "removed", invert=True)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = pa.array(list(ranks.values()), pa.int32())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._cache = WordCache(self._encode_words)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        vocabulary = pa.table(
            {"id": self._ids, "hex": [token.hex() for token in ranks]}
        )
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.execute(MERGE_TABLE_SQL)

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        return self._database.sql(sql).to_arrow_table()

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, sizes = flatten_string_bytes(words)
        tokens = self._byte_ids[data]
        starts = positions_in_runs(sizes).astype(np.int32)
        next_tokens = np.where(np.roll(starts, -1) > 0, np.roll(tokens, -1), -1)
        columns = {
            "word": run_indices(sizes).astype(np.int32),
            "start": starts,
            "token": tokens,
            "next_token": next_tokens,
        }
        merged = self._query(MERGE_PAIRS_SQL, "word_bytes", pa.table(columns))
        return to_list_array(
            merged["token"].to_numpy(),
            np.bincount(merged["word"].to_numpy(), minlength=len(words)),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. A word in the vocabulary maps directly to its id, even if no merge sequence produces it."""
        words = words.cast(pa.binary())
        vocab_ids = self._ids.take(pc.index_in(words, self._tokens))
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        use_heap = ~in_vocab & (
            pc.binary_length(words).to_numpy() > MAX_SQL_WORD_LENGTH
        )
        use_sql = ~in_vocab & ~use_heap
        heap_ids = [
            merge_on_heap(word, self._ranks)
            for word in words.filter(use_heap).to_pylist()
        ]
        encoded = [
            to_list_array(vocab_ids.drop_null(), np.ones(in_vocab.sum(), int)),
            self._contract(words.filter(use_sql)),
            pa.array(heap_ids, pa.list_(pa.int32())),
        ]
        input_indices = np.concatenate(
            [np.flatnonzero(mask) for mask in (in_vocab, use_sql, use_heap)]
        )
        return pa.concat_arrays(encoded).take(np.argsort(input_indices))

    def _split(self, text: str, has_recent_chars: bool) -> list[str]:
        """Pre-tokenize text. `regex` is faster, but recognises newer letters that tokenizers treat as symbols."""
        return (
            [word for word, _ in self._splitter.pre_tokenize_str(text)]
            if has_recent_chars
            else self._pattern.findall(text)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids."""
        has_recent_chars = pc.match_substring_regex(
            texts, _RECENT_CHARACTER
        ).to_pylist()
        words = pa.array(
            map(self._split, texts.to_pylist(), has_recent_chars),
            pa.list_(pa.string()),
            size=len(texts),
        )
        return self._cache.encode(TokenizedTexts.of_lists(words))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        table = pa.table(
            {
                "text": run_indices(sizes),
                "place": positions_in_runs(sizes).astype(np.int32),
                "id": ids.flatten(),
            }
        )
        decoded = self._query(DECODE_IDS_SQL, "text_ids", table)
        row_indices = pc.index_in(np.arange(len(ids)), decoded["text"])
        return (
            decoded["bytes"]
            .combine_chunks()
            .cast(pa.binary())
            .take(row_indices)
            .fill_null(b"")
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and then decode each text, returning both the token ids and the decoded bytes."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


@dataclass(frozen=True)
class BytePairCodec:
    """Encodes and decodes DataFrame columns with one vocabulary. Special tokens are treated as ordinary text.

    Each method preserves all input rows, including duplicates, and all columns, except that an output column
    overwrites one of the same name. Null texts and lists are treated as empty, and values are never truncated.
    """

    ranks: Broadcast
    pattern: str

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load and broadcast a local rank file (one base64 token and rank per line). Only the driver needs the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        return cls(spark.sparkContext.broadcast(ranks), pattern)

    def _in_task(self) -> _TaskCodec:
        return _TaskCodec(self.ranks.value, self.pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode `text` into an `ids` column of token ids."""
        return docs.withColumn(
            "ids",
            map_column(text_or_empty(), lambda: self._in_task().encode, "array<int>"),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `ids` into a binary `decoded` column. A null or out-of-vocabulary id fails the job."""
        ids = col("ids").cast("array<int>")
        return encoded.withColumn(
            "decoded", map_column(ids, lambda: self._in_task().decode, "binary")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` using one Python worker per task instead of two."""
        result = map_column(
            text_or_empty(),
            lambda: self._in_task().round_trip,
            "ids array<int>, decoded binary",
        )
        temp_col = unique_column_name(docs, "round_trip")
        columns = {field: col(temp_col)[field] for field in ("ids", "decoded")}
        return docs.withColumn(temp_col, result).withColumns(columns).drop(temp_col)
