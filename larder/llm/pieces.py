"""Tokenize documents and split them into pieces no longer than a training sequence."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from larder.llm.batches import (
    SLICE_BYTES,
    ArrayFunction,
    BatchFunction,
    WordCache,
    TokenizedTexts,
    to_list_array,
    map_slices,
    run_offsets,
    run_indices,
    positions_in_runs,
)
from larder.llm.corpus import text_or_empty

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Words are encoded in batches of this size, each followed by a rare separator character that delimits its token ids.
_WORDS_PER_CALL, _MARK = 200, "^"
_WORD_CACHE_SIZE = 1_000_000


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    (separator_ids,), encoded = _ids(tokenizer, [_MARK]), []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL].to_pylist()
        ids = np.array(_ids(tokenizer, [f" {_MARK} ".join([*batch, ""])])[0], np.int32)
        if len(separator_ids) == 1 and len(
            ends := np.flatnonzero(ids == separator_ids)
        ) == len(batch):
            encoded.append(
                to_list_array(ids[ids != separator_ids], np.diff(ends, prepend=-1) - 1)
            )
        else:
            encoded.append(pa.array(_ids(tokenizer, batch), pa.list_(pa.int32())))
    return pa.concat_arrays(encoded)


def _build_encoder(tokenizer_json: str, by_word: bool) -> ArrayFunction:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        cache = WordCache(partial(_encode_words, tokenizer), _WORD_CACHE_SIZE)
        return lambda texts: cache.encode(TokenizedTexts.of_texts(texts))
    return lambda texts: pa.array(
        _ids(tokenizer, texts.to_pylist()), pa.list_(pa.int32())
    )


def _split_batch(
    encode: ArrayFunction, capacity: int, end_id: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    encoded = encode(docs["text"])
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy(), run_offsets(token_counts)[1:], end_id
    ).astype(_TOKEN_ID_DTYPE)
    piece_counts = token_counts // capacity + 1
    doc_indices = run_indices(piece_counts)
    piece_indices = positions_in_runs(piece_counts)
    lengths = np.minimum(
        token_counts[doc_indices] + 1 - piece_indices * capacity, capacity
    )
    byte_offsets = (run_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(piece_indices),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            ),
        }
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into rows of doc_id, piece, start, length and ids (packed little-endian uint32).

    Each document is encoded with a local `tokenizers` file and terminated with `end_id`. Only documents longer than
    `capacity` are split, into full pieces and a remainder. Null or empty text yields just `end_id`. Each input row
    is processed independently regardless of its id, and other columns are ignored. If the tokenizer splits on
    whitespace and discards it, `by_word` produces the same ids several times faster by caching word encodings.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def build_splitter() -> BatchFunction:
        # Python workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its cache.
        if "encode" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encode"] = _build_encoder(
                tokenizer_broadcast.value["definition"], by_word
            )
        return partial(
            _split_batch, tokenizer_broadcast.value["encode"], capacity, end_id
        )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_slices(
        texts,
        build_splitter,
        "doc_id long, piece int, start long, length long, ids binary",
        2 * SLICE_BYTES,
    )
