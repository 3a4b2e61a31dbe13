"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import base64
import random
import unicodedata
from hashlib import sha256

import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from larder.llm import queries
from larder.llm.bpe import MAX_SQL_WORD_LENGTH, SPLIT_PATTERN, BytePairCodec
from larder.llm.corpus import resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.making import make_df, read_document_texts, with_conflicting_columns


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec.load(
        spark, resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


def reference_encoder(codec: BytePairCodec):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=codec.ranks.value,
        special_tokens={},
    )
    return encoding.encode_ordinary


def test_report_matches_tiktoken(spark, corpus, codec):
    encode = reference_encoder(codec)

    def build_expected_row(doc_id: int | None, text: str) -> tuple:
        ids = encode(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )

    assert_rows_equal(
        queries.bpe_round_trip(spark, corpus),
        [build_expected_row(*doc) for doc in read_document_texts(corpus)],
    )


def test_encode_decode_round_trips_arbitrary_text(spark, codec):
    rng = random.Random(3)
    encode = reference_encoder(codec)
    alphabets = [
        "ab",
        "the ",
        " \n\t\x1c\x85\xa0'sd",
        "日本語😀éß12²",
        "".join(map(chr, range(0x3000))),
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(600)))
        for alphabet in alphabets
        for _ in range(20)
    ]
    texts += [
        "<|endoftext|>",
        *("a" * (MAX_SQL_WORD_LENGTH + offset) for offset in (-1, 0, 1)),
    ]
    decoded_df = codec.decode(
        codec.encode(with_conflicting_columns(make_df(spark, enumerate(texts))))
    )
    expected = [
        (doc_id, encode(text), text.encode(), "mine")
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(decoded_df.select("doc_id", "ids", "decoded", "words"), expected)


def test_tokenization_of_new_unicode_letters_and_digits_matches_tiktoken(spark, codec):
    unassigned_chars = "".join(
        char for char in map(chr, range(0x40000)) if unicodedata.category(char) == "Cn"
    )
    texts = [
        f"it{char}'s  1{char}2 {char}...\n"
        for char in regex.findall(r"[\p{L}\p{N}]", unassigned_chars)
    ]
    encode = reference_encoder(codec)
    encoded_df = codec.encode(make_df(spark, enumerate(texts)))
    assert_rows_equal(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, encode(text)) for doc_id, text in enumerate(texts)],
    )


def test_supports_ranks_out_of_merge_order(spark, tmp_path):
    rng = random.Random(4)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    lines = (
        f"{base64.b64encode(token).decode()} {rank}\n"
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_text("".join(lines))
    codec = BytePairCodec.load(spark, str(tmp_path / "ranks"))
    texts = [token.decode() for token in merged_tokens] + [
        "".join(rng.choices("abc", k=size)) for size in range(0, 400, 7)
    ]
    encoded_df = codec.round_trip(
        with_conflicting_columns(make_df(spark, enumerate(texts)))
    )
    encode = reference_encoder(codec)
    assert_rows_equal(
        encoded_df.select("text", "ids", "round_trip"),
        [(text, encode(text), "mine") for text in texts],
    )


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_ids(spark, codec):
    assert (
        codec.decode(spark.createDataFrame([(None,)], "ids array<long>"))
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException, match="unknown token id"):
        codec.decode(spark.createDataFrame([([1, 10**6],)], "ids array<int>")).collect()
