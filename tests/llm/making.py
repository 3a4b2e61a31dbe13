"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "words digest tag node class rank sha key group count item line site score kept labels toxic quality n_words "
    "bloom_hash bloom_bits cut_places split_lines class_own_key round_trip host path rule a.b"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from random words of three to eight letters."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    digit_to_letter = str.maketrans("0123456789", "nuvrokimst")
    return " ".join(
        str(word_id + 100).translate(digit_to_letter) + "ings"[: word_id % 5]
        for word_id in word_ids
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace randomly chosen words with tokens unique to the seed and position."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return (ID, text) pairs covering nulls, blanks, unusual characters, very long text, and duplicate rows and IDs."""
    normal_text = random_text(1, 120)
    return [
        (1, normal_text),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c"),
        (5, "one"),
        (
            6,
            "ÄÖ İ\N{KELVIN SIGN} ſ a\xa0b\N{LINE SEPARATOR}\x1c\x00 日本語 😀 ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} it's 12",
        ),
        (7, random_text(2, 200_000)),
        (8, "twice the same row\n\ntwice the same row"),
        (8, "twice the same row\n\ntwice the same row"),
        (9, random_text(3, 60)),
        (9, random_text(4, 60)),
        (None, normal_text),
        (None, None),
        (-10, "x" * 30_000),
    ]


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from values for its leading columns, filling the remaining columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from the rows using the named table's schema."""
    return spark.createDataFrame(table(name, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and leave unchanged."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all three tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    """Read a table in `data_dir` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def read_document_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Read the documents in `data_dir` as (ID, text) pairs, replacing null text with an empty string."""
    return [(doc_id, text or "") for doc_id, text, *_ in read_table_rows(data_dir)]


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as a DuckDB query over the documents in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
