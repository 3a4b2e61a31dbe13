"""Corpus readers and column expressions shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    length,
    lit,
    sha2,
    substring,
    unhex,
    xxhash64,
)

# ASCII whitespace characters, used as word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"

_DIGEST_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory `<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fingerprint_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a short hash of the paths, sizes and modification times of a table's files, without opening them."""
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return a 16-byte content hash of `text`. Unlike an id, it is never null or shared by different texts."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, _DIGEST_BYTES)


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or whitespace-only."""
    return ~coalesce(text.rlike(f"[^{WHITESPACE}]"), lit(False))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
