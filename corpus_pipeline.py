"""Convert raw documents into packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER [--with-ids]

The input directory contains `documents.parquet` and `labels.parquet`. Each stage takes a SparkSession, the previous
stage's output, and that directory. All stages but the last preserve their input columns, including any extra ones.
Null text is treated as empty and passed through, long text is not truncated, rows with a null or duplicate id are
evaluated on their own text, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.llm.boilerplate import remove_boilerplate
from larder.llm.corpus import (
    is_blank,
    read_table,
    fingerprint_table,
    unique_column_name,
)
from larder.llm.credentials import SecretScanner
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.queries import packed_sequences, packing_plan, train_toxicity_model
from larder.session import build_session
from larder.sources import folders
from larder.sources.outputs import is_published, publish, read_output
from larder.sources.scratch import scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and drop the documents it classifies as toxic."""
    return train_toxicity_model(docs, read_table(spark, data_dir, "labels")).drop_toxic(
        docs
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines shared by many sources only in their first document, and drop documents left blank as a result."""
    removed_count_col = unique_column_name(docs, "lines_removed")
    cleaned_df = remove_boilerplate(docs, keep_first=True, count_as=removed_count_col)
    return cleaned_df.filter(
        (col(removed_count_col) == 0) | ~is_blank(col("text"))
    ).drop(removed_count_col)


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No documents are dropped."""
    return SecretScanner.fit(docs).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_plan(docs)


def assemble_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Like `pack_sequences`, but include the token ids in the shuffle and return one row per training sequence."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def _register_input(spark: SparkSession, data_dir: str, output: str) -> None:
    """Record the input fingerprint in the output directory, or raise if a different one is already recorded."""
    fingerprint = "-".join(
        fingerprint_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    if not (
        recorded_fingerprints := folders.list_child_names(spark, f"{output}/_input")
    ):
        folders.create_marker(spark, f"{output}/_input/{fingerprint}")
    elif recorded_fingerprints != [fingerprint]:
        raise ValueError(
            f"{output} was begun for other documents or labels; choose a new output folder"
        )


def run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Run all stages and return the final result. If `with_ids` is set, the last stage is `assemble_sequences`.

    Each stage commits the Parquet table `result` to `<output>/<stage>`, and the next stage reads it back as input.
    `output` defaults to a scratch directory. Rerunning with the same output resumes after the last committed stage,
    or raises ValueError if the input files have changed.
    """
    if output:
        _register_input(spark, data_dir, output)
    stages = [*STAGES[:-1], ("sequences", assemble_sequences)] if with_ids else STAGES
    output = output or scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        stage_dir = f"{output}/{name}"
        if not is_published(spark, stage_dir):
            with scratch_scope(spark), publish(spark, stage_dir) as writer:
                writer.write("result", stage(spark, docs, data_dir))
        docs = read_output(spark, stage_dir, "result")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    parser.add_argument(
        "--with-ids",
        action="store_true",
        help="write the sequences' token ids, not just their plan",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output, arguments.with_ids)


if __name__ == "__main__":
    main()
