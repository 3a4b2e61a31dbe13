"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from larder.sources.outputs import read_output
from larder.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.making import (
    SCHEMAS,
    make_df,
    edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_credentials import expected_report_row
from tests.llm.test_near_duplicates import brute_force_clusters


@pytest.fixture(scope="module")
def output(spark, mixed_corpus, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("stages"))
    corpus_pipeline.run(spark, mixed_corpus, output_dir)
    return output_dir


def test_every_stage_takes_effect(spark, mixed_corpus, output):
    results = [
        read_output(spark, f"{output}/{name}", "result")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(result.columns == SCHEMAS["documents"].names for result in results[:-1])
    non_toxic, trimmed, deduplicated, redacted = (
        [(row.doc_id, row.text or "") for row in result.collect()]
        for result in results[:-1]
    )
    retained_ids = {doc_id for doc_id, _ in non_toxic}
    labels = [
        row for row in read_table_rows(mixed_corpus, "labels") if row[0] in range(1000)
    ]
    assert sum(
        (doc_id in retained_ids) == toxic for doc_id, _, toxic in labels
    ) <= 0.03 * len(labels)
    assert sum(len(text) for _, text in trimmed) < sum(
        len(text) for _, text in non_toxic
    )
    representative_ids = {
        doc_id
        for doc_id, _, representative_id in brute_force_clusters(trimmed)
        if doc_id == representative_id
    }
    assert {doc_id for doc_id, _ in deduplicated} == representative_ids and len(
        deduplicated
    ) < len(trimmed)
    flagged_before, flagged_after = (
        sum(bool(expected_report_row(*row)[-1]) for row in docs)
        for docs in (deduplicated, redacted)
    )
    assert flagged_before > flagged_after == 0 and len(redacted) == len(deduplicated)
    assert results[-1].filter("piece = 0").count() == len(redacted)


def test_rerun_skips_committed_stages(spark, mixed_corpus, output, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert not corpus_pipeline.run(spark, mixed_corpus, output).isEmpty()


def test_resume_rejects_changed_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    output_dir = str(tmp_path / "output")
    corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[(1, "one")]), output_dir
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(
            spark,
            write_corpus(tmp_path, documents=[(1, "one"), (2, "two")]),
            output_dir,
        )


def test_assembled_sequences_match_packing_plan(spark, mixed_corpus, output):
    sequences = corpus_pipeline.run(
        spark, mixed_corpus, output, with_ids=True
    ).collect()
    chunks = [
        (row.sequence_id, start, doc_id, zlib.crc32(row.ids[4 * start : 4 * stop]))
        for row in sequences
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 2048]
        )
    ]
    plan = corpus_pipeline.run(spark, mixed_corpus, output)
    assert_rows_equal(
        plan.select("sequence_id", "offset", "doc_id", "ids_crc32"), chunks
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_extra_columns_pass_through_unchanged(spark, empty_corpus):
    input_df = with_conflicting_columns(
        make_df(spark, edge_case_documents())
    ).withColumns({"lines_removed": lit(7), "secrets": lit(7)})
    docs = input_df
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, empty_corpus))
        assert docs.dtypes == input_df.dtypes
    document_columns = SCHEMAS["documents"].names
    assert docs.drop(*document_columns).distinct().collect() == [
        input_df.drop(*document_columns).first()
    ]
    assert (
        corpus_pipeline.pack_sequences(spark, docs, empty_corpus)
        .filter("piece = 0")
        .count()
        == docs.count()
        == 12
    )
