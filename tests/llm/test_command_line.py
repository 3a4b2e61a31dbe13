"""Tests for running corpus reports from the command line."""

from __future__ import annotations

from larder.llm import queries_sql
from larder.llm.__main__ import main
from tests.llm.making import assert_matches_sql


def test_saves_full_report(spark, sample_dir, output):
    main(["exact_dedup", "--input", sample_dir, "--save", output])
    assert_matches_sql(spark.read.parquet(output), queries_sql.EXACT_DEDUP, sample_dir)
