"""Tests that corpus operators return the same rows when shuffle output is lost during execution."""

from __future__ import annotations

import pytest

from larder.llm import queries
from tests.comparing import assert_rows_equal
from tests.losing import losing_shuffles

REPORTS = (
    queries.exact_dedup,
    queries.line_dedup,
    queries.jaccard_join,
    queries.best_fit_packing,
    queries.toxicity_scores,
    queries.secret_scan,
    queries.quality_rules,
    queries.license_scan,
    queries.url_filter,
)


@pytest.mark.parametrize("report", REPORTS)
def test_results_are_unchanged_after_shuffle_loss(spark, sample_dir, report):
    with losing_shuffles(spark):
        recovered_rows = report(spark, sample_dir).collect()
    assert_rows_equal(report(spark, sample_dir), recovered_rows)
