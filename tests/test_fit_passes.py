"""Tests for large model fits: blockwise vector shuffles, sequential execution and cleanup after audits."""

from __future__ import annotations

import numpy as np
from larder.queries import recommendations
from larder.sources import folders
from larder.sources.scratch import materialize


def test_audit_returns_metrics_and_removes_intermediate_files(
    spark, monkeypatch, awkward
):
    scratch_files = []

    def fake_recommendations(*_):
        recommendations_df = materialize(
            spark.createDataFrame([], "user_id string, rank int, product_id string")
        )
        scratch_files.extend(recommendations_df.inputFiles())
        return recommendations_df

    monkeypatch.setattr(recommendations, "hybrid_recommendations", fake_recommendations)

    audit_rows = recommendations.hybrid_recommendation_audit(
        spark, awkward.location
    ).collect()

    assert sum(row.no_recommendations for row in audit_rows) == awkward.shoppers.count()
    assert scratch_files and not any(
        folders.exists(spark, path) for path in scratch_files
    )
