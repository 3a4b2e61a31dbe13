"""Compare the model-based recommenders with brute-force scoring of every shopper-product pair."""

from __future__ import annotations
from statistics import mean

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from larder.queries import recommendations, recommendations_sql
from tests.comparing import assert_matches_sql


def best(scores: dict[str, float], top_k: int) -> dict[str, float]:
    return dict(sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:top_k])


def exact_factors(
    interactions: pd.DataFrame, rank: int, steps: int = 400
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Compute shopper and product factors by Lanczos iteration, for a matrix too large to hold in dense form."""
    (rows, user_ids), (columns, product_ids) = (
        interactions.user_id.factorize(),
        interactions.product_id.factorize(),
    )
    values = interactions.strength.to_numpy()
    basis, gram_products = np.zeros((2, steps, len(product_ids)))
    vector = np.random.default_rng(0).normal(size=len(product_ids))
    for step in range(steps):
        for _ in range(2):
            vector = vector - basis[:step] @ vector @ basis[:step]
        basis[step] = vector / np.linalg.norm(vector)
        vector = gram_products[step] = np.bincount(
            columns, values * np.bincount(rows, values * basis[step, columns])[rows]
        )
    components = np.linalg.eigh(basis @ gram_products.T)[1][:, -rank:].T @ basis
    user_factors = [
        np.bincount(rows, values * component[columns]) for component in components
    ]
    return pd.DataFrame(np.transpose(user_factors), user_ids), pd.DataFrame(
        components.T, product_ids
    )


def test_hybrid_audit_summarizes_top_five_recommendations_per_shopper(
    spark, awkward, tmp_path
):
    recommendations.hybrid_recommendations(spark, awkward.location).write.parquet(
        f"{tmp_path}/lists"
    )
    hybrid_sql = f"SELECT user_id, rank, product_id FROM '{tmp_path}/lists/*.parquet'"
    audit_sql = recommendations_sql.RECOMMENDATION_AUDIT.replace(
        recommendations_sql.POPULAR_EXPIRING, hybrid_sql
    )
    expected_sql = f"""SELECT *, 100 - 100 * no_recommendations / shopper_count AS coverage_pct,
        100 * successful / shopper_count AS success_pct FROM ({audit_sql})"""
    assert_matches_sql(
        recommendations.hybrid_recommendation_audit(spark, awkward.location),
        expected_sql,
        awkward.location,
    )
