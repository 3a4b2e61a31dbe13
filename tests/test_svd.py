"""Compare the distributed SVD with NumPy's implementation."""

from __future__ import annotations

import numpy as np
import pytest

from larder.operators.behaviour import build_interaction_matrix
from larder.queries.recommendations import collaborative_factors
from tests.comparing import dense_matrix


def assert_decomposes(
    matrix: np.ndarray, row_factors: np.ndarray, column_factors: np.ndarray, rank: int
) -> None:
    assert column_factors.T @ column_factors == pytest.approx(np.eye(rank), abs=1e-6)
    np.testing.assert_allclose(
        row_factors, matrix @ column_factors, atol=1e-9 * max(1, np.abs(matrix).max())
    )
    assert np.linalg.norm(row_factors, axis=0) == pytest.approx(
        np.linalg.svdvals(matrix)[:rank], rel=0.02, abs=1e-4
    )


def sparse_with_full_row_and_column() -> np.ndarray:
    rng = np.random.default_rng(0)
    matrix = np.where(
        rng.random((400, 600)) < 0.01, rng.integers(1, 6, (400, 600)), np.nan
    )
    matrix[0, :], matrix[:, 0] = 1, 5000
    return matrix


def matrix_with_bulk_order(quantity: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    matrix = np.where(
        rng.random((200, 300)) < 0.06, rng.integers(1, 6, (200, 300)), np.nan
    )
    matrix[0, 0] = quantity
    return matrix


def test_collaborative_factors_match_numpy_svd(spark, larger_dir):
    factors = {
        (row.side, row.entity_id): row.factors
        for row in collaborative_factors(spark, larger_dir).collect()
    }

    matrix = dense_matrix("FROM purchases", larger_dir)
    user_factors = np.array([factors["user", user_id] for user_id in matrix.index])
    product_factors = np.array(
        [factors["product", product_id] for product_id in matrix.columns]
    )
    assert len(factors) == sum(matrix.shape)
    assert_decomposes(matrix.to_numpy(), user_factors, product_factors, 50)
