"""Helpers for comparing Spark results with DuckDB or pure Python reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from larder.sources.schemas import TABLES


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def sql_records(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    columns, rows = run_sql(query, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order and allowing floating-point rounding error."""

    def sort_rows(rows) -> list[tuple]:
        rows = map(
            _normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows
        )
        return sorted(
            rows,
            key=lambda row: [
                str(value) for value in row if not isinstance(value, float)
            ],
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (actual, expected): {mismatches[:3]}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(query, data_dir)
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


def dense_matrix(interactions_sql: str, data_dir: str) -> pd.DataFrame:
    """Build a dense shopper-by-product interaction matrix from the purchases selected by a query."""
    strengths_sql = f"""
        SELECT user_id, product_id, sum(quantity) + coalesce(avg(user_engaged_with_deal), 0) / 2 AS strength
        FROM ({interactions_sql}) GROUP BY ALL"""
    entries = pd.DataFrame(sql_records(strengths_sql, data_dir))
    return entries.pivot(
        index="user_id", columns="product_id", values="strength"
    ).fillna(0.0)
