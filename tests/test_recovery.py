"""Test that row numbering, settlement and load queries return the same results after shuffle output is lost."""

from __future__ import annotations

import pytest

from larder.queries import catalog, loading, stock
from tests.comparing import assert_rows_equal
from tests.losing import losing_shuffles

QUERIES = (
    catalog.catalog_pages,
    stock.inventory_ledger,
    loading.load_purchases_csv,
)


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_loss(spark, sample_dir, query):
    with losing_shuffles(spark):
        recovered_rows = query(spark, sample_dir).collect()
    assert_rows_equal(query(spark, sample_dir), recovered_rows)
