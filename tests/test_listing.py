"""Test that single pages and ID lookups match the full product listing."""

from __future__ import annotations

import pytest

from larder.operators.listing import PAGE_COLUMNS, ProductFilter
from larder.queries.catalog import product_listing
from tests.comparing import assert_rows_equal

ALL_PRODUCTS_FILTER = ProductFilter(include_expired=True)


@pytest.mark.parametrize("page", [1, 3, 4])
def test_single_page_avoids_global_sort(spark, awkward_dir, page, capsys):
    page_df = product_listing(
        spark, awkward_dir, wanted=ALL_PRODUCTS_FILTER, page_size=50, page=page
    )
    assert_rows_equal(
        page_df,
        product_listing(
            spark, awkward_dir, wanted=ALL_PRODUCTS_FILTER, page_size=50
        ).filter(f"page = {page}"),
    )
    assert page_df.count() == {1: 50, 3: 24, 4: 0}[page]
    page_df.explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("options", [{"page": 0}, {"page_size": 0}, {"page_size": 101}])
def test_rejects_invalid_pagination_options(spark, awkward_dir, options):
    with pytest.raises(ValueError):
        product_listing(spark, awkward_dir, **options)


def test_lookups_include_expired_products_and_report_unknown_ids(spark, awkward_dir):
    ids = [f"P{i}" for i in range(20)]
    lookup_df = product_listing(
        spark, awkward_dir, product_ids=[*ids, "P0", "nonesuch"]
    )

    listing_df = product_listing(spark, awkward_dir, wanted=ALL_PRODUCTS_FILTER).drop(
        *PAGE_COLUMNS
    )
    assert_rows_equal(
        lookup_df.filter("in_catalog").drop("in_catalog"),
        listing_df.filter(listing_df.product_id.isin(ids)),
    )
    assert_rows_equal(
        lookup_df.filter("NOT in_catalog").select("product_id", "name"),
        [("nonesuch", None)],
    )
    assert not lookup_df.filter("days_until_expiry < 0").isEmpty()
