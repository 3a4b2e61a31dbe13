"""Tests for batch job side outputs, job options and the CLI."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from larder.plans import catalog
from larder.queries import REPORT_DATE, catalog_sql, risk_sql
from larder.sources.outputs import read_output
from larder.sources.schemas import csv_layout
from larder.sources.store import Store
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.making import product, write_store


def test_backfill_is_idempotent(spark, awkward, output):
    catalog.backfill_revenue(awkward, output)
    changes_df = catalog.backfill_revenue(awkward, output)

    expected_sql = f"""
        SELECT p.* REPLACE (c.revenue_generated AS revenue_generated, c.inventory_quantity AS inventory_quantity)
        FROM products p JOIN ({catalog_sql.REVENUE_INVENTORY_BACKFILL}) c USING (product_id)"""
    assert_matches_sql(
        read_output(spark, output, "products"), expected_sql, awkward.location
    )
    assert (
        read_output(spark, output, "stock_conflicts").count()
        == changes_df.filter("stock_conflict").count()
        > 0
    )
    expected_revenue = awkward.purchases.agg(F.sum("total_price_paid")).first()[0]
    assert (
        read_output(spark, output, "statistics").first().total_revenue
        == expected_revenue
    )


def test_backfill_modes(awkward, output):
    columns = ["product_id", "inventory_quantity"]
    assert_rows_equal(
        catalog.backfill_revenue(awkward, output, "revenue").select(*columns),
        awkward.products.select(*columns),
    )
    assert (
        catalog.backfill_revenue(awkward, output, "statistics")
        .first()
        .total_transactions
        == 600
    )
    with pytest.raises(ValueError):
        catalog.backfill_revenue(awkward, output, "everything")


def test_export_round_trips_special_characters(spark, tmp_path, output):
    names = [
        "",
        " padded ",
        'a "quoted", text',
        '"',
        '""',
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "\r",
    ]
    names += ["back\\slash\\", '\\"', "#1", "null", "日本茶\t"]
    products = [product(f"#{i}", name=name) for i, name in enumerate(names)]
    store = Store(spark, write_store(tmp_path, products=products))
    columns = [name for name in csv_layout("products") if name != "allergens"]
    assert_rows_equal(
        catalog.export_catalog(store, output, REPORT_DATE).select(*columns),
        store.products.select(*columns),
    )


def test_review_writes_filtered_tables_and_reports(spark, awkward, output):
    catalog.review_live_catalog(awkward, output, REPORT_DATE)

    counts = read_output(spark, output, "removed").first()
    for name in ("products", "purchases"):
        assert (
            0
            < counts[f"{name}_removed"]
            == awkward.table(name).count() - read_output(spark, output, name).count()
        )
    expected_sql = f"""FROM ({risk_sql.LIVE_CATALOG_REVIEW})
        ORDER BY round(dead_stock_risk_score, 9) DESC, product_id LIMIT 10"""
    assert_matches_sql(
        read_output(spark, output, "highest_risk").drop("rank"),
        expected_sql,
        awkward.location,
    )


def test_store_reads_tables_from_spark_catalog(spark, awkward):
    awkward.products.createOrReplaceGlobalTempView("products")
    store = Store(spark, "global_temp", "catalog")
    assert store.has("products") and not store.has("products_enriched")
    assert_rows_equal(store.products, awkward.products)
