"""Wide intermediate DataFrames shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.operators import dead_stock, prices, sales
from larder.queries import REPORT_DATE
from larder.sources.store import Store


def enriched_catalog(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the full products table with the `products_enriched` columns added."""
    store = Store(spark, data_dir)
    return sales.enrich_products(store.products, store.purchases, as_of)


def risk_rated_catalog(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the full products table with sales velocity, risk threshold and dead-stock flag added."""
    store = Store(spark, data_dir)
    return dead_stock.rate_catalog(store.products, store.purchases, as_of)


def priced_catalog(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the full products table with risk rating and dynamic pricing columns added."""
    return prices.with_prices(risk_rated_catalog(spark, data_dir, as_of))
