"""Shopper queries: purchase behaviour, product compatibility and shopper similarity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.operators import behaviour, dead_stock, safety
from larder.operators.recommend import neighbours
from larder.queries import REPORT_DATE
from larder.sources.store import Store


def shopper_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's diet, normalized allergies and discount preference."""
    return behaviour.build_shopper_directory(Store(spark, data_dir).shoppers)


def shopper_purchase_patterns(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return purchase behaviour metrics for each shopper."""
    store = Store(spark, data_dir)
    return behaviour.compute_purchase_patterns(
        store.shoppers, store.purchases, store.products, as_of
    )


def category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase count, quantity and spend by shopper and category."""
    store = Store(spark, data_dir)
    return behaviour.compute_category_preferences(store.purchases, store.products)


def recent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's three most recent products by first purchase date."""
    return behaviour.get_recent_products(
        behaviour.build_purchase_history(Store(spark, data_dir).purchases)
    )


def most_active_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten shoppers by purchase count."""
    return behaviour.get_most_active_shoppers(Store(spark, data_dir).purchases)


def shopper_quantity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the total quantity purchased per buyer."""
    return behaviour.compute_quantity_quartiles(Store(spark, data_dir).purchases)


def diet_compliance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by shopper diet type and product diet type."""
    return behaviour.build_diet_matrix(Store(spark, data_dir).purchases)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse shopper-product matrix used to train the collaborative filtering model."""
    return behaviour.build_interaction_matrix(Store(spark, data_dir).purchases)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and the exact distinct buyer count per product."""
    return behaviour.compute_product_popularity(Store(spark, data_dir).purchases)


def product_popularity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and the approximate distinct buyer count per product."""
    return behaviour.compute_product_popularity(
        Store(spark, data_dir).purchases, exact=False
    )


def compatible_products(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the products compatible with each shopper's diet and allergies."""
    store = Store(spark, data_dir)
    return safety.compatible_counts(store.shoppers, store.products, as_of)


def unsafe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that conflict with the shopper's diet or allergies."""
    store = Store(spark, data_dir)
    return safety.unsafe_purchases(store.purchases, store.shoppers, store.products)


def allowed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the categories allowed by each shopper's diet with their stated preferences."""
    return safety.allowed_categories(Store(spark, data_dir).shoppers)


def at_risk_audience(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the eligible shoppers for each unexpired product flagged as a dead stock risk."""
    store = Store(spark, data_dir)
    at_risk_df = dead_stock.filter_at_risk(
        dead_stock.rate_catalog(store.products, store.purchases, as_of)
    )
    return safety.audience_sizes(store.shoppers, at_risk_df, store.purchases)


def similar_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's ten nearest neighbours by cosine similarity of their purchases."""
    return neighbours.similar_shoppers(
        neighbours.shopper_baskets(Store(spark, data_dir).purchases)
    )


def similar_shoppers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `similar_shoppers`, comparing buyers of a best seller only if their basket vectors align."""
    return neighbours.similar_shoppers(
        neighbours.shopper_baskets(Store(spark, data_dir).purchases), exact=False
    )
