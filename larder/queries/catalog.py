"""Catalog queries: sales metrics, profitability, listings, profiling and maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.functions.dates import is_live
from larder.operators import listing, profiling, profit, sales
from larder.operators.listing import ProductFilter
from larder.plans import catalog, reporting
from larder.queries import REPORT_DATE
from larder.queries.frames import enriched_catalog
from larder.sources.scratch import scratch_path
from larder.sources.store import Store

VEGAN_DEALS = ProductFilter(diet_type="vegan", min_discount=10, max_days=30)

NUMERIC_PURCHASE_COLUMNS = (
    "quantity",
    "price_paid_per_unit",
    "total_price_paid",
    "discount_percent",
    "days_to_expiry_at_purchase",
    "user_engaged_with_deal",
)


def products_enriched(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return sales totals, velocity, turnover, a risk flag and a risk score for every product."""
    return sales.enriched_view(enriched_catalog(spark, data_dir, as_of))


def product_sales_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return shelf-life and sales features for unexpired products."""
    store = Store(spark, data_dir)
    return sales.with_sales_features(
        store.products.filter(is_live(as_of)), store.purchases, as_of
    ).select(
        "product_id",
        "days_until_expiry",
        "total_shelf_life",
        "shelf_life_remaining_pct",
        "number_of_sales",
        "total_quantity_sold",
        "avg_quantity_per_sale",
        "avg_discount_given",
        "avg_user_engagement",
        "days_on_market",
        "days_since_last_sale",
        "sales_velocity",
    )


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, cost of goods sold, gross profit and margin per product."""
    return profit.product_profitability(Store(spark, data_dir).products)


def profitability_summary(
    spark: SparkSession, data_dir: str, min_margin: float | None = None
) -> DataFrame:
    """Summarize investment, revenue, profit and mean margin per category and overall."""
    return profit.summarize_profitability(Store(spark, data_dir).products, min_margin)


def revenue_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by stored revenue, with their recorded sales for reconciliation."""
    store = Store(spark, data_dir)
    return profit.get_top_products_by_revenue(store.products, store.purchases)


def category_performance(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate inventory, revenue, turnover, discounts and risk counts by category."""
    return profit.category_performance(enriched_catalog(spark, data_dir, as_of))


def portfolio_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated profit and turnover per category, plus the overall margin."""
    return profit.summarize_portfolio(enriched_catalog(spark, data_dir))


def profit_leaders_and_laggards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most profitable products and the 10 high-inventory products with the lowest turnover."""
    return profit.get_top_and_bottom_performers(enriched_catalog(spark, data_dir))


def category_list(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List the catalog's categories with their product counts."""
    return listing.list_categories(Store(spark, data_dir).products, as_of)


def catalog_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    wanted: ProductFilter = VEGAN_DEALS,
    page_size: int = 20,
    page: int | None = None,
) -> DataFrame:
    """Paginate the filtered products with their dynamic prices. Return all pages if `page` is None."""
    store = Store(spark, data_dir)
    detail_cols = ["product_id", "name", "days_until_expiry"]
    offer_cols = ["recommended_discount", "recommended_price"]
    pages = listing.paginate_priced_products(
        store.products, store.purchases, as_of, wanted, page_size, page
    )
    return pages.select(*detail_cols, *listing.PAGE_COLUMNS, *offer_cols)


def product_listing(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    wanted: ProductFilter = ProductFilter(),
    page_size: int = 20,
    page: int | None = None,
    product_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Paginate the full records of the filtered products, with risk flags and dynamic prices.

    Return all pages if `page` is None. If `product_ids` is given, look up only those products instead;
    the `in_catalog` column indicates whether each ID was found.
    """
    store = Store(spark, data_dir)
    if product_ids is not None:
        return listing.look_up_products(
            store.products, store.purchases, as_of, product_ids
        )
    pages = listing.paginate_priced_products(
        store.products, store.purchases, as_of, wanted, page_size, page
    )
    return pages.select(
        "product_id", *listing.PAGE_COLUMNS, *listing.product_detail_columns()
    )


def data_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return summary metrics for the shoppers, products and purchases tables."""
    store = Store(spark, data_dir)
    return profiling.data_profile(
        store.shoppers, store.products, store.purchases, as_of
    )


def purchase_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the numeric columns of the purchases table."""
    return profiling.column_summary(
        Store(spark, data_dir).purchases, NUMERIC_PURCHASE_COLUMNS
    )


def product_histograms(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute 30-bin histograms of days until expiry, sales velocity and risk score."""
    store = Store(spark, data_dir)
    return profiling.product_histograms(store.products, store.purchases, as_of)


def export_catalog_csv(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Export the catalog to CSV, read it back and return its main columns."""
    return catalog.export_catalog(
        Store(spark, data_dir), scratch_path(spark), as_of
    ).select(
        "product_id",
        "name",
        "category",
        "brand",
        "allergens",
        "expiry_date",
        "price_mrp",
        "current_discount_percent",
        "inventory_quantity",
        "days_until_expiry",
        "is_dead_stock_risk",
    )


def revenue_inventory_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every product's revenue and inventory from its sales."""
    return catalog.backfill_revenue(Store(spark, data_dir), scratch_path(spark))


def analytics_views_publish(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the nine reporting views and return their control totals."""
    return reporting.publish_views(Store(spark, data_dir), scratch_path(spark), as_of)
