"""Jobs that publish the reporting views and export risk scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from larder.functions.dates import MAX_WEEKS, TrailingWeeks
from larder.functions.numbers import total
from larder.operators import behaviour, dead_stock, inventory, profit, sales, weekly
from larder.operators.joins import union_by_name
from larder.sources.outputs import publish
from larder.sources.schemas import PRODUCTS_ENRICHED
from larder.sources.scratch import materialize, scratch_scope
from larder.sources.store import Store

# The column summed to produce each view's control total.
CONTROL_COLUMNS = {
    "products_enriched": "actual_revenue_generated",
    "weekly_inventory": "sold_inventory_qty",
    "weekly_expired": "expired_value_cost",
    "dead_stock_risk_products": "potential_loss",
    "shopper_purchase_patterns": "total_spent",
    "category_performance": "at_risk_products",
    "inventory_summary": "at_risk_inventory_cost",
    "inventory_summary_by_category": "total_inventory_cost",
    "product_profitability": "gross_profit",
}

# Additional source columns required by the views built on the enriched products.
_STOCK_COLUMNS = (
    "inventory_quantity",
    "price_mrp",
    "cost_price",
    "total_cost",
    "current_discount_percent",
)


def publish_views(store: Store, output: str, as_of: date) -> DataFrame:
    """Write the nine reporting views for `as_of`, and return row counts and control totals from the written tables."""
    trailing_year = TrailingWeeks(as_of, MAX_WEEKS)
    shoppers = store.shoppers
    products = store.products
    purchases = store.purchases
    with scratch_scope(store.spark), publish(store.spark, output) as release:
        enriched = sales.enrich_products(products, purchases, as_of)
        enriched = materialize(enriched.select(*PRODUCTS_ENRICHED, *_STOCK_COLUMNS))
        views = release.write_all(
            products_enriched=sales.enriched_view(enriched),
            weekly_inventory=weekly.weekly_inventory(
                products, purchases, trailing_year
            ),
            weekly_expired=weekly.weekly_expired(products, trailing_year),
            dead_stock_risk_products=dead_stock.rank_by_risk(enriched),
            shopper_purchase_patterns=behaviour.compute_purchase_patterns(
                shoppers, purchases, products, as_of
            ),
            category_performance=profit.category_performance(enriched),
            inventory_summary=inventory.inventory_summary(enriched),
            inventory_summary_by_category=inventory.summarize_inventory_by_category(
                enriched
            ),
            product_profitability=profit.product_profitability(products),
        )
    return union_by_name(
        *(
            views[name].agg(
                lit(name).alias("view_name"),
                count("*").alias("row_count"),
                total(column).cast("decimal(24,2)").alias("control_total"),
            )
            for name, column in CONTROL_COLUMNS.items()
        )
    )


def export_risk_scores(store: Store, output: str, as_of: date) -> DataFrame:
    """Write and return each unexpired product's threshold and composite risk score."""
    with scratch_scope(store.spark), publish(store.spark, output) as release:
        rated = dead_stock.rate_catalog(store.products, store.purchases, as_of)
        return release.write("risk_scores", dead_stock.risk_scores(rated))
