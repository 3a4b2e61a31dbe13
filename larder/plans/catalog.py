"""Catalog maintenance jobs: revenue and stock backfill, expired product removal and CSV export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count, lit, nullif, when

from larder.functions.dates import days_until_expiry, is_expired
from larder.functions.numbers import to_indicator, holds, coalesce_zero
from larder.functions.risk import is_under_discounted
from larder.operators.dead_stock import review_unexpired
from larder.operators.joins import skew_join
from larder.operators.profit import compute_revenue_totals
from larder.operators.ranking import best_first, top_rows
from larder.operators.sales import sales_summary
from larder.session import single_row_df
from larder.sources.csv_tables import read_csv, write_csv
from larder.sources.outputs import publish
from larder.sources.schemas import csv_layout
from larder.sources.store import Store, cast_to_output_schema

BACKFILL_MODES = ("revenue", "revenue_and_stock", "statistics")

EXPORT_LAYOUT = {
    **csv_layout("products"),
    "allergens": "string",
    "days_until_expiry": "int",
    "is_dead_stock_risk": "int",
}


def backfill_revenue(
    store: Store, output: str, mode: str = "revenue_and_stock"
) -> DataFrame:
    """Recompute revenue from all sales and, in the default mode, deduct the sold units from stock.

    If sales exceed stock, the stock is left unchanged and the product is listed in `stock_conflicts`. Returns the
    per-product changes; mode 'statistics' writes nothing and returns the current catalog totals.
    """
    if mode not in BACKFILL_MODES:
        raise ValueError(
            f"mode must be one of {', '.join(BACKFILL_MODES)}, not {mode!r}"
        )
    if mode == "statistics":
        return compute_revenue_totals(store.products, store.purchases)
    sold = coalesce_zero("total_quantity_sold")
    stock = col("inventory_quantity")
    remaining = stock - sold if mode == "revenue_and_stock" else stock
    changes = store.products.join(
        sales_summary(store.purchases), "product_id", "left"
    ).select(
        "product_id",
        sold.alias("units_sold"),
        col("revenue_generated").alias("previous_revenue"),
        coalesce_zero("sales_revenue").alias("revenue_generated"),
        when(remaining >= 0, remaining)
        .otherwise(stock)
        .cast("int")
        .alias("inventory_quantity"),
        holds(remaining < 0).alias("stock_conflict"),
    )
    with publish(store.spark, output) as release:
        changes = release.write("changes", changes)
        merged = store.products.drop("revenue_generated", "inventory_quantity").join(
            changes, "product_id"
        )
        release.write_all(
            products=cast_to_output_schema(merged, "products"),
            stock_conflicts=changes.filter("stock_conflict"),
            statistics=compute_revenue_totals(changes, store.purchases),
        )
    return changes


def review_live_catalog(store: Store, output: str, as_of: date) -> DataFrame:
    """Write a working dataset without expired products or their sales, and return the remaining products' ratings."""
    products = store.products.filter(~is_expired(as_of))
    with publish(store.spark, output) as release:
        written = release.write_all(
            products=products,
            purchases=skew_join(
                store.purchases, products, "product_id", "left_semi"
            ).select(*store.purchases.columns),
            review=review_unexpired(store.products, store.purchases, as_of),
        )
        removed_counts = (
            (
                source_df.agg(count("*")).scalar()
                - written[name].agg(count("*")).scalar()
            ).alias(f"{name}_removed")
            for name, source_df in (
                ("products", store.products),
                ("purchases", store.purchases),
            )
        )
        release.write_all(
            removed=single_row_df(store.spark).select(*removed_counts),
            highest_risk=top_rows(
                written["review"], best_first("dead_stock_risk_score", "product_id"), 10
            ),
        )
    return written["review"]


def export_catalog(store: Store, output: str, as_of: date) -> DataFrame:
    """Export the catalog to CSV with days to expiry and a simple risk flag, then read it back and return it."""
    records = (
        store.products.withColumn(
            "allergens", nullif(array_join("allergens", ","), lit(""))
        )
        .withColumn("days_until_expiry", days_until_expiry(as_of))
        .withColumn("is_dead_stock_risk", to_indicator(is_under_discounted()))
    )
    with publish(store.spark, output) as release:
        path = release.location("products_csv")
        write_csv(records.select(*EXPORT_LAYOUT), path)
    # `name` and `brand` are never null, so an empty CSV field must be an empty string.
    return read_csv(store.spark, path, EXPORT_LAYOUT).fillna(
        "", subset=["name", "brand"]
    )
