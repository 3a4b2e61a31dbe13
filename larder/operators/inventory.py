"""Inventory summaries by stock status: healthy, at risk or expired."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from larder.functions.dates import is_expired
from larder.functions.numbers import (
    coalesce_zero,
    percent,
    rounded_percent,
    total,
    sum_money,
)
from larder.functions.risk import stock_status
from larder.sources.schemas import MONEY

OVERALL = "ALL"
STATES = ("alive", "at_risk", "expired")

# Unit price column for each valuation basis.
VALUE_BASES = {"cost": "cost_price", "mrp": "price_mrp"}


def stock_value(price_col: str) -> Column:
    """Return a product's inventory value using the given unit price column."""
    return col("inventory_quantity") * col(price_col)


def with_overall_row(category_totals: DataFrame) -> DataFrame:
    """Append a grand total row with category 'ALL' that sums every other column, even if the input is empty."""
    sums = [
        total(name).cast(dtype).alias(name)
        for name, dtype in category_totals.dtypes
        if name != "category"
    ]
    return category_totals.unionByName(
        category_totals.agg(lit(OVERALL).alias("category"), *sums)
    )


def current_inventory(products: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the total quantity and cost of unexpired inventory."""
    return products.filter(~is_expired(as_of)).agg(
        total("inventory_quantity").alias("inventory_qty"),
        sum_money(stock_value("cost_price")).alias("inventory_cost"),
    )


def _state_totals() -> list[Column]:
    conditions = {state: col("status") == state for state in STATES} | {
        "total": lit(True)
    }
    return [
        agg_expr
        for name, condition in conditions.items()
        for agg_expr in (
            count_if(condition).alias(f"{name}_products_count"),
            total(when(condition, col("inventory_quantity"))).alias(
                f"{name}_inventory_qty"
            ),
            sum_money(when(condition, stock_value("cost_price"))).alias(
                f"{name}_inventory_cost"
            ),
        )
    ]


def inventory_summary(enriched: DataFrame) -> DataFrame:
    """Return one row with product count, quantity and cost by status, plus totals for stock expiring within a week."""
    expires_within_week = col("days_until_expiry").between(0, 7)
    totals = enriched.withColumn("status", stock_status()).agg(
        *_state_totals(),
        count_if(expires_within_week).alias("expiring_within_week_count"),
        sum_money(when(expires_within_week, stock_value("cost_price"))).alias(
            "expiring_within_week_cost"
        ),
    )
    return totals.withColumns(
        {
            f"{state}_cost_percentage": rounded_percent(
                f"{state}_inventory_cost", "total_inventory_cost", 2
            ).cast("decimal(5,2)")
            for state in ("at_risk", "expired")
        }
    )


def summarize_inventory_by_category(enriched: DataFrame) -> DataFrame:
    """Compute product count and inventory cost by stock status for each category."""
    totals = (
        enriched.withColumn("status", stock_status())
        .groupBy("category")
        .agg(*_state_totals())
    )
    return totals.drop(*(name for name in totals.columns if name.endswith("_qty")))


def expired_by_category(products: DataFrame, as_of: date) -> DataFrame:
    """Compute expired stock value per category and valuation basis, with each category's percentage of the total."""
    valuations = [
        struct(
            lit(basis).alias("value_basis"),
            sum_money(stock_value(price_col)).alias("total_value"),
        )
        for basis, price_col in VALUE_BASES.items()
    ]
    category_totals = (
        products.filter(is_expired(as_of))
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            total("inventory_quantity").alias("total_quantity"),
            array(*valuations).alias("values"),
        )
    )
    grand_total = (
        F.sum("total_value").over(Window.partitionBy("value_basis")).cast(MONEY)
    )
    return category_totals.select("*", inline("values")).select(
        "value_basis",
        "category",
        "product_count",
        "total_quantity",
        "total_value",
        grand_total.alias("total_expired_value"),
        coalesce_zero(percent("total_value", grand_total)).alias("percentage"),
    )
