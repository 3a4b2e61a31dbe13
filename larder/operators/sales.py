"""Per-product sales metrics used by nearly every report and rule.

Purchases are aggregated to one row per product before joining to the catalog, so a best seller shuffles only
one row per task and the join keys are unique on both sides.
"""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    rint,
    when,
)

from larder.functions import risk
from larder.functions.dates import count_days_inclusive, days_until_expiry
from larder.functions.numbers import (
    to_indicator,
    mean,
    coalesce_zero,
    percent,
    safe_divide,
)
from larder.sources.schemas import MONEY, PRODUCTS_ENRICHED

# Sentinel value of `days_since_last_sale` for products with no sales.
NEVER_SOLD_DAYS = 999

COUNTER_COLUMNS = (
    "transaction_count",
    "total_quantity_sold",
    "engaged_sales",
    "first_sale_date",
    "last_sale_date",
)


def _counter_aggregates() -> list[Column]:
    return [
        count("*").alias("transaction_count"),
        F.sum("quantity").alias("total_quantity_sold"),
        count_if(col("user_engaged_with_deal") == 1).alias("engaged_sales"),
        F.min("purchase_date").alias("first_sale_date"),
        F.max("purchase_date").alias("last_sale_date"),
    ]


def sales_counters(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases into the per-product counts and dates used for sales velocity. Also supports streaming input."""
    return purchases.groupBy("product_id").agg(*_counter_aggregates())


def merge_new_counters(products: DataFrame) -> DataFrame:
    """Merge the incremental `new_<counter>` columns into each product's existing counters."""
    additive_columns = ("transaction_count", "total_quantity_sold", "engaged_sales")
    return products.withColumns(
        {
            **{
                name: coalesce_zero(name) + coalesce_zero(f"new_{name}")
                for name in additive_columns
            },
            "first_sale_date": least("first_sale_date", "new_first_sale_date"),
            "last_sale_date": greatest("last_sale_date", "new_last_sale_date"),
        }
    )


def sales_summary(purchases: DataFrame) -> DataFrame:
    """Compute `sales_counters` plus revenue, mean discount and mean engagement per product."""
    return purchases.groupBy("product_id").agg(
        *_counter_aggregates(),
        F.sum("total_price_paid").cast(MONEY).alias("sales_revenue"),
        mean("discount_percent").alias("avg_discount_given"),
        mean("user_engaged_with_deal").alias("avg_user_engagement"),
    )


@cache
def _velocity_columns(as_of: date) -> dict[str, Column]:
    units_sold = coalesce_zero("total_quantity_sold")
    days_on_market = count_days_inclusive("first_sale_date", "last_sale_date")
    return {
        "days_until_expiry": days_until_expiry(as_of),
        "current_discount": coalesce_zero("current_discount_percent"),
        "total_quantity_sold": units_sold,
        "days_on_market": days_on_market,
        "days_since_last_sale": coalesce(
            datediff(lit(as_of), "last_sale_date"), lit(NEVER_SOLD_DAYS)
        ),
        "deal_engagement_rate": coalesce_zero(
            safe_divide("engaged_sales", "transaction_count")
        ),
        "sales_velocity": coalesce_zero(safe_divide(units_sold, days_on_market)),
    }


def with_sales_velocity(products: DataFrame, as_of: date) -> DataFrame:
    """Add sales velocity and the other inputs to the risk and pricing rules. Requires the `sales_counters` columns."""
    return products.withColumns(_velocity_columns(as_of))


def with_sales(products: DataFrame, purchases: DataFrame, as_of: date) -> DataFrame:
    """Add the `sales_summary` columns and sales velocity to every product."""
    return with_sales_velocity(
        products.join(sales_summary(purchases), "product_id", "left"), as_of
    )


def with_reported_risk(products_with_velocity: DataFrame) -> DataFrame:
    """Add the dead stock risk flag and risk score used in reports."""
    risk_flag = to_indicator(risk.at_risk_reported())
    return products_with_velocity.withColumns(
        {"calculated_dead_stock_risk": risk_flag, "risk_score": risk.reported_score()}
    )


def enrich_products(
    products: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Build the catalog's reporting view: all stored columns plus sales, turnover, risk flag and risk score."""
    initial_quantity = col("initial_inventory_quantity")
    return with_reported_risk(with_sales(products, purchases, as_of)).withColumns(
        {
            "days_past_expiry": -col("days_until_expiry"),
            "actual_revenue_generated": coalesce_zero("sales_revenue"),
            "avg_discount_taken": coalesce_zero("avg_discount_given"),
            "inventory_turnover_rate": coalesce_zero(
                when(
                    initial_quantity > 0,
                    safe_divide("total_quantity_sold", initial_quantity),
                )
            ),
        }
    )


def enriched_view(enriched: DataFrame) -> DataFrame:
    """Select the columns of `enrich_products` that are published as the `products_enriched` table."""
    return enriched.select(*PRODUCTS_ENRICHED)


def counters_from_enriched(enriched: DataFrame) -> DataFrame:
    """Reconstruct `sales_counters` from a published `products_enriched` table without scanning purchases."""
    engaged_sales = rint(col("deal_engagement_rate") * col("transaction_count")).cast(
        "bigint"
    )
    return enriched.withColumn("engaged_sales", engaged_sales).select(
        "product_id", *COUNTER_COLUMNS
    )


def with_sales_features(
    products: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Add the shelf-life and sales features used by the models to every product."""
    shelf_life = datediff("expiry_date", "packaging_date")
    return with_sales(products, purchases, as_of).withColumns(
        {
            "total_shelf_life": shelf_life,
            "shelf_life_remaining_pct": percent("days_until_expiry", shelf_life),
            "number_of_sales": coalesce_zero("transaction_count"),
            "avg_quantity_per_sale": safe_divide(
                "total_quantity_sold", "transaction_count"
            ),
        }
    )
