"""Adaptive thresholds, dead-stock risk flags and the reports derived from them."""

from __future__ import annotations

from datetime import date
from functools import cache
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from larder.functions import pricing, risk, thresholds
from larder.functions.dates import count_days_inclusive, is_expired
from larder.functions.numbers import to_indicator, mean, percent, safe_divide, sum_money
from larder.operators.ranking import best_first, number_rows, top_rows
from larder.operators.sales import sales_counters, with_sales_velocity
from larder.sources.schemas import MONEY, PERCENT
from larder.sources.scratch import materialize

MULTIPLIERS = (
    "velocity_multiplier",
    "price_multiplier",
    "discount_multiplier",
    "seasonal_multiplier",
)

# Percentage points added to a flagged product's discount within a week of expiry, and the high-risk score cutoff.
URGENT_DISCOUNT_INCREASE = 20
HIGH_RISK_SCORE = 0.7


def compute_category_thresholds(product_sales: DataFrame) -> DataFrame:
    """Compute each category's base threshold from products joined with their `sales_counters`."""
    selling_days = count_days_inclusive(
        F.min("first_sale_date"), F.max("last_sale_date")
    )
    category_stats = product_sales.groupBy("category").agg(
        F.count("*").alias("products"),
        F.sum("shelf_life_days").alias("shelf_life"),
        safe_divide(F.sum("total_quantity_sold"), selling_days).alias(
            "avg_daily_sales"
        ),
    )
    velocity_factor = thresholds.category_velocity_factor(col("avg_daily_sales"))
    return category_stats.select(
        "category",
        safe_divide("shelf_life", "products").alias("avg_shelf_life"),
        "avg_daily_sales",
        velocity_factor.cast("double").alias("velocity_factor"),
        thresholds.base_threshold(
            col("shelf_life"), col("products"), velocity_factor
        ).alias("base_threshold"),
    )


@cache
def _multiplier_columns(as_of: date, seasonal: bool) -> dict[str, Column]:
    seasonal_multiplier = thresholds.seasonal_multiplier(col("category"), as_of)
    return {
        "velocity_multiplier": thresholds.velocity_multiplier(
            safe_divide("transaction_count", "days_on_market")
        ),
        "price_multiplier": thresholds.price_multiplier(col("price_mrp")),
        "discount_multiplier": thresholds.discount_multiplier(col("current_discount")),
        "seasonal_multiplier": (
            seasonal_multiplier if seasonal else lit(thresholds.NEUTRAL_MULTIPLIER)
        ),
    }


def with_risk_flag(products: DataFrame) -> DataFrame:
    """Add `is_dead_stock_risk` to products that have sales velocity and `threshold` columns."""
    at_risk = risk.is_at_risk_adaptive(col("days_until_expiry"), col("threshold"))
    return products.withColumn("is_dead_stock_risk", to_indicator(at_risk))


def rate_by_counters(
    products: DataFrame,
    counters: DataFrame,
    as_of: date,
    seasonal: bool = True,
    only: DataFrame | None = None,
) -> DataFrame:
    """Rate products as `rate_catalog` does, using materialized `sales_counters`.

    If `only` is given, rate just that subset. Category thresholds still come from all `products`.
    """
    category_thresholds = compute_category_thresholds(
        products.join(counters, "product_id", "left")
    )
    # Safe to broadcast: the catalog has at most eleven categories.
    base_thresholds = broadcast(
        category_thresholds.select("category", "base_threshold")
    )
    product_sales = (products if only is None else only).join(
        counters, "product_id", "left"
    )
    threshold_days = prod(map(col, MULTIPLIERS), start=col("base_threshold"))
    return with_risk_flag(
        with_sales_velocity(
            product_sales.join(base_thresholds, "category", "left"), as_of
        )
        .withColumns(_multiplier_columns(as_of, seasonal))
        .withColumn(
            "threshold",
            thresholds.clamp_threshold(threshold_days, col("shelf_life_days")),
        )
    )


def rate_catalog(
    products: DataFrame, purchases: DataFrame, as_of: date, seasonal: bool = True
) -> DataFrame:
    """Add sales velocity, `MULTIPLIERS`, the adaptive `threshold` and `is_dead_stock_risk` to every product."""
    # The counters are used at both category and product level; materialize them to scan purchases only once.
    return rate_by_counters(
        products, materialize(sales_counters(purchases)), as_of, seasonal
    )


def select_threshold_factors(rated: DataFrame) -> DataFrame:
    """Select each product's threshold and the factors used to compute it."""
    return rated.select(
        "product_id",
        "base_threshold",
        *(col(name).cast("double") for name in MULTIPLIERS),
        col("threshold").alias("dynamic_threshold"),
    )


def select_risk_flags(rated: DataFrame) -> DataFrame:
    """Select each product's risk flag and its expiry score relative to its threshold."""
    return rated.select(
        "product_id",
        "category",
        "days_until_expiry",
        "sales_velocity",
        "threshold",
        "is_dead_stock_risk",
        risk.expiry_score(col("threshold")).alias("expiry_score"),
    )


def filter_live(products: DataFrame) -> DataFrame:
    """Filter to live products: those with at least one day until expiry."""
    return products.filter(col("days_until_expiry") > 0)


def filter_at_risk(rated: DataFrame) -> DataFrame:
    """Filter to live products flagged as a dead-stock risk."""
    return filter_live(rated).filter(col("is_dead_stock_risk") == 1)


def risk_scores(rated: DataFrame) -> DataFrame:
    """Return each live product's threshold and composite risk score."""
    score = risk.composite_score(col("threshold"))
    return filter_live(rated).select(
        "product_id", "threshold", score.alias("risk_score")
    )


def summarize_risk_by_category(rated: DataFrame) -> DataFrame:
    """Compute the count and percentage of live products at risk in each category."""
    counts = (
        filter_live(rated)
        .groupBy("category")
        .agg(
            F.count("*").alias("total_products"),
            F.sum("is_dead_stock_risk").alias("at_risk_products"),
        )
    )
    return counts.withColumn(
        "at_risk_pct", percent("at_risk_products", "total_products")
    )


def list_flagged_items(rated: DataFrame, category: str | None = None) -> DataFrame:
    """List flagged live products with the details staff need to act on them, optionally filtered by category."""
    items = (
        filter_at_risk(rated)
        if category is None
        else filter_at_risk(rated).filter(col("category") == category)
    )
    return items.select(
        "product_id",
        "name",
        "category",
        "expiry_date",
        "days_until_expiry",
        "price_mrp",
        "current_discount",
        "inventory_quantity",
        "threshold",
        risk.expiry_score(col("threshold")).alias("risk_score"),
    )


def get_soonest_to_expire(rated: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` flagged live products closest to expiry."""
    return top_rows(
        list_flagged_items(rated), ["days_until_expiry", "product_id"], count
    )


def list_urgent_actions(rated: DataFrame) -> DataFrame:
    """Rank flagged products expiring within a week, soonest first, and suggest a higher discount for each."""
    suggested_discount = least(
        col("current_discount") + URGENT_DISCOUNT_INCREASE, lit(pricing.USUAL_CEILING)
    )
    detail_cols = [
        "name",
        "category",
        "days_until_expiry",
        "threshold",
        "current_discount",
    ]
    urgent = (
        filter_at_risk(rated)
        .filter(col("days_until_expiry") <= 7)
        .select("product_id", *detail_cols)
    )
    ranked = number_rows(urgent, ["days_until_expiry", "product_id"])
    return ranked.select(
        "product_id",
        "rank",
        *detail_cols,
        suggested_discount.cast(PERCENT).alias("suggested_discount"),
    )


def with_fixed_rule(products_with_velocity: DataFrame) -> DataFrame:
    """Add the risk flag and score from the fixed 30-day rule to products that have sales velocity columns."""
    return products_with_velocity.withColumns(
        {
            "is_dead_stock_risk": to_indicator(risk.is_at_risk_fixed()),
            "dead_stock_risk_score": risk.composite_score(lit(risk.FIXED_THRESHOLD)),
        }
    )


def list_fixed_rule_products(
    products_with_velocity: DataFrame, within_days: int = risk.FIXED_THRESHOLD
) -> DataFrame:
    """List products flagged by the fixed rule or at most `within_days` from expiry, including expired products."""
    is_flagged_or_expiring = (col("is_dead_stock_risk") == 1) | (
        col("days_until_expiry") <= within_days
    )
    return (
        with_fixed_rule(products_with_velocity)
        .filter(is_flagged_or_expiring)
        .select(
            "product_id",
            "category",
            "days_until_expiry",
            "total_quantity_sold",
            "sales_velocity",
            "is_dead_stock_risk",
            "dead_stock_risk_score",
        )
    )


def rank_by_risk(enriched: DataFrame) -> DataFrame:
    """Rank all live products by reported risk score, adding a risk level, minimum discount and potential loss."""
    days_until_expiry = col("days_until_expiry")
    discount = greatest(
        "current_discount_percent", pricing.minimum_discount(days_until_expiry)
    )
    details = filter_live(enriched).select(
        "product_id",
        "category",
        "days_until_expiry",
        "risk_score",
        col("calculated_dead_stock_risk").alias("is_dead_stock_risk"),
        risk.level_by_days(days_until_expiry).alias("risk_level"),
        discount.cast(PERCENT).alias("recommended_discount_percent"),
        (col("inventory_quantity") * col("price_mrp"))
        .cast(MONEY)
        .alias("potential_loss"),
    )
    ranked = number_rows(
        details, best_first("risk_score", "days_until_expiry", "product_id")
    )
    return ranked.select("product_id", "rank", *details.columns[1:])


def compare_rules(rated: DataFrame) -> DataFrame:
    """Aggregate live product count and inventory cost for each combination of the six rules' flags."""
    threshold = col("threshold")
    grouped_by_flags = filter_live(rated).groupBy(
        (col("is_dead_stock_risk") == 1).alias("by_inventory"),
        risk.has_sales_shortfall(threshold).alias("by_80"),
        risk.has_sales_shortfall(threshold, risk.LENIENT_SAFE_SALES).alias("by_50"),
        risk.is_at_risk_fixed().alias("by_30_days"),
        risk.is_under_discounted().alias("by_discount"),
        risk.at_risk_reported().alias("by_view"),
    )
    return grouped_by_flags.agg(
        F.count("*").alias("product_count"),
        sum_money(col("inventory_quantity") * col("cost_price")).alias(
            "inventory_cost"
        ),
    )


def review_unexpired(
    products: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Rate unexpired products with the lenient rule, deriving thresholds only from those products and their sales."""
    rated = rate_catalog(
        products.filter(~is_expired(as_of)), purchases, as_of, seasonal=False
    )
    threshold = col("threshold")
    return rated.select(
        "product_id",
        "category",
        "days_until_expiry",
        threshold.alias("dynamic_threshold"),
        "sales_velocity",
        to_indicator(
            risk.has_sales_shortfall(threshold, risk.LENIENT_SAFE_SALES)
        ).alias("is_dead_stock_risk"),
        risk.composite_score(threshold).alias("dead_stock_risk_score"),
    )


def compute_waste_metrics(scored_products: DataFrame) -> DataFrame:
    """Compute one row of summary metrics from the output of `review_unexpired` or `with_fixed_rule`."""
    days_until_expiry = col("days_until_expiry")
    at_risk = col("is_dead_stock_risk") == 1
    return scored_products.agg(
        F.count("*").alias("total_products"),
        count_if(at_risk).alias("products_at_risk"),
        percent(count_if(at_risk), F.count("*")).alias("percentage_at_risk"),
        mean(when(at_risk, days_until_expiry)).alias("avg_days_at_risk"),
        count_if(days_until_expiry <= 7).alias("products_expiring_7_days"),
        count_if(days_until_expiry <= 30).alias("products_expiring_30_days"),
        avg("dead_stock_risk_score").alias("avg_risk_score"),
        count_if(F.round("dead_stock_risk_score", 9) > HIGH_RISK_SCORE).alias(
            "high_risk_products"
        ),
    )
