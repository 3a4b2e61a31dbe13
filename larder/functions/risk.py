"""Dead-stock rules and scores.

These read the stored product columns and those added by `larder.operators.sales.with_sales_velocity`. A product
on or past its expiry date has no further sales, so every rule based on projected sales flags it.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from larder.functions.numbers import clamp, holds, coalesce_zero, safe_divide

# Warning period in days for rules that do not use a per-product threshold.
FIXED_THRESHOLD = 30

# Minimum projected unit sales before expiry to avoid being flagged, under the default and lenient rules.
SAFE_SALES = 80
LENIENT_SAFE_SALES = 50

# Minimum risk score for each alert level.
LEVEL_SCORES = {"CRITICAL": 0.75, "HIGH": 0.5, "MEDIUM": 0.25, "LOW": 0.0}


def projected_sales(days: Column) -> Column:
    """Project unit sales over `days`. Uses a single division so comparisons with whole units are exact."""
    return coalesce_zero(
        safe_divide(col("total_quantity_sold") * days, "days_on_market")
    )


def has_sales_shortfall(threshold: Column | int, min_sales: int = SAFE_SALES) -> Column:
    """Flag products within the threshold that are projected to sell fewer than `min_sales` units."""
    days_left = col("days_until_expiry")
    return holds((days_left <= threshold) & (projected_sales(days_left) < min_sales))


def is_at_risk_adaptive(days_left: Column, threshold: Column) -> Column:
    """Flag products for pricing: within the threshold, with projected sales below `SAFE_SALES` or half the stock."""
    min_sales = greatest(lit(SAFE_SALES), col("inventory_quantity") / 2)
    return holds((days_left <= threshold) & (projected_sales(days_left) < min_sales))


def is_at_risk_fixed() -> Column:
    """Flag products for campaigns: under 30 days until expiry, with projected sales below `SAFE_SALES`."""
    return has_sales_shortfall(FIXED_THRESHOLD - 1)


def is_under_discounted() -> Column:
    """Flag products with at most 7 days until expiry and a discount below 30%. Requires no sales history."""
    return holds(
        (col("days_until_expiry") <= 7) & (col("current_discount_percent") < 30)
    )


@cache
def at_risk_reported() -> Column:
    """Flag products for reports: under-discounted, slow-moving with at most 14 days left, or overstocked and unsold."""
    is_slow_moving = (col("days_until_expiry") <= 14) & (col("sales_velocity") < 0.5)
    is_unsold_overstock = col("last_sale_date").isNull() & (
        col("inventory_quantity") > 100
    )
    return holds(is_under_discounted() | is_slow_moving | is_unsold_overstock)


def stock_status() -> Column:
    """Classify a product as 'expired', 'at_risk' or 'alive'."""
    is_expired = col("days_until_expiry") < 0
    return (
        when(is_expired, "expired")
        .when(at_risk_reported(), "at_risk")
        .otherwise("alive")
    )


def expiry_score(threshold: Column) -> Column:
    """Return the elapsed fraction of the warning period, from 0 to 1, or 0 if the threshold is zero or null."""
    return clamp(safe_divide(threshold - col("days_until_expiry"), threshold), 0.0, 1.0)


def composite_score(threshold: Column) -> Column:
    """Combine expiry proximity, low sales velocity and time since the last sale, weighted 5:3:2."""
    velocity_risk = 1 - least(col("sales_velocity") / 5, lit(1.0))
    inactivity_risk = least(col("days_since_last_sale") / 30, lit(1.0))
    return 0.5 * expiry_score(threshold) + 0.3 * velocity_risk + 0.2 * inactivity_risk


@cache
def reported_score() -> Column:
    """Return the tiered risk score used to sort reports and alerts."""
    days_left = col("days_until_expiry")
    return (
        when(days_left < 0, 1.0)
        .when(days_left <= 3, 0.9)
        .when(days_left <= 7, 0.7)
        .when(days_left <= 14, 0.5)
        .when((days_left <= FIXED_THRESHOLD) & (col("sales_velocity") < 0.1), 0.4)
        .otherwise(expiry_score(lit(FIXED_THRESHOLD)))
    )


def level_by_days(days_left: Column) -> Column:
    """Map days until expiry to an alert level."""
    return (
        when(days_left <= 3, "CRITICAL")
        .when(days_left <= 7, "HIGH")
        .when(days_left <= 14, "MEDIUM")
        .otherwise("LOW")
    )


def level_by_score(score: Column) -> Column:
    """Map a risk score to the highest alert level whose minimum it meets."""
    return coalesce(
        *(when(score >= min_score, level) for level, min_score in LEVEL_SCORES.items())
    )
