"""Urgency and discount rules.

Inputs not passed as arguments are read from the columns produced by `larder.operators.dead_stock.rate_catalog`.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exp,
    floor,
    greatest,
    least,
    lit,
    rint,
    when,
)

from larder.functions.numbers import safe_divide
from larder.functions.risk import expiry_score, projected_sales
from larder.sources.schemas import PERCENT

# Urgency multiplier by category. Unlisted categories default to 1.
PERISHABILITY = {
    "Dairy": 1.3,
    "Meat": 1.3,
    "Beverages": 1.1,
    "Snacks": 0.9,
    "Biscuits": 0.9,
}

# Discount caps in percent, and the step sizes for recommended discounts and markdowns.
USUAL_CEILING, URGENT_CEILING = 50, 70
DISCOUNT_STEP, MARKDOWN_STEP = 5, Decimal("2.5")

# Start and end of the personalized offer window, in days before expiry. Shoppers who have already seen
# the product are capped at MAX_REPEAT_DISCOUNT, so they have no incentive to wait.
OFFER_FIRST_DAY, OFFER_LAST_DAY = 20, 3
MAX_REPEAT_DISCOUNT = 20


def _urgency_factors() -> list[Column]:
    velocity = col("sales_velocity")
    stock = col("inventory_quantity")
    projected_units = projected_sales(col("days_until_expiry"))
    category_factors = [
        when(col("category") == name, factor) for name, factor in PERISHABILITY.items()
    ]
    surplus_ratio = least(safe_divide(stock, projected_units) - 1, lit(0.3))
    return [
        when(velocity < 0.1, 1.5).when(velocity < 0.5, 1.2),
        when(col("current_discount") == 0, 1.1).when(
            col("deal_engagement_rate") < 0.3, 1.3
        ),
        when(col("is_dead_stock_risk") == 1, 1.5),
        coalesce(*category_factors),
        when(velocity == 0, 1.3).when(stock > projected_units, 1.2 + surplus_ratio),
    ]


@cache
def urgency_score() -> Column:
    """Score how urgently a product must be sold: 0 outside its threshold, 1 on or after its expiry date.

    In between, the score increases towards expiry and is scaled by sales velocity, engagement with the current
    discount, the dead-stock flag, the category and surplus stock.
    """
    score = 1 - exp(-2 * expiry_score(col("threshold")))
    for factor in _urgency_factors():
        score = score * coalesce(factor, lit(1.0))
    return when(col("days_until_expiry") <= 0, 1.0).otherwise(least(score, lit(1.0)))


def discount_ceiling(urgency: Column) -> Column:
    """Return the maximum discount allowed for an urgency score."""
    return when(urgency > 0.8, URGENT_CEILING).otherwise(USUAL_CEILING)


def recommended_discount(urgency: Column, at_least: Column) -> Column:
    """Recommend a discount from urgency, price and sales velocity. The cap takes precedence over `at_least`."""
    price = col("price_mrp")
    velocity = col("sales_velocity")
    base_discount = (
        when(urgency >= 0.8, 50)
        .when(urgency >= 0.6, 40)
        .when(urgency >= 0.4, 30)
        .when(urgency >= 0.2, 20)
        .otherwise(10)
    )
    price_factor = (
        when(price > 400, Decimal("0.8"))
        .when(price < 100, Decimal("1.2"))
        .otherwise(Decimal(1))
    )
    velocity_factor = (
        when((velocity == 0) & (col("days_until_expiry") < 14), Decimal("1.5"))
        .when(velocity < 0.5, Decimal("1.2"))
        .otherwise(Decimal(1))
    )
    target = least(
        greatest(base_discount * price_factor * velocity_factor, at_least),
        discount_ceiling(urgency),
    )
    return (rint(target.cast("double") / DISCOUNT_STEP) * DISCOUNT_STEP).cast("int")


def reasoning(urgency: Column) -> Column:
    """Build a human-readable explanation for a recommended discount."""
    days_left = col("days_until_expiry")
    reasons = concat_ws(
        ", ",
        when(days_left <= 7, "Critical expiry window").when(
            days_left <= 14, "Approaching expiry"
        ),
        when(col("sales_velocity") < 0.5, "Low sales velocity"),
        when(col("is_dead_stock_risk") == 1, "High dead stock risk"),
        when(urgency > 0.7, "High urgency score"),
    )
    return when(reasons == "", "Standard pricing optimization").otherwise(reasons)


def apply_discount(price: Column, discount: Column) -> Column:
    """Return the exact, unrounded price after a percentage discount."""
    return price * (100 - discount.cast(PERCENT)) * Decimal("0.01")


def compute_markdown_discount(
    discount: Column, days_left: Column, threshold: Column, flagged: Column
) -> Column:
    """Compute a daily markdown: raise a flagged product's discount towards 50% by its threshold's elapsed fraction."""
    # Divide whole numbers once, so exact halves stay exact and round to the even step.
    steps = rint(
        safe_divide(
            (threshold - days_left) * (USUAL_CEILING - discount) * 100,
            threshold * MARKDOWN_STEP * 100,
        )
    )
    new_discount = least(
        discount + steps.cast("int") * MARKDOWN_STEP, lit(USUAL_CEILING)
    )
    return (
        when(flagged & (days_left > 0), greatest(new_discount, discount))
        .otherwise(discount)
        .cast(PERCENT)
    )


def minimum_discount(days_left: Column) -> Column:
    """Return the minimum discount for a product with at most 14 days until expiry, otherwise null."""
    return when(days_left <= 3, 50).when(days_left <= 7, 30).when(days_left <= 14, 20)


def offer_discount(days_left: Column, seen_before: Column) -> Column:
    """Return a personalized offer's discount, which grows quadratically towards expiry; 0 outside the offer window."""
    elapsed = (OFFER_FIRST_DAY - days_left) / (OFFER_FIRST_DAY - OFFER_LAST_DAY)
    discount = least(
        floor(USUAL_CEILING * elapsed * elapsed), when(seen_before, MAX_REPEAT_DISCOUNT)
    )
    return (
        when(days_left.between(OFFER_LAST_DAY, OFFER_FIRST_DAY), discount)
        .otherwise(0)
        .cast("int")
    )
