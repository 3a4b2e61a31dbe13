"""Risk thresholds: the number of days before expiry at which a product can be flagged as at risk.

The factors are decimals because multiplying doubles can land just below a whole number and lose a day when floored.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, greatest, least, lit, when

# A category's base threshold as a fraction of its mean shelf life, before adjusting for sales velocity.
SHELF_LIFE_FRACTION = Decimal("0.2")

# Bounds on a product's threshold, in days and as fractions of its shelf life. The upper bounds take precedence.
MIN_DAYS, MIN_SHARE = 3, Decimal("0.05")
MAX_DAYS, MAX_SHARE = 60, Decimal("0.4")

NEUTRAL_MULTIPLIER = Decimal("1.0")


def category_velocity_factor(units_per_day: Column) -> Column:
    """Return a factor that lowers the threshold for fast-moving categories and raises it for slow or unsold ones."""
    return (
        when(units_per_day > 10, Decimal("0.7"))
        .when(units_per_day > 5, NEUTRAL_MULTIPLIER)
        .otherwise(Decimal("1.3"))
    )


def base_threshold(
    total_shelf_life: Column, product_count: Column, velocity_factor: Column
) -> Column:
    """Compute a category's base threshold in whole days."""
    return call_function(
        "div", total_shelf_life * SHELF_LIFE_FRACTION * velocity_factor, product_count
    ).cast("int")


def velocity_multiplier(sales_per_day: Column) -> Column:
    """Return a factor that raises the threshold as sales velocity falls. Null input means the product never sold."""
    return (
        when(sales_per_day.isNull(), Decimal("2.0"))
        .when(sales_per_day > 2, Decimal("0.5"))
        .when(sales_per_day > 1, Decimal("0.7"))
        .when(sales_per_day > 0.5, NEUTRAL_MULTIPLIER)
        .otherwise(Decimal("1.5"))
    )


def price_multiplier(price: Column) -> Column:
    """Return a factor that raises the threshold with price, since expensive products take longer to sell through."""
    return (
        when(price > 300, Decimal("1.2"))
        .when(price < 100, Decimal("0.8"))
        .otherwise(NEUTRAL_MULTIPLIER)
    )


def discount_multiplier(discount: Column) -> Column:
    """Return a factor that lowers the threshold for products that are already discounted."""
    return (
        when(discount > 30, Decimal("0.7"))
        .when(discount > 0, Decimal("0.9"))
        .otherwise(NEUTRAL_MULTIPLIER)
    )


def seasonal_multiplier(category: Column, as_of: date | Column) -> Column:
    """Return a factor that lowers the threshold in peak season: summer for beverages, December-January for snacks."""
    month = F.month(lit(as_of))
    return (
        when((category == "Beverages") & month.isin(6, 7, 8), Decimal("0.8"))
        .when((category == "Snacks") & month.isin(12, 1), Decimal("0.9"))
        .otherwise(NEUTRAL_MULTIPLIER)
    )


def clamp_threshold(threshold: Column, shelf_life: Column) -> Column:
    """Clamp the adjusted threshold to its bounds and round down to whole days."""
    lower_bounded = greatest(
        floor(threshold), lit(MIN_DAYS), floor(shelf_life * MIN_SHARE)
    )
    return least(lower_bounded, lit(MAX_DAYS), floor(shelf_life * MAX_SHARE)).cast(
        "int"
    )
