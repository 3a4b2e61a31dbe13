"""Arithmetic helpers with consistent handling of nulls, division by zero and ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from larder.sources.schemas import MONEY

# Scores equal to nine decimal places are treated as ties, so floating-point summation order never affects ranking.
SCORE_SCALE = 1e9
SCORE_TOLERANCE = 2 / SCORE_SCALE


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the column's data type."""
    return coalesce(value, lit(0).cast("tinyint"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if the denominator is zero."""
    return safe_divide(_to_column(numerator) * 100, denominator)


def rounded_percent(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return the exact percentage rounded half away from zero, or 0 if the denominator is not positive."""
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    # Use integer division: decimal division already rounds, and double rounding can push up a value just below a half.
    unscaled = call_function(
        "div", F.abs(numerator) * (200 * 10**scale) + denominator, denominator * 2
    )
    signed = when(
        denominator > 0, when(numerator < 0, -unscaled).otherwise(unscaled)
    ).otherwise(0)
    return (signed.cast("decimal(20,0)") / 10**scale).cast(f"decimal(20,{scale})")


def total(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Return the exact sum of a group's monetary amounts, or 0 if it has no non-null values."""
    return total(value).cast(MONEY)


def mean(value: Column | str) -> Column:
    """Return the mean of a group as a double. Spark's built-in mean rounds decimals to a few places."""
    return safe_divide(F.sum(value), count(value))


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to a range. Null maps to the lower bound."""
    return least(greatest(value, lit(low)), lit(high))


def score_sort_key(score: Column | str) -> Column:
    """Scale and round a score for use as a sort key."""
    return rint(_to_column(score) * SCORE_SCALE)
