"""Dynamic prices and markdowns for a catalog rated by `larder.operators.dead_stock.rate_catalog`."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    try_element_at,
    when,
)

from larder.functions import pricing, risk, thresholds
from larder.functions.dates import days_until_expiry, is_live
from larder.functions.numbers import coalesce_zero
from larder.operators.dead_stock import filter_live, rate_catalog, with_risk_flag
from larder.operators.joins import skew_join
from larder.operators.ranking import best_first, top_rows
from larder.sources.schemas import MONEY, PERCENT

PRICE_COLUMNS = (
    "urgency_score",
    "current_discount",
    "recommended_discount",
    "discount_increase",
    "current_price",
    "recommended_price",
    "potential_savings",
    "reasoning",
)
OFFER_COLUMNS = tuple(
    name for name in PRICE_COLUMNS if name not in ("discount_increase", "current_price")
)

# Thresholds above which a product is high urgency and a category (by mean urgency) needs attention.
HIGH_URGENCY, ATTENTION_URGENCY = 0.5, 0.4

# Default minimum urgency and row limit for reported price changes.
MIN_URGENCY, URGENT_CHANGES = 0.3, 20

_MARKDOWN_DAY_SCHEMA = f"struct<as_of:date,days_until_expiry:int,threshold:int,old_discount:{PERCENT},new_discount:{PERCENT}>"


@cache
def _pricing_steps() -> list[dict[str, Column]]:
    urgency = col("urgency_score")
    price = col("price_mrp")
    current = col("current_discount")
    recommended = col("recommended_discount")
    return [
        {"urgency_score": pricing.urgency_score()},
        {
            "recommended_discount": pricing.recommended_discount(
                urgency, at_least=current
            )
        },
        {
            "discount_increase": (recommended - current).cast(PERCENT),
            "current_price": pricing.apply_discount(price, current).cast("double"),
            "recommended_price": pricing.apply_discount(price, recommended).cast(
                "double"
            ),
            "potential_savings": (price * (recommended - current)).cast("double") / 100,
            "reasoning": pricing.reasoning(urgency),
        },
    ]


def with_prices(rated: DataFrame) -> DataFrame:
    """Add `PRICE_COLUMNS`: urgency, recommended discount, current and recommended prices, and reasoning."""
    for columns in _pricing_steps():
        rated = rated.withColumns(columns)
    return rated


def price_catalog(products: DataFrame, purchases: DataFrame, as_of: date) -> DataFrame:
    """Return every product with its sales velocity, threshold, risk flag and dynamic price."""
    return with_prices(rate_catalog(products, purchases, as_of))


def with_calendar_urgency(products: DataFrame, peak: float = 1.0) -> DataFrame:
    """Add a simplified `urgency_score` for the recommenders, rising linearly to `peak` over the 30 days before expiry."""
    return products.withColumn(
        "urgency_score", peak * risk.expiry_score(lit(risk.FIXED_THRESHOLD))
    )


def estimate_prices(rated: DataFrame, period_days: int = 30) -> DataFrame:
    """Estimate prices, approximating sales velocity as transaction count / `period_days` regardless of sale dates."""
    transaction_count = coalesce_zero("transaction_count")
    estimated = rated.withColumns(
        {
            "total_quantity_sold": transaction_count,
            "days_on_market": lit(period_days),
            "sales_velocity": transaction_count / period_days,
        }
    )
    priced = with_prices(with_risk_flag(estimated))
    return priced.select(
        "product_id", "name", "days_until_expiry", "is_dead_stock_risk", *PRICE_COLUMNS
    )


def attach_prices(df: DataFrame, priced: DataFrame) -> DataFrame:
    """Join prices on `product_id` as a `dynamic_pricing` struct, which is null for unmatched products."""
    price_structs = priced.select(
        "product_id", struct(*PRICE_COLUMNS).alias("dynamic_pricing")
    )
    return skew_join(df, price_structs, "product_id", "left").select(
        *df.columns, "dynamic_pricing"
    )


def get_most_urgent(
    priced: DataFrame,
    min_urgency: float = MIN_URGENCY,
    limit: int = URGENT_CHANGES,
    max_days: int = 60,
) -> DataFrame:
    """Return the most urgent price changes among live products."""
    expiring = filter_live(priced).filter(col("days_until_expiry") <= max_days)
    details = expiring.select(
        "product_id", "name", "category", "days_until_expiry", *OFFER_COLUMNS
    )
    # Filtering after the limit gives the same rows and evaluates each product's urgency only once.
    ranked = top_rows(details, best_first("urgency_score", "product_id"), limit)
    return ranked.filter(col("urgency_score") >= min_urgency).select(
        "rank", *details.columns
    )


def compute_category_urgency(priced: DataFrame) -> DataFrame:
    """Compute the mean urgency of live products per category and flag categories that need attention."""
    categories = (
        filter_live(priced)
        .groupBy("category")
        .agg(
            count("*").alias("total_products"),
            avg("urgency_score").alias("avg_urgency"),
            count_if(col("urgency_score") > HIGH_URGENCY).alias("high_urgency_count"),
        )
    )
    return categories.withColumn(
        "needs_attention", col("avg_urgency") > ATTENTION_URGENCY
    )


def build_alerts(
    priced: DataFrame, min_level: str = "HIGH", category: str | None = None
) -> DataFrame:
    """Return live products at or above a risk level, with their potential loss and recommended price."""
    if min_level not in risk.LEVEL_SCORES:
        raise ValueError(
            f"min_level must be one of {', '.join(risk.LEVEL_SCORES)}, not {min_level!r}"
        )
    scored = filter_live(priced).withColumn("risk_score", risk.reported_score())
    if category is not None:
        scored = scored.filter(col("category") == category)
    return scored.filter(col("risk_score") >= risk.LEVEL_SCORES[min_level]).select(
        "product_id",
        "category",
        "days_until_expiry",
        "risk_score",
        risk.level_by_score(col("risk_score")).alias("risk_level"),
        (col("inventory_quantity") * col("price_mrp"))
        .cast(MONEY)
        .alias("potential_loss"),
        "urgency_score",
        "recommended_discount",
        "recommended_price",
        "reasoning",
    )


def with_markdown(rated: DataFrame) -> DataFrame:
    """Add one day's markdown as `old_discount`, `new_discount` and `changed`."""
    old_discount = col("current_discount")
    is_at_risk = col("is_dead_stock_risk") == 1
    new_discount = pricing.compute_markdown_discount(
        old_discount, col("days_until_expiry"), col("threshold"), is_at_risk
    )
    markdowns = rated.withColumns(
        {"old_discount": old_discount, "new_discount": new_discount}
    )
    return markdowns.withColumn("changed", col("new_discount") != col("old_discount"))


def apply_markdown(markdowns: DataFrame) -> DataFrame:
    """Set the current discount to `new_discount` for changed products; the rest keep their stored discount."""
    discount = when(col("changed"), col("new_discount")).otherwise(
        col("current_discount_percent")
    )
    return markdowns.withColumns(
        {
            "current_discount_percent": discount,
            "current_discount": coalesce_zero(discount),
        }
    )


def _add_markdown_day(earlier: Column, day: Column) -> Column:
    old_discount = coalesce(
        try_element_at(earlier, lit(-1))["new_discount"], "current_discount"
    )
    days_left = days_until_expiry(day)
    static_threshold = (
        col("base_threshold") * col("velocity_multiplier") * col("price_multiplier")
    )
    adjusted_threshold = (
        static_threshold
        * thresholds.discount_multiplier(old_discount)
        * thresholds.seasonal_multiplier(col("category"), day)
    )

    def build_markdown(threshold: Column) -> Column:
        new_discount = pricing.compute_markdown_discount(
            old_discount,
            days_left,
            threshold,
            risk.is_at_risk_adaptive(days_left, threshold),
        )
        return struct(day, days_left, threshold, old_discount, new_discount).cast(
            _MARKDOWN_DAY_SCHEMA
        )

    daily_threshold = array(
        thresholds.clamp_threshold(adjusted_threshold, col("shelf_life_days"))
    )
    return concat(earlier, transform(daily_threshold, build_markdown))


def simulate_daily_markdowns(
    rated: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Simulate consecutive daily markdowns, returning one row per product and day with a discount increase.

    Each day depends only on the same product's discount from the previous day, so the days are folded with
    an array aggregate within each row and no shuffle is needed.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    end_date = start_date + timedelta(days - 1)
    candidates = rated.filter(
        is_live(start_date) & (days_until_expiry(end_date) <= thresholds.MAX_DAYS)
    )
    dates = sequence(lit(start_date), lit(end_date))
    markdowns = aggregate(
        dates, array().cast(f"array<{_MARKDOWN_DAY_SCHEMA}>"), _add_markdown_day
    )
    return candidates.select("product_id", inline(markdowns)).filter(
        col("new_discount") > col("old_discount")
    )


def compute_view_discounts(
    feedback_events: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the offer discount for each product view. Repeat views by the same shopper get a lower discount."""
    key_columns = ["user_id", "product_id"]
    events = feedback_events.filter(col("feedback_type") == "view").dropna(
        subset=key_columns
    )
    # Find each user-product pair's first view by aggregating and joining back on event_id, to avoid a per-pair sort.
    first_views = events.groupBy(*key_columns).agg(
        F.min(struct("event_time", "event_id")).alias("first")
    )
    views = events.select(
        "event_id", *key_columns, to_date("event_time").alias("day")
    ).distinct()
    views = views.join(
        first_views.select("first.event_id", lit(True).alias("is_first")),
        "event_id",
        "left",
    )
    days_left = datediff("expiry_date", "day")
    seen_before = col("is_first").isNull()
    return skew_join(
        views, products.select("product_id", "expiry_date"), "product_id"
    ).select(
        "event_id",
        *key_columns,
        days_left.alias("days_to_expiry"),
        seen_before.alias("seen_before"),
        pricing.offer_discount(days_left, seen_before).alias("discount"),
    )
