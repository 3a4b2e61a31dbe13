"""Shopper purchase behaviour: profiles, preferences, product popularity and the interaction matrix.

Aggregations use a map-side combine, so a hot key such as a kiosk account or a best seller adds at most one row per
task and key to a shuffle. Only the category totals shuffle raw sales first, salting the shopper key to avoid skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile,
    pmod,
    sort_array,
    struct,
    to_date,
    when,
    xxhash64,
)

from larder.functions.lists import normalize_allergens
from larder.functions.numbers import (
    to_indicator,
    holds,
    mean,
    coalesce_zero,
    safe_divide,
)
from larder.operators.joins import skew_join
from larder.operators.profiling import QUARTILES
from larder.operators.ranking import top_per_group, top_rows
from larder.parallel import TASK_ROWS, partition_count_for_rows
from larder.sources.schemas import DIETS, MONEY

# Interaction strength added by a 100% deal engagement rate, expressed in units purchased.
ENGAGEMENT_WEIGHT = 0.5

# HLL sketches with 2^13 registers estimate distinct buyers to about 1%, and stay small at low cardinality.
_SKETCH_BITS = 13

# Salt buckets per shopper. The salt is derived from the product, so distinct product counts sum across buckets.
_SALT_BUCKETS = 256


def build_shopper_directory(shoppers: DataFrame) -> DataFrame:
    """Return each shopper with a display name and the normalized attributes that determine their offers."""
    return shoppers.select(
        "user_id",
        concat(lit("User "), "user_id").alias("name"),
        "diet_type",
        normalize_allergens("allergies").alias("allergies"),
        holds(col("prefers_discount")).alias("prefers_discount"),
    )


def _aggregate_by_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    num_partitions = partition_count_for_rows(purchases.sparkSession, purchases.count())
    categories = products.select("product_id", "category")
    if categories.count() > TASK_ROWS:
        # A sort-merge join would buffer and sort all of a task's sales. A shuffle hash join streams them
        # against the task's partition of the catalog.
        categories = categories.hint("shuffle_hash")
    sales = skew_join(purchases, categories, "product_id", "left")
    salted = sales.withColumn(
        "lane", pmod(xxhash64("product_id"), _SALT_BUCKETS)
    ).repartition(num_partitions, "user_id", "lane")
    partial_totals = salted.groupBy("user_id", "lane", "category").agg(
        F.count("*").alias("purchase_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_price_paid").cast(MONEY).alias("category_spend"),
        count_distinct("product_id").alias("products"),
        F.sum("discount_percent").alias("discount_sum"),
        F.count("discount_percent").alias("discount_count"),
        count_if(col("user_engaged_with_deal") == 1).alias("deals"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    )
    sum_cols = (
        "purchase_count",
        "total_quantity",
        "products",
        "discount_sum",
        "discount_count",
        "deals",
    )
    return (
        partial_totals.repartition(num_partitions, "user_id")
        .groupBy("user_id", "category")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.sum("category_spend").cast(MONEY).alias("category_spend"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def compute_category_preferences(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute purchase count, quantity and spend for each shopper in each category they bought from."""
    totals = _aggregate_by_category(purchases, products).dropna(subset="category")
    return totals.select(
        "user_id", "category", "purchase_count", "total_quantity", "category_spend"
    )


def compute_purchase_patterns(
    shoppers: DataFrame, purchases: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Compute each shopper's purchase volume, spend, deal engagement, recency, frequency and top category."""
    total_purchases = F.sum("purchase_count")
    as_of_date = lit(as_of)
    has_category = col("category").isNotNull()
    buyer_metrics = (
        _aggregate_by_category(purchases, products)
        .groupBy("user_id")
        .agg(
            total_purchases.alias("total_purchases"),
            F.sum("products").alias("unique_products_purchased"),
            F.count("category").alias("categories_purchased"),
            F.sum("category_spend").cast(MONEY).alias("total_spent"),
            safe_divide(F.sum("category_spend"), total_purchases).alias(
                "avg_order_value"
            ),
            safe_divide(F.sum("discount_sum"), F.sum("discount_count")).alias(
                "avg_discount_taken"
            ),
            safe_divide(F.sum("deals"), total_purchases).alias("deal_engagement_rate"),
            F.max("last_date").alias("last_purchase_date"),
            datediff(as_of_date, F.max("last_date")).alias("days_since_last_purchase"),
            safe_divide(
                total_purchases * 30, datediff(as_of_date, F.min("first_date"))
            ).alias("purchase_frequency_per_month"),
            F.min(when(has_category, struct(-col("purchase_count"), "category")))[
                "category"
            ].alias("top_category"),
            sort_array(
                collect_list(when(has_category, struct("category", "purchase_count")))
            ).alias("category_distribution"),
        )
    )
    zero_fill_cols = (
        "total_purchases",
        "unique_products_purchased",
        "categories_purchased",
        "deal_engagement_rate",
        "purchase_frequency_per_month",
    )
    has_no_purchases = col("last_purchase_date").isNull()
    zero_fill_exprs = {
        name: when(has_no_purchases, 0).otherwise(col(name)) for name in zero_fill_cols
    }
    return (
        shoppers.select("user_id")
        .join(buyer_metrics, "user_id", "left")
        .withColumns(zero_fill_exprs)
    )


def _aggregate_activity(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("user_id").agg(
        F.count("*").alias("purchase_count"), F.sum("quantity").alias("total_quantity")
    )


def get_most_active_shoppers(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` shoppers by number of purchases."""
    activity = _aggregate_activity(purchases)
    return top_rows(activity, [desc("purchase_count"), "user_id"], count).select(
        "rank", *activity.columns
    )


def compute_quantity_quartiles(purchases: DataFrame) -> DataFrame:
    """Return one row with the exact quartiles and maximum of the total quantity per buyer."""
    # Exact quantiles need every distinct value in one task. There are at most sqrt(2 * total units) distinct totals.
    histogram = _aggregate_activity(purchases).groupBy("total_quantity").count()
    quartiles = percentile("total_quantity", QUARTILES, col("count"))
    return histogram.agg(
        coalesce_zero(F.sum("count")).alias("buyers"),
        *(quartiles[i].alias(f"q{i + 1}") for i in range(len(QUARTILES))),
        F.max("total_quantity").alias("max_quantity"),
    )


def build_diet_matrix(purchases: DataFrame) -> DataFrame:
    """Cross-tabulate sales by shopper diet and product diet, as recorded at the time of purchase."""
    product_diet = col("product_diet_type")
    return purchases.groupBy("user_diet_type").agg(
        *(
            count_if(product_diet == diet).alias(diet.replace("-", "_"))
            for diet in DIETS
        ),
        count_if(~holds(product_diet.isin(*DIETS))).alias("other_diet"),
    )


def compute_product_popularity(purchases: DataFrame, exact: bool = True) -> DataFrame:
    """Count units, purchases and distinct buyers per sold product. `exact=False` estimates buyers to save a shuffle."""
    approx_buyers = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS)
    )
    unique_buyers = (
        count_distinct("user_id") if exact else least(approx_buyers, F.count("*"))
    )
    return purchases.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.count("*").alias("purchase_count"),
        unique_buyers.alias("unique_buyers"),
    )


def build_interaction_matrix(interactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the sparse shopper-by-product matrix: one row per pair with its `strength` and any extra aggregates."""
    pairs = interactions.groupBy("user_id", "product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        mean("quantity").alias("mean_quantity"),
        coalesce_zero(mean("user_engaged_with_deal")).alias("engagement"),
        *extra_aggs,
    )
    return pairs.withColumn(
        "strength", col("total_quantity") + ENGAGEMENT_WEIGHT * col("engagement")
    )


def build_purchase_history(purchases: DataFrame) -> DataFrame:
    """Build the interaction matrix with each pair's `first_purchase_date`.

    This is all the sales data the recommenders need. Materializing it once per job saves each recommender a scan
    and a shuffle of the purchases.
    """
    return build_interaction_matrix(
        purchases, F.min("purchase_date").alias("first_purchase_date")
    )


def get_recent_products(history: DataFrame, count: int = 3) -> DataFrame:
    """Return each shopper's latest products by first purchase date, given the output of `build_purchase_history`."""
    recent = top_per_group(
        history, ["user_id"], [desc("first_purchase_date"), "product_id"], count
    )
    return recent.select("user_id", "rank", "product_id", "first_purchase_date")


def feedback_to_interactions(events: DataFrame) -> DataFrame:
    """Convert feedback events to purchase-like interactions, dropping those with a null shopper or product ID."""
    feedback_type = col("feedback_type")
    return events.dropna(subset=["user_id", "product_id"]).select(
        "event_id",
        "user_id",
        "product_id",
        to_date("event_time").alias("purchase_date"),
        to_indicator(feedback_type == "purchase").alias("quantity"),
        to_indicator(feedback_type.isin("click", "view")).alias(
            "user_engaged_with_deal"
        ),
        when(col("rating") != 0, col("rating")).alias("rating"),
    )
