"""Diet and allergy matching between all shoppers and all products, without a cross join.

A product's `tags` hold its allergens and diet. A shopper's `avoided` tags hold their allergies and the diets less
restrictive than their own. A product is compatible with a shopper if the two arrays are disjoint. Both sides are
deduplicated to their distinct tag arrays before matching.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    get,
    lit,
    lower,
    trim,
    when,
)

from larder.functions.dates import is_live
from larder.functions.diet import (
    DIET_TAGS,
    UNRESTRICTED_LEVEL,
    build_avoided_tags,
    get_allowed_categories,
    diet_level,
    build_product_tags,
)
from larder.functions.lists import normalize_allergens, deduplicate_entries
from larder.functions.numbers import coalesce_zero
from larder.operators.disjoint import compute_disjoint_totals
from larder.operators.joins import skew_join
from larder.parallel import run_concurrently
from larder.sources.schemas import CATEGORIES, STRING_ARRAY
from larder.sources.scratch import materialize

# Maximum number of allergens common to shoppers and products to inline in the query plan.
_MAX_SHARED_ALLERGENS = 1000


@dataclass(frozen=True)
class SafetyTagger:
    """Adds diet and allergen tags to shoppers and products, optionally dropping irrelevant allergens."""

    relevant_allergens: list[str] | None = None

    @classmethod
    def between(cls, shoppers: DataFrame, products: DataFrame) -> SafetyTagger:
        """Build a tagger that ignores allergens found on only one side, so free text does not inflate cardinality."""
        shopper_allergies, product_allergens = (
            df.select(explode(name).alias("entry"))
            .dropna()
            .select(lower(trim("entry")))
            .distinct()
            for df, name in ((shoppers, "allergies"), (products, "allergens"))
        )
        shared = [
            row[0]
            for row in shopper_allergies.intersect(product_allergens)
            .limit(_MAX_SHARED_ALLERGENS + 1)
            .collect()
        ]
        return cls(sorted(shared) if len(shared) <= _MAX_SHARED_ALLERGENS else None)

    def with_avoided(
        self, shoppers: DataFrame, level: Column | None = None
    ) -> DataFrame:
        """Add each shopper's `avoided` tags. If given, `level` overrides the shopper's own diet level."""
        level = diet_level("diet_type") if level is None else level
        return shoppers.withColumn(
            "avoided", build_avoided_tags(self._tidy("allergies"), level)
        )

    def with_tags(self, products: DataFrame) -> DataFrame:
        """Add each product's tags."""
        return products.withColumn(
            "tags", build_product_tags(self._tidy("allergens"), diet_level("diet_type"))
        )

    def _tidy(self, column_name: str) -> Column:
        if self.relevant_allergens is None:
            return normalize_allergens(column_name)
        return array_intersect(
            normalize_allergens(column_name),
            lit(self.relevant_allergens).cast(STRING_ARRAY),
        )


def is_suitable() -> Column:
    """Return a predicate that is true when the product's `tags` and the shopper's `avoided` tags do not overlap."""
    return ~arrays_overlap("tags", "avoided")


def diet_tag_column() -> Column:
    """Return the product's diet tag, the last element of `tags`."""
    return element_at("tags", -1)


def join_compatible_pairs(shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Join shoppers (with `avoided`) to compatible products (with `tags`). One side must be small and broadcast."""
    shopper_diets = shoppers.withColumn(
        "_diet", explode(array_except(lit(DIET_TAGS), "avoided"))
    )
    return (
        shopper_diets.join(products.withColumn("_diet", diet_tag_column()), "_diet")
        .filter(is_suitable())
        .drop("_diet")
    )


def _with_compatible_aggregates(
    left: DataFrame, right: DataFrame, *aggregates: Column
) -> DataFrame:
    """For each `left` row, aggregate the `right` rows with disjoint `tags`. The aggregates must be additive."""
    distinct_tags, totals_by_tags = run_concurrently(
        left.sparkSession,
        partial(materialize, left.select("tags").distinct()),
        partial(materialize, right.groupBy("tags").agg(*aggregates)),
    )
    return skew_join(
        left, compute_disjoint_totals(distinct_tags, totals_by_tags), "tags", "left"
    ).fillna(0, totals_by_tags.columns[1:])


def compatible_counts(
    shoppers: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Count per shopper the diet-compatible products, those also allergen-safe, and those also live."""
    tagger = SafetyTagger.between(shoppers, products)
    level = diet_level("diet_type")
    shopper_counts = _with_compatible_aggregates(
        tagger.with_avoided(shoppers).withColumnRenamed("avoided", "tags"),
        tagger.with_tags(products),
        count("*").alias("suitable_count"),
        count_if(is_live(as_of)).alias("suitable_live_count"),
    )
    cumulative_counts = products.agg(
        array(*(count_if(level <= limit) for limit in range(UNRESTRICTED_LEVEL + 1)))
    ).scalar()
    diet_ok_count = get(cumulative_counts, level).alias("diet_ok_count")
    return shopper_counts.select(
        "user_id", diet_ok_count, "suitable_count", "suitable_live_count"
    )


def audience_sizes(
    shoppers: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count compatible shoppers per product, and how many of them prefer its category, prefer discounts or bought it."""
    products = materialize(
        products.select("product_id", "category", "diet_type", "allergens")
    )
    tagger = SafetyTagger.between(shoppers, products)
    shoppers = tagger.with_avoided(shoppers)
    products = tagger.with_tags(products)
    audiences = _with_compatible_aggregates(
        products,
        shoppers.withColumnRenamed("avoided", "tags"),
        count("*").alias("suitable_shoppers"),
        count_if("prefers_discount").alias("deal_seekers"),
        *(
            count_if(array_contains("preferred_categories", name)).alias(f"{name}_fans")
            for name in CATEGORIES
        ),
    )
    category_fans = coalesce(
        *(when(col("category") == name, col(f"{name}_fans")) for name in CATEGORIES)
    )

    tagged_purchases = skew_join(
        purchases.select("user_id", "product_id"),
        products.select("product_id", "tags"),
        "product_id",
    )
    buyer_counts = (
        skew_join(tagged_purchases, shoppers.select("user_id", "avoided"), "user_id")
        .filter(is_suitable())
        .groupBy("product_id")
        .agg(count_distinct("user_id").alias("past_buyers"))
    )
    return audiences.join(buyer_counts, "product_id", "left").select(
        "product_id",
        "category",
        "suitable_shoppers",
        coalesce_zero(category_fans).alias("category_fans"),
        "deal_seekers",
        coalesce_zero("past_buyers").alias("past_buyers"),
    )


def unsafe_purchases(
    purchases: DataFrame, shoppers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return purchases where the product violates the shopper's diet or contains one of their allergens."""
    level = diet_level("diet_type")
    restrictions = shoppers.select(
        "user_id",
        level.alias("diet_limit"),
        normalize_allergens("allergies").alias("allergies"),
    )
    product_attributes = products.select(
        "product_id",
        level.alias("diet_level"),
        normalize_allergens("allergens").alias("allergens"),
    )
    diet_conflict = col("diet_level") > col("diet_limit")
    sales = skew_join(
        skew_join(purchases, restrictions, "user_id"), product_attributes, "product_id"
    )
    return sales.filter(
        diet_conflict | arrays_overlap("allergies", "allergens")
    ).select(
        "transaction_id",
        "user_id",
        "product_id",
        diet_conflict.alias("diet_conflict"),
        array_intersect("allergies", "allergens").alias("shared_allergens"),
    )


def allowed_categories(shoppers: DataFrame) -> DataFrame:
    """Return the categories each shopper's diet allows, and split their preferences into allowed and disallowed."""
    allowed = get_allowed_categories(col("diet_type"))
    preferred = deduplicate_entries("preferred_categories")
    return shoppers.select(
        "user_id",
        "diet_type",
        allowed.alias("allowed_categories"),
        array_intersect(preferred, allowed).alias("usable_preferences"),
        array_except(preferred, allowed).alias("unusable_preferences"),
    )
