"""Dietary restriction rules for filtering products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    try_element_at,
    when,
)

from larder.sources.schemas import CATEGORIES

# A shopper is eligible for products at or below their diet level. Unlisted diets are unrestricted.
DIET_LEVELS = {"vegan": 0, "vegetarian": 1, "eggitarian": 2, "eggs": 2, "dairy": 2}
UNRESTRICTED_LEVEL = 3

# Diet levels encoded as tags for allergen arrays. Allergens are lowercased, so they cannot collide with these.
DIET_TAGS = [f"DIET {level}" for level in range(UNRESTRICTED_LEVEL + 1)]

# Categories that each diet excludes entirely.
EXCLUDED_CATEGORIES = {
    "vegan": {"Meat", "Dairy", "Cheese"},
    "vegetarian": {"Meat"},
    "eggitarian": {"Meat"},
}


def normalize_diet(diet: Column) -> Column:
    """Normalize a diet name from the source files to the store's canonical spelling."""
    lowercased = lower(diet)
    return when(lowercased == "eggs", "eggitarian").otherwise(lowercased)


def diet_level(diet: Column | str) -> Column:
    """Look up the level of a shopper's or product's diet, ignoring case."""
    level_map = create_map(
        *(lit(part) for entry in DIET_LEVELS.items() for part in entry)
    )
    return coalesce(try_element_at(level_map, lower(diet)), lit(UNRESTRICTED_LEVEL))


def get_allowed_categories(diet: Column) -> Column:
    """Return the sorted categories that a diet allows."""
    allowed = lit(sorted(CATEGORIES))
    for name, excluded in EXCLUDED_CATEGORIES.items():
        allowed = when(diet == name, lit(sorted(set(CATEGORIES) - excluded))).otherwise(
            allowed
        )
    return allowed


def build_product_tags(allergens: Column, level: Column) -> Column:
    """Append a product's diet tag to its normalized allergens. Shoppers who avoid none of these tags are eligible."""
    return concat(allergens, F.slice(lit(DIET_TAGS), level + 1, 1))


def build_avoided_tags(allergies: Column, level: Column) -> Column:
    """Append the tags of all higher diet levels to a shopper's normalized allergies."""
    return concat(allergies, F.slice(lit(DIET_TAGS), level + 2, UNRESTRICTED_LEVEL))
