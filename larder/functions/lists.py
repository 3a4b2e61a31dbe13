"""Parsing and normalization of allergen and category lists, which arrive in inconsistent formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lower,
    sort_array,
    split,
    transform,
    translate,
    trim,
)

from larder.sources.schemas import STRING_ARRAY


def deduplicate_entries(entries: Column | str) -> Column:
    """Return the distinct non-empty entries, sorted but not normalized. Null input yields an empty array."""
    non_empty = F.filter(entries, lambda entry: entry != "")
    return coalesce(sort_array(array_distinct(non_empty)), array().cast(STRING_ARRAY))


def normalize_allergens(entries: Column | str) -> Column:
    """Trim, lowercase and deduplicate allergens, because safety checks must not depend on case or whitespace."""
    return deduplicate_entries(transform(entries, lambda entry: lower(trim(entry))))


def parse_list(text: Column) -> Column:
    """Parse `['a', 'b']`, `["a", "b"]` or `a,b` into sorted, distinct entries. The text is split, never evaluated."""
    raw_entries = split(translate(text, "[]'\"", ""), ",")
    return deduplicate_entries(transform(raw_entries, lambda entry: trim(entry)))
