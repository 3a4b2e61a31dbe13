"""Filtered and paginated product catalog listings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    row_number,
)

from larder.functions.dates import is_live
from larder.functions.numbers import coalesce_zero
from larder.operators.dead_stock import rate_by_counters
from larder.operators.prices import PRICE_COLUMNS, with_prices
from larder.operators.ranking import SortOrder, number_rows
from larder.operators.sales import sales_counters
from larder.parallel import run_concurrently
from larder.session import distinct_values_df
from larder.sources.schemas import csv_layout
from larder.sources.scratch import materialize

MAX_PAGE_SIZE = 100
PAGE_COLUMNS = (
    "page",
    "page_position",
    "total_items",
    "total_pages",
    "has_next",
    "has_previous",
)


@dataclass(frozen=True)
class ProductFilter:
    """Filter criteria for product listings. Criteria set to None are ignored."""

    product_id: str | None = None
    category: str | None = None
    diet_type: str | None = None
    min_discount: float | None = None
    max_days: int | None = None
    include_expired: bool = False

    def apply(self, products: DataFrame, as_of: date) -> DataFrame:
        """Return the products that match all criteria."""
        for name in ("product_id", "category", "diet_type"):
            if (value := getattr(self, name)) is not None:
                products = products.filter(col(name) == value)
        if self.min_discount is not None:
            products = products.filter(
                col("current_discount_percent") >= self.min_discount
            )
        if self.max_days is not None:
            products = products.filter(
                col("expiry_date") <= lit(as_of + timedelta(self.max_days))
            )
        return products if self.include_expired else products.filter(is_live(as_of))


def paginate(
    df: DataFrame, order: SortOrder, page_size: int = 20, page: int | None = None
) -> DataFrame:
    """Add `PAGE_COLUMNS` and, if `page` is given, return only that page. A page past the end is empty."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be 1 to {MAX_PAGE_SIZE}, not {page_size}")
    if page is not None and page < 1:
        raise ValueError(f"pages count from 1, not {page}")
    if page is None:
        numbered_df = full_df = number_rows(df, order, "_number")
    else:
        # With a limit, each task emits only its top rows and nothing is materialized.
        offset, full_df = (page - 1) * page_size, df
        page_df = df.orderBy(*order).offset(offset).limit(page_size)
        numbered_df = page_df.withColumn(
            "_number", offset + row_number().over(Window.orderBy(*order))
        )
    row_index = col("_number") - 1
    total_items = full_df.agg(count("*")).scalar()
    page_num = floor(row_index / page_size) + 1
    total_pages = ceil(total_items / page_size)
    values = (
        page_num,
        (row_index % page_size + 1).cast("int"),
        total_items,
        total_pages,
        page_num < total_pages,
        page_num > 1,
    )
    return numbered_df.withColumns(dict(zip(PAGE_COLUMNS, values))).drop("_number")


def _price_selected_products(
    select_fn: Callable[[], DataFrame],
    products: DataFrame,
    purchases: DataFrame,
    as_of: date,
) -> DataFrame:
    """Price only the selected products, using the sales velocity of their entire category as the baseline."""
    selected, counters = run_concurrently(
        products.sparkSession, select_fn, lambda: materialize(sales_counters(purchases))
    )
    return with_prices(rate_by_counters(products, counters, as_of, only=selected))


def paginate_priced_products(
    products: DataFrame,
    purchases: DataFrame,
    as_of: date,
    product_filter: ProductFilter,
    page_size: int,
    page: int | None,
) -> DataFrame:
    """Paginate matching products by ID, adding `PAGE_COLUMNS` and dynamic prices. Return all pages if `page` is None."""
    matching = product_filter.apply(products, as_of)
    return _price_selected_products(
        lambda: paginate(matching, ["product_id"], page_size, page),
        products,
        purchases,
        as_of,
    )


def product_detail_columns() -> list[Column]:
    """Return the storefront detail columns for a priced product, excluding its ID."""
    catalog_columns = [*csv_layout("products")][1:]
    catalog_columns.insert(
        catalog_columns.index("expiry_date") + 1, "days_until_expiry"
    )
    cleaned = {
        name: coalesce_zero(name)
        for name in ("current_discount_percent", "revenue_generated")
    }
    cleaned["allergens"] = coalesce(array_compact("allergens"), array())
    names = (
        *catalog_columns,
        "is_dead_stock_risk",
        *(name for name in PRICE_COLUMNS if name != "current_discount"),
    )
    return [cleaned.get(name, col(name)).alias(name) for name in names]


def look_up_products(
    products: DataFrame, purchases: DataFrame, as_of: date, product_ids: Sequence[str]
) -> DataFrame:
    """Return one row per requested ID with `in_catalog` and, if found, `product_detail_columns`, even if expired."""
    priced = _price_selected_products(
        lambda: products.filter(col("product_id").isin(list(product_ids))),
        products,
        purchases,
        as_of,
    )
    found = priced.select(
        "product_id", lit(True).alias("in_catalog"), *product_detail_columns()
    )
    requested = distinct_values_df(products.sparkSession, "product_id", product_ids)
    return requested.join(found, "product_id", "left").fillna(False, ["in_catalog"])


def list_categories(products: DataFrame, as_of: date) -> DataFrame:
    """Return each category with its total and live product counts."""
    return products.groupBy("category").agg(
        count("*").alias("product_count"), count_if(is_live(as_of)).alias("live_count")
    )
