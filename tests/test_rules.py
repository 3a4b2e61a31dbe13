"""Test business rules and options against hand-computed expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, desc, lit, sha2

from larder.functions import pricing, thresholds
from larder.functions.dates import TrailingWeeks
from larder.functions.lists import parse_list
from larder.functions.numbers import rounded_percent
from larder.operators import prices, profit
from larder.operators.listing import ProductFilter, paginate
from larder.operators.ranking import number_rows
from larder.queries import REPORT_DATE, catalog, shoppers, shoppers_sql, stock
from larder.queries.frames import priced_catalog
from larder.sources.store import Store
from tests.comparing import assert_rows_equal, run_sql
from tests.making import product, write_store


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: Column, **columns):
        df = spark.range(1).withColumns(
            {name: lit(value) for name, value in columns.items()}
        )
        return df.select(expression).first()[0]

    return evaluate_expression


@pytest.mark.parametrize("text", ["['b', 'a']", '["a", "b", "a"]', " b ,a,,"])
def test_parse_list_normalizes_input_formats(evaluate, text):
    assert evaluate(parse_list(lit(text))) == ["a", "b"]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("1", "800", "0.13"),
        ("-1", "800", "-0.13"),
        ("2", "3", "66.67"),
        ("5", "0", "0"),
    ],
)
def test_percentages_round_half_away_from_zero(evaluate, part, whole, expected):
    assert evaluate(
        rounded_percent(lit(Decimal(part)), lit(Decimal(whole)), 2)
    ) == Decimal(expected)


@pytest.mark.parametrize(
    ("days", "shelf_life", "expected"),
    [(1, 100, 5), (1, 20, 3), (90, 100, 40), (90, 365, 60), (9, 2, 0)],
)
def test_clamp_threshold_upper_bounds_take_precedence(
    evaluate, days, shelf_life, expected
):
    assert evaluate(thresholds.clamp_threshold(lit(days), lit(shelf_life))) == expected


@pytest.mark.parametrize(
    ("category", "month", "expected"),
    [
        ("Beverages", 8, "0.8"),
        ("Beverages", 9, "1"),
        ("Snacks", 12, "0.9"),
        ("Snacks", 1, "0.9"),
        ("Snacks", 7, "1"),
    ],
)
def test_seasonal_multiplier(evaluate, category, month, expected):
    assert evaluate(
        thresholds.seasonal_multiplier(lit(category), date(2025, month, 1))
    ) == Decimal(expected)


@pytest.mark.parametrize(
    ("urgency", "current", "expected"),
    [
        (0.0, "0", 10),
        (0.0, "12.5", 10),
        (0.0, "17.5", 20),
        (0.6, "0", 40),
        (0.8, "60", 50),
        (0.81, "99", 70),
    ],
)
def test_recommended_discount_rounds_half_to_even_and_is_capped(
    evaluate, urgency, current, expected
):
    discount = pricing.recommended_discount(lit(urgency), lit(Decimal(current)))
    assert (
        evaluate(discount, price_mrp=200, sales_velocity=1.0, days_until_expiry=5)
        == expected
    )


@pytest.mark.parametrize(
    ("old", "days", "expected"),
    [
        ("37.5", 5, "42.5"),
        ("32.5", 5, "42.5"),
        ("48", 1, "50"),
        ("60", 1, "60"),
        ("0", 0, "0"),
    ],
)
def test_markdown_steps(evaluate, old, days, expected):
    discount = pricing.compute_markdown_discount(
        lit(Decimal(old)), lit(days), threshold=lit(10), flagged=lit(True)
    )
    assert evaluate(discount) == Decimal(expected)


def test_first_week_contains_midweek_as_of_date(spark, tmp_path):
    data_dir = write_store(
        tmp_path,
        products=[product("Sunday", 0), product("Monday", -6), product("Before", -7)],
    )
    weekly_df = stock.weekly_expired(spark, data_dir, as_of=date(2025, 7, 9), weeks=2)
    expected = [
        (1, date(2025, 7, 7), date(2025, 7, 13), 2),
        (2, date(2025, 6, 30), date(2025, 7, 6), 1),
    ]
    assert_rows_equal(
        weekly_df.select("week_number", "week_start", "week_end", "expired_count"),
        expected,
    )


def test_rejects_invalid_options(awkward):
    invalid_calls = [
        lambda: TrailingWeeks(REPORT_DATE, 0),
        lambda: TrailingWeeks(REPORT_DATE, 53),
        lambda: paginate(awkward.products, ["product_id"], page_size=0),
        lambda: paginate(awkward.products, ["product_id"], page_size=101),
        lambda: paginate(awkward.products, ["product_id"], page=0),
        lambda: prices.build_alerts(awkward.products, "SEVERE"),
        lambda: Store(awkward.spark, awkward.location, "xml"),
    ]
    for call in invalid_calls:
        with pytest.raises(ValueError):
            call()


def test_paginate_returns_requested_page(awkward):
    dairy_df = ProductFilter(category="Dairy", include_expired=True).apply(
        awkward.products, REPORT_DATE
    )
    ids = sorted(
        row.product_id for row in awkward.products.collect() if row.category == "Dairy"
    )
    second_page_df = paginate(dairy_df, ["product_id"], page_size=3, page=2)
    assert_rows_equal(
        second_page_df.select("page_position", "product_id"), enumerate(ids[3:6], 1)
    )
    assert paginate(dairy_df, ["product_id"], page_size=3, page=1000).isEmpty()


def test_rows_are_numbered_across_range_partitions(spark):
    df = spark.range(400_000).withColumn("padding", sha2(col("id").cast("string"), 256))
    numbered_df = number_rows(df, [desc("id")])
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter("rank + id = 400000").count() == 400_000


def test_alert_levels_and_nested_prices(spark, awkward):
    priced_df = priced_catalog(spark, awkward.location)
    assert {
        row.risk_level for row in prices.build_alerts(priced_df, "MEDIUM").collect()
    } == {"MEDIUM", "HIGH", "CRITICAL"}
    assert {
        row.category for row in prices.build_alerts(priced_df, "LOW", "Meat").collect()
    } == {"Meat"}
    product_ids_df = spark.sql("SELECT explode(array('P0', 'gone')) AS product_id")
    prices_by_id = dict(prices.attach_prices(product_ids_df, priced_df).collect())
    assert prices_by_id["gone"] is None
    assert (
        prices_by_id["P0"]
        == priced_df.filter("product_id = 'P0'").select(*prices.PRICE_COLUMNS).first()
    )


def test_profitability_summary_filters_by_minimum_margin(spark, tmp_path):
    rows = [
        product(f"P{revenue}", inventory_quantity=90, revenue_generated=revenue)
        for revenue in (100, 125, 200)
    ]
    summary_df = profit.summarize_profitability(
        Store(spark, write_store(tmp_path, products=rows)).products, min_margin=20
    )
    expected = [("ALL", 2, 35.0), ("Grains", 2, 35.0)]
    assert_rows_equal(
        summary_df.select("category", "products_analyzed", "average_profit_margin"),
        expected,
    )


def test_approximate_buyer_counts_are_within_tolerance(spark, larger_dir):
    exact = sorted(run_sql(shoppers_sql.PRODUCT_POPULARITY, larger_dir)[1])
    estimated = sorted(shoppers.product_popularity_approx(spark, larger_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_column_summary_matches_numpy(spark, larger_dir):
    summaries = catalog.purchase_column_summary(spark, larger_dir).collect()
    assert (
        tuple(row.column_name for row in summaries) == catalog.NUMERIC_PURCHASE_COLUMNS
    )
    for row in summaries:
        query = f"SELECT {row.column_name}::DOUBLE AS x FROM purchases WHERE x IS NOT NULL ORDER BY x"
        values = np.array(run_sql(query, larger_dir)[1]).ravel()
        exact = (len(values), values.mean(), values.std(ddof=1), values[0], values[-1])
        assert (
            row.value_count,
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact)
        for quantile, quartile in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            assert (
                quartile
                in values[
                    int((quantile - 0.001) * len(values)) : int(
                        (quantile + 0.001) * len(values)
                    )
                ]
            )
