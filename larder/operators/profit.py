"""Revenue, profit and turnover metrics for products and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from larder.functions.numbers import (
    mean,
    coalesce_zero,
    percent,
    safe_divide,
    rounded_percent,
    total,
    sum_money,
)
from larder.operators.inventory import OVERALL, with_overall_row
from larder.operators.joins import union_by_name
from larder.operators.ranking import top_rows
from larder.operators.sales import sales_counters
from larder.sources.schemas import MONEY

# A product underperforms if it sold less than this fraction of its initial inventory and has more than this many units left.
SLOW_TURNOVER, MUCH_STOCK = 0.1, 50


def _with_profit(products: DataFrame, margin_places: int) -> DataFrame:
    units_sold = col("initial_inventory_quantity") - col("inventory_quantity")
    cost = (units_sold * col("cost_price")).cast(MONEY)
    profit = (col("revenue_generated") - cost).cast(MONEY)
    sold_products = products.filter(units_sold > 0).withColumns(
        {"units_sold": units_sold, "cost_of_goods_sold": cost, "gross_profit": profit}
    )
    return sold_products.withColumn(
        "profit_margin",
        rounded_percent("gross_profit", "revenue_generated", margin_places),
    )


def product_profitability(products: DataFrame) -> DataFrame:
    """Compute units sold, cost of goods, profit and margin for products with sales, using the catalog's counters."""
    return _with_profit(products, margin_places=2).select(
        "product_id",
        "name",
        "category",
        "units_sold",
        "revenue_generated",
        "cost_of_goods_sold",
        "gross_profit",
        "profit_margin",
    )


def summarize_profitability(
    products: DataFrame, min_margin: float | None = None
) -> DataFrame:
    """Aggregate investment, revenue, profit and mean margin for products with sales, per category and overall."""
    sold_products = _with_profit(products, margin_places=1)
    if min_margin is not None:
        sold_products = sold_products.filter(col("profit_margin") >= min_margin)
    categories = sold_products.groupBy("category").agg(
        count("*").alias("products_analyzed"),
        total("units_sold").alias("total_units_sold"),
        sum_money("total_cost").alias("total_initial_investment"),
        sum_money("revenue_generated").alias("total_revenue_generated"),
        sum_money("gross_profit").alias("total_gross_profit"),
        total("profit_margin").alias("margins"),
    )
    average_margin = coalesce_zero(safe_divide("margins", "products_analyzed"))
    return (
        with_overall_row(categories)
        .withColumn("average_profit_margin", average_margin)
        .drop("margins")
    )


def compute_revenue_totals(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row of totals: products, products with revenue, stored revenue and transactions."""
    positive_revenue = when(col("revenue_generated") > 0, col("revenue_generated"))
    totals = products.agg(
        count("*").alias("total_products"),
        count(positive_revenue).alias("products_with_revenue"),
        sum_money(positive_revenue).alias("total_revenue"),
    )
    return totals.withColumn("total_transactions", purchases.agg(count("*")).scalar())


def get_top_products_by_revenue(
    products: DataFrame, purchases: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top products by stored revenue, with their recorded sales and the `compute_revenue_totals` columns."""
    detail_columns = ["product_id", "name", "category", "revenue_generated"]
    products_with_revenue = products.filter(col("revenue_generated") > 0).select(
        *detail_columns
    )
    top_products = top_rows(
        products_with_revenue, [desc("revenue_generated"), "product_id"], limit
    )
    sales = sales_counters(
        purchases.join(broadcast(top_products), "product_id", "left_semi")
    )
    totals = compute_revenue_totals(products, purchases).select(struct("*")).scalar()
    return (
        top_products.join(sales, "product_id", "left")
        .withColumn("totals", totals)
        .select(
            "rank",
            *detail_columns,
            coalesce_zero("transaction_count").alias("transaction_count"),
            coalesce_zero("total_quantity_sold").alias("total_quantity_sold"),
            "totals.*",
        )
    )


def category_performance(enriched: DataFrame) -> DataFrame:
    """Aggregate inventory, revenue, turnover, discounts and risk counts per category."""
    return enriched.groupBy("category").agg(
        count("*").alias("product_count"),
        F.sum("inventory_quantity").alias("total_inventory"),
        sum_money("total_cost").alias("total_inventory_value"),
        sum_money("actual_revenue_generated").alias("total_revenue"),
        avg("inventory_turnover_rate").alias("avg_turnover_rate"),
        mean("days_until_expiry").alias("avg_days_until_expiry"),
        mean("current_discount_percent").alias("avg_discount"),
        avg("deal_engagement_rate").alias("avg_deal_engagement"),
        F.sum("calculated_dead_stock_risk").alias("at_risk_products"),
        count_if(col("days_until_expiry") < 0).alias("expired_products"),
    )


def summarize_portfolio(enriched: DataFrame) -> DataFrame:
    """Return turnover and estimated profit per category, plus an overall row with margin and mean turnover."""
    categories = category_performance(enriched).select(
        "category",
        "product_count",
        col("total_inventory_value").alias("inventory_value"),
        col("total_revenue").alias("revenue"),
        "avg_turnover_rate",
        lit(1).alias("categories"),
    )
    is_overall = col("category") == OVERALL
    revenue = col("revenue")
    inventory_value = col("inventory_value")
    turnover = safe_divide("avg_turnover_rate", "categories")
    return with_overall_row(categories).select(
        "category",
        "product_count",
        inventory_value,
        revenue,
        turnover.alias("turnover_rate"),
        when(~is_overall, revenue - inventory_value * turnover).alias("profit"),
        when(
            is_overall, coalesce_zero(percent(revenue - inventory_value, revenue))
        ).alias("profit_margin"),
    )


def get_top_and_bottom_performers(enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most profitable products and the slowest sellers among those with high inventory."""
    revenue = col("actual_revenue_generated")
    turnover = col("inventory_turnover_rate")
    profit = (
        (revenue - col("cost_price") * col("total_quantity_sold"))
        .cast(MONEY)
        .alias("profit")
    )
    sold_products = enriched.filter(revenue > 0).select(
        "product_id", "category", profit, "inventory_quantity", turnover
    )
    slow_sellers = sold_products.filter(
        (turnover < SLOW_TURNOVER) & (col("inventory_quantity") > MUCH_STOCK)
    )
    rankings = {
        "top_profitable": top_rows(
            sold_products, [desc("profit"), "product_id"], limit
        ),
        "underperforming": top_rows(slow_sellers, [turnover, "product_id"], limit),
    }
    return union_by_name(
        *(
            df.select(lit(name).alias("list_name"), "rank", *sold_products.columns)
            for name, df in rankings.items()
        )
    )
