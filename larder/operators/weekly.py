"""Weekly stock, sales and waste aggregates, and the dashboard metrics derived from them.

Products are never joined to a list of weeks. Each source is pre-aggregated to a few rows keyed by week number,
which are unioned with a placeholder row per week and summed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from larder.functions.dates import MAX_WEEKS, TrailingWeeks
from larder.functions.numbers import (
    coalesce_zero,
    percent,
    safe_divide,
    total,
    sum_money,
)
from larder.operators.inventory import current_inventory, stock_value, with_overall_row
from larder.operators.joins import union_by_name
from larder.sources.schemas import MONEY

# Percentage change beyond which waste is classified as increasing or decreasing.
STABLE_TREND_THRESHOLD = 10


def _union_with_all_weeks(weeks: TrailingWeeks, *dfs: DataFrame) -> DataFrame:
    week_numbers = dfs[0].sparkSession.range(1, weeks.count + 1, numPartitions=1)
    return union_by_name(
        week_numbers.select(col("id").cast("int").alias("week_number")), *dfs
    )


def _weekly_stock_rows(products: DataFrame, weeks: TrailingWeeks) -> DataFrame:
    newest_week = greatest(weeks.number_of("expiry_date"), lit(1))
    oldest_week = least(weeks.number_of("packaging_date"), lit(weeks.count))
    on_shelf = products.filter(
        (col("expiry_date") >= lit(weeks.first_day)) & (newest_week <= oldest_week)
    )
    week_ranges = on_shelf.groupBy(
        newest_week.alias("newest"), oldest_week.alias("oldest")
    ).agg(
        count("*").alias("alive"),
        F.sum("inventory_quantity").alias("stock"),
        F.sum(stock_value("cost_price")).alias("stock_cost"),
    )
    return week_ranges.withColumn(
        "week_number", explode(sequence("newest", "oldest"))
    ).drop("newest", "oldest")


def _weekly_sales_rows(
    products: DataFrame, purchases: DataFrame, weeks: TrailingWeeks
) -> DataFrame:
    week = col("week_number")
    sales = (
        purchases.filter(weeks.contain("purchase_date"))
        .groupBy("product_id", weeks.number_of("purchase_date").alias("week_number"))
        .agg(
            count("*").alias("sales"),
            F.sum("quantity").alias("sold"),
            F.sum("total_price_paid").alias("revenue"),
        )
    )
    recent_products = products.filter(col("expiry_date") >= lit(weeks.first_day))
    is_on_shelf = week.between(
        weeks.number_of("expiry_date"), weeks.number_of("packaging_date")
    )
    return (
        sales.join(recent_products, "product_id")
        .filter(is_on_shelf)
        .select(
            week,
            "sold",
            "revenue",
            (col("sold") * col("cost_price")).alias("sold_cost"),
            ((col("sales") - 1) * col("inventory_quantity")).alias("repeat_stock"),
            ((col("sales") - 1) * stock_value("cost_price")).alias("repeat_stock_cost"),
        )
    )


def _expiry_aggregates() -> list[Column]:
    return [
        count("*").alias("expired_count"),
        total("inventory_quantity").alias("expired_quantity"),
        sum_money(stock_value("price_mrp")).alias("expired_value_mrp"),
        sum_money(stock_value("cost_price")).alias("expired_value_cost"),
    ]


def _weekly_expiry_rows(products: DataFrame, weeks: TrailingWeeks) -> DataFrame:
    week = weeks.number_of("expiry_date").alias("week_number")
    return (
        products.filter(weeks.contain("expiry_date"))
        .groupBy(week, "category")
        .agg(*_expiry_aggregates())
    )


def weekly_inventory(
    products: DataFrame,
    purchases: DataFrame,
    weeks: TrailingWeeks,
    stock_per_sale: bool = False,
) -> DataFrame:
    """Return weekly stock and sales of on-shelf products, in units and at cost.

    With `stock_per_sale`, a product's stock is counted once per sale in the week, and at least once.
    """
    stock = total("stock")
    stock_cost = total("stock_cost")
    if stock_per_sale:
        stock = stock + total("repeat_stock")
        stock_cost = stock_cost + total("repeat_stock_cost")
    combined = _union_with_all_weeks(
        weeks,
        _weekly_stock_rows(products, weeks),
        _weekly_sales_rows(products, purchases, weeks),
    )
    totals = combined.groupBy("week_number").agg(
        total("alive").alias("alive_products_count"),
        stock.alias("total_inventory_qty"),
        stock_cost.cast(MONEY).alias("total_inventory_cost"),
        total("sold").alias("sold_inventory_qty"),
        sum_money("sold_cost").alias("sold_inventory_cost"),
        sum_money("revenue").alias("sold_inventory_revenue"),
    )
    return totals.select(
        *weeks.labels(),
        *totals.columns[1:],
        coalesce_zero(percent("sold_inventory_qty", "total_inventory_qty")).alias(
            "inventory_utilization_rate_pct"
        ),
        coalesce_zero(percent("sold_inventory_cost", "total_inventory_cost")).alias(
            "cost_utilization_rate_pct"
        ),
        coalesce_zero(safe_divide("total_inventory_cost", "total_inventory_qty")).alias(
            "avg_unit_cost"
        ),
    )


def weekly_expired_by_category(products: DataFrame, weeks: TrailingWeeks) -> DataFrame:
    """Return expired product count, units and value for each week and category with expiries."""
    expiries = _weekly_expiry_rows(products, weeks)
    return expiries.select(*weeks.labels(), *expiries.columns[1:])


def weekly_expired(products: DataFrame, weeks: TrailingWeeks) -> DataFrame:
    """Return expired product count, units and value per week, with a nested breakdown by category."""
    category_struct = struct(
        "category",
        col("expired_count").alias("product_count"),
        col("expired_quantity").alias("quantity"),
        col("expired_value_mrp").alias("value_mrp"),
        col("expired_value_cost").alias("value_cost"),
    )
    totals = (
        _union_with_all_weeks(weeks, _weekly_expiry_rows(products, weeks))
        .groupBy("week_number")
        .agg(
            total("expired_count").alias("expired_count"),
            total("expired_quantity").alias("expired_quantity"),
            sum_money("expired_value_mrp").alias("expired_value_mrp"),
            sum_money("expired_value_cost").alias("expired_value_cost"),
            sort_array(
                collect_list(when(col("expired_count") > 0, category_struct))
            ).alias("expired_by_category"),
        )
    )
    return totals.select(*weeks.labels(), *totals.columns[1:])


def weekly_waste_rate(products: DataFrame, weeks: TrailingWeeks) -> DataFrame:
    """Return weekly expired products per 100 units in stock, and the list value lost per expired product."""
    combined = _union_with_all_weeks(
        weeks, _weekly_stock_rows(products, weeks), _weekly_expiry_rows(products, weeks)
    )
    totals = combined.groupBy("week_number").agg(
        total("stock").alias("total_inventory_qty"),
        total("expired_count").alias("expired_count"),
        coalesce_zero(percent(total("expired_count"), total("stock"))).alias(
            "waste_rate_pct"
        ),
        safe_divide(total("expired_value_mrp"), total("expired_count")).alias(
            "value_per_expired"
        ),
    )
    return totals.select(*weeks.labels(), *totals.columns[1:]).drop("week_end")


def stock_cover(
    products: DataFrame, purchases: DataFrame, weeks: TrailingWeeks
) -> DataFrame:
    """Return weeks of stock cover at the period's average sales rate, with one row in units and one at cost."""

    def build_metric(name: str, sold_col: str, inventory_col: str) -> Column:
        amounts = sum_money(sold_col).alias("total_sold"), sum_money(
            inventory_col
        ).alias("current_inventory")
        return struct(lit(name).alias("metric_type"), *amounts)

    combined = union_by_name(
        _weekly_sales_rows(products, purchases, weeks),
        current_inventory(products, weeks.as_of),
    )
    metrics = array(
        build_metric("qty", "sold", "inventory_qty"),
        build_metric("cost", "sold_cost", "inventory_cost"),
    )
    avg_weekly_sales = safe_divide("total_sold", lit(weeks.count))
    return (
        combined.agg(metrics.alias("metrics"))
        .select(inline("metrics"))
        .select(
            "metric_type",
            "total_sold",
            avg_weekly_sales.alias("average_weekly_sales"),
            "current_inventory",
            safe_divide("current_inventory", avg_weekly_sales).alias("weeks_of_stock"),
            safe_divide(avg_weekly_sales * MAX_WEEKS, "current_inventory").alias(
                "annual_turnover"
            ),
        )
    )


def waste_trend(products: DataFrame, as_of: date, period_weeks: int = 4) -> DataFrame:
    """Compare expiries in the last `period_weeks` weeks with the previous period, per category and overall."""
    week = TrailingWeeks(as_of, 2 * period_weeks).number_of("expiry_date")
    categories = products.groupBy("category").agg(
        count_if(week.between(1, period_weeks)).alias("recent_count"),
        count_if(week.between(period_weeks + 1, 2 * period_weeks)).alias(
            "previous_count"
        ),
    )
    change = percent(col("recent_count") - col("previous_count"), "previous_count")
    trend = (
        when(change > STABLE_TREND_THRESHOLD, "increasing")
        .when(change < -STABLE_TREND_THRESHOLD, "decreasing")
        .when(change.isNotNull(), "stable")
    )
    return with_overall_row(categories).withColumns(
        {"change_pct": change, "trend": trend}
    )


def waste_summary(products: DataFrame, weeks: TrailingWeeks) -> DataFrame:
    """Return one row with the period's waste totals, weekly averages and list value lost per expired product."""
    totals = products.filter(weeks.contain("expiry_date")).agg(*_expiry_aggregates())
    return totals.select(
        lit(weeks.count).alias("weeks_analyzed"),
        *totals.columns,
        *(
            safe_divide(name, lit(weeks.count)).alias(f"weekly_{name}")
            for name in totals.columns
        ),
        safe_divide("expired_value_mrp", "expired_count").alias("value_per_expired"),
    )


def category_waste_share(products: DataFrame, weeks: TrailingWeeks) -> DataFrame:
    """Rank categories by their share of the products that expired in the period."""
    categories = (
        products.filter(weeks.contain("expiry_date"))
        .groupBy("category")
        .agg(*_expiry_aggregates())
    )
    # Both unpartitioned windows are safe because the input has only one row per category.
    return categories.select(
        "category",
        row_number()
        .over(Window.orderBy(desc("expired_count"), "category"))
        .alias("rank"),
        "expired_count",
        "expired_value_mrp",
        "expired_value_cost",
        (col("expired_count") / weeks.count).alias("average_weekly_expired"),
        percent(
            "expired_count", F.sum("expired_count").over(Window.partitionBy())
        ).alias("share_pct"),
    )


def dashboard_kpis(
    products: DataFrame, purchases: DataFrame, weeks: TrailingWeeks
) -> DataFrame:
    """Return one row with the period's loss, annualized loss, waste rate and trend, sales and stock."""
    combined = union_by_name(
        _weekly_stock_rows(products, weeks),
        _weekly_sales_rows(products, purchases, weeks),
        _weekly_expiry_rows(products, weeks),
        current_inventory(products, weeks.as_of),
    )
    week = col("week_number")
    half_period = weeks.count // 2
    expired = col("expired_count")
    recent, previous = (
        total(when(week.between(start, start + half_period - 1), expired))
        for start in (1, half_period + 1)
    )
    weekly_loss = safe_divide(total("expired_value_mrp"), lit(weeks.count))
    waste_rate = coalesce_zero(percent(total(expired) * weeks.count, total("stock")))
    return combined.agg(
        total(expired).alias("expired_count"),
        sum_money("expired_value_mrp").alias("period_loss"),
        weekly_loss.alias("weekly_loss"),
        (weekly_loss * MAX_WEEKS).alias("yearly_projection"),
        waste_rate.alias("waste_rate_pct"),
        when(waste_rate < 5, "success")
        .when(waste_rate < 10, "warning")
        .otherwise("danger")
        .alias("waste_band"),
        when(recent > previous, "increasing").otherwise("decreasing").alias("trend"),
        (total("sold") / weeks.count).alias("average_weekly_sales"),
        total("inventory_qty").alias("current_inventory"),
    )
