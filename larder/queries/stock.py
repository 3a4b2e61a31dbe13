"""Inventory and waste queries: current snapshots and weekly metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.functions.dates import TrailingWeeks
from larder.operators import inventory, ledger, weekly
from larder.queries import REPORT_DATE
from larder.queries.frames import enriched_catalog
from larder.sources.store import Store


def inventory_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return healthy, at-risk and expired inventory totals."""
    return inventory.inventory_summary(enriched_catalog(spark, data_dir, as_of))


def inventory_summary_by_category(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return healthy, at-risk and expired inventory totals per category."""
    return inventory.summarize_inventory_by_category(
        enriched_catalog(spark, data_dir, as_of)
    )


def current_inventory(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the total quantity and cost of unexpired inventory."""
    return inventory.current_inventory(Store(spark, data_dir).products, as_of)


def expired_by_category(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the value of expired inventory per category, at cost and at list price."""
    return inventory.expired_by_category(Store(spark, data_dir).products, as_of)


def inventory_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sales history against each product's initial inventory."""
    store = Store(spark, data_dir)
    return ledger.inventory_ledger(store.purchases, store.products)


def weekly_inventory(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 52
) -> DataFrame:
    """Return on-hand inventory and sales per week."""
    store = Store(spark, data_dir)
    return weekly.weekly_inventory(
        store.products, store.purchases, TrailingWeeks(as_of, weeks)
    )


def weekly_inventory_per_sale(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 52
) -> DataFrame:
    """Return `weekly_inventory` with each product's inventory weighted by its sales count for the week."""
    store = Store(spark, data_dir)
    return weekly.weekly_inventory(
        store.products,
        store.purchases,
        TrailingWeeks(as_of, weeks),
        stock_per_sale=True,
    )


def weekly_expired(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 52
) -> DataFrame:
    """Return expired inventory per week, with a nested breakdown by category."""
    return weekly.weekly_expired(
        Store(spark, data_dir).products, TrailingWeeks(as_of, weeks)
    )


def weekly_expired_by_category(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 52
) -> DataFrame:
    """Return expired inventory per week and category, as flat rows for charts."""
    return weekly.weekly_expired_by_category(
        Store(spark, data_dir).products, TrailingWeeks(as_of, weeks)
    )


def waste_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 6
) -> DataFrame:
    """Return waste totals and weekly averages over the trailing weeks."""
    return weekly.waste_summary(
        Store(spark, data_dir).products, TrailingWeeks(as_of, weeks)
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 6
) -> DataFrame:
    """Compute weeks of supply and annual turnover for the current inventory."""
    store = Store(spark, data_dir)
    return weekly.stock_cover(
        store.products, store.purchases, TrailingWeeks(as_of, weeks)
    )


def weekly_waste_rate(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 6
) -> DataFrame:
    """Compute each week's expired product count as a percentage of on-hand inventory quantity."""
    return weekly.weekly_waste_rate(
        Store(spark, data_dir).products, TrailingWeeks(as_of, weeks)
    )


def waste_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 4
) -> DataFrame:
    """Return the period-over-period waste trend, per category and overall."""
    return weekly.waste_trend(Store(spark, data_dir).products, as_of, weeks)


def category_waste_share(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 6
) -> DataFrame:
    """Rank categories by their share of waste over the trailing weeks."""
    return weekly.category_waste_share(
        Store(spark, data_dir).products, TrailingWeeks(as_of, weeks)
    )


def weekly_dashboard_kpis(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, weeks: int = 6
) -> DataFrame:
    """Return the KPIs for the weekly dashboard."""
    store = Store(spark, data_dir)
    return weekly.dashboard_kpis(
        store.products, store.purchases, TrailingWeeks(as_of, weeks)
    )
