"""Tables maintained incrementally from the sales stream.

All except stock are streaming aggregations: hot keys are partially aggregated within each task before reaching
the state store, and only changed keys are written. None uses a watermark, since late sales must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    trunc,
    when,
)

from larder.functions.dates import is_expired
from larder.functions.numbers import total
from larder.functions.risk import stock_status
from larder.operators.ledger import allocate_stock
from larder.operators.sales import sales_counters, with_sales_velocity
from larder.parallel import run_concurrently
from larder.sources.outputs import Table
from larder.sources.schemas import MONEY
from larder.sources.scratch import materialize
from larder.sources.store import Store
from larder.streaming.deliveries import require_in_order
from larder.streaming.runner import (
    INITIAL_VERSION,
    BatchConfig,
    run_batches,
    run_updates,
)


def _merge_stream_updates(
    updates_df: DataFrame,
    base_df: DataFrame,
    table: Table,
    merge: Callable[[DataFrame], DataFrame],
    output: str,
    batching: BatchConfig,
) -> DataFrame:
    """Maintain `table` by applying `merge` to each base row joined with its latest update, or nulls if it has none."""
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in updates_df.dtypes
        if name not in table.key
    }
    table.replace(merge(base_df.withColumns(null_columns)), INITIAL_VERSION)

    def upsert(batch_df: DataFrame, version: int) -> None:
        table.add(merge(base_df.join(batch_df, list(table.key))), version)

    run_updates(updates_df, output, batching, upsert)
    return table.read()


def track_weekly_sales(
    store: Store, output: str, batching: BatchConfig = BatchConfig()
) -> DataFrame:
    """Maintain transaction count, units sold and revenue per product and purchase week."""
    table = Table(store.spark, f"{output}/weekly_sales", ["product_id", "week_start"])
    sales_df = store.stream("purchases", batching.files_per_batch)
    weekly_sales_df = sales_df.groupBy(
        "product_id", trunc("purchase_date", "week").alias("week_start")
    ).agg(
        count("*").alias("transaction_count"),
        F.sum("quantity").alias("sold_qty"),
        F.sum("total_price_paid").cast(MONEY).alias("sold_revenue"),
    )
    run_updates(weekly_sales_df, output, batching, table.add)
    return table.read()


def track_last_purchases(
    store: Store, output: str, batching: BatchConfig = BatchConfig()
) -> DataFrame:
    """Maintain a copy of the shoppers table with `last_purchase_date` taken from each shopper's last inserted sale."""
    latest_df = (
        store.stream("purchases", batching.files_per_batch)
        .groupBy("user_id")
        .agg(
            F.max("transaction_id").alias("last_transaction_id"),
            max_by("purchase_date", "transaction_id").alias("inserted_last"),
            F.max("purchase_date").alias("latest_purchase_date"),
        )
    )

    def merge(shoppers_df: DataFrame) -> DataFrame:
        last_date = coalesce("inserted_last", "last_purchase_date")
        return shoppers_df.withColumn("last_purchase_date", last_date).drop(
            "inserted_last"
        )

    table = Table(store.spark, f"{output}/shoppers", ["user_id"])
    return _merge_stream_updates(
        latest_df, store.shoppers, table, merge, output, batching
    )


def write_back_discounts(
    store: Store, output: str, batching: BatchConfig = BatchConfig()
) -> DataFrame:
    """Maintain a copy of the products table with each product's latest non-null sale discount."""
    sales_df = store.stream("purchases", batching.files_per_batch).dropna(
        subset="discount_percent"
    )
    latest_df = sales_df.groupBy("product_id").agg(
        F.max("transaction_id").alias("source_transaction_id"),
        max_by("discount_percent", "transaction_id").alias("sale_discount"),
    )

    def merge(products_df: DataFrame) -> DataFrame:
        stored_discount = col("current_discount_percent")
        discount = coalesce("sale_discount", stored_discount)
        updated_columns = {
            "current_discount_percent": discount,
            "changed": ~discount.eqNullSafe(stored_discount),
        }
        return products_df.withColumns(updated_columns).drop("sale_discount")

    table = Table(store.spark, f"{output}/products", ["product_id"])
    return _merge_stream_updates(
        latest_df, store.products, table, merge, output, batching
    )


def monitor_risk(
    store: Store, output: str, as_of: date, batching: BatchConfig = BatchConfig()
) -> DataFrame:
    """Maintain the sales velocity and risk status of every unexpired product."""

    def merge(products_df: DataFrame) -> DataFrame:
        return with_sales_velocity(products_df, as_of).select(
            "product_id",
            "category",
            "total_quantity_sold",
            "sales_velocity",
            stock_status().alias("status"),
        )

    counters_df = sales_counters(store.stream("purchases", batching.files_per_batch))
    table = Table(store.spark, f"{output}/product_status", ["product_id"])
    return _merge_stream_updates(
        counters_df,
        store.products.filter(~is_expired(as_of)),
        table,
        merge,
        output,
        batching,
    )


def _apply_ledger(stock_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    is_accepted = col("accepted")
    stock_changes_df = ledger_df.groupBy("product_id").agg(
        F.min("stock_after").alias("closing"),
        total(when(is_accepted, col("total_price_paid"))).alias("earned"),
        count_if(is_accepted).alias("taken"),
        count_if(~is_accepted).alias("refused"),
        F.min(when(~is_accepted, col("transaction_id"))).alias("first_refused"),
    )
    return stock_df.join(stock_changes_df, "product_id").select(
        "product_id",
        col("closing").alias("inventory_quantity"),
        (col("revenue_generated") + col("earned"))
        .cast(MONEY)
        .alias("revenue_generated"),
        (col("accepted_sales") + col("taken")).alias("accepted_sales"),
        (col("refused_sales") + col("refused")).alias("refused_sales"),
        least("first_refused_id", "first_refused").alias("first_refused_id"),
    )


def track_stock(
    store: Store,
    output: str,
    batching: BatchConfig = BatchConfig(),
    block_rows: int | None = None,
) -> DataFrame:
    """Maintain each product's stock and revenue from its initial inventory, rejecting sales that would oversell.

    Sales are applied in `transaction_id` order. The job fails if IDs arrive out of order across micro-batches.
    """
    stock_table = Table(store.spark, f"{output}/stock", ["product_id"])
    rejected_table = Table(store.spark, f"{output}/refused_sales")
    initial_stock_df = store.products.select(
        "product_id",
        col("initial_inventory_quantity").alias("inventory_quantity"),
        lit(0).cast(MONEY).alias("revenue_generated"),
        lit(0).cast("bigint").alias("accepted_sales"),
        lit(0).cast("bigint").alias("refused_sales"),
        lit(None).cast("bigint").alias("first_refused_id"),
    )
    stock_table.replace(initial_stock_df, INITIAL_VERSION)

    def handle_batch(batch_df: DataFrame, version: int) -> None:
        require_in_order(batch_df, "transaction_id", output, version)
        previous_stock_df = stock_table.read(before=version)
        sales_df = batch_df.withColumnRenamed("quantity", "demand")
        opening_stock_df = previous_stock_df.select(
            "product_id", col("inventory_quantity").alias("opening_stock")
        )
        ledger_df = materialize(
            allocate_stock(
                sales_df, opening_stock_df, ["transaction_id"], block_rows
            ).rows
        )
        rejected_df = ledger_df.filter(~col("accepted")).withColumnRenamed(
            "demand", "quantity"
        )
        run_concurrently(
            store.spark,
            lambda: stock_table.add(
                _apply_ledger(previous_stock_df, ledger_df), version
            ),
            lambda: rejected_table.add(
                rejected_df.select(*batch_df.columns, "stock_before"), version
            ),
        )

    purchases_df = store.stream("purchases", batching.files_per_batch)
    projected_df = purchases_df.select(
        "transaction_id", "product_id", "quantity", "total_price_paid"
    )
    run_batches(projected_df, output, batching, handle_batch)
    return stock_table.read()
