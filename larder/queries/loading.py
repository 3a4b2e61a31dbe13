"""CSV ingestion and constraint audits for input files and stored tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.operators import validation
from larder.operators.joins import union_by_name
from larder.parallel import run_concurrently, ensure_min_partitions
from larder.plans.loading import bulk_load, load_table
from larder.queries import REPORT_DATE
from larder.sources.schemas import LINE_TABLES
from larder.sources.scratch import scratch_path
from larder.sources.store import Store


def load_shoppers_csv(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Load pending shopper files and return each row's load status and values."""
    return load_table(Store(spark, data_dir), scratch_path(spark), as_of, "shoppers")


def load_products_csv(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Load pending product files and return each row's load status and main values."""
    load_results = load_table(
        Store(spark, data_dir), scratch_path(spark), as_of, "products"
    )
    return load_results.drop(
        "shelf_life_days",
        "weight_grams",
        "initial_inventory_quantity",
        "total_cost",
        "store_location_lat",
        "store_location_lon",
    )


def load_purchases_csv(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Load pending purchase files and return each row's load status and values."""
    return load_table(Store(spark, data_dir), scratch_path(spark), as_of, "purchases")


def bulk_load_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Load all pending files in order and return the counts of rows written."""
    return bulk_load(Store(spark, data_dir), scratch_path(spark), as_of)


def csv_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each field of the pending files for empty, unparseable or out-of-range values and key violations."""
    store = Store(spark, data_dir)
    stored_tables = {table: store.table(table) for table in LINE_TABLES}
    audit_tasks = (
        partial(
            validation.audit_lines,
            ensure_min_partitions(store.table(raw_table)),
            raw_table,
            table,
            stored_tables,
        )
        for table, raw_table in LINE_TABLES.items()
    )
    return union_by_name(*run_concurrently(spark, *audit_tasks))


def table_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each column of the stored tables for missing or out-of-range values and key violations."""
    store = Store(spark, data_dir)
    stored_tables = {table: store.table(table) for table in LINE_TABLES}
    return union_by_name(
        *(validation.audit_table(table, stored_tables) for table in stored_tables)
    )
