"""Tests for physical plan properties that results on small datasets would not reveal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when

from larder.operators.joins import skew_join
from larder.queries import shoppers, stock


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(stock.weekly_inventory(spark, sample_dir, weeks=6))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(purchase_date,2025-06-02\)", plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(expiry_date,2025-06-02\)", plan
    )
    assert not re.search(r"ReadSchema: .*(user_id|brand)", plan)


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(shoppers.recent_products(spark, sample_dir)),
    )


def test_skew_join_splits_hot_key_when_joining_aggregate(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    text = sha2(col("id").cast("string"), 256)
    fact_df = session.range(60_000, numPartitions=8).select(
        skewed_key.alias("key"), text.alias("text")
    )

    joined_df = (
        skew_join(fact_df, fact_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )

    assert len(joined_df.collect()) == 5000
    assert "skew=true" in plan_of(joined_df)
