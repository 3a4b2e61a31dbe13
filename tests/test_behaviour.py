"""Test that shopper profile queries scale their task count with sales volume."""

from __future__ import annotations

from larder import parallel
from larder.operators import behaviour
from larder.queries import shoppers, shoppers_sql
from larder.session import with_settings
from tests.comparing import assert_matches_sql


def test_category_aggregation_partitions_scale_with_row_count(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(parallel, "TASK_ROWS", awkward.purchases.count() // 20)
    assert (
        shoppers.category_preferences(spark, awkward.location).rdd.getNumPartitions()
        >= 20
    )
    patterns_df = shoppers.shopper_purchase_patterns(spark, awkward.location)
    assert_matches_sql(
        patterns_df, shoppers_sql.SHOPPER_PURCHASE_PATTERNS, awkward.location
    )


def test_catalog_join_avoids_sort_merge_when_broadcast_is_disabled(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(behaviour, "TASK_ROWS", 10, raising=False)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        preferences_df = shoppers.category_preferences(spark, awkward.location)
        assert (
            "SortMergeJoin"
            not in preferences_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_matches_sql(
            preferences_df, shoppers_sql.CATEGORY_PREFERENCES, awkward.location
        )
        patterns_df = shoppers.shopper_purchase_patterns(spark, awkward.location)
        assert_matches_sql(
            patterns_df, shoppers_sql.SHOPPER_PURCHASE_PATTERNS, awkward.location
        )
