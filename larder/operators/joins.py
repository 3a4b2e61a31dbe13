"""Join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64


def skew_join(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in `facts` across tasks.

    Spark only splits a skewed join when both sides come directly from shuffles used by nothing else. The
    optimization is silently skipped when a side was just grouped by the join key or the result is about to be.
    Adding the key's hash to the join keys forces dedicated shuffles. A small side is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_hash = xxhash64(*(col(key).cast("string") for key in join_keys))
    left, right = (df.withColumn("_key_hash", key_hash) for df in (facts, dimension))
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
