"""Ranking, top-N and pagination helpers that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    xxhash64,
)

from larder.functions.numbers import score_sort_key
from larder.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row's position in the lower 33 bits and the partition ID above them.
_PARTITION_BIT = 33


def best_first(score_column: str, *tie_breakers: str) -> list[Column | str]:
    """Return a sort order of score descending, then the tie-breaker columns."""
    return [score_sort_key(score_column).desc(), *tie_breakers]


def group_window(*group_columns: str) -> WindowSpec:
    """Return a window partitioned by the group columns, with a leading hash for faster sorting.

    Spark sorts on an 8-byte prefix of the first key and falls back to full row comparison on ties. IDs share
    long prefixes, so a hash is used as the first key.
    """
    return Window.partitionBy(xxhash64(*group_columns), *group_columns)


def top_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows with their `rank`. Each task emits only its local top `limit` rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    df: DataFrame, group_columns: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with their `rank`.

    For limits up to 1000, Spark applies the group limit before the shuffle, so skewed groups stay small.
    """
    rank = row_number().over(group_window(*group_columns).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def number_rows(
    df: DataFrame, order: SortOrder, output_column: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number: the position within a range partition plus the size of all preceding partitions."""
    # Range boundaries are sampled, so materialize the sorted rows to count and read the same partitioning.
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_place", _PARTITION_BIT))
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = get(lit(list(offsets)), col("_range").cast("int"))
    position = col("_place") - shiftleft("_range", _PARTITION_BIT)
    return sorted_df.withColumn(output_column, offset + position + 1).drop(
        "_place", "_range"
    )
