"""Sum the rows whose tags are disjoint from a given tag list, without a cross join.

By the inclusion-exclusion principle, that total is the alternating sum, over all subsets of the list, of the total
of the rows that contain the subset. Both sides explode their subsets and are equi-joined, so the cost is linear in
the number of lists. For lists with too many subsets, overlaps are found by joining on tag and subtracted instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_min,
    col,
    concat,
    explode,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from larder.operators.joins import skew_join, union_by_name

MAX_SHORT_LIST_SIZE = 12


def _is_short(tags_col: str) -> Column:
    return size(tags_col) <= MAX_SHORT_LIST_SIZE


def _subsets(tags_col: str) -> Column:
    """Return every sorted subset of a short list, or only the empty subset for a long list."""

    def extend_subsets(subsets: Column, tag: Column) -> Column:
        return concat(
            subsets, transform(subsets, lambda subset: array_append(subset, tag))
        )

    initial = array(array()).cast("array<array<string>>")
    return when(
        _is_short(tags_col), aggregate(sort_array(tags_col), initial, extend_subsets)
    ).otherwise(initial)


def _find_long_list_conflicts(tag_lists: DataFrame, df: DataFrame) -> DataFrame:
    query_tags = tag_lists.withColumn("tag", explode("asked"))
    row_tags = df.withColumn("tag", explode("tags"))
    matches = union_by_name(
        skew_join(row_tags, query_tags.filter(~_is_short("asked")), "tag"),
        skew_join(
            query_tags.filter(_is_short("asked")),
            row_tags.filter(~_is_short("tags")),
            "tag",
        ),
    )
    return matches.filter(col("tag") == array_min(array_intersect("asked", "tags")))


def compute_disjoint_totals(tag_lists: DataFrame, df: DataFrame) -> DataFrame:
    """For each of the distinct `tags` in `tag_lists`, sum all other columns of `df` over rows with disjoint tags.

    Lists must not contain duplicate tags. Both DataFrames are read several times, so they should be materialized.
    """
    metric_cols = [name for name in df.columns if name != "tags"]
    tag_lists = tag_lists.select(col("tags").alias("asked"))
    subset_totals = (
        df.withColumn("subset", explode(_subsets("tags")))
        .groupBy("subset")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    subset_matches = skew_join(
        tag_lists.withColumn("subset", explode(_subsets("asked"))),
        subset_totals,
        "subset",
    )
    signed_terms = union_by_name(
        subset_matches.withColumn(
            "sign", when(size("subset") % 2 == 0, 1).otherwise(-1)
        ),
        _find_long_list_conflicts(tag_lists, df).withColumn("sign", lit(-1)),
    )
    sums = (F.sum(col("sign") * col(name)).alias(name) for name in metric_cols)
    return signed_terms.groupBy(col("asked").alias("tags")).agg(*sums)
