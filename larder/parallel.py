"""Parallelism helpers: partition counts, balanced partitioning and concurrent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import pmod

_MIN_SHUFFLE_PARTITIONS = 8

# Target maximum number of rows for one task to sort or group.
TASK_ROWS = 250_000


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages with small inputs, which Spark would otherwise coalesce."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(
        configured
        or max(spark.sparkContext.defaultParallelism, _MIN_SHUFFLE_PARTITIONS)
    )


def partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the partition count for a stage that holds all rows in memory, scaled with `rows` to bound task size."""
    return max(
        ceil(rows / TASK_ROWS),
        min(spark.sparkContext.defaultParallelism, shuffle_partition_count(spark)),
    )


def group_round_robin(
    rows: DataFrame, index_col: str, num_partitions: int, *keys: str
) -> GroupedData:
    """Group by `index_col` and `keys`, partitioning round-robin by index; hashing few values leaves tasks idle."""
    assigned = rows.withColumn("_task", pmod(index_col, num_partitions).cast("int"))
    return assigned.repartitionById(num_partitions, "_task").groupBy(
        "_task", index_col, *keys
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a table scan that has too few partitions for the available cores, before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if 2 * rows.rdd.getNumPartitions() > cores else rows.repartition(cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
