"""Scratch storage management for operators that materialize intermediate results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.sources.scratch import (
    SHUFFLE_CLEANUP_KEY,
    materialize,
    scratch_path,
    scratch_scope,
)

_NARROW_ROWS_PER_FILE = 100_000


@contextmanager
def switched_on(spark: SparkSession, *settings: str) -> Iterator[None]:
    """Temporarily set the given session configs to true, restoring their previous values on exit."""
    previous_values = {name: spark.conf.get(name) for name in settings}
    try:
        for name in settings:
            spark.conf.set(name, "true")
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


@contextmanager
def staged(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the block's shuffle files and scratch tables, except tables written with the yielded function."""
    results_dir = scratch_path(spark)
    with switched_on(spark, SHUFFLE_CLEANUP_KEY), scratch_scope(spark):
        yield lambda df: materialize(df, f"{results_dir}/{uuid.uuid4().hex}")


def materialize_narrow(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Materialize narrow rows in as few files as `estimated_rows` needs, regardless of the shuffle partition count."""
    return materialize(
        df.coalesce(max(math.ceil(estimated_rows / _NARROW_ROWS_PER_FILE), 1))
    )
