"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer
accurate size statistics and column pruning for results that are read more than once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.session import with_settings
from larder.sources.folders import TemporaryFolder

# Stored as a Spark local property so that a job's worker threads inherit its scope.
_SCOPE_KEY = "larder.scratch.scope"

# A step's shuffle files are not needed once its output is written, but by default remain until garbage collection.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _new_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{_shared_root(spark)}/larder-{uuid.uuid4().hex}")


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, valid until the enclosing `scratch_scope` (or, without one, the application) ends."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or _new_folder(spark).path
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    temp_dir = _new_folder(spark)
    sc.setLocalProperty(_SCOPE_KEY, temp_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope)
        temp_dir.remove()


@contextmanager
def lean_scope(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` that also cleans up shuffle files after each action.

    Shuffle cleanup is a session-wide setting, so scopes in concurrent threads must share an enclosing `lean_scope`.
    """
    with with_settings(spark, {SHUFFLE_CLEANUP_KEY: "true"}), scratch_scope(spark):
        yield


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to a new directory, in scratch space by default, and read it back."""
    spark = frame.sparkSession
    path = path or scratch_path(spark)
    # Rows can be several megabytes, and by default Parquet buffers 100 rows before its first page size check.
    frame.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a step's result and clean up its intermediate tables and shuffle files."""
    path = scratch_path(spark)
    with lean_scope(spark):
        return materialize(step(), path)


class IterationCheckpoint:
    """A checkpoint in scratch space for iterative jobs that retains only its latest version."""

    def __init__(self, spark: SparkSession) -> None:
        self._root = scratch_path(spark)
        self._folder = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Write the DataFrame, which may depend on the previous checkpoint, then delete that checkpoint."""
        previous_dir, self._folder = self._folder, TemporaryFolder(
            frame.sparkSession, f"{self._root}/{uuid.uuid4().hex}"
        )
        checkpoint_df = materialize(frame, f"{self._folder.path}/rows")
        if previous_dir:
            previous_dir.remove()
        return checkpoint_df
