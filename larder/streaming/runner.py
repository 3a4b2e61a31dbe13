"""Run streaming queries that write micro-batches to versioned output tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.sources.scratch import scratch_path, scratch_scope

# The version of an output table that holds its state before the first micro-batch.
INITIAL_VERSION = 0

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class BatchConfig:
    """Micro-batch size and trigger settings.

    Without an `interval`, such as "1 minute", the job processes the available files and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def run_batches(
    stream_df: DataFrame, output: str, batching: BatchConfig, handler: BatchHandler
) -> None:
    """Call `handler` with each micro-batch and the version under which to write its results.

    An interrupted batch is replayed with the same rows and version. The streaming checkpoint is stored in
    the output directory so that it stays in sync with the output.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            handler(batch_df, INITIAL_VERSION + 1 + batch_id)

    trigger = (
        {"processingTime": batching.interval}
        if batching.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/_progress"
    )
    query = writer.trigger(**trigger).foreachBatch(handle_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_updates(
    aggregated_df: DataFrame, output: str, batching: BatchConfig, handler: BatchHandler
) -> None:
    """Run a streaming aggregation through `run_batches`, passing the updated groups to `handler`.

    Late sales are never dropped, so state is never evicted. It is kept off-heap in RocksDB unless another provider is set.
    """
    spark = aggregated_df.sparkSession
    spark.conf.set(
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    )

    def materialize_and_handle(updates_df: DataFrame, version: int) -> None:
        # State must be updated exactly once per batch, even if the handler skips an already committed version, and
        # a stateful batch's session has adaptive query execution disabled. Materializing the batch solves both.
        path = scratch_path(spark)
        updates_df.write.parquet(path)
        handler(spark.read.schema(updates_df.schema).parquet(path), version)

    run_batches(aggregated_df, output, batching, materialize_and_handle)
