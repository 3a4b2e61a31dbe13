"""Simulate executor loss during a running job in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.005


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Drop each new shuffle's map output once while the block runs, forcing Spark to rerun its tasks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()
    tracker = spark_env.mapOutputTracker()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    def drop_shuffle_outputs(existing_ids: set[int]) -> set[int]:
        dropped_ids = set()
        while not stop_event.wait(_POLL_SECONDS):
            for shuffle_id in get_shuffle_ids() - existing_ids - dropped_ids:
                if tracker.getNumAvailableOutputs(shuffle_id):
                    status = tracker.shuffleStatuses().get(shuffle_id)
                    if status.isDefined():
                        status.get().removeOutputsOnExecutor(spark_env.executorId())
                        dropped_ids.add(shuffle_id)
        return dropped_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no shuffle was lost"
