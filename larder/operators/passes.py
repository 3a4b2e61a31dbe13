"""Run a large step in multiple passes, so that only one pass's shuffle files are on disk at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from larder.operators.joins import union_by_name
from larder.sources.scratch import materialize_step

# Each pass rescans the input tables, so beyond this limit passes get larger instead of more numerous.
MAX_PASSES = 8


@dataclass(frozen=True)
class KeyShard:
    """A hash partition of the key space, processed in one pass. Each key belongs to exactly one shard."""

    number: int
    passes: int

    def of(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key hashes to this shard."""
        if self.passes == 1:
            return df
        # Tiles are hashed on the same keys, so salt the hash to keep a shard from landing in only some tiles.
        return df.filter(
            pmod(xxhash64(lit("pass"), col(key).cast("string")), self.passes)
            == self.number
        )


def shares(row_count: int, rows_per_pass: int) -> list[KeyShard]:
    """Split `row_count` rows into shards of about `rows_per_pass` each, up to `MAX_PASSES` shards."""
    num_passes = min(max(ceil(row_count / rows_per_pass), 1), MAX_PASSES)
    return [KeyShard(index, num_passes) for index in range(num_passes)]


def run_in_passes(
    spark: SparkSession,
    shards: Sequence[KeyShard],
    step: Callable[[KeyShard], DataFrame],
) -> DataFrame:
    """Run `step` on each shard and union the results.

    With multiple shards, each pass is materialized and cleaned up before the next starts.
    """
    if len(shards) == 1:
        return step(shards[0])
    return union_by_name(
        *(materialize_step(spark, partial(step, shard)) for shard in shards)
    )
