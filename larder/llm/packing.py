"""Best-fit packing of pieces into training sequences, with an optimality certificate for each partition.

Pieces are hash-partitioned into partitions of bounded size, so each has the same length distribution regardless of
input order or source. Each partition is packed with best-fit decreasing, and its sequence count is compared with a
lower bound from dual feasible functions. A partition that meets its bound is optimal and is not repacked.

Partitions with an optimality gap are paired for an exchange round, which merges and repacks the pieces of their
unfilled sequences. One partition takes all full sequences, making it provably optimal, and the other carries the
rest into the next round. An exchange never increases the sequence count. Planning uses only item ids and lengths;
the piece data is joined back at the end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from larder.llm.bins import best_fit_decreasing, lower_bound
from larder.llm.corpus import unique_column_name
from larder.llm.pieces import SEQUENCE_TOKENS
from larder.llm.staging import staged
from larder.parallel import group_round_robin, shuffle_partition_count
from larder.sources.scratch import materialize

PARTITION_PIECES = 20_000

# Each round can at most double a partition's size, so this also bounds per-task memory.
EXCHANGE_ROUNDS = 4

# Partitions are paired within blocks of this many consecutive ids, which keeps the pairing distributed.
_NEIGHBOURHOOD = 4096

_PLAN_SCHEMA = "item long, length long, sequence_id long, offset long, partition long, sequences long, lower_bound long"


def _pack_items(items: pa.Table, capacity: int) -> pa.Table:
    items = items.select(["item", "length"]).sort_by("item")
    first_item_indices, offsets = best_fit_decreasing(
        items["length"].to_numpy(), capacity
    )
    return items.append_column(
        "sequence_id", items["item"].take(first_item_indices)
    ).append_column("offset", [offsets])


def _count_sequences(plan: pa.Table) -> int:
    return np.count_nonzero(plan["offset"].to_numpy() == 0)


def _with_partition_stats(plan: pa.Table, partition: int, capacity: int) -> pa.Table:
    bound = lower_bound(plan["length"].to_numpy(), capacity)
    for name, value in {
        "partition": partition,
        "sequences": _count_sequences(plan),
        "lower_bound": bound,
    }.items():
        plan = plan.append_column(name, [np.full(len(plan), value, np.int64)])
    return plan


def _split_full_and_unfilled(
    plan: pa.Table, capacity: int
) -> tuple[pa.Table, pa.Table]:
    sequence_ids = plan["sequence_id"].to_numpy()
    ends = plan["offset"].to_numpy() + plan["length"].to_numpy()
    is_full = np.isin(sequence_ids, sequence_ids[ends == capacity])
    return plan.filter(is_full), plan.filter(~is_full)


def _repack_partition_pair(pair_plan: pa.Table, capacity: int) -> pa.Table:
    partition_ids = pair_plan["partition"].to_numpy()
    full, unfilled = _split_full_and_unfilled(
        pair_plan.select(["item", "length", "sequence_id", "offset"]), capacity
    )
    newly_full, unfilled = _split_full_and_unfilled(
        min(_pack_items(unfilled, capacity), unfilled, key=_count_sequences), capacity
    )
    assignments = zip(
        (pa.concat_tables([full, newly_full]), unfilled),
        (partition_ids.min(), partition_ids.max()),
    )
    return pa.concat_tables(
        _with_partition_stats(plan, partition, capacity)
        for plan, partition in assignments
    )


def _get_partition_stats(plan: DataFrame) -> DataFrame:
    return plan.select("partition", "sequences", "lower_bound").distinct()


def _pair_partitions(plan: DataFrame) -> DataFrame:
    """Pair the partitions that exceed their lower bound under a shared `pair` key. Unpaired ones skip the round."""
    above_bound = _get_partition_stats(plan).filter(
        col("sequences") > col("lower_bound")
    )
    window = Window.partitionBy(floor(col("partition") / _NEIGHBOURHOOD)).orderBy(
        "partition"
    )
    ranked = above_bound.withColumns(
        {"next": lead("partition").over(window), "place": row_number().over(window)}
    )
    pairs = ranked.filter((col("place") % 2 == 1) & col("next").isNotNull())
    return pairs.select(
        xxhash64("partition"), explode(array("partition", "next"))
    ).toDF("pair", "partition")


def _build_plan(
    items: DataFrame, num_partitions: int, capacity: int, exchanges: int
) -> DataFrame:
    def pack_partition(group: pa.Table) -> pa.Table:
        return _with_partition_stats(
            _pack_items(group, capacity), group["partition"][0].as_py(), capacity
        )

    def repack_pair(group: pa.Table) -> pa.Table:
        return _repack_partition_pair(group, capacity)

    partitioned = items.withColumn("partition", pmod(xxhash64("item"), num_partitions))
    plan = materialize(
        group_round_robin(
            partitioned, "partition", shuffle_partition_count(items.sparkSession)
        ).applyInArrow(pack_partition, _PLAN_SCHEMA)
    )
    for _ in range(min(exchanges, num_partitions - 1)):
        if (pairs := materialize(_pair_partitions(plan))).isEmpty():
            break
        repacked = (
            plan.join(pairs, "partition")
            .groupBy("pair")
            .applyInArrow(repack_pair, _PLAN_SCHEMA)
        )
        plan = materialize(
            repacked.unionByName(plan.join(pairs, "partition", "left_anti"))
        )
    return plan


@dataclass(frozen=True)
class PackingResult:
    """The placement of every piece, plus the `sequences` count and `lower_bound` of each `partition`.

    A piece that fills a whole sequence is not assigned to a partition.
    """

    placements: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Assemble pieces from `split_into_pieces` into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
        sorted_pieces = sort_array(
            collect_list(struct("offset", "doc_id", "ids"))
        ).alias("pieces")
        ids = aggregate(
            "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        )
        grouped = self.placements.groupBy("sequence_id").agg(sorted_pieces)
        columns = {
            "ids": ids,
            "doc_ids": col("pieces.doc_id"),
            "offsets": col("pieces.offset"),
        }
        return grouped.withColumns(columns).drop("pieces")


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
    exchanges: int = EXCHANGE_ROUNDS,
) -> PackingResult:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset`. Pieces are contiguous from offset 0.

    Existing `sequence_id` and `offset` columns are overwritten; all others are preserved. Duplicate rows count as
    separate pieces, and ties in length are broken by input order. Raises ValueError if a length is null or outside
    1 to `capacity`. Empty input produces an empty result.
    """
    item_col = unique_column_name(pieces, "item")
    length = col("length")
    with staged(pieces.sparkSession) as materialize_result:
        indexed = materialize_result(
            pieces.drop("sequence_id", "offset").withColumn(
                item_col, monotonically_increasing_id()
            )
        )
        is_invalid = ~coalesce(length.between(1, capacity), lit(False))
        invalid_count, short_count = indexed.agg(
            count_if(is_invalid), count_if(length < capacity)
        ).first()
        if invalid_count:
            raise ValueError(
                f"{invalid_count} pieces do not have a length from 1 to {capacity}"
            )
        items = indexed.filter(length < capacity).select(
            col(item_col).alias("item"), length.cast("long")
        )
        plan = materialize_result(
            _build_plan(
                items,
                max(math.ceil(short_count / partition_pieces), 1),
                capacity,
                exchanges,
            )
        )
    placements = indexed.join(
        plan.select(col("item").alias(item_col), "sequence_id", "offset"),
        item_col,
        "left",
    )
    full_piece_defaults = {
        "sequence_id": coalesce("sequence_id", item_col),
        "offset": coalesce("offset", lit(0)),
    }
    return PackingResult(
        placements.withColumns(full_piece_defaults).drop(item_col),
        _get_partition_stats(plan),
    )
