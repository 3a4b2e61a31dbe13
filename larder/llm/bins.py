"""Bin packing within a partition: best-fit decreasing, plus lower bounds that can prove a packing optimal."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset. Equal lengths keep input order."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has exactly r units free, so the lowest set bit that fits is the best fit.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        free_space, bin_id = capacity, item
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if remaining := free_space - length:
            bins_by_free_space[remaining].append(bin_id)
            free_space_mask |= 1 << remaining
    return bin_ids, offsets


def _dual_feasible_functions(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield transformed sizes and capacities that keep every feasible packing feasible (Clautiaux et al., 2010)."""
    yield sizes, capacity
    for steps in _ROUNDING_STEPS:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        yield np.where(
            remainder == 0, sizes * steps, quotient * capacity
        ), capacity * steps
    for threshold in sizes[2 * sizes <= capacity].tolist():
        yield np.where(
            sizes > capacity - threshold,
            capacity,
            np.where(sizes < threshold, 0, sizes),
        ), capacity
        slots = capacity // threshold
        above_half = 2 * (slots - (capacity - sizes) // threshold)
        below_half = 2 * (sizes // threshold)
        yield np.select(
            [2 * sizes > capacity, 2 * sizes < capacity],
            [above_half, below_half],
            slots,
        ), 2 * slots


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items."""
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        -(-int(weights @ counts) // bin_size)
        for weights, bin_size in _dual_feasible_functions(sizes, capacity)
    )
