"""Best-fit-decreasing bin packing, and lower bounds on the number of bins required.

A function is *dual feasible* if lengths that fit in one bin still fit after it is applied to them and to the capacity.
The sum of the mapped lengths divided by the mapped capacity is then a lower bound on the bin count, often tighter than
the bound from the original lengths (Clautiaux, Alves and de Carvalho, 2010).
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Largest denominator tried for the functions that round lengths to fractions of a bin.
_MAX_DENOMINATOR = 32


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID (the index of the bin's first item) and its offset within the bin.

    Lengths must be between 1 and `capacity`. Items are stably sorted longest first, and each goes into the fullest
    bin it fits in. Ties go to the most recently updated bin.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def apply_dual_feasible_functions(
    lengths: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield the mapped lengths, with the mapped capacity appended, for each of a family of dual-feasible functions."""
    x = np.append(lengths, capacity).astype(np.int64)
    yield x
    for k in range(1, _MAX_DENOMINATOR):
        # Fekete and Schepers: an item just over 1 / (k + 1) of a bin counts as 1 / k.
        yield np.where(
            (k + 1) * x % capacity == 0, k * x, (k + 1) * x // capacity * capacity
        )
    for unit in lengths[2 * lengths <= capacity].tolist():
        # Martello and Toth: items shorter than `unit` map to 0, and those leaving less than `unit` free to a full bin.
        yield np.where(x > capacity - unit, capacity, x * (x >= unit))
        # Carlier, Clautiaux and Moukrim: count the whole units a small item contains or a large item makes unusable.
        unit_counts = np.where(
            2 * x < capacity, x // unit, capacity // unit - (capacity - x) // unit
        )
        yield np.where(2 * x == capacity, capacity // unit, 2 * unit_counts)


def compute_bin_lower_bound(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the bins needed to pack items with these distinct `lengths` and their `counts`."""
    return max(
        -(-int(mapped[:-1] @ counts) // int(mapped[-1]))
        for mapped in apply_dual_feasible_functions(lengths, capacity)
    )
