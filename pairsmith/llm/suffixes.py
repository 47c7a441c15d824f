"""Suffix array and longest common prefix (LCP) array construction for a sequence of symbols.

The sequence must end with a unique sentinel. To process several texts at once, give each a disjoint alphabet and
its own sentinel.
"""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling and re-sorting only tied suffixes."""
    suffix_array = np.argsort(symbols)
    pending = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    keys, prefix_length = symbols[suffix_array], 1
    while len(pending):
        is_bucket_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[pending]] = np.maximum.accumulate(pending * is_bucket_start)
        pending = pending[~(is_bucket_start & np.append(is_bucket_start[1:], True))]
        tied_suffixes = suffix_array[pending]
        keys = rank[tied_suffixes] * len(symbols) + rank[tied_suffixes + prefix_length]
        key_order = np.argsort(keys)
        suffix_array[pending], keys, prefix_length = (
            tied_suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return suffix_array


def _compute_pairwise_lcp(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, doubling the number of symbols compared at each step."""
    lengths, pending, n_compared = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        0,
    )
    while len(pending):
        offsets = np.arange(n_compared, 2 * n_compared + 1)
        left, right = (
            symbols.take(starts[pending, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        mismatches = left != right
        lengths[pending] = n_compared + mismatches.argmax(axis=1)
        pending, n_compared = pending[~mismatches.any(axis=1)], 2 * n_compared + 1
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of the suffixes at `suffix_array[k]` and `suffix_array[k + 1]`, for every k.

    If both suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting one
    position earlier. Only the remaining (irreducible) pairs are compared directly, and their LCPs sum to O(n log n)
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    left_starts = suffix_array[:-1]
    right_starts = suffix_array[1:]
    is_irreducible = symbols[left_starts - 1] != symbols[right_starts - 1]
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[right_starts[is_irreducible]] = right_starts[
        is_irreducible
    ] + _compute_pairwise_lcp(
        symbols, left_starts[is_irreducible], right_starts[is_irreducible]
    )
    return np.maximum.accumulate(match_ends)[right_starts] - right_starts
