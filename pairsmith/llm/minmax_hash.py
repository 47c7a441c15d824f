"""Shingle sets, min-max hash signatures, and exact Jaccard comparison within a single task.

Min-max hashing (Ji et al., 2013) keeps both the minimum and the maximum of a set under each permutation. Each
matches between two sets with probability equal to their Jaccard similarity, so a signature needs half as many
permutations as MinHash. The two values are sampled without replacement, which lowers the estimator's variance.
"""

import numpy as np
import pyarrow as pa

from pairsmith.llm.words import (
    lengths_to_offsets,
    lower_words,
    splitmix64_mix,
    rabin_karp,
    concat_ranges,
    hash_tokens,
)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their offsets. A text shorter than a shingle counts as one."""
    hashes, word_offsets = hash_tokens(texts, lower_words)
    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    shingles = splitmix64_mix(
        rabin_karp(hashes, starts, starts + np.repeat(widths, counts))
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one row per set: the minimum under each permutation, followed by the maxima. Empty sets get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    values = (shingles >> 32).astype(np.uint32)
    extrema = np.zeros((2, n_permutations, len(offsets) - 1), np.uint32)
    hash_params = (
        splitmix64_mix(np.arange(1, n_permutations + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(-1, 2)
    )
    for perm_idx, (multiplier, increment) in enumerate(hash_params):
        permuted = values * (multiplier | 1)
        permuted += increment
        extrema[0, perm_idx, non_empty] = np.minimum.reduceat(permuted, starts)
        extrema[1, perm_idx, non_empty] = np.maximum.reduceat(permuted, starts)
    return extrema.reshape(2 * n_permutations, -1).T


def compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, n_bands: int, band_size: int
) -> np.ndarray:
    """Return one row of LSH band hashes per set. Each band has its own seed, so different bands do not match."""
    signature_length = n_bands * band_size
    bands = compute_signatures(shingles, offsets, (signature_length + 1) // 2)[
        :, :signature_length
    ].reshape(-1, n_bands, band_size)
    keys = splitmix64_mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for position in range(band_size):
        keys = splitmix64_mix(keys + bands[:, :, position])
    return keys.view(np.int64)


def cluster_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Sets are linked if their Jaccard similarity is at least `threshold_percent`. The graph traversal compares each
    set only with unvisited sets, so a group of near-duplicates takes one pass and no pair list is materialized.
    """
    sizes = np.diff(offsets)
    roots = np.arange(len(offsets) - 1)
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    codes = codes[is_shared]
    offsets = lengths_to_offsets(is_shared)[offsets]
    n_shared = np.diff(offsets)
    unvisited = np.flatnonzero(
        (n_shared > 0) & (100 * n_shared >= threshold_percent * sizes)
    )
    unvisited_codes = codes[concat_ranges(offsets[unvisited], n_shared[unvisited])]
    in_probe = np.zeros(len(counts), np.int32)
    stack: list[int] = []
    while len(unvisited) > (not stack):
        if not stack:
            stack, unvisited, unvisited_codes = (
                [unvisited[0]],
                unvisited[1:],
                unvisited_codes[n_shared[unvisited[0]] :],
            )
        probe = stack.pop()
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = 1
        n_common = np.add.reduceat(
            in_probe[unvisited_codes], lengths_to_offsets(n_shared[unvisited])[:-1]
        )
        in_probe[probe_codes] = 0
        is_similar = 100 * n_common >= threshold_percent * (
            sizes[probe] + sizes[unvisited] - n_common
        )
        if is_similar.any():
            roots[unvisited[is_similar]] = roots[probe]
            stack.extend(unvisited[is_similar])
            unvisited, unvisited_codes = (
                unvisited[~is_similar],
                unvisited_codes[np.repeat(~is_similar, n_shared[unvisited])],
            )
    return roots
