"""Detect and collapse periodic runs (tandem repeats) in text, which are typical of spam and looping generators.

Adjacent suffix array entries form edges weighted by their longest common prefix (LCP). Kruskal's algorithm processes
the edges in descending LCP order using union-find, and each component keeps its word positions sorted. Two positions
that become adjacent in a union have exactly that edge's LCP. If their distance is at most the LCP, the text is
periodic from the first position, with that distance as its period. The period is minimal, because a smaller one would
imply another position between them. Each run is reported once, by the pair at its start.
"""

from array import array
from bisect import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairsmith.llm.frames import select_id_and_text
from pairsmith.llm.suffixes import build_lcp_array, build_suffix_array
from pairsmith.llm.words import (
    TokenSpans,
    lengths_to_offsets,
    exact_words,
    offsets_to_segment_ids,
    iter_batch_slices,
    to_binary_array,
    append_end_markers,
    dictionary_encode_tokens,
)

_RUN_DDL = "struct<start: bigint, length: bigint, period: bigint>"
_RESULT_DDL = f"doc_id bigint, n_words bigint, n_dropped bigint, runs array<{_RUN_DDL}>, text string"
_BLOCK_POSITIONS = 512
# Bounds each component's positions at both ends; too far from any real position to form a repeat with it.
_SENTINEL_POSITION = 2**60


@dataclass(frozen=True)
class RepetitionConfig:
    """Detection thresholds: a run must span at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run holds its period at least twice")

    def least_overlap(self) -> int:
        """Return the minimum number of words that a qualifying run has after its first period."""
        periods = range(1, max(self.min_words, 1) + 1)
        return min(
            max(self.min_words, self.min_repeats * period) - period
            for period in periods
        )


class _SortedPositions:
    """A component's positions in ascending order, stored in small blocks to keep insertions cheap."""

    __slots__ = ("_blocks", "_heads")

    def __init__(self, position: int):
        self._blocks = [array("q", (-_SENTINEL_POSITION, position, _SENTINEL_POSITION))]
        self._heads = [-_SENTINEL_POSITION]

    def __iter__(self) -> Iterator[int]:
        return (
            position
            for position in chain.from_iterable(self._blocks)
            if abs(position) != _SENTINEL_POSITION
        )

    def absorb(self, sorted_positions: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Merge in another component's positions, yielding adjacent pairs with one position from each component."""
        blocks = self._blocks
        heads = self._heads
        last_inserted = None
        successor = None
        for position in sorted_positions:
            next_block_idx = bisect(heads, position)
            block = blocks[next_block_idx - 1]
            insert_idx = bisect(block, position)
            if block[insert_idx - 1] != last_inserted:
                if last_inserted is not None:
                    yield last_inserted, successor
                yield block[insert_idx - 1], position
                successor = (
                    block[insert_idx]
                    if insert_idx < len(block)
                    else heads[next_block_idx]
                )
            block.insert(insert_idx, last_inserted := position)
            if len(block) == 2 * _BLOCK_POSITIONS:
                blocks[next_block_idx - 1 : next_block_idx] = (
                    block[:_BLOCK_POSITIONS],
                    block[_BLOCK_POSITIONS:],
                )
                heads.insert(next_block_idx, block[_BLOCK_POSITIONS])
        yield last_inserted, successor


def _find_runs_kruskal(
    symbols: np.ndarray, config: RepetitionConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and period of every run, in no particular order."""
    suffix_array = build_suffix_array(symbols)
    lcp_array = build_lcp_array(symbols, suffix_array)
    edges = np.flatnonzero(lcp_array >= config.least_overlap())
    edges = edges[np.argsort(-lcp_array[edges])]
    parents, sizes, text = map(
        memoryview, (np.arange(len(symbols)), np.ones(len(symbols), np.int64), symbols)
    )
    components: dict[int, _SortedPositions] = {}
    min_words = config.min_words
    min_repeats = config.min_repeats
    for small, large, lcp in zip(
        *map(
            memoryview, (suffix_array[edges], suffix_array[edges + 1], lcp_array[edges])
        )
    ):
        while small != parents[small]:
            small = parents[small]
        while large != parents[large]:
            large = parents[large]
        if sizes[small] > sizes[large]:
            small, large = large, small
        if sizes[large] == 1:
            components[large] = _SortedPositions(large)
        parents[small] = large
        sizes[large] += sizes[small]
        for first, second in components[large].absorb(components.pop(small, (small,))):
            period = second - first
            length = period + lcp
            if (
                length >= min_repeats * period
                and text[first - 1] != text[second - 1]
                and length >= min_words
            ):
                yield first, length, period


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any [start, end) range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _drop_words(words: TokenSpans, is_dropped: np.ndarray) -> pa.Array:
    """Remove the flagged words and their preceding whitespace. The first word of a text must not be flagged."""
    first, stop = (
        np.flatnonzero(np.diff(is_dropped, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    drop_starts = words.ends[first - 1]
    drop_ends = words.ends[stop - 1]
    keep_mask = ~_build_coverage_mask(drop_starts, drop_ends, len(words.data))
    keep_mask[words.origins - 1] = False
    bytes_dropped_before = lengths_to_offsets(drop_ends - drop_starts)[
        np.searchsorted(drop_starts, words.origins)
    ]
    offsets = (
        words.origins - bytes_dropped_before - np.arange(1, len(words.origins) + 1)
    )
    return (
        to_binary_array(words.data[keep_mask], offsets)
        .cast(pa.binary())
        .view(pa.string())
    )


def _collapse_batch(docs: pa.RecordBatch, config: RepetitionConfig) -> pa.RecordBatch:
    words = exact_words(docs["text"])
    token_ids, vocabulary = dictionary_encode_tokens(words)
    symbols, doc_offsets = append_end_markers(token_ids + 1, words.bounds)
    symbols += offsets_to_segment_ids(doc_offsets) * (len(vocabulary) + 1)
    runs = np.fromiter(_find_runs_kruskal(symbols, config), (np.int64, 3))
    position, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    run_offsets = np.searchsorted(position, doc_offsets)
    doc_idx = offsets_to_segment_ids(run_offsets)
    first_word = position - doc_idx
    is_dropped = _build_coverage_mask(
        first_word + period, first_word + length, len(token_ids)
    )
    run_structs = pa.StructArray.from_arrays(
        [position - doc_offsets[doc_idx], length, period], ["start", "length", "period"]
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_dropped": np.diff(lengths_to_offsets(is_dropped)[words.bounds]),
            "runs": pa.ListArray.from_arrays(run_offsets, run_structs),
            "text": _drop_words(words, is_dropped),
        }
    )


def collapse_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, detected `runs`, and `text` with its `n_dropped` repeated words removed.

    Words are split on ASCII whitespace and compared bytewise. Each run has a `start`, `length` and minimal `period`
    in words, and cannot be extended in either direction. Runs may overlap or nest, and are sorted by start, then
    period. A word and its preceding whitespace are removed if the word lies after the first period of any run that
    contains it. The rest of the text is unchanged. No shuffle is required.

    Null text is treated as '', with no words or runs. Duplicate rows each get an output row, and `doc_id` is passed
    through and may be null. Other columns are dropped, and empty input produces empty output. Each text is searched in
    full regardless of length, so there is no limit on the period; this takes about 200 bytes of memory per word.
    """

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _collapse_batch(batch[row_slice], config)
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        )

    return select_id_and_text(docs).mapInArrow(collapse_partition, _RESULT_DDL)
