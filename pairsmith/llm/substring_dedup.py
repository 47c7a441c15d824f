"""Substring deduplication: remove long repeated passages at any position in a document.

Each sliding window of words becomes a row with its Rabin-Karp hash and position, and Spark finds the hashes that
occur more than once. These rows are several times larger than the text, so they are generated one hash range at a time.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.llm.frames import (
    estimate_partition_count,
    select_id_and_text,
    checkpoint_table,
)
from pairsmith.llm.words import (
    TokenSpans,
    lengths_to_offsets,
    exact_words,
    splitmix64_mix,
    offsets_to_segment_ids,
    rabin_karp,
    concat_ranges,
    iter_batch_slices,
    hash_tokens,
)

_SECOND_HASH_BASE = 0xD1342543DE82EF95
_TEXT_BYTES_PER_BATCH = 2**22
_WINDOWS_PER_BATCH = 2**15
_RESULT_DDL = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"
_DEDUPED_TEXT_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def _hash_windows(
    batch: pa.RecordBatch, window: int, hash_range: int, n_ranges: int
) -> pa.Table:
    """Return the windows in one hash range: a 96-bit hash (`key`, `check`), the text's `row_no` and the `start` word index.

    Windows duplicated within the batch get a salted key, and only one of them is also emitted with the original key.
    This avoids skew: even a passage that occurs in a third of all documents is spread across all tasks.
    """
    hashes, offsets = hash_tokens(batch["text"], exact_words)
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    starts = concat_ranges(offsets[:-1], n_windows)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(n_windows))
    check_hashes = splitmix64_mix(
        rabin_karp(hashes, starts, starts + window, _SECOND_HASH_BASE)
    )
    selected = np.flatnonzero(
        (check_hashes >> 32) * np.uint64(n_ranges) >> 32 == hash_range
    )
    keys = rabin_karp(hashes, starts[selected], starts[selected] + window)
    _, first_idx, key_idx, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    duplicate_idx = np.flatnonzero(counts[key_idx] > 1)
    salt = splitmix64_mix(np.asarray(batch["row_no"][:1]).view(np.uint64) + 1)
    selected = selected[np.append(first_idx, duplicate_idx)]
    return pa.table(
        {
            "key": np.append(keys[first_idx], keys[duplicate_idx] ^ salt).view(
                np.int64
            ),
            "check": check_hashes[selected].astype(np.int32),
            "row_no": batch["row_no"].take(text_idx[selected]),
            "start": (starts[selected] - offsets[text_idx[selected]]).astype(np.int32),
        }
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, hash_range: int, n_ranges: int, n_partitions: int
) -> DataFrame:
    """Return a bitmask of the hash range's repeated-window start positions, per `row_no` and 64-word `block`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                yield from _hash_windows(
                    batch[rows], window, hash_range, n_ranges
                ).to_batches(_WINDOWS_PER_BATCH)

    windows = texts.select("row_no", "text").mapInArrow(
        hash_batches, "key bigint, check int, row_no bigint, start int"
    )
    occurrences = windows.repartition(n_partitions, "key")
    # Sorting on one column is much faster than on two, so filter to duplicate keys before counting by the full hash.
    for window_spec in (Window.partitionBy("key"), Window.partitionBy("key", "check")):
        occurrences = occurrences.withColumn(
            "n_places", F.count("*").over(window_spec)
        ).filter("n_places > 1")
    mask = F.bit_or(F.expr("shiftleft(1L, start % 64)")).alias("mask")
    return checkpoint_table(
        occurrences.groupBy("row_no", F.shiftright("start", 6).alias("block")).agg(
            mask
        ),
        "repeated-windows",
    )


def _merge_intervals(
    block_masks: pa.StructArray | None, window: int
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent flagged windows into maximal word intervals."""
    if not block_masks:
        return []
    blocks, masks = map(np.asarray, block_masks.flatten())
    mask_idx, bit_idx = np.divmod(
        np.flatnonzero(
            np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little")
        ),
        64,
    )
    starts = np.sort(64 * blocks[mask_idx] + bit_idx)
    gaps = np.flatnonzero(np.diff(starts) > window)
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            (starts[np.append(gaps, -1)] + window).tolist(),
        )
    )


def _remove_intervals(
    words: TokenSpans, row_idx: int, intervals: list[tuple[int, int]]
) -> dict:
    """Remove the given word intervals from one text, along with their trailing whitespace."""
    starts = words.starts[words.bounds[row_idx] : words.bounds[row_idx + 1]]
    end = words.origins[row_idx + 1] - 1
    removal_offsets = [
        starts[word_idx] if word_idx < len(starts) else end
        for interval in intervals
        for word_idx in interval
    ]
    boundaries = [words.origins[row_idx], *removal_offsets, end]
    return {
        "text": b"".join(
            words.data[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ),
        "n_words": len(starts),
        "n_removed": sum(stop - start for start, stop in intervals),
        "removed": intervals,
    }


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, n_ranges: int = 3, task_bytes: int = 2**23
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and any repeats within a document. For each row, returns `doc_id`,
    the remaining `text`, the original `n_words`, `n_removed`, and the `removed` intervals of word indices.

    Windows are counted in `n_ranges` passes; more passes reduce peak disk usage. Each task counts the windows for about
    `task_bytes` of text. Neither setting affects the result. The text is checkpointed once and shuffled once.

    Null texts become '', and texts shorter than `window` words are unchanged. Each text is hashed whole in a single
    task, regardless of length. Every row is counted, so duplicate rows match each other. `doc_id` is passed through
    and may be null. Other columns are dropped, and empty input produces empty output.
    """
    if min(window, n_ranges) < 1:
        raise ValueError(
            "A window must have at least one word, and there must be a range of hashes"
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            words = exact_words(chunk["text"])
            results = [
                _remove_intervals(
                    words, row_idx, _merge_intervals(block_masks.values, window)
                )
                for row_idx, block_masks in enumerate(chunk["marks"])
            ]
            deduped = pa.RecordBatch.from_pylist(results, _DEDUPED_TEXT_SCHEMA)
            yield deduped.set_column(
                0, "text", deduped["text"].view(pa.string())
            ).add_column(0, "doc_id", chunk["doc_id"])

    texts = checkpoint_table(
        select_id_and_text(docs).withColumn("row_no", F.monotonically_increasing_id()),
        "numbered-texts",
    )
    n_partitions = max(
        estimate_partition_count(texts, n_ranges * task_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    masks_by_range = [
        _find_repeated_windows(texts, window, hash_range, n_ranges, n_partitions)
        for hash_range in range(n_ranges)
    ]
    masks_agg = F.collect_list(F.struct("block", "mask")).alias("marks")
    masks_by_row = (
        reduce(DataFrame.union, masks_by_range).groupBy("row_no").agg(masks_agg)
    )
    return texts.join(masks_by_row.hint("merge"), "row_no", "left").mapInArrow(
        deduplicate_batches, _RESULT_DDL
    )
