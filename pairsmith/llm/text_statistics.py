"""Surface-level text features that need no vocabulary, so they work for any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from pairsmith.llm.words import (
    exact_words,
    hash_spans,
    offsets_to_segment_ids,
    hash_pairs,
    iter_batch_slices,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,",
    "other_punctuation": b"!?;:'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_N_LETTER_CLASSES = 2

# The first two features are log-scaled. The rest are square roots of byte fractions, then of word fractions.
STATISTICS = (
    "n_words",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "odd_starts",
    "odd_ends",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)


def _count_duplicates(
    hashes: np.ndarray, row_ids: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count the duplicate hashes in each text, excluding first occurrences."""
    keys = np.sort(row_ids.astype(np.uint64) << 44 | hashes >> 20)
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 44).astype(np.int64), minlength=n_rows
    )


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    words, n_rows = exact_words(texts), len(texts)
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    spans = zip(words.origins.tolist(), (words.origins[1:] - 1).tolist())
    byte_counts = np.array(
        [
            np.bincount(byte_classes[start:end], minlength=len(_BYTE_CLASSES) + 1)
            for start, end in spans
        ]
    )

    row_ids = offsets_to_segment_ids(words.bounds)
    lengths = words.ends - words.starts
    hashes = hash_spans(words.data, words.starts, words.ends)
    has_nonletter_start, has_nonletter_end = (
        byte_classes[positions] >= _N_LETTER_CLASSES
        for positions in (words.starts, words.ends - 1)
    )
    repeats_previous = np.append(
        False, (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    )[: len(row_ids)]
    word_masks = [
        (lengths <= 3) & ~has_nonletter_start,
        lengths >= 10,
        has_nonletter_start,
        has_nonletter_end,
        repeats_previous,
    ]
    within_text = row_ids[2:] == row_ids[:-2]
    trigram_hashes = hash_pairs(hash_pairs(hashes[:-2], hashes[1:-1]), hashes[2:])
    word_counts = [
        *(np.bincount(row_ids[mask], minlength=n_rows) for mask in word_masks),
        _count_duplicates(hashes, row_ids, n_rows),
        _count_duplicates(
            trigram_hashes[within_text], row_ids[2:][within_text], n_rows
        ),
    ]

    n_words = np.diff(words.bounds)
    inv_n_words = 1 / np.maximum(n_words, 1)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(np.bincount(row_ids, lengths, n_rows) * inv_n_words),
            np.sqrt(
                byte_counts[:, :-1]
                / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
            ),
            *(np.sqrt(count * inv_n_words) for count in word_counts),
        ]
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text, without truncation. Empty texts produce all zeros."""
    return np.vstack(
        [
            np.empty((0, len(STATISTICS))),
            *(
                _compute_batch_statistics(texts[rows])
                for rows in iter_batch_slices(texts)
            ),
        ]
    )
