"""Vectorised tokenisation and 64-bit token hashing over the UTF-8 bytes of a batch of texts.

Tokens are delimited by spaces and U+0009 to U+000D. The values for a batch are stored in one flat array
with offsets, so the values of text `i` are `values[offsets[i] : offsets[i + 1]]`.
"""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Sized so that the working arrays fit in the CPU cache.
SLICE_BYTES = 2**18

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LOWERCASE_LETTERS_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


class TokenSpans(NamedTuple):
    """Byte offsets of the tokens in a batch of texts.

    Token `j` is `data[starts[j] : ends[j]]`, and text `i` is `data[origins[i] : origins[i + 1] - 1]`.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment (text) that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    return np.bincount(
        offsets_to_segment_ids(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of up to `max_bytes` without splitting a text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join the texts with a space before each and eight after the last; return the bytes and text offsets."""
    joined = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 7])
    return joined, lengths_to_offsets(np.asarray(pc.binary_length(texts)) + 1) + 1


def _find_token_spans(data: np.ndarray, text_offsets: np.ndarray) -> TokenSpans:
    in_token = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return TokenSpans(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def exact_words(texts: pa.Array) -> TokenSpans:
    """Tokenise on ASCII whitespace without normalisation."""
    joined, text_offsets = _concat_texts(texts)
    return _find_token_spans(np.frombuffer(joined, np.uint8), text_offsets)


def lower_words(texts: pa.Array) -> TokenSpans:
    """Lowercase ASCII letters and tokenise on ASCII whitespace."""
    return exact_words(pc.ascii_lower(texts))


def plain_words(texts: pa.Array) -> TokenSpans:
    """Lowercase all letters and tokenise, treating punctuation as whitespace."""
    joined, text_offsets = _concat_texts(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(joined.translate(_PUNCTUATION_TO_SPACE)), np.uint8)
    # In UTF-8, Latin-1 symbols start with C2, and typographic spaces, dashes and quotes with E2 80.
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    data[symbol_starts[:, None] + np.arange(2)] = 0x20
    data[punct_starts[data[punct_starts + 1] == 0x80][:, None] + np.arange(3)] = 0x20
    return _find_token_spans(data, text_offsets)


def tokenize_letters(texts: pa.Array) -> TokenSpans:
    """Tokenise into runs of ASCII letters (lowercased) and non-ASCII characters (unchanged)."""
    joined, text_offsets = _concat_texts(texts)
    return _find_token_spans(
        np.frombuffer(joined.translate(_LOWERCASE_LETTERS_TABLE), np.uint8),
        text_offsets,
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array over `data`, split at the ascending `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_tokens(
    tokens: TokenSpans,
) -> tuple[np.ndarray, pa.LargeBinaryArray]:
    """Return each token's dictionary index and the dictionary of distinct tokens, compared bytewise."""
    offsets = np.append(0, np.column_stack((tokens.starts, tokens.ends)))
    encoded = (
        to_binary_array(tokens.data, offsets)
        .take(np.arange(1, len(offsets), 2))
        .dictionary_encode()
    )
    return np.asarray(encoded.indices).astype(np.int64), encoded.dictionary


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of `TokenSpans.data`, eight bytes at a time. Spans over 32 bytes are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = (
        splitmix64_mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = splitmix64_mix(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_tokens(
    texts: pa.Array, tokenizer: Callable[[pa.Array], TokenSpans]
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise a non-empty batch and return the token hashes with their per-text offsets."""
    hashes, lengths = [], []
    for batch_slice in iter_batch_slices(texts):
        tokens = tokenizer(texts[batch_slice])
        hashes.append(hash_spans(tokens.data, tokens.starts, tokens.ends))
        lengths.append(np.diff(tokens.bounds))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def rabin_karp(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = int(_GOLDEN_RATIO_64),
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each span `hashes[start:end]`. `base` must be odd.

    Each hash is derived from the difference of two prefix sums, so its cost is independent of span length.
    """
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return splitmix64_mix(first + _GOLDEN_RATIO_64) + second


def recover_second_hashes(pair_hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Invert `hash_pairs` to recover the second hash of each pair, given the first."""
    return pair_hashes - splitmix64_mix(first + _GOLDEN_RATIO_64)


def append_end_markers(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append the end marker 0 to each text, so that `np.roll(symbols, 1)` gives every symbol's predecessor."""
    return np.insert(hashes, offsets[1:], 0), offsets + np.arange(len(offsets))
