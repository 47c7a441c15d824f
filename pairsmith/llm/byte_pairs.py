"""Byte-level BPE tokenization that is several times faster than encoding each text separately.

These tokenizers always start a new token where whitespace follows non-whitespace. Texts are split at those boundaries
into *chunks*, and each distinct chunk in a batch is encoded once. Chunks of Latin letters, digits and punctuation (the
vast majority) are encoded by `tiktoken` with the same merges; the rest fall back to the original tokenizer.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from pairsmith.llm.tokenizing import ID_TYPE
from pairsmith.llm.words import lengths_to_offsets, iter_batch_slices, to_binary_array

_TEXT_BYTES_PER_BATCH = 2**23
# The regex a byte-level tokenizer uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# These characters are classified the same way in every Unicode version.
_PLAIN_CHUNK_PATTERN = r"\A[ \t\r\n]{1,16}[!-~À-ÿ]{1,100}\z"
# The vocabulary maps these bytes to their own code points, and the rest, in order, to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 0x100)
)


def _supports_rank_merging(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits by `_PRETOKENIZE_PATTERN` and always applies the merge with the lowest ID.

    The latter holds if the merges are listed in ID order and every token encodes to itself.
    """
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or model["type"] != "BPE"
        or model["dropout"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer["use_regex"]:
        return False
    for token in spec["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
        ):
            return False
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"].get(token, -1) for token in merged_tokens]
    base_vocab = set(model["vocab"]) - {
        token["content"] for token in spec["added_tokens"]
    }
    is_single_token = (
        len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
    )
    return (
        len(base_vocab) == 256 + len(merged_tokens)
        and ids == sorted(set(ids))
        and all(is_single_token)
    )


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened chunks and each text's offsets into them. Splits only after known non-whitespace."""
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    text_offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)))
    is_boundary = np.append((data == 0x20) | (data == 0x0A), True)
    space_positions = np.flatnonzero(is_boundary[2:-1]) + 2
    prev_byte = data[space_positions - 1]
    lead_byte = data[space_positions - 2]
    is_boundary[:2] = False
    is_boundary[space_positions] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        lead_byte >= 0xC3
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


class _ChunkEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab().items()
        ranks = {
            token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"): n
            for token, n in vocabulary
            if token not in self._added
        }
        self._merger = tiktoken.Encoding(
            "chunks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._n_bytes[list(ranks.values())] = list(map(len, ranks))

    def _plain(self, chunks: pa.Array) -> pa.LargeListArray:
        """Encode chunks as one string and split by byte length; safe as each has leading but no trailing whitespace."""
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays([0, len(chunks)], chunks),
            pa.scalar("", chunks.type),
        )
        ids = self._merger.encode_to_numpy(
            joined[0].as_py(), disallowed_special=()
        ).astype(ID_TYPE)
        chunk_offsets = lengths_to_offsets(np.asarray(pc.binary_length(chunks)))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), chunk_offsets), ids
        )

    def _others(self, chunks: pa.Array) -> pa.LargeListArray:
        ids = [
            self._tokenizer.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks.to_pylist()
        ]
        return pa.array(ids, pa.large_list(pa.uint32()))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        chunks, text_bounds = _split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        distinct = dict_encoded.dictionary.view(pa.large_string())
        is_plain = np.array(pc.match_substring_regex(distinct, _PLAIN_CHUNK_PATTERN))
        for token in self._added:
            is_plain &= ~np.asarray(pc.match_substring(distinct, token))
        encoded = pa.concat_arrays(
            [
                self._others(distinct.filter(~is_plain)),
                self._plain(distinct.filter(is_plain)),
            ]
        )
        inverse_order = np.argsort(np.argsort(is_plain, kind="stable"))
        ids = encoded.take(inverse_order[np.asarray(dict_encoded.indices)])
        return np.split(
            np.asarray(ids.values), np.asarray(ids.offsets)[text_bounds[1:-1]]
        )


class BytePairEncoder:
    """Encodes text using a byte-level BPE file from the `tokenizers` library. Used like a `TextEncoder`.

    The tokenizer is serialized to the executors. Raises `ValueError` if its settings could make these IDs differ from its own.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _supports_rank_merging(tokenizer):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer; use a TextEncoder"
            )
        self._definition = tokenizer.to_str()

    def __call__(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's `doc_id` and the token IDs of its full `text`, without adding special tokens."""
        encoder = None
        for batch in batches:
            encoder = encoder or _ChunkEncoder(self._definition)
            for row_slice in iter_batch_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                yield from zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    encoder(batch["text"][row_slice]),
                )
                # Arrow's pool retains freed memory, and the Python worker is reused for other tasks.
                pa.default_memory_pool().release_unused()
