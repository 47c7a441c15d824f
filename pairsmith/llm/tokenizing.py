"""Encode batches of texts as token IDs using a tokenizer file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pairsmith.llm.words import lengths_to_offsets, iter_batch_slices

# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 6 * 2**20
_WORDS_PER_CALL = 2000
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = '!"#$%&()*+,./:;?-'
# Sample text used to verify that word-by-word encoding matches whole-text encoding.
_PROBE_TEXT = (
    f"The  Fox,\tit's said:\n12 DÉJÀ vu... {_PLAIN_LETTERS} {'x'.join(_PUNCTUATION)}"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Give the tokenizers' folder, or name it in the environment variable TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, ID_TYPE
        )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids = [np.empty(0, ID_TYPE)]
    lengths = [np.empty(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
    )


def _encode_via_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Apply `encode` to the distinct words, then reassemble the token IDs of each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _encode_plain_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words of `_PLAIN_LETTERS` directly with the model, since normalization would cost more than the merges."""

    def normalize_letter(letter: str) -> str:
        return tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )[0][0]

    translation_table = {
        ord(letter): normalize_letter(letter) for letter in _PLAIN_LETTERS
    }
    tokenize = tokenizer.model.tokenize
    ids, offsets = array("I"), array("i", [0])
    for word in words.to_numpy(zero_copy_only=False):
        ids.extend(
            [
                token.id
                for token in tokenize(
                    word if word.isascii() else word.translate(translation_table)
                )
            ]
        )
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids, ID_TYPE))


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Tokenize each distinct word in a batch once, regardless of case or trailing punctuation."""

    def encode_normalized_words(words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        plain_ids = _encode_plain_words(tokenizer, words.filter(is_plain))
        other_ids = _encode_words(tokenizer, words.filter(~is_plain))
        return pa.concat_arrays([other_ids, plain_ids]).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def encode_raw_words(words: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words), f"([a-z])([{_PUNCTUATION}])", r"\1 \2"
        )
        return _encode_via_distinct_words(normalized, encode_normalized_words)

    return (
        np.asarray(ids.values)
        for ids in _encode_via_distinct_words(texts, encode_raw_words)
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    probe = pa.array([_PROBE_TEXT])
    return np.array_equal(
        *_encode_by_word(tokenizer, probe), *_encode_whole(tokenizer, probe)
    )


class TextEncoder:
    """A serializable tokenizer that is shipped to executors, so only the driver needs the tokenizer file.

    Set `by_word` for an uncased tokenizer that discards whitespace and splits letters from punctuation. It produces
    the same IDs several times faster. A tokenizer that fails the compatibility check raises ValueError.
    """

    def __init__(self, path: str, by_word: bool = False):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word and not _supports_word_encoding(tokenizer):
            raise ValueError(
                f"{path} does not treat words one by one; do without by_word"
            )
        self._definition = tokenizer.to_str()
        self._encode = _encode_by_word if by_word else _encode_whole

    def __call__(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's `doc_id` and the token IDs of its full `text`, without adding special tokens."""
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or Tokenizer.from_str(self._definition)
            for rows in iter_batch_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                yield from zip(
                    batch["doc_id"][rows].to_pylist(),
                    self._encode(tokenizer, batch["text"][rows]),
                )
                # Arrow's memory pool retains freed memory, and the worker is reused for other tasks.
                pa.default_memory_pool().release_unused()
