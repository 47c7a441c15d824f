"""Test batch word splitting, hashing and array packing against pure Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairsmith.llm.frames import sum_matrices
from pairsmith.llm.parcels import (
    MESSAGES_DDL,
    ShardRouter,
    MergedMessages,
    pack,
    unpack,
)
from pairsmith.llm.words import (
    exact_words,
    lower_words,
    plain_words,
    rabin_karp,
    iter_batch_slices,
    hash_tokens,
)
from tests.llm import corpus

TEXTS = st.lists(
    st.text("aA\0 \t\n\x0b\r\x1c\xa0é" + "b" * 20, max_size=90), min_size=1, max_size=6
)


def to_word_lists(words):
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace(texts):
    assert to_word_lists(exact_words(pa.array(texts))) == list(map(corpus.words, texts))
    assert to_word_lists(lower_words(pa.array(["skipped", *texts])[1:])) == list(
        map(corpus.lower_words, texts)
    )


def test_plain_words_lowercases_and_strips_punctuation():
    assert to_word_lists(plain_words(pa.array(["¿QUÉ?—it’s «A-1»…", "!"]))) == [
        ["qué", "it", "s", "a", "1"],
        [],
    ]


def test_only_equal_words_have_equal_hashes():
    unique_words = sorted(
        {
            "a" * n + char + "a" * suffix_len
            for n in range(42)
            for char in "ab\0"
            for suffix_len in (0, 9)
        }
    )
    hashes, _ = hash_tokens(
        pa.array([" ".join(unique_words), "\n\t".join(unique_words)]), exact_words
    )
    first, second = hashes.reshape(2, -1)
    assert len(set(first)) == len(unique_words) and (first == second).all()


def test_rabin_karp_matches_polynomial_hash_at_any_offset():
    values = np.random.default_rng(0).integers(2**64, size=50, dtype=np.uint64)
    starts = np.arange(44)
    expected = [
        sum(int(value) * 7**n for n, value in enumerate(values[start : start + 6]))
        % 2**64
        for start in starts
    ]
    assert rabin_karp(values, starts, starts + 6, base=7).tolist() == expected


def test_slices_cover_every_text_once():
    texts = pa.array(["abc", "", "x" * 50, "de", "f", "ghijk"])
    assert [(rows.start, rows.stop) for rows in iter_batch_slices(texts, 6)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300))))
@settings(deadline=None)
def test_pack_unpack_round_trip(arrays):
    payload = pa.scalar(pack(*(np.array(array, np.int64) for array in arrays)))
    assert [array.tolist() for array in unpack(payload)] == arrays


@pytest.mark.parametrize("fan_out", [3, 6, 30])
def test_router_returns_global_totals_for_any_fan_out(spark, fan_out):
    rng = np.random.default_rng(1)
    router = ShardRouter(26, fan_out)
    keys = np.sort(rng.integers(2**64, size=400, dtype=np.uint64))
    counts_by_sender = rng.integers(3, size=(40, 400))
    messages = pa.concat_tables(
        router.send(sender, keys[counts > 0], counts[counts > 0])
        for sender, counts in enumerate(counts_by_sender)
    )

    def aggregate_shard(received: pa.Table) -> pa.Table:
        merged = MergedMessages(received, np.add)
        return merged.reply(*merged.values, np.full(len(merged.keys), len(received)))

    replies_df = router.round_trip(
        spark.createDataFrame(messages),
        lambda shards: shards.applyInArrow(aggregate_shard, MESSAGES_DDL),
        np.add,
    )
    replies = replies_df.toArrow()
    for sender, counts in enumerate(counts_by_sender):
        totals, n_messages = router.read(
            replies.filter(np.equal(replies["party"], sender)), keys[counts > 0]
        )
        assert totals.tolist() == counts_by_sender.sum(axis=0)[counts > 0].tolist()
        assert n_messages.max() <= 1.5 * fan_out
    assert len(messages) <= 40 * fan_out


def test_matrices_are_summed_across_partitions_and_stripes(spark):
    pattern = np.arange(70_000).reshape(7, -1)
    total = sum_matrices(
        spark.range(0, 100, 1, 5),
        lambda batch: batch["id"].to_numpy().sum() * pattern,
        pattern.shape,
    )
    assert (total == 4950 * pattern).all()
