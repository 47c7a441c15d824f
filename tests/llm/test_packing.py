"""Round-trip tests for sequence packing: the pieces must reassemble into each document's token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pairsmith.llm.packing import PackingConfig, assemble_sequences, pack_documents
from pairsmith.llm.queries import packed_pieces
from pairsmith.llm.tokenizing import ID_TYPE, TextEncoder, resolve_tokenizer_path
from tests.helpers import to_multiset
from tests.llm.corpus import (
    write_documents_table,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_TEXTS = [
    "It's  é ́x ΟΔΟΣ İ",
    " a<|endoftext|>b <|startoftext|> ",
    "1,5\x85€ 'll ' s",
    "a\x0bb\x1fc",
]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(resolve_tokenizer_path(WORD_BPE), by_word=True)


def unpack_token_ids(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE, True), ("byte_bpe_50k.json", False)]
)
def test_round_trip_with_little_padding(spark, name, by_word):
    rng = random.Random(0)
    path = resolve_tokenizer_path(name)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, rng.randrange(90)) for n in range(500)),
            ]
        ),
        *make_edge_case_rows(900),
    ]
    config = PackingConfig(capacity=200, n_open=4, max_padding=5, fan_in=3)
    pieces = pack_documents(
        create_documents_df(spark, rows, 5), TextEncoder(path, by_word), 1, config
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        assert piece.start == len(by_document[piece.doc_id, piece.doc_tokens])
        by_document[piece.doc_id, piece.doc_tokens] += unpack_token_ids(piece.ids)
    for piece in pieces.orderBy("offset").collect():
        assert piece.offset == len(
            by_sequence[piece.sequence_id]
        ) and piece.length == len(unpack_token_ids(piece.ids))
        by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)

    tokenizer = Tokenizer.from_file(path)
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    assert by_document == {(doc_id, len(ids)): ids for doc_id, ids in expected.items()}
    assert max(map(len, by_sequence.values())) == 200
    assert sum(map(len, expected.values())) / (200 * len(by_sequence)) > 0.97
    assert sum(len(ids) < 195 for ids in by_sequence.values()) <= 2

    for sequence in assemble_sequences(pieces, pad_id=7, capacity=200).collect():
        token_ids = by_sequence[sequence.sequence_id]
        assert unpack_token_ids(sequence.ids) == token_ids + [7] * (
            200 - len(token_ids)
        ) * (len(token_ids).bit_count() > 1)


def test_packing_uses_best_fit(spark, encoder):
    rows = [(n, "a " * (length - 1)) for n, length in enumerate([5, 7, 3, 5])]
    docs = create_documents_df(spark, rows, 1).sortWithinPartitions("doc_id")
    pieces = pack_documents(docs, encoder, 1, PackingConfig(capacity=10, n_open=2))
    assert sorted(
        row.doc_ids for row in assemble_sequences(pieces, 0, 10).collect()
    ) == [[0, 3], [1, 2]]


@pytest.mark.parametrize(("max_padding", "n_sequences"), [(3, 12), (4, 20)])
def test_documents_are_split_only_to_respect_max_padding(
    spark, encoder, max_padding, n_sequences
):
    docs = create_documents_df(spark, enumerate(["a a a a a"] * 20), 1)
    pieces = pack_documents(
        docs, encoder, 1, PackingConfig(capacity=10, n_open=1, max_padding=max_padding)
    ).collect()
    sequence_lengths = Counter()
    for piece in pieces:
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths.values())[1] >= 10 - max_padding
        and len(sequence_lengths) >= n_sequences
    )
    assert (len(pieces) == 20) == (n_sequences == 20)


def test_partial_sequences_are_merged_across_partitions(spark, encoder):
    rows = [(None, "a"), (None, None), *[(1, "a b")] * 7]
    pieces = pack_documents(create_documents_df(spark, rows, 4), encoder, 1)
    assert to_multiset(pieces.select("doc_id", "length")) == Counter(
        {(None, 2): 1, (None, 1): 1, (1, 3): 7}
    )
    assert pieces.select("sequence_id").distinct().count() == 1


def test_empty_input(spark, encoder):
    assert pack_documents(create_documents_df(spark, []), encoder, 1).count() == 0


def test_by_word_rejects_tokenizer_that_crosses_word_boundaries():
    with pytest.raises(ValueError, match="by_word"):
        TextEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), by_word=True)


def test_by_word_encoding_matches_full_text_encoding(encoder):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    parts = [
        *"aSs'éÉßΣİ \n\x1c\x85.!-=<1",
        "\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(20_000)]
    for doc_id, ids in encoder(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    ):
        assert (
            ids.tolist()
            == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        )


def test_closed_sequences_match_reference_with_ties(spark, encoder):
    lengths, open_seqs, closed_seqs = (
        random.Random(1).choices(range(1, 9), k=300),
        [],
        [],
    )
    for doc_id, length in enumerate(lengths):
        fullest_first = sorted(open_seqs, key=lambda seq: -sum(lengths[n] for n in seq))
        best_fit = next(
            (
                seq
                for seq in fullest_first
                if sum(lengths[n] for n in seq) + length <= 10
            ),
            [],
        )
        if not best_fit and len(open_seqs) == 3:
            closed_seqs.append(fullest_first[0])
        best_fit.append(doc_id)
        if sum(lengths[n] for n in best_fit) == 10:
            closed_seqs.append(best_fit)
        open_seqs = [
            seq
            for seq in [
                *(other for other in open_seqs if other is not best_fit),
                best_fit,
            ]
            if seq not in closed_seqs
        ]
    docs = create_documents_df(
        spark, ((n, "a " * (length - 1)) for n, length in enumerate(lengths)), 1
    )
    pieces = pack_documents(
        docs.sortWithinPartitions("doc_id"),
        encoder,
        1,
        PackingConfig(10, n_open=3, max_padding=10),
    )
    sequences = [
        row.doc_ids
        for row in assemble_sequences(pieces, 0, 10).orderBy("sequence_id").collect()
    ]
    assert sequences[: len(closed_seqs)] == closed_seqs and len(sequences) <= len(
        closed_seqs
    ) + len(open_seqs)


def test_query_checksums_match_tokenizer_output(spark, tmp_path):
    rows = [(n, generate_text(n, 40 * n)) for n in range(30)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for _, text in rows
    ]
    pieces = packed_pieces(spark, write_documents_table(tmp_path, rows)).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids))
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(ids[doc_id][start : start + length]),
            len(ids[doc_id]),
        )
        assert offset + length <= 2048
