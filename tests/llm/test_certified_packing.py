"""Test that best-fit packing round-trips exactly and that its bounds hold against optimal packings of small inputs."""

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pairsmith.llm.bin_packing import (
    best_fit_decreasing,
    apply_dual_feasible_functions,
    compute_bin_lower_bound,
)
from pairsmith.llm.byte_pairs import BytePairEncoder
from pairsmith.llm.certified_packing import (
    RepackingConfig,
    compute_sequence_lower_bound,
    pack_best_fit,
    place_pieces,
)
from pairsmith.llm.packing import assemble_sequences
from pairsmith.llm.queries import best_fit_pieces
from pairsmith.llm.tokenizing import ID_TYPE, TextEncoder, resolve_tokenizer_path
from tests.helpers import (
    to_multiset,
    executed_plans,
    create_df,
    get_shuffled_columns,
    read_table_rows,
)
from tests.llm.corpus import (
    write_documents_table,
    create_documents_df,
    generate_large_text,
    make_edge_case_rows,
    generate_text,
)

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(resolve_tokenizer_path(TOKENIZER))


def get_sequence_lengths(pieces, capacity):
    """Return sorted token counts per sequence, asserting that pieces are contiguous and fit within `capacity`."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def optimal_bin_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*bins[:i], load + length, *bins[i + 1 :]]))
            for bins in packings
            for i, load in enumerate([*bins, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def create_lengths_df(spark, lengths):
    return create_df(spark, "key bigint, length bigint", enumerate(lengths))


def test_query_packs_each_token_once_and_splits_only_long_documents(
    spark, tmp_path, ids_of
):
    rows = (
        [(n, generate_text(n, 3 * n)) for n in range(200)]
        + make_edge_case_rows(-10)
        + [(7, "twice"), (7, "twice"), (None, "no ID")]
    )
    rows += [(n, " a" * n) for n in (1022, 1023, 1024, 2047, 2048)]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*ids_of(text), 2], "<u4")
        boundaries = sorted({0, *range(len(token_ids), 0, -1024)})
        for piece_index, (start, stop) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop].tobytes()),
                )
            )
    with executed_plans(spark) as plans:
        pieces = best_fit_pieces(spark, write_documents_table(tmp_path, rows)).collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    assert len(get_sequence_lengths(pieces, 1024)) <= len(
        reference_best_fit([piece[3] for piece in expected], 1024)
    )
    assert not get_shuffled_columns(plans) & {"text", "ids"}


def test_packed_sequences_round_trip_with_generic_encoder(spark, ids_of):
    rows = [(n, generate_text(n, n)) for n in range(40)]
    packing = pack_best_fit(
        create_documents_df(spark, rows),
        TextEncoder(resolve_tokenizer_path(TOKENIZER)),
        2,
        RepackingConfig(50, 10),
    )
    sequences = assemble_sequences(packing.pieces, pad_id=0, capacity=50).collect()
    token_ids = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences
    }
    reconstructed = defaultdict(list)
    for piece in packing.pieces.orderBy("piece").collect():
        reconstructed[piece.doc_id] += token_ids[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert reconstructed == {doc_id: [*ids_of(text), 2] for doc_id, text in rows}


def test_cross_partition_repacking_reduces_sequence_count(spark):
    lengths = random.Random(0).choices(range(20, 800), k=4000)
    pieces_df = create_lengths_df(spark, lengths)
    baseline, repacked = (
        place_pieces(pieces_df, RepackingConfig(1024, 200, max_exchanges=n))
        for n in (0, 6)
    )
    n_baseline, n_repacked = (
        len(get_sequence_lengths(packing.pieces.collect(), 1024))
        for packing in (baseline, repacked)
    )
    assert compute_sequence_lower_bound(pieces_df, 1024) <= n_repacked < n_baseline
    assert to_multiset(repacked.pieces.select("key", "length")) == to_multiset(
        enumerate(lengths)
    )
    certificates = repacked.certificates.collect()
    assert (
        sum(row.n_sequences for row in certificates if row.exchange == 0) == n_baseline
    )
    assert (
        all(row.lower_bound <= row.n_sequences for row in certificates)
        and max(certificates).exchange > 0
    )


def test_partitions_at_lower_bound_skip_repacking(spark):
    packing = place_pieces(
        create_lengths_df(spark, [600] * 300 + [1024]), RepackingConfig(1024, 50)
    )
    assert to_multiset(
        packing.certificates.selectExpr("exchange", "n_sequences - lower_bound")
    ) == to_multiset([(0, 0)] * 6)
    assert get_sequence_lengths(packing.pieces.collect(), 1024) == [600] * 300 + [1024]


def test_handles_large_document_and_empty_input(spark, encoder, ids_of):
    sentence = " " + generate_large_text()[:20_000].strip()
    pieces = (
        pack_best_fit(create_documents_df(spark, [(1, sentence * 1000)]), encoder, 2)
        .pieces.orderBy("piece")
        .toArrow()
    )
    assert (
        b"".join(pieces["ids"].to_pylist())
        == np.array(ids_of(sentence) * 1000 + [2], "<u4").tobytes()
    )
    empty = pack_best_fit(create_documents_df(spark, []), encoder, 2)
    assert (
        empty.pieces.count()
        == empty.certificates.count()
        == compute_sequence_lower_bound(empty.pieces, 1024)
        == 0
    )


def test_best_fit_and_lower_bound_against_brute_force():
    rng, n_tight = random.Random(0), 0
    for _ in range(400):
        capacity = rng.randint(1, 30)
        lengths = np.array(rng.choices(range(1, capacity + 1), k=rng.randint(1, 9)))
        bin_ids, _ = best_fit_decreasing(lengths, capacity)
        assert sorted(
            filter(None, np.bincount(bin_ids, lengths))
        ) == reference_best_fit(lengths.tolist(), capacity)
        lower_bound = compute_bin_lower_bound(
            *np.unique(lengths, return_counts=True), capacity
        )
        optimum = optimal_bin_count(lengths, capacity)
        assert -(-lengths.sum() // capacity) <= lower_bound <= optimum
        n_tight += lower_bound == optimum
    assert n_tight > 390


@pytest.mark.parametrize("capacity", [1, 2, 17, 36, 64])
def test_every_function_is_dual_feasible(capacity):
    for weights in apply_dual_feasible_functions(np.arange(1, capacity + 1), capacity):
        max_weights = [0]
        for size in range(1, capacity + 1):
            max_weights.append(
                max(
                    max_weights[size - length] + weights[length - 1]
                    for length in range(1, size + 1)
                )
            )
        assert max_weights[-1] <= weights[-1]


def test_chunked_encoding_matches_reference_tokenizer(encoder, ids_of, supplied_tables):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0'.,s1²ªéß×ÿĀя中\N{GRINNING FACE}"
    ]
    fragments += ["  ", "'ll", "<|endoftext|>", "the"]
    texts = [
        "".join(rng.choices([*fragments, " ", " "], k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    texts += [
        " " * 50_000 + "x",
        " " + "ab" * 5000,
        *(text or "" for _, text in make_edge_case_rows(0)),
    ]
    texts += [
        row["text"] or "" for row in read_table_rows(supplied_tables, "documents")
    ]
    for batch in (texts, [""], [" "], ["a"], ["a b"]):
        actual = encoder(
            [pa.record_batch({"doc_id": range(len(batch)), "text": batch})]
        )
        assert [token_ids.tolist() for _, token_ids in actual] == list(
            map(ids_of, batch)
        )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="positive"):
        RepackingConfig(capacity=0)
