"""Bin-pack tokenized documents into fixed-length training sequences with little padding and few document splits."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.frames import valid_utf8_text, select_id_and_text, checkpoint_table
from pairsmith.llm.tokenizing import ID_TYPE, TextEncoder

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PLACEMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_INTEGER_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "is_open": pa.bool_(),
    }
)
_PLACEMENT_DDL = (
    ", ".join(f"{name} bigint" for name in _INTEGER_COLUMNS)
    + ", ids binary, is_open boolean"
)

# Sequence IDs hold the packer ID in the high bits and a counter in the low bits. Merge packers use the highest IDs.
_COUNT_BITS = 28
_FIRST_MERGE_PACKER_ID = 2**24
_PIECES_PER_BATCH = 1000


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of `capacity` tokens, with up to `n_open` held in memory per packer.

    A document is split to avoid leaving more than `max_padding` padding tokens in a sequence. Each merge task
    repacks the open sequences of `fan_in` packers.
    """

    capacity: int = 2048
    n_open: int = 128
    max_padding: int = 16
    fan_in: int = 8

    def __post_init__(self) -> None:
        if min(self.capacity, self.n_open, self.fan_in) < 1:
            raise ValueError("capacity, n_open and fan_in must be positive")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> "_Piece":
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return self._replace(
            start=self.start + start, length=len(ids) // ID_TYPE.itemsize, ids=ids
        )


# The pieces in a context window, and whether the window was still open at the end of the input.
_Window = tuple[list[_Piece], bool]


def _best_fit(pieces: Iterable[_Piece], config: PackingConfig) -> Iterator[_Window]:
    """Assign each piece to the open window with the least free space that can hold it (best-fit bin packing).

    If it fits in none, open a new window, first closing the fullest one if the `n_open` limit has been reached.
    """
    open_windows: list[tuple[int, int, list[_Piece]]] = []
    for piece_idx, piece in enumerate(pieces):
        if (window_idx := bisect_left(open_windows, (piece.length,))) < len(
            open_windows
        ):
            free_space, _, window = open_windows.pop(window_idx)
        else:
            if len(open_windows) == config.n_open:
                free_space, _, fullest = open_windows.pop(0)
                if free_space > config.max_padding:
                    fullest.append(piece.part(0, free_space))
                    piece = piece.part(free_space, piece.length)
                yield fullest, False
            free_space, window = config.capacity, []
        window.append(piece)
        if free_space == piece.length:
            yield window, False
        else:
            insort(open_windows, (free_space - piece.length, piece_idx, window))
    for _, _, window in open_windows:
        yield window, True


def _repack(sorted_pieces: list[_Piece], config: PackingConfig) -> Iterator[_Window]:
    """Run best-fit decreasing with unlimited open windows, then repack underfilled windows sequentially.

    Expects `sorted_pieces` in descending order of length.
    """
    leftover_pieces: list[_Piece] = []
    for window, _ in _best_fit(
        sorted_pieces, replace(config, n_open=len(sorted_pieces))
    ):
        if config.capacity - sum(piece.length for piece in window) > config.max_padding:
            leftover_pieces += window
        else:
            yield window, False
    yield from _best_fit(leftover_pieces, replace(config, n_open=1))


def _iter_placement_batches(
    windows: Iterable[_Window], packer_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one row per piece, including its sequence ID and offset within the sequence."""

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, (window, is_open) in enumerate(
            windows, packer_id << _COUNT_BITS
        ):
            offset = 0
            for piece in window:
                yield *piece[:-1], sequence_id, offset, piece.ids, is_open
                offset += piece.length

    rows = iter_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)], schema=_PLACEMENT_SCHEMA
        )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack all documents into sequences and return one row per document piece.

    Each document is encoded as its token IDs followed by `eos_id`. A row holds `doc_id`, the piece's `start` and
    `length` within the document's `doc_tokens`, its `sequence_id` and `offset`, and its `ids` as `ID_TYPE` bytes.
    Sequence IDs are unique but not consecutive. Only the last sequence of each merge can exceed `max_padding`.

    Each partition is packed in a streaming pass, and only the windows still open at the end are shuffled. The
    placement is checkpointed before use, so task retries cannot change it.

    Null or empty text is encoded as just `eos_id`. Each text is tokenized in full before splitting, regardless of
    length. Every row is packed, including duplicates, and `doc_id` is passed through and may be null. Ties go to the
    least recently updated window. Other columns are dropped, and empty input produces empty output.
    """
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for doc_id, ids in encoder(batches):
            doc = _Piece(
                doc_id, 0, len(ids) + 1, len(ids) + 1, ids.tobytes() + eos_bytes
            )
            yield from (
                doc.part(start, start + config.capacity)
                for start in range(0, doc.length, config.capacity)
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_placement_batches(
            _best_fit(iter_pieces(batches), config), TaskContext.get().partitionId()
        )

    def merge_open_windows(open_pieces: pa.Table) -> pa.Table:
        ordered = open_pieces.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        windows = _repack(
            [_Piece(**piece) for piece in ordered.select(_Piece._fields).to_pylist()],
            config,
        )
        return pa.Table.from_batches(
            _iter_placement_batches(windows, open_pieces["merger"][0].as_py()),
            _PLACEMENT_SCHEMA,
        )

    placements = checkpoint_table(
        select_id_and_text(docs)
        .withColumn("text", valid_utf8_text())
        .mapInArrow(pack_partition, _PLACEMENT_DDL),
        "packed",
    )
    merge_packer_id = _FIRST_MERGE_PACKER_ID + F.floor(
        F.shiftright("sequence_id", _COUNT_BITS) / config.fan_in
    )
    merged = (
        placements.filter("is_open")
        .withColumn("merger", merge_packer_id)
        .groupBy("merger")
        .applyInArrow(merge_open_windows, _PLACEMENT_DDL)
    )
    return placements.filter("NOT is_open").union(merged).drop("is_open")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, its pieces' `doc_ids` and `offsets`, and padded `ids`.

    Each sequence is right-padded to `capacity` with `pad_id`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("content")
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    ids = F.aggregate(
        "content.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        n_tokens,
        F.col("content.doc_id").alias("doc_ids"),
        F.col("content.offset").alias("offsets"),
        F.rpad(
            ids, padded_length * ID_TYPE.itemsize, F.lit(ID_TYPE.type(pad_id).tobytes())
        ).alias("ids"),
    )
