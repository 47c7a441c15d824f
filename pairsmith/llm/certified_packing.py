"""Packs documents into as few training sequences as possible, without splitting any that fit in one sequence.

Pieces shorter than a sequence are hashed into partitions of bounded size. Each partition is packed by best fit
decreasing, and its sequence count is certified against a lower bound. Partitions with an optimality gap keep their
full sequences and reshuffle the rest, which are packed and certified again. Packing uses only lengths; token IDs stay
in their original checkpoint.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.bin_packing import best_fit_decreasing, compute_bin_lower_bound
from pairsmith.llm.frames import valid_utf8_text, select_id_and_text, checkpoint_table
from pairsmith.llm.tokenizing import ID_TYPE

# Maps batches of `doc_id` and `text` to each row's `doc_id` and token IDs.
Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int | None, np.ndarray]]]

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
_PIECES_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = ["key", "length", "sequence_id", "offset"]
_CERTIFICATE_COLUMNS = ["partition", "n_sequences", "lower_bound"]
_CERTIFIED_DDL = (
    ", ".join(f"{name} bigint" for name in (*_PLACEMENT_COLUMNS, *_CERTIFICATE_COLUMNS))
    + ", has_room boolean"
)
_PIECES_PER_BATCH = 2000


@dataclass(frozen=True)
class RepackingConfig:
    """Packing settings: sequences hold `capacity` tokens, and a task packs about `partition_pieces` pieces at a time.

    Repacking runs for up to `max_exchanges` rounds, while some partition has a gap and the last round saved a sequence.
    """

    capacity: int = 1024
    partition_pieces: int = 2**14
    max_exchanges: int = 4

    def __post_init__(self) -> None:
        if min(self.capacity, self.partition_pieces, self.max_exchanges + 1) < 1:
            raise ValueError(
                "capacity and partition_pieces must be positive, and max_exchanges not negative"
            )


class CertifiedPacking(NamedTuple):
    """The placed `pieces`, and `certificates` with `n_sequences` and `lower_bound` per `exchange` and `partition`."""

    pieces: DataFrame
    certificates: DataFrame


def _split_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize and split documents into pieces, give each piece a unique `key`, and checkpoint the result."""
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()
    itemsize = ID_TYPE.itemsize

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, ids in encoder(batches):
            token_bytes = ids.tobytes() + eos_bytes
            boundaries = [0, *range(len(ids) % capacity + 1, len(ids) + 2, capacity)]
            for piece_no, (start, stop) in enumerate(pairwise(boundaries)):
                yield doc_id, piece_no, start, stop - start, token_bytes[
                    start * itemsize : stop * itemsize
                ]

    def iter_piece_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = iter_pieces(batches)
        while batch := list(islice(pieces, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*batch)], schema=_PIECES_SCHEMA
            )

    texts = select_id_and_text(docs).withColumn("text", valid_utf8_text())
    extra_columns = {
        "ids_crc32": F.crc32("ids"),
        "key": F.monotonically_increasing_id(),
    }
    return checkpoint_table(
        texts.mapInArrow(iter_piece_batches, _PIECES_DDL).withColumns(extra_columns),
        "pieces",
    )


def _repack(
    placements: DataFrame, n_pieces: int, round_no: int, rule: RepackingConfig
) -> DataFrame:
    """Hash-partition by sequence and repack each partition, unless that would increase its sequence count."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("key")
        keys, lengths, sequence_ids, offsets = (
            partition[name].to_numpy() for name in _PLACEMENT_COLUMNS
        )
        bin_ids, new_offsets = best_fit_decreasing(lengths, rule.capacity)
        if (new_offsets == 0).sum() <= (offsets == 0).sum():
            sequence_ids, offsets = keys[bin_ids], new_offsets
        lower_bound = compute_bin_lower_bound(
            *np.unique(lengths, return_counts=True), rule.capacity
        )
        return pa.table(
            {
                **dict(zip(_PLACEMENT_COLUMNS, (keys, lengths, sequence_ids, offsets))),
                "partition": partition["partition"],
                "n_sequences": np.full(len(keys), (offsets == 0).sum()),
                "lower_bound": np.full(len(keys), lower_bound),
                "has_room": ~np.isin(
                    sequence_ids, sequence_ids[offsets + lengths == rule.capacity]
                ),
            }
        )

    n_partitions = max(ceil(n_pieces / rule.partition_pieces), 1)
    partition = F.pmod(
        F.xxhash64("sequence_id", F.lit(round_no)), F.lit(n_partitions)
    ).alias("partition")
    packed = (
        placements.select(*_PLACEMENT_COLUMNS, partition)
        .groupBy("partition")
        .applyInArrow(pack_partition, _CERTIFIED_DDL)
    )
    return checkpoint_table(packed, "places").withColumn("exchange", F.lit(round_no))


def _assign_singleton_sequences(pieces: DataFrame) -> DataFrame:
    """Assign each piece to its own sequence. A sequence's ID is the key of its first piece."""
    return pieces.withColumns(
        {"sequence_id": F.col("key"), "offset": F.lit(0).cast("bigint")}
    )


def place_pieces(
    pieces: DataFrame, rule: RepackingConfig = RepackingConfig()
) -> CertifiedPacking:
    """Add `sequence_id` and `offset` to rows that have a unique `key` and a `length` from 1 to the capacity."""
    is_short = F.col("length") < rule.capacity
    needs_repack = (F.col("n_sequences") > F.col("lower_bound")) & F.col("has_room")
    is_sequence_start = F.col("offset") == 0
    pending = _assign_singleton_sequences(
        pieces.filter(is_short).select("key", "length")
    )
    n_pieces = pending.count()
    n_sequences_before = None
    rounds = []
    finalized = []
    for round_no in range(rule.max_exchanges + 1):
        rounds.append(packed := _repack(pending, n_pieces, round_no, rule))
        counts = (
            F.count_if(is_sequence_start),
            F.count_if(needs_repack),
            F.count_if(needs_repack & is_sequence_start),
        )
        n_sequences_after, n_pieces, n_pending_sequences = packed.agg(*counts).first()
        if (
            not n_pending_sequences
            or n_sequences_after == n_sequences_before
            or round_no == rule.max_exchanges
        ):
            break
        finalized.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack)
        n_sequences_before = n_pending_sequences
    # Placements grow with the corpus, so use a sort-merge join and never broadcast them.
    placements = (
        reduce(DataFrame.union, finalized, packed)
        .select("key", "sequence_id", "offset")
        .hint("merge")
    )
    certificates = reduce(DataFrame.union, rounds).select(
        "exchange", *_CERTIFICATE_COLUMNS
    )
    placed = _assign_singleton_sequences(pieces.filter(~is_short)).unionByName(
        pieces.filter(is_short).join(placements, "key")
    )
    return CertifiedPacking(placed, certificates.distinct())


def pack_best_fit(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    rule: RepackingConfig = RepackingConfig(),
) -> CertifiedPacking:
    """Tokenize each document, append `end_id`, and pack the results into sequences.

    Only documents longer than the capacity are split: the first piece holds the remainder and the rest are full. Each
    piece has `doc_id`, its index `piece`, its `start` and `length` in the document, its `ids` as bytes of `ID_TYPE`
    with checksum `ids_crc32`, and its `sequence_id` and `offset`. Sequence IDs are unique but not consecutive. The
    pieces can be passed to `assemble_sequences`. Every step is checkpointed, so task retries never change a placement.

    Null or empty text yields just `end_id`. Each text is tokenized in full regardless of length, using about 20 times
    its size in memory. All rows are packed, including duplicates; `doc_id` is only passed through and may be null.
    Pieces of equal length are placed in read order. Other columns are dropped, and empty input gives empty output.
    """
    pieces, certificates = place_pieces(
        _split_documents(docs, encoder, end_id, rule.capacity), rule
    )
    return CertifiedPacking(pieces.drop("key"), certificates)


def compute_sequence_lower_bound(pieces: DataFrame, capacity: int) -> int:
    """Return a lower bound on the sequences needed for these pieces. Collects only a length histogram to the driver."""
    histogram = pieces.groupBy("length").count().toArrow()
    return compute_bin_lower_bound(
        histogram["length"].to_numpy(), histogram["count"].to_numpy(), capacity
    )
