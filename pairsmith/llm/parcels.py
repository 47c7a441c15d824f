"""Shuffle hashed keys in compressed batches.

A corpus has about as many windows or word pairs as words, so one Spark row per key would be several times
the size of the text. Instead, each *sender* (a bounded chunk of the input, identified by the `party` column)
deduplicates its keys and emits one row, a *message*, per *shard* of the key space. Spark groups messages by shard.
Each key then costs about seven bytes, and even a hot key reaches its shard only once per sender.

With very many shards, each message would hold only a few keys. Messages are then routed through *relays*, which
merge several senders' messages for a range of shards and repartition them, acting as senders themselves. At any
corpus size, a task therefore handles about one sender's worth of keys, in at most about `fan_out` messages.

Replies list their values in the same order as the request, so they omit the keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pairsmith.llm.words import lengths_to_offsets

FAN_OUT = 2048
MESSAGES_DDL = "shard bigint, party bigint, payload binary"

_MESSAGES_SCHEMA = pa.schema(
    {"shard": pa.int64(), "party": pa.int64(), "payload": pa.binary()}
)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays. Bytes are grouped by significance, so small values take only a few bits."""
    arrays = [np.ascontiguousarray(array, "<u8") for array in arrays]
    widths = [(int(array.max(initial=0)).bit_length() + 7) // 8 for array in arrays]
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    output = [
        stream.compress(
            np.array([len(arrays), *map(len, arrays), *widths], "<u4").tobytes()
        )
    ]
    for array, width in zip(arrays, widths):
        for byte in range(width):
            output.append(stream.compress(array.view(np.uint8)[byte::8].copy()))
            output.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*output, stream.flush()])


def unpack(payload: pa.BinaryScalar) -> list[np.ndarray]:
    """Decode a `pack` payload into signed 64-bit integer arrays."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(payload.as_py()),
        np.uint8,
    )
    position = 4 + 8 * int(data[:4].view("<u4")[0])
    arrays = []
    for length, width in data[4:position].view("<u4").reshape(2, -1).T.tolist():
        array = np.zeros(length, "<i8")
        for byte in range(width):
            array.view(np.uint8)[byte::8] = data[position : position + length]
            position += length
        arrays.append(array)
    return arrays


def pack_keyed(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode ascending hash keys and `pack` them with their value arrays."""
    return pack(np.diff(keys, prepend=np.uint64(0)), *values)


def unpack_keyed(payload: pa.BinaryScalar) -> list[np.ndarray]:
    """Decode a `pack_keyed` payload into its key and value arrays."""
    deltas, *values = unpack(payload)
    return [np.cumsum(deltas.view(np.uint64)), *values]


def _scatter(
    sender_id: int,
    span: int,
    shards: np.ndarray,
    keys: np.ndarray,
    values: Sequence[np.ndarray],
) -> pa.Table:
    """Build one message per range of `span` shards, addressed to its first shard. Keys carry their shard offset."""
    range_ids, shard_offsets = np.divmod(shards, span)
    order = np.argsort(range_ids, kind="stable")
    groups = [
        group
        for group in np.split(order, np.flatnonzero(np.diff(range_ids[order])) + 1)
        if len(group)
    ]
    payloads = [
        pack_keyed(*(array[group] for array in (keys, *values, shard_offsets)))
        for group in groups
    ]
    return pa.table(
        [
            [int(range_ids[group[0]]) * span for group in groups],
            [sender_id] * len(groups),
            payloads,
        ],
        _MESSAGES_SCHEMA,
    )


def _gather_replies(
    replies: pa.Table, span: int, shards: np.ndarray
) -> list[np.ndarray]:
    """Return a sender's reply values in its original key order."""
    inverse_order = np.empty(len(shards), np.int64)
    inverse_order[np.argsort(shards // span, kind="stable")] = np.arange(len(shards))
    decoded = [unpack(payload) for payload in replies.sort_by("shard")["payload"]]
    return [np.concatenate(arrays)[inverse_order] for arrays in zip(*decoded)]


class MergedMessages:
    """A task's incoming messages, merged into distinct `keys` and `values` arrays, each reduced by key with a ufunc."""

    def __init__(self, messages: pa.Table, *reducers: np.ufunc):
        columns = list(
            zip(
                *(
                    unpack_keyed(payload)[: 1 + len(reducers)]
                    for payload in messages["payload"]
                )
            )
        )
        self._parcels = messages
        self._bounds = lengths_to_offsets([len(keys) for keys in columns[0]])
        self.keys, self._key_of = np.unique(
            np.concatenate(columns.pop(0)), return_inverse=True
        )
        self.values = [np.zeros(len(self.keys), np.int64) for _ in reducers]
        for reducer, reduced in zip(reducers, self.values):
            reducer.at(reduced, self._key_of, np.concatenate(columns.pop(0)))

    def reply(self, *results: np.ndarray) -> pa.Table:
        """Build a reply to each sender for the keys it sent. Each array in `results` must align with `self.keys`."""
        request_indices = (
            self._key_of[start:end] for start, end in pairwise(self._bounds)
        )
        payloads = [
            pack(*(result[indices] for result in results))
            for indices in request_indices
        ]
        return pa.table(
            [self._parcels["shard"], self._parcels["party"], payloads], _MESSAGES_SCHEMA
        )


def _relay_messages(
    relays: GroupedData, span: int, reducers: Sequence[np.ufunc]
) -> DataFrame:
    def merge_and_scatter(messages: pa.Table) -> pa.Table:
        merged = MergedMessages(messages, *reducers, np.maximum)
        *values, shard_offsets = merged.values
        return _scatter(
            messages["relay"][0].as_py(),
            span,
            messages["shard"][0].as_py() + shard_offsets,
            merged.keys,
            values,
        )

    return relays.applyInArrow(merge_and_scatter, MESSAGES_DDL)


def _relay_replies(
    relays: GroupedData, replies: DataFrame, span: int, reducers: Sequence[np.ufunc]
) -> DataFrame:
    def forward_replies(messages: pa.Table, relay_replies: pa.Table) -> pa.Table:
        merged = MergedMessages(messages, *reducers, np.maximum)
        return merged.reply(
            *_gather_replies(
                relay_replies, span, messages["shard"][0].as_py() + merged.values[-1]
            )
        )

    return relays.cogroup(replies.groupBy("party")).applyInArrow(
        forward_replies, MESSAGES_DDL
    )


@dataclass(frozen=True)
class ShardRouter:
    """Routes messages to `n_shards` shards and replies back to senders. Call `send` and `read` inside tasks."""

    n_shards: int
    fan_out: int = FAN_OUT

    def _spans(self) -> list[int]:
        """Return the number of shards that one message covers at each hop."""
        n_hops = next(
            hops for hops in count(1) if max(self.fan_out, 2) ** hops >= self.n_shards
        )
        width = next(width for width in count(1) if width**n_hops >= self.n_shards)
        return [width**hops_left for hops_left in reversed(range(n_hops))]

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to its shard by partitioning the hash space into `n_shards` equal ranges."""
        return ((hashes >> 32) * np.uint64(self.n_shards) >> 32).astype(
            np.min_scalar_type(self.n_shards)
        )

    def send(
        self,
        sender_id: int,
        keys: np.ndarray,
        *values: np.ndarray,
        shards: np.ndarray | None = None
    ) -> pa.Table:
        """Build the messages for a sender's ascending `keys` and `values`. `shards` defaults to `shard_of(keys)`."""
        return _scatter(
            sender_id,
            self._spans()[0],
            self.shard_of(keys) if shards is None else shards,
            keys,
            values,
        )

    def read(
        self, replies: pa.Table, keys: np.ndarray, shards: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Decode the replies to a `send` call into value arrays aligned with `keys`."""
        return _gather_replies(
            replies, self._spans()[0], self.shard_of(keys) if shards is None else shards
        )

    def _route(
        self, messages: DataFrame, reducers: Sequence[np.ufunc]
    ) -> list[GroupedData]:
        """Return the messages at each hop, grouped by relay for intermediate hops and by shard for the last."""
        hops = []
        for span, next_span in pairwise(self._spans()):
            n_relays = F.least(F.lit(span), self.n_shards - F.col("shard"))
            relay = F.col("shard") + F.pmod(F.xxhash64("party"), n_relays)
            hops.append(messages.withColumn("relay", relay).groupBy("relay"))
            messages = _relay_messages(hops[-1], next_span, reducers)
        return [*hops, messages.groupBy("shard")]

    def deliver(self, messages: DataFrame, *reducers: np.ufunc) -> GroupedData:
        """Return the messages grouped by shard. `reducers` has one ufunc per value array, as in `MergedMessages`."""
        return self._route(messages, reducers)[-1]

    def round_trip(
        self,
        messages: DataFrame,
        handler: Callable[[GroupedData], DataFrame],
        *reducers: np.ufunc
    ) -> DataFrame:
        """Route messages to their shards, apply `handler`, and return the replies addressed to the original `party`."""
        *relays, shards = self._route(messages, reducers)
        replies = handler(shards)
        for hop, span in zip(reversed(relays), reversed(self._spans())):
            replies = _relay_replies(hop, replies, span, reducers)
        return replies

    def look_up(
        self, messages: DataFrame, table: DataFrame, n_values: int
    ) -> DataFrame:
        """Reply to key-only messages from a lookup `table` with one keyed `payload` per `shard`. Misses get zeros."""

        def look_up_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
            keys, *values = (
                unpack_keyed(entries["payload"][0])
                if entries
                else np.zeros((1 + n_values, 1), np.uint64)
            )
            payloads = []
            for payload in requests["payload"]:
                requested_keys, _ = unpack_keyed(payload)
                indices = np.minimum(
                    np.searchsorted(keys, requested_keys), len(keys) - 1
                )
                found = keys[indices] == requested_keys
                payloads.append(pack(*(value[indices] * found for value in values)))
            return pa.table(
                [requests["shard"], requests["party"], payloads], _MESSAGES_SCHEMA
            )

        entries = table.select("shard", "payload").groupBy("shard")
        return self.round_trip(
            messages,
            lambda requests: requests.cogroup(entries).applyInArrow(
                look_up_shard, MESSAGES_DDL
            ),
        )
