"""Distributed training of a hierarchical Pitman-Yor bigram model on a full corpus.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the words that follow it.
Each table adds one customer to a shared parent restaurant, whose base distribution is uniform.

Bigram counts are hash-partitioned on both words into *bigram shards*, so even the most frequent context is spread
across all shards. Per-word totals are stored in *word shards*. In each Gibbs sweep, the bigram shards resample and
emit their table counts; the word shards aggregate them, resample the parent, and draw new auxiliary rates and
weights (see `seating`). No part of the model is ever collected on a single machine.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.frames import (
    estimate_partition_count,
    select_id_and_text,
    materialize_at,
    checkpoint_table,
)
from pairsmith.llm.parcels import (
    FAN_OUT,
    MESSAGES_DDL,
    ShardRouter,
    MergedMessages,
    pack,
    pack_keyed,
    unpack,
    unpack_keyed,
)
from pairsmith.llm.seating import (
    MAX_DISCOUNT,
    Prior,
    sample_table_counts,
    sample_root_weights,
)
from pairsmith.llm.words import (
    lower_words,
    hash_pairs,
    recover_second_hashes,
    iter_batch_slices,
    append_end_markers,
    hash_tokens,
)
from pairsmith.sources.scratch import scratch_path, scratch_scope

_BIGRAM_SHARDS_PER_WORD_SHARD = 5
_SHARD_TABLE_DDL = "shard bigint, payload binary"
_WORD_STATE_DDL = f"{_SHARD_TABLE_DDL}, seating binary, n_customers bigint, n_tables bigint, weight double"


@dataclass(frozen=True)
class PitmanYorConfig:
    """Training settings: priors for both levels, burn-in and sampling sweeps, and the text chunk size per task."""

    contexts: Prior = Prior(discount=0.8, concentration=10.0)
    parent: Prior = Prior(discount=0.6, concentration=10.0)
    burn_in: int = 2
    n_samples: int = 3
    seed: int = 0
    part_bytes: int = 8 * 2**20
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if not all(
            0 < prior.discount <= MAX_DISCOUNT and prior.concentration > 0
            for prior in (self.contexts, self.parent)
        ):
            raise ValueError(
                f"A discount must lie between 0 and {MAX_DISCOUNT}, and a concentration must be positive"
            )
        if self.burn_in < 0 or self.n_samples < 1:
            raise ValueError(
                "At least one sample is needed, and burn_in cannot be negative"
            )


class ModelSummary(NamedTuple):
    """Small model metadata needed by every task. `parents` holds the parent's (customers, tables) per sample."""

    settings: PitmanYorConfig
    to_pairs: ShardRouter
    to_words: ShardRouter
    n_tokens: int
    n_types: int
    parents: list[tuple[int, int]]


class PitmanYorModel(NamedTuple):
    """A fitted model. Both DataFrames have one keyed payload per shard, as expected by `ShardRouter.look_up`.

    `pairs` holds each bigram's count and its table count summed over the samples. `words` holds each word's count
    and, per sample, its table count as a context and its customer and table counts in the parent.
    """

    summary: ModelSummary
    pairs: DataFrame
    words: DataFrame


class _SweepState(NamedTuple):
    """The word shards after a Gibbs sweep, with the parent's customer count, table count and total weight.

    Each shard's `payload` holds the per-word rates and weights for the next sweep; `seating` holds the counts.
    """

    number: int
    words: DataFrame
    n_customers: int
    n_tables: int
    weight: float


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input hash's index into them."""
    codes, values = pd.factorize(hashes, sort=True, size_hint=len(hashes) // 8)
    return values, codes


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the text offsets.

    The end-of-text token also serves as the context for the first word of a text.
    """
    hashes, offsets = append_end_markers(*hash_tokens(texts, lower_words))
    return *distinct(hashes), offsets


def iter_numbered_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into chunks of up to `chunk_bytes` of text, with IDs that are unique across tasks."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], chunk_bytes)
    )
    return enumerate(chunks, TaskContext.get().partitionId() << 32)


def _count_bigrams(
    texts_df: DataFrame, router: ShardRouter, chunk_bytes: int
) -> DataFrame:
    """Count bigrams per shard, packed into `once` and `repeated` as (words, context index, target index, count)."""
    reducers = (np.bitwise_or, np.add)

    def count_chunk(chunk_id: int, texts: pa.Array) -> pa.Table:
        words, codes, _ = tokenize_texts(texts)
        bigrams, counts = np.unique(
            np.roll(codes, 1) * len(words) + codes, return_counts=True
        )
        contexts = words[bigrams // len(words)]
        keys = hash_pairs(contexts, words[bigrams % len(words)])
        order = np.argsort(keys)
        return router.send(chunk_id, keys[order], contexts[order], counts[order])

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in iter_numbered_chunks(batches, chunk_bytes):
            yield from count_chunk(chunk_id, chunk["text"]).to_batches()

    def merge_counts(messages: pa.Table) -> pa.Table:
        merged = MergedMessages(messages, *reducers)
        contexts = merged.values[0].view(np.uint64)
        counts = merged.values[1]

        def pack_bigrams(mask: np.ndarray) -> list[bytes]:
            targets = recover_second_hashes(merged.keys[mask], contexts[mask])
            words, codes = distinct(np.concatenate((contexts[mask], targets)))
            context, target = codes.reshape(2, -1)
            order = np.argsort(context * len(words) + target)
            return [
                pack_keyed(
                    words,
                    np.diff(context[order], prepend=0),
                    target[order],
                    counts[mask][order],
                )
            ]

        return pa.table(
            {
                "shard": messages["shard"][:1],
                "once": pack_bigrams(counts == 1),
                "repeated": pack_bigrams(counts > 1),
            }
        )

    shards = router.deliver(
        texts_df.select("text").mapInArrow(emit_partial_counts, MESSAGES_DDL), *reducers
    )
    return shards.applyInArrow(
        merge_counts, "shard bigint, once binary, repeated binary"
    )


def _unpack_bigrams(
    payload: pa.BinaryScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words, context_deltas, target, counts = unpack_keyed(payload)
    return words, np.cumsum(context_deltas), target, counts


def _emit_shard_messages(
    bigrams_df: DataFrame, columns: list[str], build_messages: Callable[..., pa.Table]
) -> DataFrame:
    """Apply `build_messages(shard_id, words, context, target, counts)` to `columns` of each bigram shard."""

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column in columns:
                for shard_id, payload in zip(batch["shard"].to_pylist(), batch[column]):
                    yield from build_messages(
                        shard_id, *_unpack_bigrams(payload)
                    ).to_batches()

    return bigrams_df.select("shard", *columns).mapInArrow(emit_messages, MESSAGES_DDL)


def _count_words(bigrams_df: DataFrame, router: ShardRouter) -> DataFrame:
    """Aggregate (words, count, context tables, parent customers) per word shard.

    The last two cover only singleton bigrams. These always have exactly one table, so the sweeps can skip them.
    """
    reducers = [np.add] * 3

    def build_messages(
        shard_id: int,
        words: np.ndarray,
        context: np.ndarray,
        target: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        bincount_args = (
            (target, counts),
            (context, counts == 1),
            (target, counts == 1),
        )
        return router.send(
            shard_id,
            words,
            *(
                np.bincount(codes, weights, len(words))
                for codes, weights in bincount_args
            ),
        )

    def merge_counts(messages: pa.Table) -> pa.Table:
        merged = MergedMessages(messages, *reducers)
        totals = {
            "n_types": [len(merged.keys)],
            "n_tokens": [int(merged.values[0].sum())],
        }
        payload = pack_keyed(merged.keys, *merged.values)
        return pa.table(
            {"shard": messages["shard"][:1], "payload": [payload], **totals}
        )

    shards = router.deliver(
        _emit_shard_messages(bigrams_df, ["once", "repeated"], build_messages),
        *reducers,
    )
    return shards.applyInArrow(
        merge_counts, f"{_SHARD_TABLE_DDL}, n_types bigint, n_tokens bigint"
    )


def _fetch_word_weights(
    bigrams_df: DataFrame, sweep: _SweepState, router: ShardRouter
) -> DataFrame:
    """Look up the rates and weights drawn in `sweep` for the words of each shard's repeated bigrams."""
    requests_df = _emit_shard_messages(
        bigrams_df,
        ["repeated"],
        lambda shard_id, words, *_: router.send(shard_id, words),
    )
    sweep_columns = {"sweep": F.lit(sweep.number), "weight": F.lit(sweep.weight)}
    return router.look_up(requests_df, sweep.words, 2).withColumns(sweep_columns)


def _resample_seating(
    shard: pa.Table, responses: pa.Table, summary: ModelSummary
) -> tuple[np.ndarray, ...]:
    """Return a shard's repeated bigrams with resampled table counts. Deterministic for the same `responses`."""
    words, context, target, counts = _unpack_bigrams(shard["repeated"][0])
    if not responses:
        return words, context, target, counts
    encoded_values = summary.to_words.read(responses, words)
    rates, weights = (
        bits.astype(np.uint32).view(np.float32).astype(np.float64)
        for bits in encoded_values
    )
    weighted_rates = rates[context] * weights[target] / responses["weight"][0].as_py()
    rng = np.random.default_rng(
        [
            summary.settings.seed,
            responses["sweep"][0].as_py(),
            1,
            shard["shard"][0].as_py(),
        ]
    )
    return (
        words,
        context,
        target,
        sample_table_counts(
            counts, weighted_rates, summary.settings.contexts.discount, rng
        ),
    )


def _emit_table_counts(
    bigrams_df: DataFrame, summary: ModelSummary, prev_sweep: _SweepState | None
) -> DataFrame:
    """Emit each word's table counts as context and as target. The first sweep uses one table per bigram."""

    def build_messages(
        shard_id: int,
        words: np.ndarray,
        context: np.ndarray,
        target: np.ndarray,
        tables: np.ndarray | None,
    ):
        return summary.to_words.send(
            shard_id,
            words,
            *(np.bincount(codes, tables, len(words)) for codes in (context, target)),
        )

    def resample_and_emit(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return build_messages(
            shard["shard"][0].as_py(), *_resample_seating(shard, responses, summary)
        )

    if prev_sweep is None:
        return _emit_shard_messages(
            bigrams_df, ["repeated"], lambda *args: build_messages(*args[:-1], None)
        )
    responses = _fetch_word_weights(bigrams_df, prev_sweep, summary.to_words).groupBy(
        "party"
    )
    return (
        bigrams_df.select("shard", "repeated")
        .groupBy("shard")
        .cogroup(responses)
        .applyInArrow(resample_and_emit, MESSAGES_DDL)
    )


def _run_gibbs_sweep(
    bigrams_df: DataFrame,
    vocab_df: DataFrame,
    summary: ModelSummary,
    prev_sweep: _SweepState | None,
) -> _SweepState:
    """Run one Gibbs sweep: resample the context restaurants, then their parent."""
    config = summary.settings
    parent_prior = summary.settings.parent
    sweep_number = prev_sweep.number + 1 if prev_sweep else 0
    rng = np.random.default_rng([config.seed, sweep_number, 0])
    weighted_rate = parent_prior.draw_appetites(
        prev_sweep.n_tables if prev_sweep else summary.n_types, rng
    ) / (summary.n_types + 1)

    def update_word_shard(messages: pa.Table, shard: pa.Table) -> pa.Table:
        words, _, context_tables, customers = unpack_keyed(shard["payload"][0])
        active_idx = np.zeros(0, np.intp)
        if messages:
            merged = MergedMessages(messages, np.add, np.add)
            active_idx = np.searchsorted(words, merged.keys)
            context_tables[active_idx] += merged.values[0]
            customers[active_idx] += merged.values[1]
        rng = np.random.default_rng(
            [config.seed, sweep_number, 2, shard["shard"][0].as_py()]
        )
        tables = sample_table_counts(
            customers, np.full(len(words), weighted_rate), parent_prior.discount, rng
        )
        weights = sample_root_weights(
            customers, tables, weighted_rate, parent_prior.discount, rng
        )
        aux_values = (
            config.contexts.draw_appetites(context_tables[active_idx], rng),
            weights[active_idx],
        )
        return pa.table(
            {
                "shard": shard["shard"],
                "payload": [
                    pack_keyed(
                        words[active_idx],
                        *(
                            value.astype(np.float32).view(np.uint32)
                            for value in aux_values
                        ),
                    )
                ],
                "seating": [pack(context_tables, customers, tables)],
                "n_customers": [int(customers.sum())],
                "n_tables": [int(tables.sum())],
                "weight": [float(weights.sum())],
            }
        )

    messages = summary.to_words.deliver(
        _emit_table_counts(bigrams_df, summary, prev_sweep), np.add, np.add
    )
    words_df = checkpoint_table(
        messages.cogroup(vocab_df.groupBy("shard")).applyInArrow(
            update_word_shard, _WORD_STATE_DDL
        ),
        "seating",
    )
    # Sum the weights as decimals so the result does not depend on shard order.
    totals = words_df.agg(
        *map(F.sum, ("n_customers", "n_tables", F.col("weight").cast("decimal(28,9)")))
    ).first()
    n_customers, n_tables, weight = (total or 0 for total in totals)
    unseen_weight = sample_root_weights(
        np.zeros(1), np.zeros(1), weighted_rate, parent_prior.discount, rng
    )[0]
    return _SweepState(
        sweep_number,
        words_df,
        n_customers,
        n_tables,
        float(weight) + float(unseen_weight),
    )


def _build_bigram_table(
    bigrams_df: DataFrame, summary: ModelSummary, preceding_sweeps: list[_SweepState]
) -> DataFrame:
    """Index bigrams by hash, recomputing each retained sample's table counts from the sweep that preceded it."""

    def index_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        singletons = _unpack_bigrams(shard["once"][0])
        repeated = _unpack_bigrams(shard["repeated"][0])
        tables = np.zeros(len(repeated[-1]), np.int64)
        for sweep in responses["sweep"].unique():
            tables += _resample_seating(
                shard,
                responses.filter(np.equal(responses["sweep"], sweep.as_py())),
                summary,
            )[-1]
        keys = np.concatenate(
            [
                hash_pairs(words[context], words[target])
                for words, context, target, _ in (singletons, repeated)
            ]
        )
        counts = np.concatenate((singletons[-1], repeated[-1]))
        tables = np.concatenate((singletons[-1] * summary.settings.n_samples, tables))
        order = np.argsort(keys)
        return pa.table(
            {
                "shard": shard["shard"],
                "payload": [pack_keyed(keys[order], counts[order], tables[order])],
            }
        )

    responses_df = reduce(
        DataFrame.union,
        (
            _fetch_word_weights(bigrams_df, sweep, summary.to_words)
            for sweep in preceding_sweeps
        ),
    )
    return (
        bigrams_df.groupBy("shard")
        .cogroup(responses_df.groupBy("party"))
        .applyInArrow(index_shard, _SHARD_TABLE_DDL)
    )


def _build_word_table(
    vocab_df: DataFrame, retained_sweeps: list[_SweepState]
) -> DataFrame:
    def index_shard(shard: pa.Table, samples: pa.Table) -> pa.Table:
        words, counts, *_ = unpack_keyed(shard["payload"][0])
        values = (
            value
            for seating in samples.sort_by("sweep")["seating"]
            for value in unpack(seating)
        )
        return pa.table(
            {"shard": shard["shard"], "payload": [pack_keyed(words, counts, *values)]}
        )

    seating_dfs = (
        sweep.words.select("shard", "seating", F.lit(sweep.number).alias("sweep"))
        for sweep in retained_sweeps
    )
    samples = reduce(DataFrame.union, seating_dfs).groupBy("shard")
    return (
        vocab_df.groupBy("shard")
        .cogroup(samples)
        .applyInArrow(index_shard, _SHARD_TABLE_DDL)
    )


def fit_pitman_yor(
    docs_df: DataFrame, config: PitmanYorConfig = PitmanYorConfig()
) -> PitmanYorModel:
    """Fit the model on all tokens, without subsampling or pruning, and store it in the checkpoint directory.

    Tokens are the ASCII-lowercased words plus one end token per row, so null or empty text yields only the end
    token. Rows are not deduplicated, and only `text` is read. With empty input, every token is out of vocabulary.
    """
    spark = docs_df.sparkSession
    n_partitions = estimate_partition_count(docs_df, config.part_bytes)
    bigram_router, word_router = (
        ShardRouter(n, config.fan_out)
        for n in (n_partitions, ceil(n_partitions / _BIGRAM_SHARDS_PER_WORD_SHARD))
    )
    bigrams_path = scratch_path(spark, "model-pairs")
    words_path = scratch_path(spark, "model-words")
    with scratch_scope(spark):
        bigrams_df = checkpoint_table(
            _count_bigrams(
                select_id_and_text(docs_df), bigram_router, config.part_bytes
            ),
            "pair-counts",
        )
        vocab_df = checkpoint_table(
            _count_words(bigrams_df, word_router), "word-counts"
        )
        n_tokens, n_types = vocab_df.agg(F.sum("n_tokens"), F.sum("n_types")).first()
        summary = ModelSummary(
            config, bigram_router, word_router, n_tokens or 0, n_types or 0, []
        )

        sweeps = [_run_gibbs_sweep(bigrams_df, vocab_df, summary, None)]
        for _ in range(config.burn_in + config.n_samples):
            sweeps.append(_run_gibbs_sweep(bigrams_df, vocab_df, summary, sweeps[-1]))
        retained_sweeps = sweeps[config.burn_in + 1 :]
        return PitmanYorModel(
            summary._replace(
                parents=[
                    (sweep.n_customers, sweep.n_tables) for sweep in retained_sweeps
                ]
            ),
            materialize_at(
                _build_bigram_table(bigrams_df, summary, sweeps[config.burn_in : -1]),
                bigrams_path,
            ),
            materialize_at(_build_word_table(vocab_df, retained_sweeps), words_path),
        )
