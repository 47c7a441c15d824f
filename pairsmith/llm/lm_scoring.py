"""Score documents with a Pitman-Yor language model that is too large for a single machine.

Texts are checkpointed once as blocks of token codes. Each block sends lookup requests for its distinct words and
bigrams to the model's shards, then computes its documents' probabilities from the responses.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.frames import select_id_and_text, materialize_at, checkpoint_table
from pairsmith.llm.parcels import MESSAGES_DDL, ShardRouter, pack_keyed, unpack_keyed
from pairsmith.llm.pitman_yor import (
    PitmanYorModel,
    ModelSummary,
    iter_numbered_chunks,
    tokenize_texts,
)
from pairsmith.llm.words import lengths_to_offsets, hash_pairs, segment_sums
from pairsmith.sources.scratch import scratch_path, scratch_scope

_TOKENS_PER_BATCH = 2**16
_SCORES_DDL = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its `doc_ids` and a `payload` of (distinct words, token codes, tokens per text)."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_numbered_chunks(batches, block_bytes):
            words, codes, offsets = tokenize_texts(block["text"])
            doc_ids = pa.ListArray.from_arrays([0, len(block)], block["doc_id"])
            payload = pack_keyed(words, codes, np.diff(offsets))
            yield pa.record_batch(
                {"party": [block_id], "doc_ids": doc_ids, "payload": [payload]}
            )

    return texts.mapInArrow(
        encode_blocks, "party bigint, doc_ids array<bigint>, payload binary"
    )


def _get_bigram_keys(words: np.ndarray, codes: np.ndarray) -> np.ndarray:
    hashes = words[codes]
    return hash_pairs(np.roll(hashes, 1), hashes)


def _get_distinct_bigram_keys(words: np.ndarray, codes: np.ndarray) -> np.ndarray:
    keys = np.sort(_get_bigram_keys(words, codes))
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _build_lookup_requests(
    blocks: DataFrame,
    key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    router: ShardRouter,
) -> DataFrame:
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["party"].to_pylist(), batch["payload"]):
                keys = key_fn(*unpack_keyed(payload)[:2])
                yield from router.send(block_id, keys).to_batches()

    return blocks.select("party", "payload").mapInArrow(emit_requests, MESSAGES_DDL)


def _get_bigram_counts(
    words: np.ndarray, codes: np.ndarray, responses: pa.Table, summary: ModelSummary
) -> tuple[np.ndarray, ...]:
    """Return the Pitman-Yor customer count and mean table count of the bigram ending at each token."""
    bigram_keys, inverse = np.unique(
        _get_bigram_keys(words, codes), return_inverse=True
    )
    customers, table_sums = summary.to_pairs.read(responses, bigram_keys)
    return customers[inverse], (table_sums / summary.settings.n_samples)[inverse]


def _score_block(
    block: pa.Table, responses: pa.Table, summary: ModelSummary
) -> pa.Table:
    settings = summary.settings
    vocab_size = summary.n_types + 1
    words, codes, lengths = unpack_keyed(block["payload"][0])
    # The predicted probability is linear in the bigram's table count, so the mean count can be used for every sample.
    bigram_counts = _get_bigram_counts(
        words, codes, responses.filter(pc.invert(responses["on_words"])), summary
    )
    counts, *sample_counts = summary.to_words.read(
        responses.filter(responses["on_words"]), words
    )
    context_codes = np.roll(codes, 1)
    offsets = lengths_to_offsets(lengths)
    prob_sums = np.zeros(len(codes))
    for sample_idx, parent_totals in enumerate(summary.parents):
        context_tables, customers, tables = sample_counts[
            3 * sample_idx : 3 * sample_idx + 3
        ]
        parent_probs = settings.parent.predict(
            customers, tables, *parent_totals, 1 / vocab_size
        )
        for start in range(0, len(codes), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            context_totals = (
                counts[context_codes[batch]],
                context_tables[context_codes[batch]],
            )
            prob_sums[batch] += settings.contexts.predict(
                bigram_counts[0][batch],
                bigram_counts[1][batch],
                *context_totals,
                parent_probs[codes[batch]]
            )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": lengths,
            "n_known": segment_sums((counts > 0)[codes], offsets).astype(np.int64),
            "base_score": segment_sums(
                np.log10((counts + 1) / (summary.n_tokens + vocab_size))[codes], offsets
            ),
            "score": segment_sums(np.log10(prob_sums / settings.n_samples), offsets),
        }
    )


def score_documents(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `n_known` counts the tokens seen in training. `score` is the text's log10 probability, with each token's probability
    averaged over the model's samples. `base_score` is the log10 probability under an add-one smoothed unigram baseline.
    Both treat all out-of-vocabulary words as a single unknown token.

    A null or empty text is scored as just the end token, and a very long text is scored in full in its own block. Every
    row is scored, including duplicates, and `doc_id` is passed through and may be null. Other columns are dropped.
    Empty input returns an empty DataFrame.
    """
    summary = model.summary
    result_path = scratch_path(docs.sparkSession, "lm-scores")
    with scratch_scope(docs.sparkSession):
        blocks = checkpoint_table(
            _blocks(select_id_and_text(docs), summary.settings.part_bytes),
            "token-blocks",
        )
        bigram_requests = _build_lookup_requests(
            blocks, _get_distinct_bigram_keys, summary.to_pairs
        )
        word_requests = _build_lookup_requests(
            blocks, lambda words, _: words, summary.to_words
        )
        bigram_responses = checkpoint_table(
            summary.to_pairs.look_up(bigram_requests, model.pairs, 2), "pair-replies"
        )
        word_responses = summary.to_words.look_up(
            word_requests, model.words, 1 + 3 * len(summary.parents)
        )
        responses = word_responses.withColumn("on_words", F.lit(True)).union(
            bigram_responses.withColumn("on_words", F.lit(False))
        )
        cogrouped = blocks.groupBy("party").cogroup(responses.groupBy("party"))
        scores = cogrouped.applyInArrow(
            lambda block, responses: _score_block(block, responses, summary),
            _SCORES_DDL,
        )
        return materialize_at(
            scores.withColumn(
                "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
            ),
            result_path,
        )
