"""Latent semantic analysis of TF-IDF passages using distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

Texts are split into *strips* of 16 words. A *passage* is two consecutive strips, so passages overlap by half. Both
are stored as rows of term IDs. The ID -1 marks padding and out-of-vocabulary words, so every array indexed by term
ID has an extra all-zero entry at the end.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.frames import checkpoint_table, sum_matrices, sum_stripes
from pairsmith.llm.words import (
    lengths_to_offsets,
    plain_words,
    concat_ranges,
    iter_batch_slices,
    hash_tokens,
)
from pairsmith.sources.scratch import scratch_scope

STRIP_WORDS = 16
PASSAGE_WORDS = 2 * STRIP_WORDS

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_PASSAGES_PER_BATCH = 2048
_PASSAGES_PER_ROW = 32
_PASSAGES_PER_TASK = 2**20
# Each task holds a square float64 matrix of this dimension (128 MiB).
_FREQUENT_TERMS = 4096
_STRIPE_TERMS = 32


def texts_to_strips(texts: pa.Array, terms: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Return the strips of the full texts and per-text offsets. Each text gets at least two strips (one passage)."""
    return hashes_to_strips(*hash_tokens(texts, plain_words), terms)


def hashes_to_strips(
    hashes: np.ndarray, word_offsets: np.ndarray, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Like `texts_to_strips`, but for texts whose words are already hashed."""
    n_words = np.diff(word_offsets)
    offsets = lengths_to_offsets(np.maximum(-(-n_words // STRIP_WORDS), 2))
    strips = np.full(offsets[-1] * STRIP_WORDS, -1, np.int32)
    strips[concat_ranges(offsets[:-1] * STRIP_WORDS, n_words)] = terms.get_indexer(
        hashes
    )
    return strips.reshape(-1, STRIP_WORDS), offsets


def deduplicate_terms(strips: np.ndarray) -> np.ndarray:
    """Deduplicate the terms within each strip so that a repeated word does not dominate."""
    sorted_strips = np.sort(strips.reshape(-1, STRIP_WORDS))
    sorted_strips[:, 1:][sorted_strips[:, 1:] == sorted_strips[:, :-1]] = -1
    return sorted_strips.reshape(strips.shape)


def get_passage_starts(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of the strips that start a passage: all but the last strip of each text."""
    return concat_ranges(offsets[:-1], np.diff(offsets) - 1)


def sum_term_vectors(term_ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum the term `vectors` for each row of `term_ids`."""
    total = vectors[term_ids[:, 0]]
    for column in term_ids.T[1:]:
        total += vectors[column]
    return total


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return (
        matrix
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-12)[:, None]
    )


def compute_idf(texts: DataFrame, terms: pd.Index) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all strips in the corpus, and the total strip count."""

    def count_strips_per_term(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(len(terms) + 1)
        for batch_slice in iter_batch_slices(batch["text"]):
            strips = deduplicate_terms(
                texts_to_strips(batch["text"][batch_slice], terms)[0]
            )
            counts += np.bincount(strips[strips >= 0], minlength=len(counts))
            counts[-1] += len(strips)
        return counts

    counts = sum_matrices(
        texts.select("text"), count_strips_per_term, (len(terms) + 1,)
    )
    return np.append(np.log((counts[-1] + 2) / (counts[:-1] + 1)), 0), int(counts[-1])


class CorpusSummary(NamedTuple):
    """Corpus inputs for `fit_space`: the `terms`, their `idf`, the `passages` and their approximate count."""

    terms: pd.Index
    idf: np.ndarray
    passages: DataFrame
    n_passages: int


def summarise_corpus(
    texts: DataFrame, terms: pd.Index, sample_passages: int | None = None
) -> CorpusSummary:
    """Compute IDF over the whole corpus and checkpoint its passages as term IDs, in one pass each.

    If `sample_passages` is set, keep roughly that many passages, from a deterministic sample of the texts.
    """
    idf, n_strips = compute_idf(texts, terms)
    n_passages = max(n_strips, 1)
    if sample_passages is not None and sample_passages < n_strips:
        n_passages = max(sample_passages, 1)
        texts = texts.filter(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40))
            < n_passages / n_strips * 2**40
        )
    # Each SVD task emits a full matrix, so coalesce small files into fewer partitions.
    n_tasks = max(
        -(-n_passages // _PASSAGES_PER_TASK),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    return CorpusSummary(
        terms,
        idf,
        checkpoint_table(_build_passages(texts, terms), "passages").coalesce(n_tasks),
        n_passages,
    )


def _build_passages(texts: DataFrame, terms: pd.Index) -> DataFrame:
    """Build rows of consecutive strips. A long text's rows overlap by one strip, so each passage is in exactly one."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                strips, offsets = texts_to_strips(batch["text"][batch_slice], terms)
                n_rows = -(-(np.diff(offsets) - 1) // _PASSAGES_PER_ROW)
                starts = offsets[:-1].repeat(
                    n_rows
                ) + _PASSAGES_PER_ROW * concat_ranges(np.zeros_like(n_rows), n_rows)
                lengths = np.minimum(
                    offsets[1:].repeat(n_rows) - starts, _PASSAGES_PER_ROW + 1
                )
                yield from _build_passage_table(
                    deduplicate_terms(strips)[concat_ranges(starts, lengths)], lengths
                ).to_batches()

    return texts.select("text").mapInArrow(split_texts, "terms array<int>")


def _build_passage_table(strips: np.ndarray, n_strips: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "terms": pa.ListArray.from_arrays(
                lengths_to_offsets(n_strips) * STRIP_WORDS, strips.ravel()
            )
        }
    )


def _iter_scaled_strips(
    batch: pa.RecordBatch, columns: np.ndarray, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a batch's strips in chunks, with each passage's scale factor: its weight divided by its squared norm."""
    all_strips = np.asarray(batch["terms"].flatten()).reshape(-1, STRIP_WORDS)
    n_strips = np.asarray(batch["terms"].value_lengths()) // STRIP_WORDS
    weights = np.asarray(batch["weight"]).repeat(n_strips)
    # No passage starts at a row's last strip.
    weights[np.cumsum(n_strips) - 1] = 0
    for start in range(0, len(all_strips) - 1, _PASSAGES_PER_BATCH):
        strips = columns[all_strips[start : start + _PASSAGES_PER_BATCH + 1]]
        term_ids, strip_ids = _flatten_strips(strips)
        cells, counts = np.unique(
            term_ids * len(strips) + strip_ids, return_counts=True
        )
        cell_terms, cell_strips = np.divmod(cells, len(strips))
        tfidf = counts * idf[cell_terms]
        adjacent_idx = np.flatnonzero(np.diff(cells) == 1)
        strip_sq_norms = np.bincount(cell_strips, tfidf**2, len(strips))
        dot_products = np.bincount(
            cell_strips[adjacent_idx],
            tfidf[adjacent_idx] * tfidf[adjacent_idx + 1],
            len(strips),
        )
        passage_sq_norms = (
            strip_sq_norms[:-1] + strip_sq_norms[1:] + 2 * dot_products[:-1]
        )
        yield strips, weights[start : start + len(passage_sq_norms)] / np.maximum(
            passage_sq_norms, 1e-12
        )


def _flatten_strips(strips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid term IDs as a flat array, and the strip index of each."""
    positions = np.flatnonzero(strips >= 0)
    return strips.ravel()[positions], positions // STRIP_WORDS


def _has_any_term(strips: np.ndarray, term_mask: np.ndarray) -> np.ndarray:
    """Return whether each pair of consecutive strips contains a term selected by `term_mask`."""
    strip_has_term = term_mask[strips].any(axis=1)
    return strip_has_term[:-1] | strip_has_term[1:]


def _compute_frequent_gram(
    passages: DataFrame, columns: np.ndarray, idf: np.ndarray, frequent_ids: np.ndarray
) -> DataFrame:
    """Compute A.T @ A, without IDF, over passages with only frequent terms, as row stripes up to the diagonal."""
    ranks = pd.Index(frequent_ids).get_indexer(np.arange(len(idf)))
    is_rare = np.append(ranks[:-1] < 0, False)

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        half_gram = np.zeros((len(frequent_ids), len(frequent_ids)))
        for batch in batches:
            for strips, scales in _iter_scaled_strips(batch, columns, idf):
                scales = np.pad(scales * ~_has_any_term(strips, is_rare), 1)
                terms, strip_ids = _flatten_strips(ranks[strips])
                offsets = lengths_to_offsets(
                    np.bincount(strip_ids, minlength=len(scales))
                )
                next_idx = np.arange(len(terms)) + 1
                # Terms in the same strip co-occur in two passages; terms in adjacent strips co-occur in one.
                within_weights = scales[strip_ids] + scales[strip_ids + 1]
                cross_weights = scales[strip_ids + 1]
                np.add.at(
                    half_gram.ravel(), terms * (len(half_gram) + 1), within_weights / 2
                )
                for starts, stops, weights in (
                    (next_idx, offsets[strip_ids + 1], within_weights),
                    (offsets[strip_ids + 1], offsets[strip_ids + 2], cross_weights),
                ):
                    cells = (terms * len(half_gram)).repeat(stops - starts) + terms[
                        concat_ranges(starts, stops - starts)
                    ]
                    np.add.at(half_gram.ravel(), cells, weights.repeat(stops - starts))
        for start in range(0, len(half_gram), _STRIPE_TERMS):
            stop = start + _STRIPE_TERMS
            yield start, half_gram[start:stop, :stop] + half_gram[:stop, start:stop].T

    return sum_stripes(passages, count_cooccurrences)


def _multiply_frequent_gram(gram: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix from `_compute_frequent_gram` by `vectors`."""

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(vectors.shape)
        for start, cells in zip(batch["stripe"].to_pylist(), batch["cells"]):
            stop = min(start + _STRIPE_TERMS, len(vectors))
            stripe = np.frombuffer(cells.as_py()).reshape(-1, stop)
            total[start:stop] += stripe @ vectors[:stop]
            total[:start] += stripe[:, :start].T @ vectors[start:stop]
        return total

    return sum_matrices(gram, multiply_batch, vectors.shape)


def _add_segment_sums(
    indices: np.ndarray, lengths: np.ndarray, vectors: np.ndarray, out: np.ndarray
) -> None:
    """Add to each row of `out` the `vectors` for its segment of `indices`. Segments of equal length are batched."""
    starts = lengths_to_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]):
        segments = np.flatnonzero(lengths == length)
        out[segments] += vectors.take(
            indices[starts[segments] + np.arange(length)[:, None]], axis=0
        ).sum(axis=0)


def _multiply_rare_gram(
    passages: DataFrame,
    columns: np.ndarray,
    idf: np.ndarray,
    rare_ids: np.ndarray,
    vectors: np.ndarray,
) -> np.ndarray:
    """Compute A.T @ A @ vectors, without IDF, over passages that contain a rare term."""
    is_rare, vectors = np.isin(np.arange(len(idf)), rare_ids), np.ascontiguousarray(
        vectors, np.float32
    )

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(vectors.shape)
        for strips, scales in _iter_scaled_strips(batch, columns, idf):
            scales = np.pad(scales * _has_any_term(strips, is_rare), 1)
            active_idx = np.flatnonzero(scales[:-1] + scales[1:])
            term_ids, strip_ids = _flatten_strips(strips[active_idx])
            strip_vectors = np.zeros(
                (len(active_idx) + 1, vectors.shape[1]), np.float32
            )
            _add_segment_sums(term_ids, np.bincount(strip_ids), vectors, strip_vectors)
            projections = (strip_vectors[:-1] + strip_vectors[1:]) * scales[
                active_idx + 1, None
            ]
            # Each strip also belongs to the preceding passage.
            projections[1:] += projections[:-1].copy()
            _add_segment_sums(
                strip_ids[np.argsort(term_ids)],
                np.bincount(term_ids),
                projections,
                total,
            )
        return total

    return sum_matrices(passages, multiply_batch, vectors.shape)


def randomised_svd(
    passages: DataFrame,
    idf: np.ndarray,
    rank: int,
    seed: int = 0,
    columns: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values of the passages' TF-IDF matrix A, and their right singular vectors as columns.

    `passages` has `terms` (two or more strips, where each consecutive pair is a passage) and `weight` (the squared
    norm of their rows in A). If the term IDs do not index `idf` directly, `columns` maps each to its index, or -1.

    Passages with only frequent terms are aggregated once into a checkpointed part of A.T @ A. Those with a rare term
    would make it too large, so they are multiplied in every iteration. Only vocabulary-sized matrices are collected.
    """
    if columns is None:
        columns = np.append(np.arange(len(idf) - 1), -1)
    frequent_ids, rare_ids = np.split(
        np.argsort(idf[:-1], kind="stable"), [_FREQUENT_TERMS]
    )
    product = np.random.default_rng(seed).normal(
        size=(len(idf), min(rank + _OVERSAMPLING, len(idf)))
    )
    with scratch_scope(passages.sparkSession):
        gram = checkpoint_table(
            _compute_frequent_gram(passages, columns, idf, frequent_ids), "gram"
        )
        for _ in range(_POWER_ITERATIONS + 1):
            basis = np.linalg.qr(product)[0]
            vectors, product = idf[:, None] * basis, np.zeros(basis.shape)
            product[frequent_ids] = _multiply_frequent_gram(gram, vectors[frequent_ids])
            if len(rare_ids):
                product += _multiply_rare_gram(
                    passages, columns, idf, rare_ids, vectors
                )
            product *= idf[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    return (
        np.sqrt(eigenvalues[::-1][:rank].clip(0)),
        basis @ eigenvectors[:, ::-1][:, :rank],
    )


def fit_space(
    corpus: CorpusSummary, terms: pd.Index, queries: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDF and the IDF-weighted latent vector of each of `terms`, a subset of the summary's vocabulary.

    The space is fitted on the `queries`, which are passages, and on all the summary's passages, whose total weight is
    capped at that of the queries. The source texts are not read again.
    """
    corpus_term_ids = np.append(corpus.terms.get_indexer(terms), -1)
    idf = corpus.idf[corpus_term_ids]
    columns = np.append(terms.get_indexer(corpus.terms), -1)
    corpus_df = corpus.passages.withColumn(
        "weight", F.lit(min(len(queries) / corpus.n_passages, 1.0))
    )
    query_df = corpus_df.sparkSession.createDataFrame(
        _build_passage_table(
            corpus_term_ids[queries].astype(np.int32), [2] * len(queries)
        )
    )
    passages = corpus_df.union(query_df.coalesce(1).withColumn("weight", F.lit(1.0)))
    _, components = randomised_svd(passages, idf, rank, columns=columns)
    return idf, (idf[:, None] * components).astype(np.float32)
