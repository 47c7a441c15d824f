"""Measure vocabulary divergence between the sources of a language and find each source's overrepresented terms.

A *group* is a (language, source) pair. It assigns a smoothed probability `p` to every term in its language's
vocabulary, and its divergence from another distribution `q` is Pearson's chi-square, the sum of (p - q) ** 2 / q.
Probabilities are fixed-point integers scaled by 10**9 and every division rounds down, so results are exact and
independent of partitioning.

All groups of a language are compared at once, as in Gustavson's sparse matrix product (1978). Postings are
partitioned into blocks by term. Within a block, each group scatters its terms through the term-major index into a
dense accumulator with one cell per peer, so posting pairs are never materialized as rows. A group assigns the same
*baseline* probability to all unseen terms, so their contribution can be computed without iterating over them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.llm.frames import valid_utf8_text, checkpoint_table
from pairsmith.llm.words import (
    lengths_to_offsets,
    tokenize_letters,
    offsets_to_segment_ids,
    concat_ranges,
    iter_batch_slices,
    dictionary_encode_tokens,
)
from pairsmith.operators.skew import lookup_join

# Fixed-point scale for probabilities, small enough that squares and chi-square sums fit in 64 bits.
SCALE = 10**9

_GROUP_COLUMNS = ["lang", "source"]
_TEXT_BYTES_PER_BATCH = 2**23
_CELLS_PER_BATCH = 2**18
# Block size grows with the square of the language's source count, up to this cap, so output does not exceed input.
_MAX_BLOCK_POSTINGS = 2**21


class TermDistributions(NamedTuple):
    """The smoothed term distributions of all groups, in sparse form.

    `postings` has one row per vocabulary term used by a group: `lang`, `source`, `term`, its `count`, its probability
    `p` in the group and `q` in the language, and the term's `block`. `groups` has `lang`, `source`, the `baseline`
    probability and the language's `n_blocks`.
    """

    postings: DataFrame
    groups: DataFrame


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = values.dictionary_encode()
    return np.asarray(encoded.indices).astype(np.int64), encoded.dictionary


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document frequencies per group and term, a few megabytes of text at a time."""
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_batch_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
    ):
        tokens = tokenize_letters(docs["text"])
        n_docs = len(docs)
        if not len(tokens.starts):
            continue
        term_ids, vocabulary = dictionary_encode_tokens(tokens)
        group_ids = (
            _dictionary_encode(docs["lang"])[0] * n_docs
            + _dictionary_encode(docs["source"])[0]
        )
        group_order = np.argsort(group_ids)
        term_doc_keys, counts = np.unique(
            term_ids * n_docs
            + np.argsort(group_order)[offsets_to_segment_ids(tokens.bounds)],
            return_counts=True,
        )
        term_idx, doc_idx = term_doc_keys // n_docs, group_order[term_doc_keys % n_docs]
        run_starts = np.flatnonzero(
            np.diff(term_idx, prepend=-1) | np.diff(group_ids[doc_idx], prepend=-1)
        )
        yield pa.record_batch(
            {
                **{
                    name: docs[name].take(doc_idx[run_starts])
                    for name in _GROUP_COLUMNS
                },
                "term": vocabulary.cast(pa.string()).take(term_idx[run_starts]),
                "count": np.add.reduceat(counts, run_starts),
                "n_docs": np.diff(run_starts, append=len(term_doc_keys)),
            }
        )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _smoothed_probability(count: Column, total: Column) -> Column:
    """Compute 1 + floor(SCALE * (count + 1) / total), falling back to decimals if the product overflows 64 bits."""
    scale = F.lit(SCALE).cast("bigint")
    total = F.greatest(total, F.lit(1))
    decimal_product = (count + 1).cast("decimal(19)") * scale.cast("decimal(10)")
    return 1 + F.coalesce(
        _integer_divide(F.try_multiply(count + 1, scale), total),
        _integer_divide(decimal_product, total),
    )


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each frequent term's per-group `count` and `lang_count`. `opens_term` flags one row per language and term."""
    partial_counts = texts.mapInArrow(
        _count_terms,
        "lang string, source string, term string, count bigint, n_docs bigint",
    )
    counts = partial_counts.groupBy("term", *_GROUP_COLUMNS).agg(
        F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs")
    )
    term_window = Window.partitionBy("term", "lang")
    term_columns = {
        "n_docs": F.sum("n_docs").over(term_window),
        "lang_count": F.sum("count").over(term_window),
        "opens_term": F.col("source") == F.min("source").over(term_window),
    }
    return (
        counts.withColumns(term_columns)
        .filter(F.col("n_docs") >= min_documents)
        .drop("n_docs")
    )


def _compute_group_totals(
    texts: DataFrame, counts: DataFrame, postings_per_block: int
) -> DataFrame:
    """Return every group with its smoothed `total` and its language's `lang_total` and `n_blocks`."""
    group_sizes = counts.groupBy(_GROUP_COLUMNS).agg(
        F.sum("count").alias("n_words"),
        F.count_if("opens_term").alias("n_terms"),
        F.count("*").alias("n_postings"),
    )
    lang_window = Window.partitionBy("lang")
    n_terms = F.sum("n_terms").over(lang_window)
    n_sources = F.count("*").over(lang_window)
    block_size = F.greatest(
        F.lit(postings_per_block),
        F.least(n_sources * n_sources, F.lit(_MAX_BLOCK_POSTINGS)),
    )
    groups = (
        texts.select(_GROUP_COLUMNS)
        .distinct()
        .join(group_sizes, _GROUP_COLUMNS, "left")
        .fillna(0)
    )
    return groups.select(
        *_GROUP_COLUMNS,
        "n_postings",
        (F.col("n_words") + n_terms).alias("total"),
        (F.sum("n_words").over(lang_window) + n_terms).alias("lang_total"),
        (_integer_divide(F.sum("n_postings").over(lang_window), block_size) + 1).alias(
            "n_blocks"
        ),
    )


def compute_term_distributions(
    docs: DataFrame, min_documents: int = 3, postings_per_block: int = 2**15
) -> TermDistributions:
    """Compute term distributions by `lang` and `source`, with add-one (Laplace) smoothing.

    A term is a run of ASCII letters, which are lowercased, and non-ASCII characters. A language's vocabulary consists
    of the terms that occur in at least `min_documents` of its rows. Blocks are partitioned by term, so a skewed source
    or language is spread across all of them. Block size does not affect the results.

    A null text, language or source is treated as ''. Groups with no vocabulary terms are retained. Duplicate rows are
    each counted, `doc_id` and other columns are not read, and empty input produces no groups. Each text is processed
    whole regardless of length, which takes about 15 times its size in memory.
    """
    group_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in _GROUP_COLUMNS
    )
    texts = docs.select(*group_columns, valid_utf8_text().alias("text"))
    counts = checkpoint_table(
        _count_frequent_terms(texts, min_documents), "term-counts"
    )
    groups = checkpoint_table(
        _compute_group_totals(texts, counts, postings_per_block), "term-totals"
    )
    group_sizes = groups.select(*_GROUP_COLUMNS, F.col("n_postings").alias("count"))
    postings = lookup_join(
        counts, groups, _GROUP_COLUMNS, "inner", identity=["term"], counts=group_sizes
    ).select(
        *_GROUP_COLUMNS,
        "term",
        "count",
        _smoothed_probability(F.col("count"), F.col("total")).alias("p"),
        _smoothed_probability(F.col("lang_count"), F.col("lang_total")).alias("q"),
        F.pmod(F.xxhash64("term"), "n_blocks").alias("block"),
    )
    baseline = _smoothed_probability(F.lit(0), F.col("total")).alias("baseline")
    return TermDistributions(
        postings, groups.select(*_GROUP_COLUMNS, baseline, "n_blocks")
    )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _iter_chunks(values: np.ndarray, cells_per_value: int) -> Iterator[np.ndarray]:
    chunk_size = max(_CELLS_PER_BATCH // cells_per_value, 1)
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


class _PostingsBlock:
    """Postings for a subset of one language's terms, in term-major order. Groups and terms are zero-based IDs."""

    def __init__(
        self,
        terms: np.ndarray,
        groups: np.ndarray,
        probabilities: np.ndarray,
        baselines: np.ndarray,
    ):
        term_order = np.argsort(terms)
        self._terms = terms[term_order]
        self._groups = groups[term_order]
        self._shares = probabilities[term_order]
        self._n_postings = np.bincount(terms)
        self._term_bounds = lengths_to_offsets(self._n_postings)
        self._by_group = np.argsort(self._groups, kind="stable")
        self._group_bounds = lengths_to_offsets(
            np.bincount(groups, minlength=len(baselines))
        )
        self._baselines = baselines
        # Most terms in a group have one of a few small counts, so compare baselines only with its distinct probabilities.
        levels, self._level_terms = np.unique(
            groups << 32 | probabilities, return_counts=True
        )
        self._level_groups, self._level_shares = np.divmod(levels, 2**32)

    def _without_shared_terms(self, group: int) -> np.ndarray:
        """Compute the group's divergence from each peer, assuming they have no terms in common."""
        group_baseline = self._baselines[group]
        peers = self._level_groups
        baseline_divergence = _chi_square_term(group_baseline, self._baselines)
        totals = len(self._n_postings) * baseline_divergence
        np.add.at(
            totals,
            peers,
            self._level_terms
            * (
                _chi_square_term(group_baseline, self._level_shares)
                - baseline_divergence[peers]
            ),
        )
        for levels in _iter_chunks(np.flatnonzero(peers == group), len(totals)):
            totals += self._level_terms[levels] @ (
                _chi_square_term(self._level_shares[levels, None], self._baselines)
                - baseline_divergence
            )
        return totals

    def divergences(self, group: int) -> np.ndarray:
        """Compute the group's divergence from each peer over this block's terms (one row of the matrix product)."""
        totals = self._without_shared_terms(group)
        group_baseline = self._baselines[group]
        for postings in _iter_chunks(
            self._by_group[slice(*self._group_bounds[group : group + 2])], len(totals)
        ):
            terms = self._terms[postings]
            peer_postings = concat_ranges(
                self._term_bounds[terms], self._n_postings[terms]
            )
            p = np.repeat(self._shares[postings], self._n_postings[terms])
            q = self._shares[peer_postings]
            peers = self._groups[peer_postings]
            peer_baselines = self._baselines[peers]
            np.add.at(
                totals,
                peers,
                _chi_square_term(p, q)
                - _chi_square_term(p, peer_baselines)
                - _chi_square_term(group_baseline, q)
                + _chi_square_term(group_baseline, peer_baselines),
            )
        return totals


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one block's partial divergences, given its postings and one baseline row (null `term`) per group."""
    rows = pa.concat_batches(list(batches))
    source_ids, sources = _dictionary_encode(rows["source"])
    is_posting = np.asarray(rows["term"].is_valid())
    probabilities = np.asarray(rows["p"])
    baselines = np.empty(len(sources), np.int64)
    baselines[source_ids[~is_posting]] = probabilities[~is_posting]
    block = _PostingsBlock(
        _dictionary_encode(rows["term"].drop_null())[0],
        source_ids[is_posting],
        probabilities[is_posting],
        baselines,
    )
    all_groups = np.arange(len(sources))
    for groups in _iter_chunks(all_groups, len(sources)):
        row_idx, peer_idx = np.nonzero(groups[:, None] != all_groups)
        yield pa.record_batch(
            {
                "lang": rows["lang"].take(np.zeros_like(row_idx)),
                "source": sources.take(groups[row_idx]),
                "peer": sources.take(peer_idx),
                "divergence": np.stack([block.divergences(group) for group in groups])[
                    row_idx, peer_idx
                ],
            }
        )


def _rank_by_divergence(df: DataFrame, tiebreak_column: str) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(_GROUP_COLUMNS).orderBy(
                F.desc("divergence"), tiebreak_column
            )
        ),
    )


def compute_peer_divergences(distributions: TermDistributions) -> DataFrame:
    """Compute each group's `divergence` from every `peer` (another source in its language) over the full vocabulary.

    `rank` orders peers by descending divergence, with ties broken by name. A language with an empty vocabulary has
    divergences of 0, and a language with a single source produces no rows.
    """
    block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")
    baselines = distributions.groups.select(
        *_GROUP_COLUMNS, block_ids, F.col("baseline").alias("p")
    )
    blocks = distributions.postings.select(
        *_GROUP_COLUMNS, "block", "p", "term"
    ).unionByName(baselines, allowMissingColumns=True)
    schema = "lang string, source string, peer string, divergence bigint"
    partial_divergences = blocks.groupBy("lang", "block").applyInArrow(
        _compare_groups, schema
    )
    return _rank_by_divergence(
        partial_divergences.groupBy(*_GROUP_COLUMNS, "peer").agg(
            F.sum("divergence").alias("divergence")
        ),
        "peer",
    )


def find_overrepresented_terms(
    distributions: TermDistributions, n_terms: int = 200
) -> DataFrame:
    """Return each group's top `n_terms` overrepresented terms, with their `divergence` from the whole language.

    A term qualifies only if it occurs in the group and has a higher probability there than in the language. Ties in
    `rank` are broken by term.
    """
    excess = F.col("p") - F.col("q")
    divergence = _integer_divide(excess * excess, F.col("q")).alias("divergence")
    overrepresented = distributions.postings.filter(excess > 0).select(
        *_GROUP_COLUMNS, "term", "count", divergence
    )
    return _rank_by_divergence(overrepresented, "term").filter(F.col("rank") <= n_terms)
