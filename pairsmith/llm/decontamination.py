"""Detect verbatim and paraphrased benchmark items in a corpus.

Corpus and benchmark passages are embedded in a latent semantic space, and pairs with high enough cosine similarity
become candidates. The text around each candidate is then verified against the item by longest common subsequence (LCS)
and answer overlap. Very short items have too weak a signal in the latent space, so their candidates come from an
inverted index, which has no false negatives. The benchmark is sent to tasks in blocks of bounded size, and the corpus
is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.frames import valid_utf8_text, select_id_and_text, checkpoint_table
from pairsmith.llm.latent_space import (
    PASSAGE_WORDS,
    STRIP_WORDS,
    sum_term_vectors,
    hashes_to_strips,
    deduplicate_terms,
    get_passage_starts,
    fit_space,
    summarise_corpus,
    normalize_rows,
)
from pairsmith.llm.words import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    plain_words,
    concat_ranges,
    iter_batch_slices,
    hash_tokens,
)

_LEAKS_DDL = "doc_id bigint, item_id bigint, lcs_share double, answer_share double, cosine double"
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "item_id": "int64",
        "lcs_share": "double",
        "answer_share": "double",
        "cosine": "double",
    }
)
_SHARES_PER_BATCH = 2**18
_PASSAGES_PER_BATCH = 512
_TERM_SLOTS = 1024
_ROUNDING_TOLERANCE = 1e-6

# A candidate match: (document index, item index, index of the passage's first strip, query index).
_Candidate = tuple[int, int, int, int]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Shares are IDF-weighted fractions of words, so stop words contribute little.

    A document leaks an item if it contains the item verbatim. It also does if a window of about 1.5 times the item's
    length matches `copy_share` of the item in order, or matches `paraphrase_share` with `answer_share` of the answer
    nearby. In those cases the item's distinct matched words must have a total IDF of at least `min_evidence`, which
    occurs by chance at one in exp(`min_evidence`) positions. An item shorter than `phrase_words` words must match
    verbatim and with its full answer or, if it has none, the phrase itself must reach `min_evidence`.

    A passage is a candidate if its cosine similarity with a chunk of an item is at least `least_projection` times the
    ratio of their vector norms (the cosine an exact copy would have). The latent space has `rank` dimensions and is
    fitted on the benchmark and all corpus passages, or on about `sample_passages` of them if set. Items shorter than
    `latent_words` words use the inverted index instead; set it very high to use this exact search for every item.

    The benchmark is split into blocks of about `block_bytes`, each with its own latent space. Every `blocks_per_pass`
    blocks share three passes over the corpus: counting terms, storing passages and searching.
    """

    rank: int = 192
    sample_passages: int | None = None
    least_projection: float = 0.35
    latent_words: int = 12
    copy_share: float = 0.7
    paraphrase_share: float = 0.45
    answer_share: float = 0.5
    min_evidence: float = 20.0
    phrase_words: int = 6
    block_bytes: int = 2**19
    blocks_per_pass: int = 16


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items encoded as term IDs. Query `i` starts at word `offsets[i]` of item `item_of[i]`.

    An item's question is its first `n_asking` words: the whole item, unless its last quarter is used as the answer.
    """

    terms: pd.Index
    ids: list[int | None]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    n_asking: list[int]
    queries: np.ndarray
    item_of: np.ndarray
    offsets: list[int]


def _encode_benchmark_block(items: list) -> _BenchmarkBlock:
    texts = pa.array([item.text for item in items] + [item.answer for item in items])
    hashes, bounds = hash_tokens(texts, plain_words)
    codes, terms = pd.factorize(hashes, sort=True)
    encoded = np.split(codes, bounds[1:-1])
    ids, words, answers, question_lengths, queries, item_indices, offsets = (
        [] for _ in range(7)
    )
    for item, item_words, answer in zip(items, encoded, encoded[len(items) :]):
        if not len(item_words):
            continue
        max_offset = max(len(item_words) - PASSAGE_WORDS, 0)
        for offset in (
            np.linspace(0, max_offset, -(-len(item_words) // PASSAGE_WORDS))
            .astype(int)
            .tolist()
        ):
            chunk = item_words[offset : offset + PASSAGE_WORDS]
            queries.append(
                np.pad(chunk, (0, PASSAGE_WORDS - len(chunk)), constant_values=-1)
            )
            item_indices.append(len(ids))
            offsets.append(offset)
        ids.append(item.item_id)
        words.append(item_words)
        question_lengths.append(
            len(item_words) if len(answer) else 3 * len(item_words) // 4
        )
        answers.append(answer if len(answer) else item_words[question_lengths[-1] :])
    query_terms = deduplicate_terms(np.array(queries, np.int32))
    return _BenchmarkBlock(
        pd.Index(terms),
        ids,
        words,
        answers,
        question_lengths,
        query_terms,
        np.array(item_indices),
        offsets,
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_BenchmarkBlock]:
    answer = (
        F.coalesce(F.col("answer").cast("string"), F.lit(""))
        if "answer" in benchmark.columns
        else F.lit("")
    )
    columns = (
        F.col("item_id").cast("bigint"),
        valid_utf8_text(),
        F.make_valid_utf8(answer),
    )
    items = benchmark.select(*columns).toDF("item_id", "text", "answer").distinct()
    block, size_bytes = [], 0
    for item in items.orderBy(items.columns).toLocalIterator():
        if size_bytes >= config.block_bytes:
            yield _encode_benchmark_block(block)
            block, size_bytes = [], 0
        block.append(item)
        size_bytes += len(f"{item.text} {item.answer}".encode())
    if block:
        yield _encode_benchmark_block(block)


def compute_weighted_lcs(
    words: np.ndarray, weights: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the weighted LCS score of each window against each prefix of `words`, starting with the empty prefix."""
    dp = np.zeros((len(windows), windows.shape[1] + 1))
    scores = np.zeros((len(windows), len(words) + 1))
    for prefix_len, (word, weight) in enumerate(zip(words, weights), start=1):
        extended = (dp[:, :-1] + weight) * (windows == word)
        dp[:, 1:] = np.maximum.accumulate(np.maximum(dp[:, 1:], extended), axis=1)
        scores[:, prefix_len] = dp[:, -1]
    return scores


def _reach(words: np.ndarray, answer: np.ndarray) -> tuple[int, int]:
    """Return the number of words to search backward and forward from an item's expected start position."""
    margin = PASSAGE_WORDS + len(words) // 4
    return margin, len(words) + len(answer) + margin


class _InvertedIndex:
    """Finds every passage whose context may contain `min_share` of an item in `item_indices`, in any word order.

    An item's most frequent words, up to half of that share, are assumed to occur everywhere and are not indexed.
    """

    def __init__(
        self,
        block: _BenchmarkBlock,
        idf: np.ndarray,
        min_share: float,
        item_indices: np.ndarray,
    ):
        postings = []
        self._needed = np.empty(len(item_indices))
        self._chosen = item_indices.tolist()
        for item, words in enumerate(block.words[i] for i in item_indices):
            terms, counts = np.unique(words, return_counts=True)
            order = np.argsort(idf[terms])
            terms, counts, shares = (
                terms[order],
                counts[order],
                idf[terms[order]] / idf[words].sum(),
            )
            is_rare = np.cumsum(counts * shares) > min_share / 2
            self._needed[item] = (
                min_share - counts[~is_rare] @ shares[~is_rare] - _ROUNDING_TOLERANCE
            )
            postings.append(
                (
                    terms[is_rare],
                    np.full(is_rare.sum(), item),
                    counts[is_rare],
                    shares[is_rare],
                )
            )
        terms, posting_items, counts, shares = map(np.concatenate, zip(*postings))
        order = np.argsort(terms)
        self._item_of = posting_items[order]
        self._counts = counts[order]
        self._shares = shares[order]
        self._entries = lengths_to_offsets(np.bincount(terms, minlength=len(idf)))
        self._n_entries = np.diff(self._entries)
        self._queries = lengths_to_offsets(
            np.bincount(block.item_of, minlength=len(block.words))
        )
        before, after = np.array(list(map(_reach, block.words, block.answers))).T
        self._widths = -(-(before + after)[item_indices] // STRIP_WORDS) + 1
        self._strips_ahead = (after[block.item_of] - block.offsets - 1) // STRIP_WORDS

    def _present(self, strips: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return each item's rare-word share in the sliding window ending at each strip from `start` to `stop`."""
        first_strip = max(start - self._widths.max(), 0)
        n_windows = stop - start
        words = strips[first_strip:stop].ravel()
        positions = np.flatnonzero(self._n_entries[words])
        keys = np.sort(
            words[positions].astype(np.int64) * stop
            + first_strip
            + positions // STRIP_WORDS
        )
        terms, strip = np.divmod(keys, stop)
        posting_idx = concat_ranges(self._entries[terms], self._n_entries[terms])
        key_idx = offsets_to_segment_ids(lengths_to_offsets(self._n_entries[terms]))
        item = self._item_of[posting_idx]
        shares = self._shares[posting_idx]
        starts = strip[key_idx]
        # An occurrence counts until it leaves the window or the word recurs as many times as it appears in the item.
        later_keys = np.append(keys, len(self._entries) * stop).take(
            key_idx + self._counts[posting_idx], mode="clip"
        )
        ends = starts + np.minimum(later_keys - keys[key_idx], self._widths[item])
        added, removed = (
            np.bincount(
                item * (n_windows + 1) + (edges - start).clip(0, n_windows),
                shares,
                len(self._needed) * (n_windows + 1),
            )
            for edges in (starts, ends)
        )
        return (added - removed).reshape(-1, n_windows + 1).cumsum(axis=1)[:, :-1]

    def candidates(
        self, strips: np.ndarray, bounds: np.ndarray
    ) -> Iterator[_Candidate]:
        strip_to_doc = np.full(len(strips), -1)
        strip_to_doc[get_passage_starts(bounds)] = offsets_to_segment_ids(bounds)[
            get_passage_starts(bounds)
        ]
        step = max(_SHARES_PER_BATCH // len(self._needed), 64)
        n_windows = len(strips) + self._strips_ahead.max()
        for start in range(0, n_windows, step):
            meets_threshold = (
                self._present(strips, start, min(start + step, n_windows))
                >= self._needed[:, None]
            )
            for flat_idx in np.flatnonzero(meets_threshold).tolist():
                item = self._chosen[flat_idx // meets_threshold.shape[1]]
                end = flat_idx % meets_threshold.shape[1]
                for query in range(self._queries[item], self._queries[item + 1]):
                    strip = start + end - int(self._strips_ahead[query])
                    if 0 <= strip < len(strips) and strip_to_doc[strip] >= 0:
                        yield int(strip_to_doc[strip]), item, strip, query


class _CosineSearch:
    """Finds passages that are similar in the latent space to a query from an item in `item_indices`.

    Frequent words dominate the latent space and cause many false positives, so a passage is filtered out if the words
    it shares with the query account for less than `min_projection / 2` of the query's total IDF.
    """

    def __init__(
        self,
        block: _BenchmarkBlock,
        idf: np.ndarray,
        vectors: np.ndarray,
        min_projection: float,
        item_indices: np.ndarray,
    ):
        self._idf = idf.astype(np.float32)
        self._vectors = vectors
        self._item_of = block.item_of
        self._numbers = np.flatnonzero(np.isin(block.item_of, item_indices))
        terms = block.queries[self._numbers]
        self._queries = sum_term_vectors(terms, vectors)
        # Express the cosine threshold as a dot product by multiplying it by both vector norms.
        self._least_products = min_projection * (self._queries**2).sum(axis=1)
        self._least_shared = min_projection / 2 * idf[terms].sum(axis=1)
        self._may_have = np.zeros((len(terms), _TERM_SLOTS), bool)
        np.put_along_axis(self._may_have, terms % _TERM_SLOTS, True, axis=1)

    def candidates(
        self, strips: np.ndarray, bounds: np.ndarray
    ) -> Iterator[_Candidate]:
        terms = deduplicate_terms(strips)
        strip_to_doc = offsets_to_segment_ids(bounds)
        starts = get_passage_starts(bounds)
        for batch in np.split(
            starts, range(_PASSAGES_PER_BATCH, len(starts), _PASSAGES_PER_BATCH)
        ):
            strip_scores = (
                sum_term_vectors(terms[batch[0] : batch[-1] + 2], self._vectors)
                @ self._queries.T
            )
            is_similar = (
                strip_scores[batch - batch[0]] + strip_scores[batch - batch[0] + 1]
                > self._least_products
            )
            passage, query = np.divmod(np.flatnonzero(is_similar), len(self._queries))
            passage_terms = np.hstack(
                (terms[batch[passage]], terms[batch[passage] + 1])
            )
            shared_idf = (
                self._idf[passage_terms]
                * self._may_have[query[:, None], passage_terms % _TERM_SLOTS]
            ).sum(axis=1)
            is_candidate = shared_idf >= self._least_shared[query]
            strip, query = (
                batch[passage[is_candidate]],
                self._numbers[query[is_candidate]],
            )
            yield from zip(
                *(
                    column.tolist()
                    for column in (
                        strip_to_doc[strip],
                        self._item_of[query],
                        strip,
                        query,
                    )
                )
            )


class _LeakVerifier:
    """Verifies candidates for one benchmark item against the criteria in `LeakSearchConfig`."""

    def __init__(
        self,
        words: np.ndarray,
        answer: np.ndarray,
        question_length: int,
        idf: np.ndarray,
        config: LeakSearchConfig,
    ):
        self._words = words
        self._answer = answer
        self._n_asking = question_length
        self._search = config
        self._weights, self._answer_weights = (
            idf[terms] / idf[terms].sum() for terms in (words, answer)
        )
        self._has_answer = question_length == len(words)
        self._evidence = idf[np.unique(words)].sum()
        self._answer_evidence = idf[np.setdiff1d(answer, words)].sum()
        # An answer word counts only if it occurs more often in the window than in the question.
        self._in_question = (answer[:, None] == words[:question_length]).sum(axis=1)
        self._span = len(words) * 3 // 2 + 4
        self._answer_reach = len(answer) + PASSAGE_WORDS

    def _is_leak(
        self,
        item_share: np.ndarray,
        question_share: np.ndarray,
        answer_share: np.ndarray,
        is_verbatim: np.ndarray,
    ) -> np.ndarray:
        """Flag leaking windows based on their item, question and answer shares and whether they match verbatim."""
        config, n_words = self._search, len(self._words)
        if n_words < config.phrase_words:
            # IDF measures a word's rarity anywhere in a strip; an exact phrase also constrains its position.
            is_significant = (
                self._evidence + (n_words - 1) * np.log(STRIP_WORDS)
                >= config.min_evidence
            )
            return is_verbatim & (
                answer_share == 1 if self._has_answer else is_significant
            )
        is_paraphrase = (
            np.minimum(item_share, question_share) >= config.paraphrase_share
        ) & (answer_share >= config.answer_share)
        evidence = item_share * self._evidence + answer_share * self._answer_evidence
        return is_verbatim | (
            ((item_share >= config.copy_share) | is_paraphrase)
            & (evidence >= config.min_evidence)
        )

    def __call__(self, text: np.ndarray, start: int, stop: int) -> tuple[float, ...]:
        """Return the best (LCS share, answer share) of leaks starting in `text[start:stop]`, or () if none."""
        context_start = max(start - self._answer_reach, 0)
        context = np.append(
            text[context_start : stop + self._span + self._answer_reach], -1
        )
        item_matches = context[:, None] == self._words
        starts = (
            start
            - context_start
            + np.flatnonzero(
                item_matches[start - context_start : stop - context_start].any(axis=1)
            )
        )

        def count_matches(matches: np.ndarray, margin: int) -> np.ndarray:
            prefix_sums = np.cumsum(matches, axis=0) - matches
            at_start, at_end = prefix_sums.take(
                [starts - margin, starts + self._span + margin], axis=0, mode="clip"
            )
            return at_end - at_start

        has_answer_word = (
            count_matches(context[:, None] == self._answer, self._answer_reach)
            > self._in_question
        )
        answer_share = (has_answer_word @ self._answer_weights).round(9)
        windows = context.take(starts[:, None] + np.arange(self._span), mode="clip")
        is_verbatim = (windows[:, : len(self._words)] == self._words).all(axis=1)
        # Prune windows by unordered word overlap, which is an upper bound on the weighted LCS.
        is_candidate = self._is_leak(
            ((count_matches(item_matches, 0) > 0) @ self._weights).round(9),
            1.0,
            answer_share,
            is_verbatim,
        )
        if not is_candidate.any():
            return ()
        if (is_candidate & is_verbatim & (answer_share == answer_share.max())).any():
            return 1.0, float(answer_share.max())
        scores = compute_weighted_lcs(self._words, self._weights, windows[is_candidate])
        lcs_share = scores[:, -1].round(9)
        question_share = (
            scores[:, self._n_asking] / self._weights[: self._n_asking or 1].sum()
        )
        is_leak = self._is_leak(
            lcs_share,
            question_share.round(9),
            answer_share[is_candidate],
            is_verbatim[is_candidate],
        )
        return max(
            zip(
                lcs_share[is_leak].tolist(),
                answer_share[is_candidate][is_leak].tolist(),
            ),
            default=(),
        )


class _LeakSearcher:
    """Searches documents for the items in one benchmark block."""

    def __init__(
        self,
        block: _BenchmarkBlock,
        idf: np.ndarray,
        vectors: np.ndarray,
        config: LeakSearchConfig,
    ):
        self._items, self._vectors = block, vectors
        self._queries = normalize_rows(sum_term_vectors(block.queries, vectors))
        self._checks = [
            _LeakVerifier(*item, idf, config)
            for item in zip(block.words, block.answers, block.n_asking)
        ]
        is_short = np.array(list(map(len, block.words))) < config.latent_words
        self._finders = []
        if not is_short.all():
            self._finders.append(
                _CosineSearch(
                    block,
                    idf,
                    vectors,
                    config.least_projection,
                    np.flatnonzero(~is_short),
                )
            )
        if is_short.any():
            min_share = min(config.paraphrase_share, config.copy_share)
            self._finders.append(
                _InvertedIndex(block, idf, min_share, np.flatnonzero(is_short))
            )

    def _check(
        self, strips: np.ndarray, item: int, candidates: list[tuple[int, int]]
    ) -> tuple[float, ...]:
        """Verify (first strip, query) candidates and return the best leak's (LCS share, answer share, cosine) or ()."""
        before, after = _reach(self._items.words[item], self._items.answers[item])
        intervals: list[tuple[int, int, list[tuple[int, int]]]] = []
        starts = (
            strip * STRIP_WORDS - self._items.offsets[query]
            for strip, query in candidates
        )
        for start, candidate in sorted(zip(starts, candidates)):
            should_merge = intervals and start - intervals[-1][0] < 2 * (before + after)
            interval_start, _, members = (
                intervals.pop() if should_merge else (max(start - before, 0), None, [])
            )
            intervals.append((interval_start, start + after, [*members, candidate]))
        best = ()
        for interval_start, interval_stop, members in intervals:
            if shares := self._checks[item](
                strips.ravel(), interval_start, interval_stop
            ):
                strip_idx, queries = np.array(members).T
                passages = self._vectors[
                    deduplicate_terms(
                        np.hstack((strips[strip_idx], strips[strip_idx + 1]))
                    )
                ].sum(axis=1)
                cosine = (
                    (normalize_rows(passages) * self._queries[queries])
                    .sum(axis=1)
                    .max()
                )
                best = max(best, (*shares, min(float(cosine), 1.0)))
        return best

    def leaks(self, hashes: np.ndarray, word_bounds: np.ndarray) -> Iterator[tuple]:
        """Search hashed documents and yield (document index, `item_id`, *best scores) for each leaking pair."""
        strips, bounds = hashes_to_strips(hashes, word_bounds, self._items.terms)
        candidates = sorted(
            candidate
            for finder in self._finders
            for candidate in finder.candidates(strips, bounds)
        )
        for (row, item), group in groupby(candidates, lambda candidate: candidate[:2]):
            doc_candidates = [
                (strip - int(bounds[row]), query) for *_, strip, query in group
            ]
            if best := self._check(
                strips[bounds[row] : bounds[row + 1]], item, doc_candidates
            ):
                yield row, self._items.ids[item], *best


def _search(
    searchers: list[_LeakSearcher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, leaks = batch["doc_id"].to_pylist(), []
        for rows in iter_batch_slices(batch["text"]):
            words = hash_tokens(batch["text"][rows], plain_words)
            leaks += [
                (doc_ids[rows.start + row], *leak)
                for searcher in searchers
                for row, *leak in searcher.leaks(*words)
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(leaks, pa.struct(_LEAKS_SCHEMA))
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per leaking (`doc_id`, `item_id`), with the best match's `lcs_share`, `answer_share` and `cosine`.

    `benchmark` has columns `item_id`, `text` and optionally `answer`. If an item has no answer, its last quarter is
    used instead. Matching ignores case and punctuation. The number of candidates per passage or item is not capped.

    Null and empty texts never match, in either input. Texts are never truncated, and searching one takes about 15
    times its size in memory. Rows with the same ID, including null, are aggregated, while items with identical text
    are reported separately. Other columns are dropped. The result is empty if either input is empty.
    """
    texts = select_id_and_text(docs).withColumn("text", valid_utf8_text())
    leak_dfs = [docs.sparkSession.createDataFrame(_LEAKS_SCHEMA.empty_table())]
    pending = (
        block
        for block in _iter_benchmark_blocks(benchmark, config)
        if len(block.queries)
    )
    while blocks := list(islice(pending, max(config.blocks_per_pass, 1))):
        terms = reduce(pd.Index.union, (block.terms for block in blocks))
        corpus = summarise_corpus(texts, terms, config.sample_passages)
        spaces = (
            fit_space(corpus, block.terms, block.queries, config.rank)
            for block in blocks
        )
        searchers = [
            _LeakSearcher(block, *space, config) for block, space in zip(blocks, spaces)
        ]
        leak_dfs.append(
            checkpoint_table(
                texts.mapInArrow(partial(_search, searchers), _LEAKS_DDL), "leaks"
            )
        )
    best = F.max(F.struct("lcs_share", "answer_share", "cosine")).alias("best")
    return (
        reduce(DataFrame.union, leak_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose `doc_id` is reported by `find_leaks`, using a null-safe anti join. All columns are preserved."""
    leaking_ids = find_leaks(docs, benchmark, config).select("doc_id").distinct()
    return docs.join(
        leaking_ids, docs["doc_id"].eqNullSafe(leaking_ids["doc_id"]), "left_anti"
    )
