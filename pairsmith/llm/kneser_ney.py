"""Interpolated Kneser-Ney bigram models for non-toxic and toxic text, estimated from shared counts.

Independently trained models differ on every rare word, and that noise overwhelms the few informative words.
Instead, each n-gram has a single count that is split between the classes. The split uses the same class
proportions as the n-gram's backoff, unless its own counts provide strong evidence otherwise: a bigram
backs off to its last symbol, and a symbol backs off to the corpus-wide prior.

In per-class arrays the class is the first axis: 0 is non-toxic and 1 is toxic.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from pairsmith.llm.words import (
    lengths_to_offsets,
    hash_spans,
    plain_words,
    iter_batch_slices,
    segment_sums,
    append_end_markers,
)

STEM_BYTES = 5
DISCOUNT = 0.75

# Topic and language alone can make a word this many times more frequent in one class.
_ORDINARY_RATIO = 4.0
# Log-likelihood gain at which an n-gram's own counts start to outweigh its backoff estimate.
_BACKOFF_STRENGTH = 5.0
_CLASSES = np.array([[0], [1]])


def hash_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol hashes and per-text offsets, with an end marker appended to each text.

    A long word emits its stem followed by the full word, so inflected forms share statistics.
    """
    words = plain_words(texts)
    is_long = words.ends - words.starts > STEM_BYTES
    stems = hash_spans(
        words.data, words.starts[is_long], words.starts[is_long] + STEM_BYTES
    )
    hashes = np.insert(
        hash_spans(words.data, words.starts, words.ends), np.flatnonzero(is_long), stems
    )
    return append_end_markers(
        hashes, words.bounds + lengths_to_offsets(is_long)[words.bounds]
    )


def _estimate_toxic_shares(
    counts: np.ndarray, backoff_share: np.ndarray | float
) -> np.ndarray:
    """Estimate the fraction of each shared count to assign to the toxic class."""
    total = counts.sum(axis=0)
    smoothed = (counts[1] + backoff_share / 2) / (total + 0.5)
    odds = backoff_share / (1 - backoff_share)
    baseline = np.clip(
        smoothed, odds / (odds + _ORDINARY_RATIO), odds / (odds + 1 / _ORDINARY_RATIO)
    )
    gain = counts[1] * np.log(smoothed / baseline) + counts[0] * np.log(
        (1 - smoothed) / (1 - baseline)
    )
    weight = np.tanh(np.maximum(gain, 0) / _BACKOFF_STRENGTH) ** 2
    return np.clip(backoff_share + weight * (smoothed - backoff_share), 1e-6, 1 - 1e-6)


def _split_counts_by_class(
    counts: np.ndarray, toxic_shares: np.ndarray, prior: float
) -> np.ndarray:
    """Split the counts by class and divide by the class priors, scaling each class to the full corpus size."""
    return counts * np.where(
        _CLASSES, toxic_shares / prior, (1 - toxic_shares) / (1 - prior)
    )


class ClassModels(NamedTuple):
    """P(w | u) = `bigram[uw]` + `backoff[u]` * `unigram[w]`. Each table's last entry is used for unseen n-grams."""

    vocabulary: pd.Index
    pairs: pd.Index
    bigram: np.ndarray
    backoff: np.ndarray
    unigram: np.ndarray

    @staticmethod
    def estimate(
        contexts: np.ndarray, targets: np.ndarray, counts: np.ndarray
    ) -> "ClassModels":
        """Fit both models from distinct bigrams, given as two parallel symbol arrays, and their per-class `counts`."""
        codes, vocabulary = pd.factorize(
            np.concatenate((contexts, targets)), size_hint=len(contexts) // 8
        )
        (context, target), vocab_size = codes.reshape(2, -1), len(vocabulary) + 1

        continuations = np.array(
            [
                np.bincount(target[class_counts > 0], minlength=vocab_size)
                for class_counts in counts
            ]
        )
        prior = (continuations[1].sum() + 1) / (continuations.sum() + 2)
        toxic_shares = _estimate_toxic_shares(continuations, prior)
        discounted = np.maximum(np.bincount(target, minlength=vocab_size) - DISCOUNT, 0)
        unigram = _split_counts_by_class(
            discounted + DISCOUNT * max(vocab_size - 1, 1) / vocab_size,
            toxic_shares,
            prior,
        )
        unigram /= unigram.sum(axis=1, keepdims=True)

        bigram = _split_counts_by_class(
            counts.sum(axis=0) - DISCOUNT,
            _estimate_toxic_shares(counts, toxic_shares[target]),
            prior,
        )
        backoff_mass = DISCOUNT * np.maximum(
            np.bincount(context, minlength=vocab_size), 1
        )
        totals = backoff_mass + np.array(
            [np.bincount(context, class_counts, vocab_size) for class_counts in bigram]
        )
        bigram = np.pad(bigram / totals[:, context], ((0, 0), (0, 1)))
        tables = (
            table.astype(np.float32)
            for table in (bigram, backoff_mass / totals, unigram)
        )
        return ClassModels(
            pd.Index(vocabulary), pd.Index(context * vocab_size + target), *tables
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each symbol given the previous symbol."""
        target = self.vocabulary.get_indexer(symbols)
        context = np.roll(target, 1)
        codes = np.where(
            (context < 0) | (target < 0),
            -1,
            context * (len(self.vocabulary) + 1) + target,
        )
        bigram_idx = self.pairs.get_indexer(codes)
        return self.bigram.take(bigram_idx, 1) + self.backoff.take(
            context, 1
        ) * self.unigram.take(target, 1)

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic to non-toxic log-likelihood ratio, averaged over all of its symbols."""
        ratios = np.zeros(len(texts))
        for rows in iter_batch_slices(texts):
            symbols, bounds = hash_symbols(texts[rows])
            non_toxic_probs, toxic_probs = self.probabilities(symbols)
            ratios[rows] = segment_sums(
                np.log(toxic_probs / non_toxic_probs), bounds
            ) / np.diff(bounds)
        return ratios
