"""Test toxicity scoring on held-out rows. The insults are made-up words."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pairsmith.llm.kneser_ney import (
    DISCOUNT,
    ClassModels,
    _estimate_toxic_shares,
    hash_symbols,
)
from pairsmith.llm.toxicity import fit_toxicity, toxicity_score
from tests.helpers import create_df
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorf", "Snarg!", "grubbish", "grubbery"]


def make_example_text(seed):
    rng = random.Random(seed)
    tokens = generate_text(seed, 40 + seed % 90).split()
    for _ in range((2 + len(tokens) // 40) * (seed % 5 == 0)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def collect_scores(docs, model):
    return docs.select("doc_id", toxicity_score(model)).collect()


def estimate(non_toxic_texts, toxic_texts):
    streams = [
        hash_symbols(pa.array(texts))[0] for texts in (non_toxic_texts, toxic_texts)
    ]
    bigrams = np.concatenate(
        [np.column_stack((np.roll(stream, 1), stream)) for stream in streams]
    )
    unique_bigrams, bigram_ids = np.unique(bigrams, axis=0, return_inverse=True)
    counts = [
        np.bincount(ids, minlength=len(unique_bigrams))
        for ids in np.split(bigram_ids, [len(streams[0])])
    ]
    return ClassModels.estimate(*unique_bigrams.T, np.array(counts))


@pytest.mark.parametrize("bounds", [{}, {"class_rows": 120, "class_bytes": 45_000}])
def test_held_out_predictions(spark, bounds):
    rows = [(n, make_example_text(n)) for n in range(700)] + [
        (900, f"{generate_text(0, 40)} grubbed grubbing grubby")
    ]
    docs = create_documents_df(
        spark,
        [*rows, *make_edge_case_rows(800), (None, make_example_text(695)), rows[695]],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (0, 0),
        (501, None),
        (None, 1),
        (9999, 1),
    ]
    scores = collect_scores(
        docs, fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels), **bounds)
    )
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    by_id = dict(scores)
    assert [
        n for n in sorted(by_id.keys() - {None}) if n >= 500 and by_id[n] >= 0.3
    ] == [*range(500, 700, 5), 900]
    assert by_id[800] == by_id[801] and by_id[None] == by_id[695]


@pytest.mark.parametrize(
    ("labels", "lean"), [([], 0), ([(1, 1)], 1), ([(1, 0), (2, 0)], -1)]
)
def test_fewer_than_two_classes(spark, labels, lean):
    docs = create_documents_df(spark, [(1, "a"), (2, None), (3, "b c")])
    model = fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert {np.sign(score - 0.5) for _, score in collect_scores(docs, model)} == {lean}


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        collect_scores(
            docs, fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, [(1, 1)]))
        )
        == []
    )


def test_conditional_probabilities_sum_to_one_per_class():
    models = estimate(
        [make_example_text(n) for n in range(200) if n % 5],
        [make_example_text(n) for n in range(0, 200, 5)],
    )
    outcomes = np.append(models.vocabulary, np.uint64(12345))
    for context in outcomes[[0, 1, 50, -1]]:
        stream = np.column_stack((np.full_like(outcomes, context), outcomes)).ravel()
        assert models.probabilities(stream)[:, 1::2].sum(axis=1) == pytest.approx(
            [1, 1], abs=1e-4
        )


def test_identical_classes_reduce_to_standard_kneser_ney():
    texts = ["a b a b", "b c"]
    # Two of seven distinct bigrams end in b, the vocabulary has four symbols plus OOV, and (a, b) occurs four times.
    continuation = (2 - DISCOUNT + DISCOUNT * 4 / 5) / 7
    prob_b_given_a = estimate(texts, texts).probabilities(
        hash_symbols(pa.array(["a b"]))[0]
    )[:, 1]
    assert prob_b_given_a == pytest.approx(
        [(4 - DISCOUNT + DISCOUNT * continuation) / 4] * 2
    )


def test_singleton_word_has_near_zero_log_ratio():
    toxic_texts = [make_example_text(n) for n in range(0, 500, 5)]
    models = estimate(
        [make_example_text(n) for n in range(200) if n % 5], [*toxic_texts, "rare"]
    )
    rare_log_ratio, insult_log_ratio = models.log_ratios(pa.array(["rare", "blorf"]))
    assert abs(rare_log_ratio) < 0.1 and insult_log_ratio > 1.5


def test_log_ratios_for_distinct_classes_match_reference():
    def bigrams(text):
        return list(itertools.pairwise(["end", *text.split(), "end"]))

    rng = random.Random(0)
    texts = [
        [" ".join(rng.choices(letters, k=9)) for _ in range(60)]
        for letters in ("abcdefgh", "abcdxxxy")
    ]
    counts = [
        Counter(pair for text in class_texts for pair in bigrams(text))
        for class_texts in texts
    ]
    pooled_counts = counts[0] + counts[1]
    vocabulary = [*"abcdefghxy", "end", "new"]
    prior = (len(counts[1]) + 1) / (len(counts[0]) + len(counts[1]) + 2)
    continuation_counts = [
        Counter(word for _, word in counter) for counter in (*counts, pooled_counts)
    ]
    toxic_shares = {
        word: _estimate_toxic_shares(
            np.array([counter[word] for counter in continuation_counts[:2]]), prior
        )
        for word in vocabulary
    }
    toxic_shares |= {
        pair: _estimate_toxic_shares(
            np.array([counter[pair] for counter in counts]), toxic_shares[pair[1]]
        )
        for pair in pooled_counts
    }

    def probability(is_toxic, context, word):
        def reweight(count, key):
            return count * (
                toxic_shares[key] / prior
                if is_toxic
                else (1 - toxic_shares[key]) / (1 - prior)
            )

        uniform_mass = DISCOUNT * (len(vocabulary) - 1) / len(vocabulary)
        unigram_mass = {
            token: reweight(
                max(continuation_counts[2][token] - DISCOUNT, 0) + uniform_mass, token
            )
            for token in vocabulary
        }
        bigram_mass = {
            pair[1]: reweight(count - DISCOUNT, pair)
            for pair, count in pooled_counts.items()
            if pair[0] == context
        }
        backoff_mass = DISCOUNT * max(len(bigram_mass), 1)
        return (
            bigram_mass.get(word, 0)
            + backoff_mass * unigram_mass[word] / sum(unigram_mass.values())
        ) / (sum(bigram_mass.values()) + backoff_mass)

    eval_texts = ["a x x b", "e f g", "new a new y", ""]
    ratios = [
        [
            np.log(probability(1, *pair) / probability(0, *pair))
            for pair in bigrams(text)
        ]
        for text in eval_texts
    ]
    assert estimate(*texts).log_ratios(pa.array(eval_texts)) == pytest.approx(
        list(map(np.mean, ratios)), abs=1e-5
    )
    assert np.mean(ratios[0]) > 0.5 > 0 > np.mean(ratios[1])
