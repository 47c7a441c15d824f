"""Tests for the Pitman-Yor sampler against exact enumeration, and for document scores against reference counts."""

import itertools
import random
from collections import Counter, defaultdict
from dataclasses import replace
from math import log10, prod

import numpy as np
import pytest

from pairsmith.llm.lm_scoring import score_documents
from pairsmith.llm.pitman_yor import PitmanYorConfig, fit_pitman_yor
from pairsmith.llm.seating import (
    MAX_DISCOUNT,
    Prior,
    sample_table_counts,
    sample_root_weights,
    log_stirling,
    iter_table_count_odds,
)
from tests.helpers import to_multiset
from tests.llm.corpus import create_documents_df, lower_words, make_edge_case_rows

FAST_SETTINGS = PitmanYorConfig(burn_in=0, n_samples=1)


def enumerate_seatings(n_customers):
    """Return the table sizes for every seating arrangement in a Chinese restaurant process."""
    if n_customers == 1:
        return [[1]]
    previous_seatings = enumerate_seatings(n_customers - 1)
    existing_table_seatings = [
        [*sizes[:n], sizes[n] + 1, *sizes[n + 1 :]]
        for sizes in previous_seatings
        for n in range(len(sizes))
    ]
    return existing_table_seatings + [[*sizes, 1] for sizes in previous_seatings]


def stirling(n_customers, n_tables, discount):
    weights = (
        prod(n - discount for size in sizes for n in range(1, size))
        for sizes in enumerate_seatings(n_customers)
    )
    return sum(
        weight
        for weight, sizes in zip(weights, enumerate_seatings(n_customers))
        if len(sizes) == n_tables
    )


def test_sampled_table_counts_match_enumerated_distribution():
    weights = np.array(
        [stirling(6, n_tables, 0.7) * 1.3**n_tables for n_tables in range(1, 7)]
    )
    customer_counts = np.tile([6, 0, 1, 3], 30_000)
    samples = sample_table_counts(
        customer_counts,
        np.full(len(customer_counts), 1.3),
        0.7,
        np.random.default_rng(0),
    )
    assert np.bincount(samples[::4])[1:] / 30_000 == pytest.approx(
        weights / weights.sum(), abs=0.01
    )
    assert (
        set(samples[1::4]) == {0}
        and set(samples[2::4]) == {1}
        and set(samples[3::4]) == {1, 2, 3}
    )


def softmax(logits):
    return np.exp(logits - logits.max()) / np.exp(logits - logits.max()).sum()


@pytest.mark.parametrize("discount", [0.05, 0.3, 0.8, MAX_DISCOUNT])
@pytest.mark.parametrize("crowd", [257, 2000])
def test_table_counts_match_exact_distribution_for_many_customers(discount, crowd):
    log_stirlings = log_stirling(crowd, discount)[crowd]
    new_table_weights = np.append(10 ** np.arange(-3, 8, 0.05), 1e-100)
    for dish_indices, counts, odds in iter_table_count_odds(
        np.full(len(new_table_weights), crowd), new_table_weights, discount
    ):
        for weight, table_counts, dish_odds in zip(
            new_table_weights[dish_indices], counts, odds
        ):
            actual = np.bincount(table_counts, dish_odds / dish_odds.sum(), crowd + 1)[
                : crowd + 1
            ]
            assert (
                abs(
                    actual
                    - softmax(log_stirlings + np.arange(crowd + 1) * np.log(weight))
                ).sum()
                < 1e-6
            )
    samples = sample_table_counts(
        np.full(2000, crowd), np.full(2000, 150.0), discount, np.random.default_rng(0)
    )
    expected = softmax(log_stirlings + np.arange(crowd + 1) * np.log(150))
    assert (
        abs(
            np.cumsum(np.bincount(samples, minlength=crowd + 1) / 2000 - expected)
        ).max()
        < 0.04
    )


@pytest.mark.parametrize("crowd", [10**6, 10**9, 10**12])
def test_odds_for_large_customer_counts_match_closed_form_at_half_discount(crowd):
    new_table_weights = 10.0 ** np.arange(-2, 7)
    for dish_indices, counts, odds in iter_table_count_odds(
        np.full(len(new_table_weights), crowd), new_table_weights, 0.5
    ):
        for weight, table_counts, dish_odds in zip(
            new_table_weights[dish_indices], counts[:, :-1].astype(float), odds
        ):
            ratios = (
                4
                * weight
                * (crowd - table_counts)
                / (table_counts * (2 * crowd - table_counts - 1))
            )
            assert (
                abs(
                    dish_odds / dish_odds.sum()
                    - softmax(np.cumsum(np.log([1, *ratios])))
                ).sum()
                < 1e-6
            )


def test_two_level_gibbs_sampler_converges_to_posterior():
    """Use two child restaurants with three and two customers of the same dish, whose base probability is 0.5."""
    child_prior = Prior(0.6, 1.0)
    parent_prior = Prior(0.4, 2.0)

    def compute_seating_probability(prior, n_customers, n_tables):
        numerator = prod(
            prior.concentration + prior.discount * n for n in range(n_tables)
        )
        denominator = prod(prior.concentration + n for n in range(n_customers))
        return stirling(n_customers, n_tables, prior.discount) * numerator / denominator

    posterior_weights = Counter()
    for first_tables, second_tables in itertools.product((1, 2, 3), (1, 2)):
        for parent_tables in range(1, first_tables + second_tables + 1):
            child_probability = compute_seating_probability(
                child_prior, 3, first_tables
            ) * compute_seating_probability(child_prior, 2, second_tables)
            posterior_weights[first_tables + second_tables, parent_tables] += (
                child_probability
                * compute_seating_probability(
                    parent_prior, first_tables + second_tables, parent_tables
                )
                / 2**parent_tables
            )

    rng = np.random.default_rng(0)
    state_counts = Counter()
    child_tables = np.array([1, 1])
    parent_tables = np.array([1, 0])
    for _ in range(6000):
        customer_counts = np.array([child_tables.sum(), 0])
        parent_new_table_weight = (
            parent_prior.draw_appetites(parent_tables.sum(), rng) / 2
        )
        parent_tables = sample_table_counts(
            customer_counts,
            np.full(2, parent_new_table_weight),
            parent_prior.discount,
            rng,
        )
        state_counts[child_tables.sum(), parent_tables[0]] += 1
        root_weights = sample_root_weights(
            customer_counts,
            parent_tables,
            parent_new_table_weight,
            parent_prior.discount,
            rng,
        )
        child_new_table_weights = (
            child_prior.draw_appetites(child_tables, rng)
            * root_weights[0]
            / root_weights.sum()
        )
        child_tables = sample_table_counts(
            np.array([3, 2]), child_new_table_weights, child_prior.discount, rng
        )
    assert {
        state: state_counts[state] / 6000 for state in posterior_weights
    } == pytest.approx(
        {
            state: weight / posterior_weights.total()
            for state, weight in posterior_weights.items()
        },
        abs=0.02,
    )


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(80):
        word_id = (7 * word_id + rng.randrange(3)) % 200
        words.append(f"w{word_id}")
    return " ".join(words)


def test_counts_and_held_out_perplexity_over_many_shards(spark):
    train_rows = (
        [(n, generate_markov_text(n)) for n in range(150)]
        + make_edge_case_rows(200)
        + [(0, generate_markov_text(0)), (None, "One ONE one")]
    )
    shuffled_text = " ".join(
        random.Random(0).sample(generate_markov_text(999).split(), 80)
    )
    rows = [
        *train_rows,
        (999, generate_markov_text(999)),
        (998, shuffled_text),
        (997, "never seen"),
    ]
    config = PitmanYorConfig(burn_in=0, n_samples=2, part_bytes=25_000)
    model = fit_pitman_yor(create_documents_df(spark, train_rows), config)
    low_fan_out_model = fit_pitman_yor(
        create_documents_df(spark, train_rows), replace(config, fan_out=4)
    )
    scores = score_documents(create_documents_df(spark, rows), model).collect()
    assert len(scores) == len(rows) and to_multiset(scores) == to_multiset(
        score_documents(create_documents_df(spark, rows), low_fan_out_model)
    )

    counts = Counter(
        token for _, text in train_rows for token in [*lower_words(text), None]
    )
    assert (model.summary.n_tokens, model.summary.n_types) == (
        counts.total(),
        len(counts),
    )
    scores_by_id = {row.doc_id: row for row in scores}
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts, row = [
            counts[token] for token in [*lower_words(text), None]
        ], scores_by_id[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(log10((count + 1) / denominator) for count in token_counts)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    assert (
        scores_by_id[999].perplexity < 10
        and scores_by_id[998].perplexity > 100
        and scores_by_id[999].score > scores_by_id[999].base_score
    )


def test_next_word_probabilities_sum_to_one(spark):
    """Only 'a' has multiple successors; every other transition has a probability close to 1."""
    train_rows = [
        (n, f"a {word} z")
        for n, word in enumerate(["b"] * 900 + ["c"] * 600 + ["d"] * 300)
    ]
    model = fit_pitman_yor(
        create_documents_df(spark, train_rows),
        PitmanYorConfig(contexts=Prior(0.1, 0.1), burn_in=0, n_samples=2),
    )
    scores_df = score_documents(
        create_documents_df(spark, enumerate(["a b z", "a c z", "a d z"])), model
    ).orderBy("doc_id")
    assert [10**row.score for row in scores_df.collect()] == pytest.approx(
        [3 / 6, 2 / 6, 1 / 6], rel=0.003
    )


def test_empty_input(spark):
    model = fit_pitman_yor(create_documents_df(spark, []), FAST_SETTINGS)
    assert score_documents(create_documents_df(spark, []), model).count() == 0
    assert score_documents(
        create_documents_df(spark, [(1, "a b")]), model
    ).collect() == [(1, 3, 0, 0.0, 0.0, 1.0)]


def test_scores_corpus_without_repeated_bigrams(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])
    parent_probability = FAST_SETTINGS.parent.predict(1, 1, 3, 3, 1 / 4)
    expected = 3 * log10(FAST_SETTINGS.contexts.predict(1, 1, 1, 1, parent_probability))
    assert score_documents(
        docs_df, fit_pitman_yor(docs_df, FAST_SETTINGS)
    ).first().score == pytest.approx(expected)


class ChineseRestaurantProcess:
    """Reference sampler that adds or removes one customer at a time. `parent` is a restaurant or a base probability."""

    def __init__(self, prior, parent, rng):
        self.prior = prior
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)

    def weights(self, dish):
        """Return the weight of each table serving `dish`, followed by the weight of a new table."""
        parent_probability = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(dish)
        )
        new_table_weight = self.prior.concentration + self.prior.discount * sum(
            map(len, self.tables.values())
        )
        return [
            *(size - self.prior.discount for size in self.tables[dish]),
            new_table_weight * parent_probability,
        ]

    def probability(self, dish):
        return sum(self.weights(dish)) / (
            self.prior.concentration + sum(map(sum, self.tables.values()))
        )

    def move(self, dish, delta):
        sizes = self.tables[dish]
        weights = self.weights(dish) if delta > 0 else self.tables[dish]
        (table_index,) = self.rng.choices(range(len(weights)), weights)
        self.tables[dish] = list(
            filter(
                None,
                (
                    size + delta * (n == table_index)
                    for n, size in enumerate([*sizes, 0])
                ),
            )
        )
        if len(self.tables[dish]) != len(sizes) and not isinstance(self.parent, float):
            self.parent.move(dish, delta)


def test_scores_match_sequential_sampler(spark):
    rng = random.Random(0)
    config = PitmanYorConfig(burn_in=6, n_samples=6)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(25))
        for _ in range(70)
    ]
    bigrams = [list(itertools.pairwise([None, *text.split(), None])) for text in texts]
    train_bigrams = list(itertools.chain(*bigrams[:40]))
    parent = ChineseRestaurantProcess(
        config.parent, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    restaurants = defaultdict(
        lambda: ChineseRestaurantProcess(config.contexts, parent, rng)
    )
    samples = []
    for deltas in [(1,), *[(-1, 1)] * 30]:
        for (context, word), delta in itertools.product(train_bigrams, deltas):
            restaurants[context].move(word, delta)
        samples.append(
            [
                [
                    restaurants[context].probability(word)
                    for context, word in doc_bigrams
                ]
                for doc_bigrams in bigrams
            ]
        )
    model = fit_pitman_yor(create_documents_df(spark, enumerate(texts[:40])), config)
    scores = (
        score_documents(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        np.log10(np.mean(samples[10:], axis=0)).sum(axis=1), rel=0.02
    )
