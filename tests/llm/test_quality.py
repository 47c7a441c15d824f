"""Test the quality classifier on held-out rows. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from pairsmith.llm.quality import (
    FourierMap,
    fit_quality,
    fit_isotonic_curve,
    quality_score,
)
from pairsmith.llm.stages import read_corpus_table
from pairsmith.llm.text_statistics import STATISTICS, text_statistics
from tests.helpers import create_df
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text[:9] * 40,
]


def make_labelled_example(seed):
    text = generate_text(seed, 20 + seed % 150)
    return (TEXT_CORRUPTIONS[seed // 4 % 3](text), 0) if seed % 4 == 0 else (text, 1)


def collect_scores(docs, model):
    return docs.select("doc_id", quality_score(model)).collect()


def test_held_out_predictions_and_ridge_weights(spark):
    rows = [(n, make_labelled_example(n)[0]) for n in range(400)]
    docs = create_documents_df(
        spark, [*rows, *make_edge_case_rows(500), (None, rows[399][1]), rows[399]]
    )
    labels = [(n, make_labelled_example(n)[1]) for n in range(250)] + [
        (1, 0),
        (300, None),
        (None, 0),
        (301, 7),
        (9999, 0),
    ]
    model = fit_quality(docs, create_df(spark, LABELS_SCHEMA, labels))
    scores = collect_scores(docs, model)
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    by_id = dict(scores)
    assert [by_id[n] >= 0.5 for n in range(250, 400)] == [
        bool(make_labelled_example(n)[1]) for n in range(250, 400)
    ]
    assert by_id[500] == pytest.approx(by_id[501]) and by_id[None] == pytest.approx(
        by_id[399]
    )

    features = model.features(
        text_statistics(pa.array([text for _, text in rows[:250]]))
    )
    targets = np.array([make_labelled_example(n)[1] for n in range(250)]) - model.prior
    dual = np.linalg.solve(features @ features.T + 0.1 * np.eye(250), targets)
    assert model.weights == pytest.approx(features.T @ dual, abs=1e-8)


def test_scores_match_leave_one_out_reference(spark):
    texts = [make_labelled_example(n)[0] for n in range(120)]
    labels = np.array([make_labelled_example(n)[1] ^ (n % 7 == 0) for n in range(80)])
    docs = create_documents_df(spark, enumerate(texts))
    model = fit_quality(
        docs, create_df(spark, LABELS_SCHEMA, enumerate(labels.tolist())), n_features=64
    )
    stats = text_statistics(pa.array(texts))
    features = model.features(stats)
    prior = labels.mean()
    train_stats = stats[:80]

    def ridge_scores(train_idx):
        regularised_gram = features[train_idx].T @ features[train_idx] + 0.1 * np.eye(
            64
        )
        return prior + features @ np.linalg.solve(
            regularised_gram, features[train_idx].T @ (labels[train_idx] - prior)
        )

    loo_scores = (
        np.array([ridge_scores(np.delete(np.arange(80), n))[n] for n in range(80)])
        .clip(-1, 2)
        .round(3)
    )
    bins = [
        (score, (loo_scores == score).sum(), labels[loo_scores == score].sum())
        for score in np.unique(loo_scores)
    ]
    clipped_stats = stats.clip(
        train_stats[labels == 1].min(axis=0), train_stats[labels == 1].max(axis=0)
    )
    distances = (
        ((stats - clipped_stats) / np.maximum(train_stats.std(axis=0), 0.02)) ** 2
    ).mean(axis=1)
    expected = np.interp(
        ridge_scores(np.arange(80)), *fit_isotonic_curve(bins)
    ) * np.exp(-distances / 2)
    assert dict(collect_scores(docs, model)) == pytest.approx(
        dict(enumerate(expected)), abs=1e-6
    )


def test_rejects_out_of_distribution_text(spark, data_root):
    model = fit_quality(
        *(
            read_corpus_table(spark, data_root / "sf0.1", name)
            for name in ("documents", "labels")
        )
    )
    outliers = [
        "",
        None,
        "#" * 3000,
        "1 " * 500,
        "$$$ " * 400,
        "x" * 70_000,
        "x" * 20_000_000,
    ]
    assert (
        max(
            score
            for _, score in collect_scores(
                create_documents_df(spark, enumerate(outliers)), model
            )
        )
        < 0.1
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_fewer_than_two_classes(spark, labels, expected):
    docs = create_documents_df(spark, [(1, "a"), (2, None), (3, "b c")])
    assert {
        score
        for _, score in collect_scores(
            docs, fit_quality(docs, create_df(spark, LABELS_SCHEMA, labels))
        )
    } == {expected}


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        collect_scores(
            docs, fit_quality(docs, create_df(spark, LABELS_SCHEMA, [(1, 1)]))
        )
        == []
    )


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    scale = np.array([1, 2, 0.5, 1])
    features = FourierMap.draw(np.ones(4), scale, 40_000, seed=1)(points)
    kernel = np.exp(-np.mean(((points[:, None] - points) / scale) ** 2, axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_curve_matches_min_max_formula():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 30))
    expected = [
        max(
            min(positives[a:b].sum() / counts[a:b].sum() for b in range(n + 1, 31))
            for a in range(n + 1)
        )
        for n in range(30)
    ]
    assert np.interp(
        range(30), *fit_isotonic_curve(list(zip(range(30), counts, positives)))
    ) == pytest.approx(expected)


def test_statistics_match_hand_computed_values():
    empty, multi_word, single_word = text_statistics(
        pa.array(["", "go go go go #1 Yes.\n", "Yes."])
    )
    ratios = dict(zip(STATISTICS, multi_word**2))
    assert not empty.any() and multi_word[0] == pytest.approx(np.log(7))
    assert [
        ratios[name] * 20 for name in ("upper_case", "digits", "symbols", "line_breaks")
    ] == pytest.approx([1] * 4)
    assert [ratios[name] * 6 for name in STATISTICS[-5:]] == pytest.approx(
        [1, 2, 3, 3, 1]
    )
    assert not single_word[-3:].any()
