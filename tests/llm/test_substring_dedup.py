"""Test substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from pairsmith.llm.substring_dedup import remove_repeated_windows
from tests.helpers import to_multiset, executed_plans, get_shuffled_columns
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)


def brute_force(rows, window):
    def ngrams(tokens):
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in ngrams(words(text)))
    for doc_id, text in rows:
        tokens = words(text)
        removed = {
            start + n
            for start, ngram in enumerate(ngrams(tokens))
            if counts[ngram] > 1
            for n in range(window)
        }
        yield doc_id, len(tokens), len(removed), tuple(
            word for n, word in enumerate(tokens) if n not in removed
        )


@pytest.mark.parametrize(("window", "n_ranges"), [(1, 1), (6, 4), (35, 3)])
def test_matches_brute_force(spark, window, n_ranges):
    rng = random.Random(window)
    passage = generate_text("shared", 60).split()
    rows = [(n, " ".join(rng.choices("abA", k=rng.randrange(40)))) for n in range(30)]
    rows += [
        (
            n,
            f"{generate_text(n, 20)} {' '.join(passage[: n - 7])}\t{generate_text(-n - 1000, n % 3)}",
        )
        for n in range(38, 46)
    ]
    rows += [
        (50, "\n".join(passage)),
        (51, "again " * 36),
        (None, generate_text(7, 40)),
        *[(52, generate_text(8, 40))] * 2,
    ]
    rows += make_edge_case_rows(60)
    deduplicated = remove_repeated_windows(
        create_documents_df(spark, rows), window, n_ranges, task_bytes=20_000
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(words(row.text)))
        for row in deduplicated
    ]
    assert to_multiset(actual) == to_multiset(brute_force(rows, window))


def test_removed_intervals_are_maximal_and_whitespace_is_preserved(spark):
    rows = [(1, " x\ta b c d e f\ny  z a b c"), (2, "d e f"), (3, None)]
    actual = (
        remove_repeated_windows(create_documents_df(spark, rows), window=3)
        .orderBy("doc_id")
        .select("text", "removed")
    )
    assert actual.collect() == [
        (" x\ty  z ", [(1, 7), (9, 12)]),
        ("", [(0, 3)]),
        ("", []),
    ]


def test_text_and_each_window_range_are_shuffled_once(spark):
    with executed_plans(spark) as plans:
        remove_repeated_windows(
            spark.range(50).selectExpr("id AS doc_id", "repeat(id || ' ', 60) AS text")
        ).collect()
    assert [
        "Join" in plan for plan in plans if "check" in get_shuffled_columns([plan])
    ] == [False] * 3
    assert sum("text" in get_shuffled_columns([plan]) for plan in plans) == 1


def test_empty_input(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).count() == 0
