"""Test periodic run detection against a brute-force search of all periods and offsets. The texts are synthetic."""

import itertools
import os
import random
from hashlib import sha256

import numpy as np
import pytest

from pairsmith.llm.periodic_runs import RepetitionConfig, collapse_runs
from pairsmith.llm.queries import summarise_periodic_runs
from pairsmith.llm.suffixes import build_lcp_array, build_suffix_array
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import (
    create_documents_df,
    generate_large_text,
    make_edge_case_rows,
    generate_text,
    words,
)


def brute_force(text, min_words=6, min_repeats=4):
    """Return the runs as (start, length, period) and the words left after collapsing them."""
    tokens, min_periods = words(text), {}
    codes = np.unique(np.array(tokens, object), return_inverse=True)[1]
    for period in range(len(tokens) // min_repeats, 0, -1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, stop in edges[
            np.diff(edges).ravel() + period >= max(min_words, min_repeats * period)
        ].tolist():
            min_periods[start, stop + period - start] = period
    runs = sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, [word for pos, word in enumerate(tokens) if pos not in dropped]


def summary(doc_id, text):
    runs, retained_words = brute_force(text)
    start, length, period = min(
        runs, key=lambda run: (-run[1], run[0], run[2]), default=[None] * 3
    )
    digests = (
        sha256(part.encode()).hexdigest()
        for part in ("".join("%d,%d,%d\n" % r for r in runs), " ".join(retained_words))
    )
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    return [
        word
        for _ in range(rng.randint(1, 3))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 6)
    ]


def make_adversarial_texts():
    rng, fibonacci = random.Random(0), ["a", "a b"]
    while len(fibonacci[-1]) < 6000:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        " ".join(letters)
        for n in range(12)
        for letters in itertools.product("ab", repeat=n)
    ]
    texts += [" ".join(generate_nested_repeats(rng, 1 + n % 3)) for n in range(150)]
    return [
        *texts,
        fibonacci[-1],
        "x ".join("a " * n for n in (3000, 2500, 3000, 7, 2999)),
        "a b " * 3000,
    ]


@pytest.mark.parametrize(
    "rule", [RepetitionConfig(), RepetitionConfig(0, 2), RepetitionConfig(9, 3)]
)
def test_runs_match_brute_force(spark, rule):
    rows = [*enumerate(make_adversarial_texts()), *make_edge_case_rows(-10)]
    actual = {
        row.doc_id: row
        for row in collapse_runs(create_documents_df(spark, rows), rule).collect()
    }
    for doc_id, text in rows:
        runs, retained_words = brute_force(text, rule.min_words, rule.min_repeats)
        assert (actual[doc_id].runs, words(actual[doc_id].text)) == (
            runs,
            retained_words,
        )
        assert (actual[doc_id].n_words, actual[doc_id].n_dropped) == (
            len(words(text)),
            len(words(text)) - len(retained_words),
        )
        assert runs or actual[doc_id].text == (text or "")


def test_summaries_with_ties_duplicate_rows_and_null_ids(spark):
    tied_text = "z " + "a b " * 4 + "x " + "c " * 8
    rows = [
        (1, tied_text),
        (1, tied_text),
        (None, "ä\t" * 7),
        (None, None),
        (2, "A a " * 3),
        *enumerate(make_adversarial_texts()[-50:], 10),
    ]
    actual = to_multiset(summarise_periodic_runs(create_documents_df(spark, rows)))
    assert actual == to_multiset(summary(*row) for row in rows)
    assert summary(1, tied_text)[1:6] == (2, 1, 8, 2, 4000)


def test_preserves_whitespace_outside_runs(spark):
    text = "  Title\n\n" + "buy now\t" * 5 + "\r\nThe  end \n"
    (row,) = collapse_runs(create_documents_df(spark, [(1, text)])).collect()
    assert (row.text, row.runs, row.n_dropped) == (
        "  Title\n\nbuy now\t\r\nThe  end \n",
        [(1, 10, 2)],
        8,
    )


def test_runs_do_not_cross_document_boundaries(spark):
    actual = collapse_runs(
        create_documents_df(spark, [(n, "a a a a a") for n in range(5)], n_partitions=1)
    )
    assert to_multiset(actual.select("n_dropped", "text")) == to_multiset(
        [(0, "a a a a a")] * 5
    )


def test_large_document_with_long_period(spark):
    unit = " ".join(
        f"{word}{n}" for n, word in enumerate(generate_large_text().split()[:410_000])
    )
    text = f"first {' '.join([unit] * 4)} last"
    (row,) = collapse_runs(create_documents_df(spark, [(1, text)])).collect()
    assert (
        len(text) > 20e6
        and row.runs == [(1, 1_640_000, 410_000)]
        and row.text == f"first {unit} last"
    )


def test_empty_input_no_shuffle_and_invalid_config(spark):
    assert summarise_periodic_runs(create_documents_df(spark, [])).count() == 0
    docs = spark.range(3).selectExpr("id AS doc_id", f"'{generate_text(0, 9)}' AS text")
    assert "Exchange" not in get_physical_plan(summarise_periodic_runs(docs))
    with pytest.raises(ValueError, match="twice"):
        RepetitionConfig(min_repeats=1)


def test_suffix_and_lcp_arrays_match_naive_sort():
    rng = random.Random(0)
    for n in range(300):
        symbols = [*rng.choices(range(1, 2 + n % 4), k=n % 70), rng.choice([0, 9])]
        suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        lcp = [
            len(os.path.commonprefix([symbols[a:], symbols[b:]]))
            for a, b in itertools.pairwise(suffix_array)
        ]
        assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
        assert (
            build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist() == lcp
        )
