"""Test source divergences against SQL and a dense Python reference that uses exact integer arithmetic."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from pairsmith.llm.queries import SOURCE_DIVERGENCES_SQL, source_divergences
from pairsmith.llm.source_divergence import (
    _smoothed_probability,
    compute_peer_divergences,
    find_overrepresented_terms,
    compute_term_distributions,
)
from pairsmith.llm.stages import read_corpus_table
from tests.helpers import to_multiset, executed_plans, get_physical_plan
from tests.llm.corpus import (
    write_documents_table,
    generate_large_text,
    make_edge_case_rows,
    generate_text,
)


def brute_force(rows, min_documents=3, n_terms=200):
    term_counts = defaultdict(Counter)
    doc_freqs_by_lang = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs_by_lang[lang or ""].update(set(terms))
    for lang, doc_freqs in doc_freqs_by_lang.items():
        vocabulary = [term for term, n in doc_freqs.items() if n >= min_documents]
        counts_by_source = {
            source: counts
            for (language, source), counts in term_counts.items()
            if language == lang
        }
        probs = {}
        for source, counts in {
            **counts_by_source,
            None: sum(counts_by_source.values(), Counter()),
        }.items():
            total = sum(counts[term] + 1 for term in vocabulary)
            probs[source] = [
                1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            ]
        for source, counts in counts_by_source.items():
            contributions = {
                peer: [(p - q) ** 2 // q for p, q in zip(probs[source], probs[peer])]
                for peer in probs
            }
            pairs = [
                (-sum(contributions[peer]), peer)
                for peer in counts_by_source
                if peer != source
            ]
            term_stats = zip(
                vocabulary, contributions[None], probs[source], probs[None]
            )
            terms = [
                (-contribution, term)
                for term, contribution, p, q in term_stats
                if counts[term] and p > q
            ]
            for part, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:n_terms]),
            ):
                for rank, (neg_divergence, item) in enumerate(ranked, start=1):
                    yield lang, source, part, item, -neg_divergence, rank


def make_mixed_rows():
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["a", "B", "é", "\N{GRINNING FACE}", "\uffee", "", None]
    rows = [
        (
            n,
            generate_text(n, rng.randrange(300)),
            rng.choice(["en", "de", None]),
            rng.choice(sources),
        )
        for n in range(300)
    ]
    rows += [(*row, "en", "odd") for row in make_edge_case_rows(1000)] * 3
    rows += [(None, "The THE the_x9y Ä ä@[`{z", "en", "case")] * 3
    rows += [(1, "12 34", "en", "no terms"), (2, None, "de", "no text")]
    rows += [
        (3, "too rare", "fr", "one"),
        (4, "too rare", "fr", "two"),
        *[(5, "all alone", "it", "only")] * 3,
    ]
    rows += [(6, "b a c", "tied", source) for source in "xyz"] + [
        (7, "b a", "tied", "w")
    ]
    return rows


def test_query_matches_brute_force(spark, tmp_path):
    assert to_multiset(
        source_divergences(spark, write_documents_table(tmp_path, make_mixed_rows()))
    ) == to_multiset(brute_force(make_mixed_rows()))


@pytest.mark.parametrize("block_postings", [1, 500])
def test_block_size_and_shuffle_joins_do_not_affect_results(
    spark, tmp_path, no_broadcast, block_postings
):
    docs = read_corpus_table(
        spark, write_documents_table(tmp_path, make_mixed_rows()), "documents"
    ).repartition(5)
    distributions = compute_term_distributions(docs, 2, block_postings)
    expected = list(brute_force(make_mixed_rows(), 2, 7))
    assert distributions.postings.select("block").distinct().count() > 5
    for part, actual in (
        ("pair", compute_peer_divergences(distributions)),
        ("term", find_overrepresented_terms(distributions, 7).drop("count")),
    ):
        assert to_multiset(actual) == to_multiset(
            (*row[:2], *row[3:]) for row in expected if row[2] == part
        )


def test_many_sources(spark, tmp_path):
    rows = [
        (n, " ".join(random.Random(n).choices("abcdef", k=4)), "en", f"site {n}")
        for n in range(600)
    ]
    actual = source_divergences(spark, write_documents_table(tmp_path, rows)).toArrow()
    assert Counter(zip(*actual.to_pydict().values())) == Counter(brute_force(rows))


def test_query_matches_sql(spark, tmp_path, supplied_tables):
    for data_dir in (
        supplied_tables,
        write_documents_table(tmp_path, make_mixed_rows()),
    ):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
            )
            assert to_multiset(source_divergences(spark, data_dir)) == to_multiset(
                connection.sql(SOURCE_DIVERGENCES_SQL).fetchall()
            )


def test_large_document_and_empty_input(spark, tmp_path):
    rows = [
        (0, generate_large_text(), "en", "huge"),
        *((n, generate_text(n, 200), "en", "small") for n in range(1, 9)),
    ]
    assert to_multiset(
        source_divergences(spark, write_documents_table(tmp_path, rows))
    ) == to_multiset(brute_force(rows))
    assert source_divergences(spark, write_documents_table(tmp_path, [])).count() == 0


def test_smoothed_probability_is_exact_for_trillions_of_words(spark):
    cases = [
        (9 * 10**12 + 7, 3 * 10**13 + 1),
        (10**13 - 1, 10**13),
        (10**13 - 2, 10**13),
        (9_223_372_036, 10**10 + 3),
    ]
    probs = spark.createDataFrame(cases, "n bigint, total bigint").select(
        _smoothed_probability(F.col("n"), F.col("total"))
    )
    assert to_multiset(probs) == to_multiset(
        (1 + 10**9 * (n + 1) // total,) for n, total in cases
    )


def test_plan_avoids_postings_self_join_and_applies_top_k_before_shuffle(
    spark, tmp_path
):
    data_dir = write_documents_table(tmp_path, make_mixed_rows())
    with executed_plans(spark) as plans:
        result = source_divergences(spark, data_dir)
    assert not any(
        join in plan
        for plan in [*plans, get_physical_plan(result)]
        for join in ("Cartesian", "NestedLoop")
    )
    assert not re.search(r"Join \[[^]]*term", get_physical_plan(result))
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(result))
