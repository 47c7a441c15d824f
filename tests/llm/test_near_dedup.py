"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from pairsmith.llm.components import connected_components
from pairsmith.llm.minmax_hash import (
    cluster_similar_sets,
    build_shingle_sets,
    compute_signatures,
)
from pairsmith.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import to_multiset, create_df, settings
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    lower_words,
    make_edge_case_rows,
    generate_text,
)


def get_shingles(text, shingle_size):
    words = lower_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            {node: low if root == high else root for node, root in roots.items()}
            if low < high
            else roots
        )
    return roots


def brute_force(rows, shingle_size):
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    pairs = itertools.combinations(
        [doc_id for doc_id in shingles if shingles[doc_id]], 2
    )
    similar_pairs = (
        (a, b)
        for a, b in pairs
        if 180 * len(shingles[a] & shingles[b])
        >= 80 * (len(shingles[a]) + len(shingles[b]))
    )
    roots = find_connected_components(shingles, similar_pairs)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def make_near_duplicate_rows(shingle_size):
    """Build rows with chained overlaps, near-threshold variants, boilerplate, exact duplicates and two boundary pairs."""
    chain_words = generate_text("chain", 400).split()
    numbered_words = [f"w{n}" for n in range(100 + shingle_size)]
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        replace_random_words(generate_text("cloud", 120), 0.1 / shingle_size, seed)
        for seed in range(70)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(seed, seed)}"
        for seed in range(5, 45)
    ]
    texts += [
        "Same Words",
        "same\n words",
        "SAME ÄB",
        "same äb",
        generate_text(1, 80),
        generate_text(1, 80).replace(" ", "\t"),
    ]
    for suffix, n_shingles in zip("aabb", (100, 80, 100, 79)):
        texts.append(
            " ".join(
                word + suffix
                for word in numbered_words[: n_shingles + shingle_size - 1]
            )
        )
    random.Random(shingle_size).shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(), SimilarityConfig(shingle_words=2, block_shingles=1500)]
)
def test_groups_match_brute_force(spark, no_broadcast, rule):
    rows = (
        make_near_duplicate_rows(rule.shingle_words)
        + make_edge_case_rows(1000)
        + make_edge_case_rows(2000)
    )
    assert to_multiset(
        find_near_duplicate_groups(create_documents_df(spark, rows), rule)
    ) == to_multiset(brute_force(rows, rule.shingle_words))


def test_local_clustering_matches_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        texts = [
            " ".join(rng.sample("abcdefghijkl", rng.randrange(12)))
            for _ in range(rng.randint(1, 14))
        ]
        roots = cluster_similar_sets(*build_shingle_sets(pa.array(texts), 1), 80)
        assert roots.tolist() == [row[2] for row in brute_force(enumerate(texts), 1)]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_independent_samples():
    texts = [
        " ".join(f"{pair}.{n}" for n in members)
        for pair in range(4000)
        for members in ((0, 1, 2), (1, 2, 3))
    ]
    left_signatures, right_signatures = (
        compute_signatures(*build_shingle_sets(pa.array(texts), 1), 32)
        .reshape(-1, 2, 64)
        .transpose(1, 0, 2)
    )
    estimates = np.mean(left_signatures == right_signatures, axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.25 / 64


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(40)] + [
        (rng.randrange(50, 200), rng.randrange(50, 200)) for _ in range(110)
    ]
    expected = [
        (node, root)
        for node, root in find_connected_components(range(200), edges).items()
        if node != root
    ]
    assert to_multiset(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ) == to_multiset(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    docs_df = create_documents_df(
        spark,
        [(3, text), (3, text), (4, f"{text} more"), (None, text), (5, None), (6, None)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [(3,), (None,), (5,), (6,)]
    )


def test_null_ids_do_not_skew_partitions(spark, no_broadcast):
    rows = [(None, f"text {n}") for n in range(3000)] + [(1, "a b"), (2, "A B")] * 500
    docs_df = create_documents_df(spark, rows).withColumnRenamed("score", "_salt")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deduped_df = drop_near_duplicates(docs_df)
        rows_per_partition = to_multiset(deduped_df.selectExpr("spark_partition_id()"))
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df.select("doc_id", "text")
    ) == to_multiset(rows[:3001])
    assert max(rows_per_partition.values()) < 1500


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
