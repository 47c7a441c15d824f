"""Tests for benchmark leak detection against a brute-force reference. The benchmark items are synthetic."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pairsmith.llm.decontamination import (
    LeakSearchConfig,
    compute_weighted_lcs,
    drop_leaks,
    find_leaks,
)
from pairsmith.llm.latent_space import (
    PASSAGE_WORDS,
    fit_space,
    randomised_svd,
    summarise_corpus,
)
from pairsmith.llm.words import plain_words, hash_tokens
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    VOCABULARY,
    create_documents_df,
    replace_random_words,
    generate_large_text,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", 12 + 3 * (n % 30))) for n in range(90)
]


def pad_with_random_text(text, seed):
    return f"{generate_text(seed, seed % 70)} {text} {generate_text(seed + 5000, seed % 50)}"


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(rank=48, sample_passages=500, block_bytes=20_000),
    ],
)
def test_finds_copies_and_paraphrases_without_false_positives(spark, search):
    rows = [(n, pad_with_random_text(text, n)) for n, text in BENCHMARK_ITEMS]
    rows += [
        (100 + n, pad_with_random_text(replace_random_words(text, 0.15, n), n))
        for n, text in BENCHMARK_ITEMS
    ]
    rows += [
        (200 + n, pad_with_random_text(text.upper().replace(" ", "!! "), n))
        for n, text in BENCHMARK_ITEMS
    ]
    rows += [
        (300 + n, pad_with_random_text(" ".join(text.split()[2:6]), n))
        for n, text in BENCHMARK_ITEMS
    ]
    rows += [
        (400, f"{generate_text('long', 50_000)} {BENCHMARK_ITEMS[0][1]}"),
        *make_edge_case_rows(500),
    ]
    items_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [*BENCHMARK_ITEMS, (91, None), (92, ""), (93, "One"), BENCHMARK_ITEMS[0]],
    )
    leaks = to_multiset(
        find_leaks(create_documents_df(spark, rows), items_df, search).select(
            "doc_id", "item_id"
        )
    )
    assert (
        to_multiset(
            [
                (400, 0),
                *(
                    (id_offset + n, n)
                    for id_offset in (0, 200)
                    for n, _ in BENCHMARK_ITEMS
                ),
            ]
        )
        <= leaks
    )
    assert sum((100 + n, n) in leaks for n, _ in BENCHMARK_ITEMS) >= 0.95 * len(
        BENCHMARK_ITEMS
    )
    assert all(
        doc_id % 100 == item_id and doc_id // 100 in (0, 1, 2, 4)
        for doc_id, item_id in leaks
    )
    assert set(leaks.values()) == {1}


def test_finds_short_items_in_large_benchmark(spark):
    items = [
        (n, generate_text(f"short {n}", 6 + n % 15 if n < 150 else 32))
        for n in range(2200)
    ]
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 40 + n % 16)} {text} {generate_text(n + 5000, 40)}")
            for n, text in items[:150]
        ],
    )
    full_matches_df = find_leaks(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, items)
    ).filter("lcs_share = 1")
    assert to_multiset(full_matches_df.select("doc_id", "item_id")) >= to_multiset(
        (n, n) for n in range(150)
    )


def brute_force(rows, items):
    segments = [
        set(text.split()[offset : offset + 16])
        for _, text in rows
        for offset in range(0, max(len(text.split()), 32), 16)
    ]
    counts = Counter(word for segment in segments for word in segment)
    for item_id, item_text in items:
        item_words = np.array(item_text.split())
        idf = np.log([(len(segments) + 2) / (counts[word] + 1) for word in item_words])
        answer_start, window_size, weights = (
            3 * len(item_words) // 4,
            len(item_words) * 3 // 2 + 4,
            idf / idf.sum(),
        )
        margin = len(item_words) - answer_start + 32
        total_idf = sum(dict(zip(item_words, idf)).values())
        for doc_id, text in rows:
            doc_words, leaks = text.split(), []
            starts = [
                start for start, word in enumerate(doc_words) if word in item_words
            ]
            windows = np.array(
                [
                    (doc_words[start:] + [""] * window_size)[:window_size]
                    for start in starts
                ]
            ).reshape(-1, window_size)
            for start, lcs_weights in zip(
                starts, compute_weighted_lcs(item_words, weights, windows.astype(str))
            ):
                context_words = Counter(
                    doc_words[max(start - margin, 0) : start + window_size + margin]
                ) - Counter(item_words[:answer_start])
                answer_share = round(
                    float(
                        np.average(
                            [
                                word in context_words
                                for word in item_words[answer_start:]
                            ],
                            weights=idf[answer_start:],
                        )
                    ),
                    9,
                )
                lcs_share = round(lcs_weights[-1], 9)
                question_share = round(
                    lcs_weights[answer_start] / weights[:answer_start].sum(), 9
                )
                is_fuzzy_match = lcs_share >= 0.7 or (
                    min(lcs_share, question_share) >= 0.45 and answer_share >= 0.5
                )
                if doc_words[start : start + len(item_words)] == list(item_words) or (
                    is_fuzzy_match and lcs_share * total_idf >= 20
                ):
                    leaks.append((lcs_share, answer_share))
            if leaks:
                yield doc_id, item_id, *max(leaks)


def test_leaks_match_brute_force(spark):
    items = [
        (n, generate_text(f"mixed {n}", length))
        for n, length in enumerate([*range(6, 21), 33, 50, 70])
    ]
    items += [
        (18, " ".join(["again"] * 20)),
        (19, " ".join([generate_text("refrain", 5)] * 8)),
    ]
    rows = [
        (
            100 * n + k,
            pad_with_random_text(replace_random_words(text, k / 6, n), 7 * n + k),
        )
        for n, text in items
        for k in range(4)
    ]
    lexical_leaks, cosine_leaks = (
        to_multiset(
            find_leaks(
                create_documents_df(spark, rows),
                create_df(spark, BENCHMARK_SCHEMA, items),
                config,
            ).drop("cosine")
        )
        for config in (
            LeakSearchConfig(sample_passages=1, latent_words=10**9),
            LeakSearchConfig(),
        )
    )
    assert lexical_leaks == to_multiset(brute_force(rows, items))
    assert cosine_leaks <= lexical_leaks and len(cosine_leaks) >= 0.9 * len(
        lexical_leaks
    )


def test_candidate_selection_uses_latent_space(spark, monkeypatch):
    def fit_space_with_zero_vectors(*args):
        idf, vectors = fit_space(*args)
        return idf, 0 * vectors

    docs_df = create_documents_df(
        spark, [(n, pad_with_random_text(text, n)) for n, text in BENCHMARK_ITEMS[:9]]
    )
    items_df = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:9])
    monkeypatch.setattr(
        "pairsmith.llm.decontamination.fit_space", fit_space_with_zero_vectors
    )
    assert find_leaks(docs_df, items_df).isEmpty()


def test_recall_and_false_positive_rate_on_full_block(spark):
    items = [(n, generate_text(f"full {n}", 6 + n % 55)) for n in range(2400)]
    items += [
        (5000 + n, " ".join(random.Random(n).sample(VOCABULARY[:30], 6)))
        for n in range(100)
    ]
    rows = [(n, pad_with_random_text(text, n)) for n, text in items[:220]]
    rows += [
        (n, pad_with_random_text(replace_random_words(text, 0.2, n), n))
        for n, text in items[220:440]
    ]
    rows += [(-n, generate_text(f"clean {n}", 400)) for n in range(1, 501)]
    leaks = to_multiset(
        find_leaks(
            create_documents_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
        ).select("doc_id", "item_id")
    )
    assert (
        all((n, n) in leaks for n in range(220))
        and sum((n, n) in leaks for n in range(220, 440)) >= 0.9 * 220
    )
    assert len({doc_id for doc_id, _ in leaks if doc_id < 0}) < 0.01 * 500


def test_shortest_items_match_as_exact_phrases_even_in_large_text(spark):
    items = [
        (1, "Capital of Belmarsh?", "Port Ouzel"),
        (2, "grey ouzel festival", None),
        (3, VOCABULARY[0], None),
    ]
    texts = [
        "The capital of Belmarsh is Port Ouzel.",
        "capital of Belmarsh",
        "capital city of Belmarsh: Port Ouzel",
    ]
    texts += [
        "the grey festival of the ouzel",
        f"{generate_large_text()} Grey Ouzel festival",
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, f"{BENCHMARK_SCHEMA}, answer string", items),
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        [(0, 1), (4, 2)]
    )


def test_benchmark_blocks_share_corpus_scans(spark):
    rows = [(n, pad_with_random_text(text, n)) for n, text in BENCHMARK_ITEMS[:20]]
    items_df = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:3])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = (
        create_documents_df(spark, rows)
        .select("doc_id", "text")
        .mapInArrow(count_rows, "doc_id bigint, text string")
    )
    leaks_df = find_leaks(
        docs_df, items_df, LeakSearchConfig(block_bytes=1, blocks_per_pass=2)
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        [(0, 0), (1, 1), (2, 2)]
    )
    assert rows_read.value == len(rows) * 3 * 2


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = (
        "which small river flows through the old town of Belmarsh in early spring"
    )
    paraphrase = (
        "the small river that runs through the old quarter of Belmarsh in April"
    )
    items_df = create_df(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(1, question, "the Ouzel"), (None, generate_text(1, 30), None)],
    )
    rows = [
        (1, f"{paraphrase} is the Ouzel"),
        (2, f"{paraphrase} is unknown"),
        (3, question),
        (4, generate_text(1, 30)),
    ]
    docs_df = create_documents_df(
        spark, [*rows, *((n, f"the {generate_text(n, 14)}") for n in range(10, 99))]
    )
    assert to_multiset(
        find_leaks(docs_df, items_df).select("doc_id", "item_id")
    ) == to_multiset([(1, 1), (3, 1), (4, None)])


def test_drop_leaks_preserves_columns_and_matches_null_ids(spark):
    leaked_text = BENCHMARK_ITEMS[3][1]
    docs_df = create_documents_df(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (2, None),
            (3, "clean"),
            (3, "clean"),
        ],
    )
    clean_df = drop_leaks(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:5])
    )
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df.select("doc_id")
    ) == to_multiset([(2,), (3,), (3,)])


def test_empty_input(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:2]),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            create_documents_df(spark, BENCHMARK_ITEMS[:2]),
            create_df(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            create_documents_df(spark, BENCHMARK_ITEMS[:2]),
            create_df(spark, BENCHMARK_SCHEMA, [(1, None)]),
        ).count()
        == 0
    )


def test_weighted_lcs_matches_brute_force():
    rng = random.Random(0)
    for _ in range(100):
        item_terms, doc_terms = np.array(rng.choices(range(4), k=6)), rng.choices(
            range(4), k=rng.randrange(8)
        )
        doc_subseqs = {
            subseq for n in range(7) for subseq in itertools.combinations(doc_terms, n)
        }
        common_subseqs = (
            subseq
            for n in range(7)
            for subseq in itertools.combinations(item_terms, n)
            if subseq in doc_subseqs
        )
        lcs_weight = compute_weighted_lcs(
            item_terms, item_terms + 1.0, np.array([doc_terms])
        )[0, -1]
        assert lcs_weight == max(sum(subseq) + len(subseq) for subseq in common_subseqs)


def test_randomised_svd_matches_dense_svd(spark):
    rng = np.random.default_rng(0)
    rows = rng.integers(12, size=(600, PASSAGE_WORDS)) + 12 * rng.integers(
        8, size=(600, 1)
    )
    rows[:, -3:], idf = -1, np.append(rng.uniform(1, 3, 96), 0)
    dense = np.array([np.bincount(row[row >= 0], minlength=97) for row in rows]) * idf
    _, expected_values, expected_vectors = np.linalg.svd(
        dense / np.linalg.norm(dense, axis=1, keepdims=True)
    )
    table = pa.table(
        {"terms": pa.array(rows.tolist(), pa.list_(pa.int32())), "weight": np.ones(600)}
    )
    actual_values, actual_vectors = randomised_svd(
        spark.createDataFrame(table).repartition(3), idf, rank=8
    )
    assert actual_values == pytest.approx(expected_values[:8], rel=1e-3)
    assert actual_vectors @ actual_vectors.T == pytest.approx(
        expected_vectors[:8].T @ expected_vectors[:8], abs=0.01
    )


def hash_terms(words):
    return pd.Index(hash_tokens(pa.array([" ".join(words)]), plain_words)[0])


def test_every_document_in_large_corpus_contributes_to_latent_space(spark):
    rare_words = [f"lone{n}" for n in range(40)]
    docs_df = create_documents_df(
        spark, [(n, "filler " * 48_000 + word) for n, word in enumerate(rare_words)]
    )
    terms = hash_terms(["asked", *rare_words, *(f"absent{n}" for n in range(200))])
    queries = np.full((1, PASSAGE_WORDS), -1)
    queries[0, 0] = 0
    idf, vectors = fit_space(
        summarise_corpus(docs_df, terms, LeakSearchConfig().sample_passages),
        terms,
        queries,
        rank=41,
    )
    assert np.linalg.norm(vectors[:-1], axis=1) / idf[:-1] == pytest.approx(
        [1] * 41 + [0] * 200, abs=1e-5
    )


@pytest.mark.parametrize("n_frequent", [1, 50, 60])
def test_latent_space_matches_dense_svd_of_all_passages(spark, monkeypatch, n_frequent):
    monkeypatch.setattr("pairsmith.llm.latent_space._FREQUENT_TERMS", n_frequent)
    vocabulary = list(dict.fromkeys(VOCABULARY))[:90]
    block_words = random.Random(0).sample(vocabulary, 60)
    texts = [
        generate_text(n, length)
        for n, length in enumerate([0, 1, 16, 17, 32, 33, 528, 529, 545, 1100, 40_000])
    ]
    queries = np.array(
        [random.Random(n).sample(range(-1, 60), PASSAGE_WORDS) for n in range(3)]
    )
    corpus_summary = summarise_corpus(
        create_documents_df(spark, enumerate(texts)), hash_terms(vocabulary)
    )
    idf, vectors = fit_space(corpus_summary, hash_terms(block_words), queries, rank=45)

    segments_by_doc = [
        [
            set(words[offset : offset + 16])
            for offset in range(0, max(len(words), 32), 16)
        ]
        for words in map(str.split, texts)
    ]
    counts = [
        [(word in a) + (word in b) for word in block_words]
        for segments in segments_by_doc
        for a, b in itertools.pairwise(segments)
    ]
    weights = np.array([3 / sum(map(len, segments_by_doc))] * len(counts) + [1] * 3)
    dense = (
        np.array(counts + [[term in query for term in range(60)] for query in queries])
        * idf[:-1]
    )
    dense *= np.sqrt(weights / (dense**2).sum(axis=1).clip(1e-12))[:, None]
    expected_vectors = np.linalg.svd(dense, full_matrices=False)[2][:45]
    actual_vectors = vectors[:-1] / idf[:-1, None]
    assert abs(expected_vectors @ actual_vectors) == pytest.approx(np.eye(45), abs=1e-4)
