"""Test stages individually and end to end, and queries against SQL equivalents. Low-quality texts are synthetic."""

import shutil
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pairsmith.llm import queries
from pairsmith.llm.latent_space import STRIP_WORDS, randomised_svd
from pairsmith.llm.stages import DOCUMENT_COLUMNS, read_corpus_table
from tests.helpers import to_multiset, read_table_rows, write_parquet
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_documents_table,
    generate_large_text,
    make_edge_case_rows,
    generate_text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text("item", 30)
FOOTER = "\n".join(generate_text(f"footer {n}", 6) for n in range(20))
GOOD, JUNK = range(60), range(100, 120)


def write_corpus(data_dir, rows):
    docs = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    write_parquet(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    labels = [(n, int(n < 100), 0) for n in [*GOOD, *JUNK[:15], *range(70, 76)]]
    write_parquet(
        data_dir / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    write_parquet(
        data_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM)],
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rows = [(n, generate_text(n, 100 + n)) for n in GOOD] + [
        (n, generate_text(n, 90).upper().replace(" ", "!! ")) for n in JUNK
    ]
    rows += [(n, f"{generate_text(n, 150)}\n{FOOTER}") for n in (70, 71)]
    rows += [
        (72, rows[-2][1]),
        (73, f"{rows[5][1]} more"),
        (74, f"{generate_text(74, 80)} {BENCHMARK_ITEM}"),
    ]
    return write_corpus(tmp_path_factory.mktemp("planted"), rows)


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        make_edge_case_rows(0) + make_edge_case_rows(10)[:-1],
    )


def test_each_stage_takes_effect(spark, planted):
    token_counts = dict(
        corpus_pipeline.run(spark, planted).groupBy("doc_id").sum("length").collect()
    )
    assert sorted(token_counts) == [*GOOD, 70, 71]
    assert token_counts[71] < 0.75 * token_counts[70]


def test_decontamination_fits_svd_on_all_passages_and_drops_leaks(
    spark, tmp_path, monkeypatch
):
    passage_counts = []

    def svd_spy(passages, *args, **kwargs):
        passage_counts.append(
            passages.agg(F.sum(F.size("terms") / STRIP_WORDS - 1)).first()[0]
        )
        return randomised_svd(passages, *args, **kwargs)

    monkeypatch.setattr("pairsmith.llm.latent_space.randomised_svd", svd_spy)
    data_dir = write_corpus(
        tmp_path,
        [
            *((n, generate_text(n, 1001 * STRIP_WORDS)) for n in GOOD),
            (74, BENCHMARK_ITEM),
        ],
    )
    stage = dict(corpus_pipeline.STAGES)["benchmark_decontamination"]
    clean_docs = stage(spark, read_corpus_table(spark, data_dir, "documents"), data_dir)
    assert to_multiset(clean_docs.select("doc_id")) == to_multiset((n,) for n in GOOD)
    assert passage_counts == [1000 * len(GOOD) + 2]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, odd, name, stage):
    docs = read_corpus_table(spark, odd, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    subset = docs.filter("doc_id < 10")
    null_row = subset.limit(1).select(
        *(F.lit(None).cast(dtype).alias(column) for column, dtype in docs.dtypes)
    )
    result = stage(spark, subset.union(null_row).union(docs.filter("doc_id = 3")), odd)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.select(DOCUMENT_COLUMNS).dtypes
    duplicate_ids = [] if name == "minhash_near_dedup" else [3]
    assert to_multiset(result.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in [*range(7), None, *duplicate_ids]
    )
    assert stage(spark, docs.filter("doc_id < 0"), odd).count() == 0


@pytest.mark.parametrize("tables", ["supplied_tables", "odd"])
@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.without_repeated_passages,
        queries.near_duplicates,
    ],
)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        actual = query(spark, data_dir)
        assert actual.columns == expected.columns and to_multiset(
            actual
        ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_recall_on_supplied_held_out_rows(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    predictions = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    recalls = (
        predictions.groupBy(label)
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.93 for _, recall in recalls)


def test_detects_all_verbatim_leaks_in_supplied_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    verbatim_leaks = duckdb.sql(
        f"SELECT doc_id, item_id FROM (SELECT doc_id, lower(text) AS whole FROM '{data_dir}/documents.parquet') "
        f"JOIN (SELECT item_id, lower(text) AS part FROM '{data_dir}/benchmark.parquet') ON contains(whole, part)"
    ).fetchall()
    actual = to_multiset(
        queries.benchmark_leaks(spark, str(data_dir)).select("doc_id", "item_id")
    )
    assert to_multiset(verbatim_leaks) <= actual and len(actual) <= 1.05 * len(
        verbatim_leaks
    )


@pytest.mark.parametrize(
    ("query", "fold", "n_folds"),
    [
        (queries.quality_scores, 1, 3),
        (queries.toxicity_scores, 2, 4),
        (queries.language_model_scores, 2, 7),
    ],
)
def test_held_out_fold_is_excluded_from_training(
    spark, tmp_path, data_root, query, fold, n_folds
):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold

    source_dir = data_root / "sf0.001"
    if query is queries.language_model_scores:
        docs = [
            row | {"text": "other words"} if is_held_out(row) else row
            for row in read_table_rows(source_dir, "documents")
        ]
        write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    else:
        shutil.copy(source_dir / "documents.parquet", tmp_path)
        labels = [
            (
                row["doc_id"],
                row["quality"] ^ is_held_out(row),
                row["toxic"] ^ is_held_out(row),
            )
            for row in read_table_rows(source_dir, "labels")
        ]
        write_parquet(
            tmp_path / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
        )
    before, after = (
        query(spark, str(data_dir)).orderBy("doc_id").collect()
        for data_dir in (source_dir, tmp_path)
    )
    for row, rescored_row in zip(before, after, strict=True):
        assert row.held_out == is_held_out(row)
        assert rescored_row.score == pytest.approx(row.score) or (
            row.held_out and query is queries.language_model_scores
        )


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (queries.exact_duplicates, "count_if(kept) = 2"),
        (
            queries.without_repeated_passages,
            "sum(n_removed) = 6000000 AND sum(n_words) = 6000001",
        ),
        (
            queries.near_duplicates,
            "count_if(kept) = 1 AND max(n_shingles) = min(n_shingles) + 1",
        ),
        (queries.packed_pieces, "sum(length) = 2 * min(doc_tokens) + 1"),
        (queries.toxicity_scores, "count(score) = 2"),
        (queries.language_model_scores, "sum(n_tokens) = 6000003"),
    ],
)
def test_large_documents_differing_only_in_last_word(spark, tmp_path, query, condition):
    write_parquet(
        tmp_path / "labels.parquet",
        "doc_id bigint, quality int, toxic int",
        [(1, 1, 0)],
    )
    data_dir = write_documents_table(
        tmp_path, [(1, generate_large_text()), (2, f"{generate_large_text()} more")]
    )
    assert query(spark, data_dir).selectExpr(condition).first()[0]
