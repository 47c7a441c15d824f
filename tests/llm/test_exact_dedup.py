"""Tests for exact deduplication with the digest index across incremental batches."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pairsmith.llm.exact_dedup import DigestIndex
from tests.helpers import to_multiset, get_physical_plan, settings
from tests.llm.corpus import create_documents_df, make_edge_case_rows


def test_keeps_largest_id_among_duplicates(spark, tmp_path, no_broadcast):
    rows = [
        (1, "a"),
        (5, "a"),
        (3, "a"),
        (4, "A"),
        (6, "a "),
        *make_edge_case_rows(10),
        *make_edge_case_rows(20),
    ]
    expected = []
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        expected.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert to_multiset(
        DigestIndex(spark, tmp_path / "it's new", 4).add(
            create_documents_df(spark, rows)
        )
    ) == to_multiset(expected)


def test_deduplicates_new_batches_against_persisted_index(spark, tmp_path):
    assert (
        DigestIndex(spark, tmp_path, 4).add(create_documents_df(spark, [])).count() == 0
    )
    DigestIndex(spark, tmp_path).add(create_documents_df(spark, [(1, "old")]))
    reopened_index = DigestIndex(spark.newSession(), tmp_path, 99)
    expected = [(7, 1, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
    for _ in range(2):
        batch_df = create_documents_df(
            reopened_index.entries().sparkSession, [(7, "old"), (8, "new"), (9, "new")]
        )
        assert to_multiset(
            reopened_index.add(batch_df).drop("text_sha256")
        ) == to_multiset(expected)
    assert reopened_index.n_buckets == 4 and to_multiset(
        reopened_index.entries().select("keep_id")
    ) == to_multiset([(1,), (9,)])


def test_keeps_one_row_when_ids_tie(spark, tmp_path):
    rows = [(2, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b")]
    result_df = (
        DigestIndex(spark, tmp_path, 2)
        .add(create_documents_df(spark, rows))
        .select("doc_id", "keep_id", "kept")
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (2, 2, True),
            (2, 2, False),
            (None, 2, False),
            (None, None, True),
            (None, None, False),
        ]
    )


@pytest.mark.parametrize("doc_id", ["7L", "bigint(NULL)"])
def test_identical_rows_do_not_skew_partitions(spark, tmp_path, no_broadcast, doc_id):
    duplicates_df = spark.range(300_000).selectExpr(
        f"{doc_id} AS doc_id", "'same' AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = (
            DigestIndex(spark, tmp_path, 4)
            .add(duplicates_df)
            .selectExpr("kept", "spark_partition_id() AS task")
        )
        partition_stats = (
            result_df.groupBy("task")
            .agg(F.count("*").alias("n_rows"), F.count_if("kept").alias("n_kept"))
            .collect()
        )
    assert (
        sum(row.n_rows for row in partition_stats) == 300_000
        and sum(row.n_kept for row in partition_stats) == 1
    )
    assert max(row.n_rows for row in partition_stats) < 150_000


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, tmp_path, 8)
    plan = get_physical_plan(
        index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        DigestIndex(spark, tmp_path)
