"""Tests that approximate queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pairsmith.operators.audit import estimate_distinct_counts
from pairsmith.operators.call_log import CALL_METRICS
from pairsmith.operators.id_summary import block_ids_approximately
from pairsmith.queries.audits import approx_dataset_audit
from pairsmith.queries.calls import approx_call_quantiles
from pairsmith.queries.datasets import approx_block_eval_rows
from tests.helpers import to_multiset, read_table_rows


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    rows_by_label = defaultdict(list)
    for row in read_table_rows(tables, "labelled_pairs"):
        rows_by_label[row["target_err"]].append(row)
    rows_by_label.pop(None, None)
    result = approx_dataset_audit(spark, tables).collect()
    assert {row.target_err: row.n_rows for row in result} == {
        label: len(rows) for label, rows in rows_by_label.items()
    }
    for label, _, *estimates in result:
        for estimate, column in zip(estimates, ("rid", "src_en")):
            exact_count = len({row[column] for row in rows_by_label[label]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_distinct_counts_at_high_cardinality(spark):
    df = spark.range(0, 600_000, 1, 8).selectExpr(
        "'NOT' AS target_err", "string(id div 2) AS rid", "'' AS src_en"
    )
    assert estimate_distinct_counts(df).first()[1:] == (
        600_000,
        pytest.approx(300_000, rel=0.03),
        1,
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    values = defaultdict(list)
    for call in {
        call["call_id"]: call for call in read_table_rows(tables, "model_calls")
    }.values():
        for metric in CALL_METRICS:
            if call["outcome"] == "ok" and call[metric] is not None:
                values[call["task"], metric].append(call[metric])
    result = approx_call_quantiles(spark, tables).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (*key, p) for key in values for p in (50, 90, 99)
    )
    for task, metric, percentile, n_values, estimate in result:
        sorted_values = sorted(values[task, metric])
        rank_tolerance = 0.005 * n_values + 1
        assert n_values == len(sorted_values) and estimate in sorted_values
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank - rank_tolerance
            <= n_values * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_approx_blocking_excludes_eval_ids_with_few_false_positives(spark, tables):
    blocked_ids = {
        line["raw_line"].strip() for line in read_table_rows(tables, "eval_id_lines")
    } - {""}
    allowed_rows = [
        row
        for row in read_table_rows(tables, "labelled_pairs")
        if row["rid"] not in blocked_ids
    ]
    filtered_df = approx_block_eval_rows(spark, tables)
    false_positive_ids = {row["rid"] for row in allowed_rows} - {
        row.rid for row in filtered_df.collect()
    }
    assert None not in false_positive_ids and len(false_positive_ids) <= 0.01 * len(
        {row["rid"] for row in allowed_rows}
    )
    assert to_multiset(filtered_df) == to_multiset(
        [row[name] for name in filtered_df.columns]
        for row in allowed_rows
        if row["rid"] not in false_positive_ids
    )


@pytest.mark.parametrize("loss_share", [0.5, 0.01, 0.0005])
def test_false_positive_rate_is_bounded_with_and_without_broadcast(
    spark, request, loss_share
):
    df = spark.range(200_000).select(
        F.col("id").alias("row_id"), F.col("id").cast("string").alias("rid")
    )
    is_blocklisted = F.col("row_id") < 100_000

    def compute_filtered_stats():
        filtered_df = block_ids_approximately(
            df, df.filter(is_blocklisted).select("rid"), loss_share
        )
        return filtered_df.agg(
            F.count_if(is_blocklisted), F.count("*"), F.sum("row_id")
        ).first()

    n_leaked, n_retained, _ = broadcast_stats = compute_filtered_stats()
    assert n_leaked == 0 and 100_000 - n_retained <= loss_share * 100_000
    request.getfixturevalue("no_broadcast")
    assert compute_filtered_stats() == broadcast_stats
