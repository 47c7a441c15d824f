"""Tests for line-level deduplication against pure-Python reference implementations."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pairsmith.llm import line_dedup
from pairsmith.llm.line_dedup import line_spans, remove_repeated_blocks
from pairsmith.llm.queries import without_repeated_lines
from pairsmith.llm.stages import cut_repeated_lines
from tests.helpers import to_multiset, executed_plans, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    write_documents_table,
    create_documents_df,
    generate_large_text,
    make_edge_case_rows,
    generate_text,
)

FOOTER_LINES = [f"footer line {number}" for number in range(24)]


def get_chunk_line_numbers(lines, window):
    """Return the range of line numbers for each content-defined chunk."""
    non_blank_indices = [n for n, line in enumerate(lines) if line.strip()]
    hashes = [xxhash.xxh64_intdigest(lines[n].encode(), 42) for n in non_blank_indices]
    rolling_hashes = []
    for end in range(len(non_blank_indices)):
        value = 0
        for lag, line_hash in enumerate(hashes[end::-1][:window]):
            value ^= (line_hash << lag | line_hash >> (64 - lag)) % 2**64
        rolling_hashes.append(value - 2**64 * (value >= 2**63))
    boundaries = [
        n + 1
        for n in range(1, len(non_blank_indices) - 2)
        if rolling_hashes[n - 1] > rolling_hashes[n] < rolling_hashes[n + 1]
    ]
    chunk_ranges = itertools.pairwise([0, *boundaries, len(non_blank_indices)])
    return [
        range(non_blank_indices[start], non_blank_indices[end - 1] + 1)
        for start, end in chunk_ranges
        if end - start > 1
    ]


def reference_line_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), set()
        for line_numbers in get_chunk_line_numbers(lines, window):
            if (chunk := tuple(lines[n] for n in line_numbers)) in seen:
                removed.update(line_numbers)
            seen.add(chunk)
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


def result(docs_df, **options):
    return remove_repeated_blocks(docs_df, **options).select(
        "doc_id", "text", "n_lines_removed"
    )


@pytest.mark.parametrize("window", [1, 3])
def test_chunk_dedup_matches_reference(spark, no_broadcast, window):
    rng = random.Random(window)
    texts = [
        "\n".join(rng.choices(["a", "b", "a\r", "", " ", "é"], k=rng.randrange(30)))
        for _ in range(60)
    ]
    rows = [
        *enumerate([*texts, texts[5], "same\n" * 3000, "\n".join(FOOTER_LINES * 200)]),
        *make_edge_case_rows(100),
    ]
    assert to_multiset(
        result(create_documents_df(spark, rows), window=window, take_leftovers=False)
    ) == to_multiset(reference_line_dedup(rows, window))


def make_short_block_cases():
    """Yield (doc_id, unique prefix, block, unique suffix) for blocks of 2 to 5 lines, with 101 copies per position."""
    for length in range(2, 6):
        for position, (n_before, n_after) in enumerate([(4, 4), (4, 0), (0, 4)]):
            for copy_index in range(101):
                doc_id = 10_000 * length + 1000 * position + copy_index
                unique_lines = [f"own {doc_id} {n}" for n in range(n_before + n_after)]
                yield doc_id, unique_lines[:n_before], [
                    f"block {length} {position} {n}" for n in range(length)
                ], unique_lines[n_before:]


def test_keeps_only_first_occurrence_of_short_block(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, "\n".join(prefix + block + suffix))
            for n, prefix, block, suffix in make_short_block_cases()
        ],
    )
    docs_df = docs_df.withColumns(
        {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": F.length("text")}
    )
    expected = [
        (n, "\n".join(prefix + ([] if n % 1000 else block) + suffix))
        for n, prefix, block, suffix in make_short_block_cases()
    ]
    assert to_multiset(
        cut_repeated_lines(spark, docs_df, "").select("doc_id", "text")
    ) == to_multiset(expected)


def remove_duplicate_blocks(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), set()
        for first, last in itertools.combinations(
            [n for n, line in enumerate(lines) if line.strip()], 2
        ):
            if (block := tuple(lines[first : last + 1])) in seen:
                removed.update(range(first, last + 1))
            seen.add(block)
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


def test_block_dedup_matches_brute_force(spark, tmp_path, no_broadcast):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdefghijklé ", "a\r", ""], k=rng.randrange(30)))
        for _ in range(80)
    ]
    rows = [
        *enumerate([*texts, texts[5], "same\n" * 50, "\n".join(FOOTER_LINES * 3)]),
        *make_edge_case_rows(100),
    ]
    deduped_df = without_repeated_lines(spark, write_documents_table(tmp_path, rows))
    assert to_multiset(deduped_df) == to_multiset(remove_duplicate_blocks(rows))


@pytest.mark.parametrize("take_leftovers", [False, True])
def test_removes_shifted_blocks_and_keeps_single_lines(spark, take_leftovers):
    rows = [
        (
            n,
            "\n".join(
                [
                    *(generate_text((n * 100 + line), 5) for line in range(n)),
                    *FOOTER_LINES,
                ]
            ),
        )
        for n in range(1, 7)
    ]
    rows += [
        (7, f"one\n{FOOTER_LINES[9]}\ntwo"),
        (8, FOOTER_LINES[9]),
        (9, FOOTER_LINES[9]),
        (10, rows[0][1]),
    ]
    results_by_id = {
        row.doc_id: row
        for row in result(
            create_documents_df(spark, rows), take_leftovers=take_leftovers
        ).collect()
    }
    assert all(
        results_by_id[n].n_lines_removed >= 18
        and results_by_id[n].text.startswith(generate_text(n * 100, 5))
        for n in range(2, 7)
    )
    assert [results_by_id[n].text for n in (1, 7, 8, 9, 10)] == [
        *(rows[n - 1][1] for n in (1, 7, 8, 9)),
        "",
    ]


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "line_spans",
        lambda *args: line_spans(*args).withColumn("hash", F.lit(0)),
    )
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")]
    assert to_multiset(result(create_documents_df(spark, rows))) == to_multiset(
        [(1, "a\nb", 0), (2, "c\nd", 0), (3, "", 2)]
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = create_documents_df(
        spark, [(None, "a\nb"), (None, "a\nb"), (1, "a\nb"), (1, "a\nb"), (1, "c\nd")]
    )
    deduped_df = remove_repeated_blocks(
        docs_df.withColumn("n_lines_removed", F.lit("old"))
    )
    assert deduped_df.columns == [*docs_df.columns, "n_lines_removed"]
    expected = [(None, "a\nb", 0)] * 2 + [(1, "", 2)] * 2 + [(1, "c\nd", 0)]
    assert to_multiset(deduped_df) == to_multiset(
        (doc_id, text, *["extra"] * len(CONFLICTING_COLUMNS), n)
        for doc_id, text, n in expected
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    with executed_plans(spark) as plans:
        assert result(create_documents_df(spark, [])).count() == 0
    assert not any("Python" in plan or "InArrow" in plan for plan in plans)
    plan = get_physical_plan(
        line_spans(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan and plan.count("split(") == 1


def test_fetches_only_repeated_lines_from_large_text(spark, monkeypatch):
    candidate_dfs = []
    original_suspects = line_dedup._suspects
    monkeypatch.setattr(
        line_dedup,
        "_suspects",
        lambda *args, **kwargs: candidate_dfs.append(original_suspects(*args, **kwargs))
        or candidate_dfs[-1],
    )
    text = generate_large_text()
    footer = "\n".join(FOOTER_LINES)
    body = "\n".join(text[start : start + 200] for start in range(0, len(text), 200))
    deduped_df = result(
        create_documents_df(spark, [(1, footer), (2, f"{body}\n{footer}")])
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(1, footer, 0), (2, body, len(FOOTER_LINES))]
    )
    assert all(
        row.bytes in footer for spans_df in candidate_dfs for row in spans_df.collect()
    )
