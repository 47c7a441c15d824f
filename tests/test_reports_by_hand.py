"""Tests for reports on small inputs with hand-calculated expected results. Replies are synthetic."""

from datetime import timedelta

import pytest

from pairsmith.queries import annotation, audits, calls, datasets, injection
from pairsmith.schemas import RATINGS
from tests.awkward_tables import write_empty_tables
from tests.helpers import (
    BASE_TIMESTAMP,
    to_multiset,
    make_call_log_row,
    reply,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables (all others empty) and returns a row multiset."""

    def run_query(query, **tables):
        write_empty_tables(tmp_path)
        for name, rows in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", name, rows)
        return to_multiset(query(spark, str(tmp_path)))

    return run_query


def add_row_and_file_ids(*rows):
    return [(row_id, 1, *row) for row_id, row in enumerate(rows, start=1)]


def lines(*texts):
    return [(text,) for text in texts]


def timestamp_after(seconds):
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def test_rid_conflicts(run):
    injected_rows = add_row_and_file_ids(
        ("7", "a", "x", "NUM"),
        ("7", "a", "x", None),
        ("007", "a"),
        (None, "a"),
        ("", None),
    )
    clean_rows = add_row_and_file_ids(("7", "b", "x", "NOT"), (None, "a"), ("", None))
    actual = run(
        datasets.rid_conflicts, injected_pairs=injected_rows, clean_pairs=clean_rows
    )
    assert actual == to_multiset([("7", 2, 1, 2, 2), ("", 1, 1, 0, 0)])


def test_blocklist_coverage(run):
    tables = {
        "error_pairs": add_row_and_file_ids("7", "7", [" 8"]),
        "labelled_pairs": add_row_and_file_ids("7", "9"),
    }
    actual = run(
        datasets.blocklist_coverage,
        eval_id_lines=lines("7", " 7\n", "8", " "),
        **tables,
    )
    assert actual == to_multiset(
        [("7", 2, 2, 0, 0, 1, False), ("8", 1, 0, 0, 0, 0, True)]
    )


def test_id_format_leaks(run):
    rows = add_row_and_file_ids(
        *lines("7", "007", " 7.0", "70", "nt-1 ", "NT-1", "7.00", None)
    )
    actual = run(
        datasets.id_spelling_leaks,
        labelled_pairs=rows,
        eval_id_lines=lines("7.0", "007", "nt-1"),
    )
    assert actual == to_multiset(
        [(1, "7", "007"), (3, " 7.0", "007"), (5, "nt-1 ", "nt-1")]
    )


def test_label_balance_by_split(run):
    rows = add_row_and_file_ids(
        *(
            (rid, "a", "b", label)
            for rid, label in zip("122221", ["NUM", "NUM", "NOT", "NOT", "", None])
        )
    )
    actual = run(
        datasets.label_balance_by_split, labelled_pairs=rows, eval_id_lines=lines("1")
    )
    assert actual == to_multiset(
        [("NUM", 1, 1, 0.25, 1.0), ("NOT", 2, 0, 0.5, 0.0), ("", 1, 0, 0.25, 0.0)]
    )


def test_train_label_counts(run):
    injected_rows = add_row_and_file_ids(
        ("1", "a", "b", "SEN"),
        ("2", "a", "b", "SEN"),
        (None, "a", "b", "NAM"),
        ("3", "a", "b", None),
    )
    tables = {
        "injected_pairs": injected_rows,
        "clean_pairs": add_row_and_file_ids(*[(" 1", "a", "b", "NOT")] * 2),
    }
    actual = run(datasets.train_label_counts, eval_id_lines=lines("1"), **tables)
    assert actual == to_multiset([("NOT", 2, 1), ("NAM", 1, 2), ("SEN", 1, 3)])


def test_injection_yield(run):
    texts = [("ja", None), ("ja", "\t"), (" ja", "ja\n"), ("ja", "Ja"), (None, "ja")]
    rows = add_row_and_file_ids(
        *(("1", "yes", correct, "SEN", corrupted) for correct, corrupted in texts),
        ("1", "a", "b", None),
    )
    assert run(injection.injection_yield, injected_pairs=rows) == to_multiset(
        [("SEN", 5, 2, 1, 2, 0.4)]
    )


def test_rating_reports(run):
    rows = add_row_and_file_ids(
        *(("a", "b", "c", "NUM", score) for score in (1, 1, 2, 5, 6, None)),
        ("a", "b", "c", None, 0),
    )
    score_counts = [
        (RATINGS[0], score, n, n / 4)
        for score, n in enumerate([2, 1, 0, 0, 1], start=1)
    ]
    zero_counts = [
        (rating, score, 0, None) for rating in RATINGS[1:] for score in range(1, 6)
    ]
    assert run(audits.rating_scale_use, rated_pairs=rows) == to_multiset(
        score_counts + zero_counts
    )
    unrated = [("NUM", rating, 6, 0, None, None) for rating in RATINGS[1:]]
    assert run(audits.ratings_by_label, rated_pairs=rows) == to_multiset(
        [("NUM", RATINGS[0], 6, 4, 2.25, 0.75), *unrated]
    )


def test_repair_worklist(run):
    injections = [None, "filled", "", " \xa0", "", "", ""]
    rows = add_row_and_file_ids(
        ("1", None, "b", "NUM", ""),
        *(("1", "a", "b", "NUM", text) for text in injections),
    )
    batched = [
        (2, "null", 0, 0),
        (4, "empty", 0, 1),
        (5, "white_space", 0, 2),
        (6, "empty", 0, 3),
        (7, "empty", 0, 4),
    ]
    expected = [(1, "empty", None, None), *batched, (8, "empty", 1, 0)]
    assert run(injection.repair_worklist, injected_pairs=rows) == to_multiset(
        (row_id, 1, *rest) for row_id, *rest in expected
    )


def test_injection_requests(run):
    rows = add_row_and_file_ids(("1", None, "b", "NUM"), *[("1", "a ", "", "NUM")] * 6)
    user_prompt = "Source (EN): a \nGerman (DE): \nInject error type: NUM"
    expected = [(1, batch_no, 0, "system", None, "Spoil.") for batch_no in (0, 1)]
    expected += [
        (1, 0, row_id - 1, "user", row_id, user_prompt) for row_id in range(2, 7)
    ] + [(1, 1, 1, "user", 7, user_prompt)]
    assert run(
        injection.injection_requests,
        error_pairs=rows,
        prompt_texts=[("inject", "Spoil.")],
    ) == to_multiset(expected)


def test_annotation_requests(run):
    prompts = [("backtranslate", "Render."), ("judge", "Rate.")]
    pairs = add_row_and_file_ids((None, " ja", "NOT"), ("yes", None, "NOT"))
    actual = run(
        annotation.backtranslation_requests, judge_pairs=pairs, prompt_texts=prompts
    )
    assert actual == to_multiset([(1, "user", "Render.\n\nDE:  ja", 0.2, 200)])
    rated_rows = add_row_and_file_ids(
        ("yes", "ja", "", "NOT"), ("yes", "ja", None, "NOT")
    )
    content = "Source (src_en): yes\nTranslation (mt_de): ja\nBack-translation (bt_en): \n\nRate."
    actual = run(
        annotation.judge_requests, rated_pairs=rated_rows, prompt_texts=prompts
    )
    assert actual == to_multiset([(1, "user", content, 0.0, 20)])


def test_request_outcomes(run):
    log = [
        *[make_call_log_row(3, "judge", 1, attempt=2, started_at=timestamp_after(9))]
        * 2,
        make_call_log_row(4, "judge", 1, outcome=None),
        make_call_log_row(
            2,
            "judge",
            1,
            attempt=2,
            outcome="bad_request",
            started_at=timestamp_after(5),
        ),
        make_call_log_row(5, "inject", 2, attempt=5, outcome="timeout"),
        make_call_log_row(6, "inject", 3, attempt=6, outcome="timeout"),
        make_call_log_row(7, "inject", 4, attempt=7),
        make_call_log_row(8, "inject", 5, attempt=6),
    ]
    expected = [
        ("judge-1", "judge", "bad_request", 2, 2, 3),
        ("inject-2", "inject", "open", None, 5, 1),
        ("inject-3", "inject", "exhausted", None, 6, 1),
        ("inject-4", "inject", "exhausted", None, 6, 1),
        ("inject-5", "inject", "ok", 8, 6, 1),
    ]
    assert run(calls.request_outcomes, model_calls=log) == to_multiset(
        (*row, BASE_TIMESTAMP) for row in expected
    )


def test_retry_violations(run):
    timeout_fields = {"outcome": "timeout", "latency_ms": 500}
    log = [
        make_call_log_row(1, "judge", 1, **timeout_fields),
        make_call_log_row(
            2, "judge", 1, attempt=2, started_at=timestamp_after(1.5), **timeout_fields
        ),
        make_call_log_row(
            3,
            "judge",
            1,
            attempt=3,
            started_at=timestamp_after(3.999999),
            **timeout_fields,
        ),
        make_call_log_row(4, "judge", 1, attempt=6, started_at=timestamp_after(4)),
        *[make_call_log_row(5, "judge", 1, attempt=7, started_at=timestamp_after(4))]
        * 2,
    ]
    expected = [
        (3, "too_soon", "judge-1", 3),
        (5, "too_many", "judge-1", 7),
        (5, "after_final", "judge-1", 7),
    ]
    assert run(calls.retry_rule_breaches, model_calls=log) == to_multiset(expected)


def test_model_usage_by_file(run):
    log = [
        make_call_log_row(1, "judge", 1, outcome=None, output_tokens=30),
        *[make_call_log_row(2, "judge", 1, input_tokens=100, output_tokens=20)] * 2,
        make_call_log_row(3, "judge", 2, input_tokens=1, output_tokens=19),
        make_call_log_row(4, "inject", 2),
    ]
    expected = [(1, "judge", 2, 3, 1, 101, 69, 1), (1, "inject", 1, 1, 0, 0, 0, 0)]
    assert run(calls.model_usage_by_file, model_calls=log) == to_multiset(expected)


def test_batch_reply_mismatches(run):
    log = [
        make_call_log_row(1, "inject", 1, reply("a", " "), n_rows=2),
        *[make_call_log_row(2, "inject", 2, reply("a", ""), n_rows=3)] * 2,
        make_call_log_row(3, "reinject", 3, reply("a", "b")),
        make_call_log_row(4, "inject", 4, outcome="timeout"),
        make_call_log_row(5, "judge", 5),
    ]
    expected = [(2, "inject", 1, 2, 3, 1, 2, 0), (3, "reinject", 1, 3, 1, 2, 0, 1)]
    assert run(calls.batch_reply_mismatches, model_calls=log) == to_multiset(expected)


def test_annotation_agreement(run):
    log = [
        make_call_log_row(n, "judge", 1, reply(f"{score} 3 3 3 3"), request_key=str(n))
        for n, score in enumerate([1, 2, 4, 9])
    ]
    log += [
        log[0],
        make_call_log_row(8, "judge", 1, reply("5 5 5 5 5"), request_key="3"),
        make_call_log_row(9, "judge", 2, reply("1 1 1 1 1")),
    ]
    # The pairwise differences are 1, 2 and 3, and the six scores in those pairs have a variance of 14/9.
    expected = [(RATINGS[0], 1, 3, 0.0, 1 / 3, 2.0, 1.5)]
    expected += [(rating, 1, 3, 1.0, 1.0, 0.0, None) for rating in RATINGS[1:]]
    assert run(calls.annotation_agreement, model_calls=log) == to_multiset(expected)
