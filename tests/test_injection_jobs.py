"""End-to-end tests for the error injection and repair jobs. All rows and injected errors are synthetic."""

import itertools
from collections import defaultdict

import pytest

from pairsmith.functions.prompts import Prompts
from pairsmith.inference import BadRequest
from pairsmith.plans import injection as jobs
from pairsmith.plans.datasets import build_train_set
from pairsmith.queries.injection import reinject_until_filled
from pairsmith.queries.sql_parts import PARSED_CALLS
from pairsmith.schemas import INJECTED_COLUMNS, PAIR_COLUMNS
from tests.helpers import (
    to_multiset,
    create_df,
    run_sql,
    read_table_rows,
    write_text_tsv,
    read_tsv_output,
)
from tests.recording import SimulatedCrash, CrashingModel, RequestRecorder


def write_pairs_file(directory, texts):
    rows = [(f"00{index}", "en", text, "NUM") for index, text in enumerate(texts)]
    return write_text_tsv(directory / "pairs.tsv", PAIR_COLUMNS, *rows)


def write_injected_file(directory, injections):
    rows = [
        ("same", "en", text, "NUM", injected) for text, injected in injections.items()
    ]
    return write_text_tsv(directory / "injected.tsv", INJECTED_COLUMNS, *rows)


def make_uppercase_recorder(directory, **options):
    return RequestRecorder(
        directory,
        lambda request: [row["mt_de"].upper() for row in request.rows],
        **options,
    )


def make_repair_pass_recorder(directory, **options):
    """Return a recorder that responds with blank text until the repair pass number reaches the row's `mt_de` value."""

    def respond(request):
        return [
            (
                f"new {row['mt_de']}"
                if int(row["mt_de"]) <= (request.pass_no or 0)
                else " "
            )
            for row in request.rows
        ]

    return RequestRecorder(directory, respond, **options)


def read_injections(output_path):
    header, records = read_tsv_output(output_path)
    assert header == INJECTED_COLUMNS
    return sorted((record[2], record[4]) for record in records.elements())


def test_inject_preserves_all_rows(spark, tmp_path):
    def respond(request):
        texts = [row["mt_de"].upper() for row in request.rows]
        if "K" in texts:
            raise BadRequest
        return texts[:-1] if "F" in texts else texts

    recorder = RequestRecorder(tmp_path, respond)
    source = write_pairs_file(tmp_path, ["a", "", *"bcdefghijklmnop"])
    result = jobs.inject(
        spark,
        source,
        tmp_path / "out",
        recorder.model,
        prompts=Prompts(inject="Spoil it."),
    )
    assert recorder.sent() == [list("abcde"), list("fghij"), list("klmno"), ["p"]]
    expected = [
        (text, text.upper() if text in "abcdep" else "")
        for text in ["", *"abcdefghijklmnop"]
    ]
    assert read_injections(tmp_path / "out") == expected
    assert (result.report["rows_loaded"], result.report["rows_written"]) == (17, 17)
    assert result.report["failed_rows"] == 11
    assert [tuple(failure.values()) for failure in result.report["failures"]] == [
        ("inject", "bad_request", "BadRequest", 5),
        ("inject", "wrong_count", None, 5),
        ("inject", "not_sent", None, 1),
    ]
    (last_batch_attempt,) = [
        attempt for attempt in recorder.attempts() if len(attempt["rows"]) == 1
    ]
    assert (
        last_batch_attempt["temperature"],
        last_batch_attempt["max_output_tokens"],
    ) == (0.6, 220)
    assert last_batch_attempt["messages"] == [
        {"role": "system", "content": "Spoil it."},
        {
            "role": "user",
            "content": "Source (EN): en\nGerman (DE): p\nInject error type: NUM",
        },
    ]


def test_crashed_run_resumes_without_duplicate_requests(spark, tmp_path):
    texts = [f"t{i:02}" for i in range(23)]
    source = write_pairs_file(tmp_path, texts)
    output_path = tmp_path / "out"
    work_dir = tmp_path / "work"
    recorder = make_uppercase_recorder(tmp_path, commit_every=1)
    with pytest.raises(SimulatedCrash):
        jobs.inject(
            spark, source, output_path, CrashingModel(recorder.model, at=2), work_dir
        )
    n_sent_before_crash = len(recorder.sent())
    assert 0 < n_sent_before_crash < 5 and not output_path.exists()

    for expected_requests in (5 - n_sent_before_crash, 0):
        assert (
            jobs.inject(spark, source, output_path, recorder.model, work_dir).report[
                "requests_sent"
            ]
            == expected_requests
        )
        assert recorder.sent() == [
            texts[start : start + 5] for start in range(0, 23, 5)
        ]
        assert read_injections(output_path) == [(text, text.upper()) for text in texts]


def test_changed_row_does_not_reuse_stale_response(spark, tmp_path):
    recorder = make_uppercase_recorder(tmp_path)
    for texts in ("abcdef", "abcdex"):
        jobs.inject(
            spark,
            write_pairs_file(tmp_path, texts),
            tmp_path / "out",
            recorder.model,
            tmp_path / "work",
        )
    assert recorder.sent() == [list("abcde"), ["f"], ["x"]]
    assert read_injections(tmp_path / "out")[-1] == ("x", "X")


def test_reinject_sends_only_blank_rows(spark, tmp_path):
    recorder = make_uppercase_recorder(tmp_path)
    source = write_injected_file(
        tmp_path, {"a": " kept ", "b": "", "c": "\xa0\t", "d": "nan", "": " "}
    )
    result = jobs.reinject(spark, source, tmp_path / "out", recorder.model)
    assert recorder.sent() == [["b", "c"]]
    assert read_injections(tmp_path / "out") == [
        ("", ""),
        ("a", " kept "),
        ("b", "B"),
        ("c", "C"),
        ("d", "nan"),
    ]
    assert (result.report["blank_rows_found"], result.report["rows_written"]) == (3, 5)


@pytest.mark.parametrize("needs_journal", [False, True])
def test_single_row_requests_are_sent_once_per_pass(spark, tmp_path, needs_journal):
    recorder = make_repair_pass_recorder(tmp_path, needs_journal=needs_journal)
    source = write_pairs_file(tmp_path, ["0", "0", "1", "2", ""])
    result = jobs.inject_and_repair(
        spark, source, tmp_path / "out", recorder.model, tmp_path / "work"
    )
    expected = [("new 0", 1), ("new 0", 1), ("new 1", 2), ("", 2), ("", 0)]
    assert to_multiset(result.rows.select("mt_de_injected", "passes")) == to_multiset(
        expected
    )
    assert (recorder.sent("inject"), recorder.sent("reinject")) == (
        [["0"], ["0"], ["1"], ["2"]],
        [["1"], ["2"]],
    )


def test_iterative_repair_matches_reference_implementation(spark, tables):
    terminal_calls_sql = f"FROM {PARSED_CALLS} WHERE task = 'reinject' AND attempt BETWEEN 1 AND 6 AND outcome IN ('ok', 'bad_request')"
    logged_calls = run_sql(
        tables,
        f"SELECT pass_no, row_id, texts {terminal_calls_sql} ORDER BY attempt DESC, call_id DESC",
    )
    responses = {
        (call["pass_no"], call["row_id"]): call["texts"]
        for call in logged_calls.to_pylist()
    }
    rows = sorted(
        read_table_rows(tables, "injected_pairs"), key=lambda row: row["row_id"]
    )
    filled = {
        row["row_id"]: (row["mt_de_injected"], 0)
        for row in rows
        if (row["mt_de_injected"] or "").strip()
    }
    for pass_no in itertools.count(1):
        pending_ids_by_file, n_filled_before = defaultdict(list), len(filled)
        for row in rows:
            if row["row_id"] not in filled and None not in (
                row["src_en"],
                row["mt_de"],
                row["target_err"],
            ):
                pending_ids_by_file[row["file_id"]].append(row["row_id"])
        for batch in (
            ids[start : start + 5]
            for ids in pending_ids_by_file.values()
            for start in range(0, len(ids), 5)
        ):
            if len(texts := responses.get((pass_no, batch[0]), [])) == len(batch):
                filled.update(
                    {
                        row_id: (text, pass_no)
                        for row_id, text in zip(batch, texts)
                        if text
                    }
                )
        if len(filled) == n_filled_before:
            break
    expected = [(row["row_id"], *filled.get(row["row_id"], ("", None))) for row in rows]
    assert to_multiset(reinject_until_filled(spark, tables)) == to_multiset(expected)


def test_iterative_repair_resumes_after_last_completed_pass(spark, tmp_path):
    recorder = make_repair_pass_recorder(tmp_path, needs_journal=False)
    paths = (
        write_injected_file(tmp_path, {"0": "old", "1": "", "2": "", "9": ""}),
        tmp_path / "out",
    )
    with pytest.raises(SimulatedCrash):
        jobs.repair_until_filled(
            spark, *paths, CrashingModel(recorder.model, at=2), tmp_path / "work"
        )
    result = jobs.repair_until_filled(spark, *paths, recorder.model, tmp_path / "work")
    assert recorder.sent() == [["1", "2", "9"], ["2", "9"], ["9"]]
    assert [tuple(pass_stats.values()) for pass_stats in result.report["passes"]] == [
        (1, 3, 1),
        (2, 2, 1),
        (3, 1, 0),
    ]
    assert read_injections(tmp_path / "out") == [
        ("0", "old"),
        ("1", "new 1"),
        ("2", "new 2"),
        ("9", ""),
    ]


def test_merging_repairs_is_idempotent(spark, tmp_path):
    recorder = make_repair_pass_recorder(tmp_path, needs_journal=False)
    source = write_injected_file(tmp_path, {"0": "old", "1": "", "2": " "})
    table_dir = tmp_path / "table"
    for _ in range(2):
        merged_df = jobs.repair_table(spark, source, table_dir, recorder.model).rows
        expected = [("old", "kept"), ("new 1", "updated"), (" ", "still_blank")]
        assert to_multiset(
            merged_df.select("mt_de_injected", "merge_state")
        ) == to_multiset(expected)
    assert recorder.sent() == [["1", "2"]]

    table = jobs.injected_table(spark, table_dir)
    jobs.upsert_repairs(
        table,
        create_df(
            spark,
            "row_id bigint, mt_de_injected string",
            [(1, "x"), (3, "y"), (9, "z")],
        ),
    )
    assert to_multiset(table.read().select("row_id", "mt_de_injected")) == to_multiset(
        [(1, "old"), (2, "new 1"), (3, "y")]
    )


def test_build_train_set_skips_completed_stages(spark, tmp_path):
    recorder = make_repair_pass_recorder(tmp_path)
    clean_path = write_text_tsv(
        tmp_path / "clean.tsv",
        PAIR_COLUMNS,
        ("c1", "en", "de", "NOT"),
        ("c2", "en", "de", "NOT"),
    )
    blocklist_path = write_text_tsv(tmp_path / "ids.txt", [" 003"], ["c2"], ["1"])
    paths = (
        write_pairs_file(tmp_path, "0120"),
        clean_path,
        blocklist_path,
        tmp_path / "out",
    )
    with pytest.raises(SimulatedCrash):
        build_train_set(
            spark, *paths, CrashingModel(recorder.model, at=2), tmp_path / "work"
        )
    result = build_train_set(spark, *paths, recorder.model, tmp_path / "work")
    assert recorder.sent() == [list("0120"), list("12")]
    expected_injected_rows = [
        ("000", "en", "new 0", "NUM"),
        ("001", "en", "new 1", "NUM"),
        ("002", "en", "", "NUM"),
    ]
    assert read_tsv_output(tmp_path / "out") == (
        PAIR_COLUMNS,
        to_multiset([*expected_injected_rows, ("c1", "en", "de", "NOT")]),
    )
    assert result.report | {
        "rows_per_label": list(result.report["rows_per_label"])
    } == {
        "rows_injected": 4,
        "blank_after_injection": 2,
        "blank_after_repair": 1,
        "clean_rows": 2,
        "rows_assembled": 6,
        "rows_blocked": 2,
        "rows_written": 4,
        "rows_per_label": [
            {"target_err": "NUM", "n_rows": 3},
            {"target_err": "NOT", "n_rows": 1},
        ],
    }


def test_rejects_checkpoints_from_different_input(spark, tmp_path):
    model = make_uppercase_recorder(tmp_path, needs_journal=False).model
    jobs.inject_and_repair(
        spark,
        write_pairs_file(tmp_path, "a"),
        tmp_path / "out",
        model,
        tmp_path / "work",
    )
    with pytest.raises(ValueError, match="another input"):
        jobs.inject_and_repair(
            spark,
            write_pairs_file(tmp_path, "ab"),
            tmp_path / "out",
            model,
            tmp_path / "work",
        )


def test_rejects_checkpoints_from_different_model(spark, tmp_path):
    first_model, second_model = (
        make_uppercase_recorder(tmp_path, needs_journal=False, namespace=name).model
        for name in "12"
    )
    paths = write_pairs_file(tmp_path, "a"), tmp_path / "out"
    jobs.inject_and_repair(spark, *paths, first_model, tmp_path / "work")
    with pytest.raises(ValueError, match="model"):
        jobs.inject_and_repair(spark, *paths, second_model, tmp_path / "work")


def test_invalid_inputs_fail_before_model_calls(spark, tmp_path):
    recorder = make_uppercase_recorder(tmp_path)
    source = write_pairs_file(tmp_path, "a")
    missing_columns_path = write_text_tsv(tmp_path / "narrow.tsv", ["rid", "src_en"])
    common_args = tmp_path / "out", recorder.model, tmp_path / "work"
    with pytest.raises(FileNotFoundError):
        jobs.inject(spark, tmp_path / "absent", *common_args)
    with pytest.raises(ValueError, match="mt_de_injected"):
        jobs.reinject(spark, source, *common_args)
    with pytest.raises(ValueError, match="mt_de, target_err"):
        build_train_set(spark, source, missing_columns_path, source, *common_args)
    with pytest.raises(FileNotFoundError):
        build_train_set(spark, source, source, tmp_path / "absent", *common_args)
    assert recorder.attempts() == []
