"""Tests for live inference: attempt logging, concurrent lanes and persisted results. Rows and replies are synthetic."""

import json
import time
import urllib.error
from collections import Counter
from datetime import datetime, timezone
from uuid import uuid4

import pytest

from pairsmith.inference import (
    AttemptLog,
    BadRequest,
    LiveModel,
    ReplayModel,
    RetryPolicy,
    ServiceError,
)
from pairsmith.inference.client import classify_error
from pairsmith.inference.stand_ins import UnreliableService
from pairsmith.operators import call_log
from pairsmith.plans import annotation, injection
from pairsmith.queries.annotation import unparsed_replies
from pairsmith.queries.releases import (
    LOGGED_ATTEMPTS_SQL,
    failure_reasons,
    log_model_attempts,
)
from pairsmith.schemas import PAIR_COLUMNS
from pairsmith.sources.tables import load_table
from tests.helpers import (
    to_multiset,
    executed_plans,
    read_ordered_records,
    run_sql,
    settings,
    write_text_tsv,
    get_written_columns,
)
from tests.recording import RequestRecorder


def write_pairs_file(path, texts):
    return write_text_tsv(
        path, PAIR_COLUMNS, *(("id", "en", text, "NUM") for text in texts)
    )


def test_logged_attempts_match_sql(spark, tables):
    calls = log_model_attempts(spark, tables).collect()
    expected = run_sql(tables, LOGGED_ATTEMPTS_SQL).to_pylist()
    assert to_multiset(call[:-2] for call in calls) == to_multiset(
        row.values() for row in expected
    )
    assert len({call.call_id for call in calls} - {None}) == len(calls)
    requests = {(call.task, call.row_id, call.request_key) for call in calls}
    assert (
        len(requests)
        == len({key for *_, key in requests} - {None})
        == sum(call.attempt == 1 for call in calls)
    )


@pytest.mark.parametrize("needs_journal", [False, True])
def test_multi_run_call_log_supports_reports_and_replay(spark, tmp_path, needs_journal):
    model = LiveModel(
        UnreliableService,
        RetryPolicy(jitter_seconds=0),
        partitions=2,
        needs_journal=needs_journal,
    )
    source = write_pairs_file(
        tmp_path / "pairs.tsv", ["x" * length for length in (1, 5, 19)]
    )
    log_path = tmp_path / "calls"
    start = datetime.now(timezone.utc).replace(tzinfo=None)
    for output in ("first", "second"):
        attempt_log = AttemptLog(spark, log_path)
        injection.inject(
            spark,
            source,
            tmp_path / output,
            model,
            rows_per_request=1,
            call_log=log_path,
        )
    attempts = [
        (1, 1, "ok", None),
        (2, 1, "rate_limit", "rate_limit 1"),
        (2, 2, "ok", None),
    ]
    attempts.append((3, 1, "bad_request", "bad_request 1"))
    assert to_multiset(
        attempt_log.added_calls().select("row_id", "attempt", "outcome", "error")
    ) == to_multiset(attempts)

    calls_df = load_table(spark, log_path, "model_calls")
    end = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = calls_df.toArrow().to_pylist()
    assert len({call["call_id"] for call in rows}) == 8 and {
        call["file_id"] for call in rows
    } == {0}
    assert all(start <= call["started_at"] <= call["logged_at"] <= end for call in rows)
    outcomes_df = call_log.request_outcomes(calls_df).select("status", "attempts")
    assert to_multiset(outcomes_df) == to_multiset(
        [("ok", 1), ("ok", 2), ("bad_request", 1)] * 2
    )
    assert call_log.find_retry_violations(calls_df).isEmpty()
    injection.inject(
        spark,
        source,
        tmp_path / "replayed",
        ReplayModel(calls_df),
        rows_per_request=1,
        call_log=log_path,
    )
    assert read_ordered_records(tmp_path / "replayed") == read_ordered_records(
        tmp_path / "first"
    )
    assert attempt_log.calls().count() == 8


def test_repair_logs_pass_number_latency_and_tokens(spark, tmp_path):
    def client(request):
        time.sleep(0.05)
        return json.dumps(
            {"output": [], "usage": {"input_tokens": 11, "output_tokens": "many"}}
        )

    paths = write_pairs_file(tmp_path / "pairs.tsv", "a"), tmp_path / "out"
    injection.inject_and_repair(
        spark,
        *paths,
        LiveModel(lambda: client),
        tmp_path / "w",
        call_log=tmp_path / "log",
    )
    calls_df = (
        AttemptLog(spark, tmp_path / "log")
        .calls()
        .filter("latency_ms >= 50")
        .orderBy("call_id")
    )
    usage = calls_df.select(
        "task", "pass_no", "input_tokens", "output_tokens"
    ).collect()
    assert usage == [("inject", 1, 11, None), ("reinject", 1, 11, None)]


@pytest.mark.parametrize(
    ("error", "outcome"),
    [
        (BadRequest(), "bad_request"),
        (ServiceError("", 429), "rate_limit"),
        (ServiceError("", 502), "server_error"),
        (ServiceError("", 403), None),
        (urllib.error.URLError(TimeoutError()), "timeout"),
        (urllib.error.URLError("no such host"), "connection"),
        (BrokenPipeError(), "connection"),
        (KeyError(), None),
    ],
)
def test_error_classification(error, outcome):
    assert classify_error(error) == outcome


def test_slow_request_does_not_block_other_lanes_or_increase_load(spark, tmp_path):
    (completed_dir := tmp_path / "done").mkdir()
    texts = ["slow", *map(str, range(8))]

    def respond(request):
        start = time.time()
        while (
            request.rows[0]["mt_de"] == "slow"
            and len(list(completed_dir.iterdir())) < 8
            and time.time() < start + 60
        ):
            time.sleep(0.05)
        time.sleep(0.2)
        (completed_dir / uuid4().hex).write_text(
            json.dumps([time.time(), start, request.rows[0]["mt_de"]])
        )
        return ["fine"]

    recorder = RequestRecorder(tmp_path, respond, partitions=3, commit_every=1)
    source = write_pairs_file(tmp_path / "pairs.tsv", texts)
    with executed_plans(spark) as plans:
        report = injection.inject(
            spark, source, tmp_path / "out", recorder.model, rows_per_request=1
        ).report
    spans = sorted(
        json.loads(timing_file.read_text()) for timing_file in completed_dir.iterdir()
    )
    assert (
        spans[-1][2] == "slow"
        and report["requests_sent"] == 9
        and recorder.sent() == sorted([t] for t in texts)
    )
    assert (
        max(
            sum(start <= timestamp < end for end, start, _ in spans)
            for _, timestamp, _ in spans
        )
        <= 3
    )
    assert sum("request" in get_written_columns([plan]) for plan in plans) == 1


def test_partitions_are_distributed_evenly_across_lanes(spark):
    assert [
        lane.partitions
        for lane in LiveModel(UnreliableService, partitions=3).lanes(spark)
    ] == [1, 1, 1]
    lanes = LiveModel(UnreliableService, partitions=1000).lanes(spark)
    assert Counter(lane.partitions for lane in lanes) == {31: 24, 32: 8}


def test_lane_failure_aborts_run_and_preserves_stored_replies(spark, tmp_path):
    outage_marker = tmp_path / "outage"

    def respond(request):
        if request.rows[0]["mt_de"] == "c" and outage_marker.exists():
            raise SystemExit("worker lost")
        return ["fine"]

    recorder = RequestRecorder(tmp_path, respond, commit_every=1)
    args = (
        write_pairs_file(tmp_path / "pairs.tsv", "abcdefgh"),
        tmp_path / "out",
        recorder.model,
        tmp_path / "work",
    )
    outage_marker.touch()
    with pytest.raises(Exception, match="worker lost"):
        injection.inject(spark, *args, rows_per_request=1)
    assert not (tmp_path / "out").exists()
    outage_marker.unlink()
    assert injection.inject(spark, *args, rows_per_request=1).report["failed_rows"] == 0
    assert recorder.sent() == [[text] for text in "abccdefgh"]


def test_batches_are_independent_of_tsv_file_boundaries(spark, tmp_path):
    def respond(request):
        return [
            row["mt_de"] * (request.task == "reinject" or int(row["mt_de"]) % 3 == 0)
            + " "
            for row in request.rows
        ]

    texts = [f"{number:02}" for number in range(17)]
    repair_texts = [text for text in texts if int(text) % 3]
    for n_partitions, offsets in ((1, [0, 17]), (6, [0, 1, 1, 8, 17])):
        (input_dir := tmp_path / str(n_partitions) / "pairs").mkdir(parents=True)
        for number, (start, stop) in enumerate(zip(offsets, offsets[1:])):
            write_pairs_file(input_dir / f"delivery {number}.tsv", texts[start:stop])
        recorder = RequestRecorder(tmp_path, respond, needs_journal=False)
        injected_path, repaired_path = input_dir.with_name(
            "injected"
        ), input_dir.with_name("repaired")
        shuffle_conf = {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, shuffle_conf):
            injection.inject(
                spark, input_dir, injected_path, recorder.model, as_one_file=True
            )
        report = injection.reinject(
            spark, injected_path, repaired_path, recorder.model
        ).report
        assert len(list(injected_path.glob("part-*"))) == n_partitions
        assert recorder.sent("inject") == [
            texts[start : start + 5] for start in range(0, 17, 5)
        ]
        assert recorder.sent("reinject") == [
            repair_texts[:5],
            repair_texts[5:10],
            repair_texts[10:],
        ]
        assert [record[4] for record in read_ordered_records(repaired_path)] == texts[
            ::3
        ] + repair_texts
        assert (
            report["rows_loaded"],
            report["blank_rows_found"],
            report["rows_written"],
        ) == (17, 11, 17)


def test_unparseable_replies_are_saved_alongside_judged_table(spark, tmp_path):
    parse_errors = {
        " ": ("empty", 0, None),
        "I would\nsay 3": ("wrong_count", 4, None),
        "1,2,3,4,5,": ("wrong_count", 6, None),
        "9, 2,, x, 5": ("not_integer", 5, ""),
        "1 +02 06 -1 5": ("out_of_range", 5, "06"),
        f"1\t2\t3\t4\t{'9' * 30}": ("out_of_range", 5, "9" * 30),
    }
    recorder = RequestRecorder(
        tmp_path, lambda request: [request.rows[0]["mt_de"]], needs_journal=False
    )
    source = write_text_tsv(
        tmp_path / "in.tsv", *(("en", reply) for reply in [*parse_errors, "1 2 3 4 5"])
    )
    report = annotation.annotate(
        spark, source, tmp_path / "judged", recorder.model
    ).report
    unparsed_df = annotation.read_unparsed(spark, tmp_path / "judged").drop(
        "row_id", "src_en", "bt_en"
    )
    assert to_multiset(unparsed_df) == to_multiset(
        (reply, reply.strip(), *error) for reply, error in parse_errors.items()
    )
    assert report["unparseable_per_reason"] == Counter(
        reason for reason, *_ in parse_errors.values()
    )
    assert len(recorder.attempts("judge")) == 7


def test_unparsed_replies_match_failure_report(spark, supplied_tables):
    unparsed_df = (
        failure_reasons(spark, supplied_tables)
        .filter("reason = 'unparsed'")
        .select("row_id")
    )
    assert (
        to_multiset(unparsed_replies(spark, supplied_tables).select("row_id"))
        == to_multiset(unparsed_df)
        != to_multiset([])
    )
