"""End-to-end tests for the annotation jobs. All rows and model responses are synthetic."""

import json
from datetime import datetime

import pytest

from pairsmith.inference import BadRequest
from pairsmith.plans import annotation as jobs
from pairsmith.queries.annotation import annotate_dataset, resume_annotation
from pairsmith.schemas import JUDGED_COLUMNS, RATINGS
from pairsmith.sources.filesystem import Location
from pairsmith.sources.store import Store
from pairsmith.sources.tables import load_rows
from tests.helpers import to_multiset, settings, write_text_tsv, read_tsv_output
from tests.recording import SimulatedCrash, CrashingModel, RequestRecorder

TEXTS = ["good", "good", "wordy", "no_backtranslate", "no_judge", ""]
EMPTY_RATINGS = ("",) * 5
EXPECTED_ANNOTATIONS = [
    *[("en", "good", "back good", "HIDDEN", "1", "2", "3", "4", "5")] * 2,
    ("en", "wordy", "back wordy", "HIDDEN", *EMPTY_RATINGS),
    *[("en", text, "", "HIDDEN", *EMPTY_RATINGS) for text in TEXTS[3:]],
]


@pytest.fixture
def source(tmp_path):
    return write_text_tsv(
        tmp_path / "pairs.tsv", *(("en", text, "HIDDEN") for text in TEXTS)
    )


def make_annotation_recorder(directory, **options):
    def respond(request):
        text = request.rows[0]["mt_de"]
        if text == f"no_{request.task}":
            raise BadRequest
        if request.task == "backtranslate":
            return [f" back {text} "]
        return ["I would say 3" if text == "wordy" else "1, 2, 3, 4, 5"]

    return RequestRecorder(directory, respond, **options)


def assert_requests_sent_once(recorder):
    assert recorder.sent("backtranslate") == sorted([text] for text in TEXTS if text)
    assert recorder.sent("judge") == [["good"], ["good"], ["no_judge"], ["wordy"]]


@pytest.mark.parametrize("needs_journal", [False, True])
def test_annotate(spark, tmp_path, source, needs_journal):
    recorder = make_annotation_recorder(tmp_path, needs_journal=needs_journal)
    report = jobs.annotate(spark, source, tmp_path / "out", recorder.model).report
    assert read_tsv_output(tmp_path / "out") == (
        JUDGED_COLUMNS,
        to_multiset(EXPECTED_ANNOTATIONS),
    )
    assert (
        report["rows_written"],
        report["failed_rows"],
        report["unparseable_replies"],
    ) == (6, 3, 1)
    assert_requests_sent_once(recorder)
    assert "HIDDEN" not in json.dumps(recorder.attempts())
    assert "src_en" not in json.dumps(recorder.attempts("backtranslate"))
    sampling_params = {
        (attempt["task"], attempt["temperature"], attempt["max_output_tokens"])
        for attempt in recorder.attempts()
    }
    assert sampling_params == {("backtranslate", 0.2, 200), ("judge", 0.0, 20)}


def test_limit_is_applied_before_model_calls(spark, tmp_path, source):
    recorder = make_annotation_recorder(tmp_path, needs_journal=False)
    jobs.annotate(spark, source, tmp_path / "out", recorder.model, limit=3)
    assert read_tsv_output(tmp_path / "out")[1] == to_multiset(EXPECTED_ANNOTATIONS[:3])
    assert len(recorder.attempts()) == 6


def test_output_preserves_input_order(spark, tmp_path):
    texts = [str(number) for number in range(40, 0, -1)]
    source = write_text_tsv(
        tmp_path / "pairs.tsv", *(("en", text, "NOT") for text in texts)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        jobs.annotate(
            spark,
            source,
            tmp_path / "out",
            make_annotation_recorder(tmp_path, needs_journal=False).model,
        )
    assert [
        row.mt_de
        for row in load_rows(spark, tmp_path / "out", ["mt_de"])
        .orderBy("row_id")
        .collect()
    ] == texts


def test_restart_reuses_back_translations(spark, tmp_path, source):
    recorder = make_annotation_recorder(tmp_path)
    with pytest.raises(SimulatedCrash):
        jobs.annotate(
            spark,
            source,
            tmp_path / "out",
            CrashingModel(recorder.model, at=2),
            tmp_path / "work",
        )
    for expected_requests in (4, 0):
        report = jobs.annotate(
            spark, source, tmp_path / "out", recorder.model, tmp_path / "work"
        ).report
        assert report["requests_sent"] == expected_requests
        assert read_tsv_output(tmp_path / "out")[1] == to_multiset(EXPECTED_ANNOTATIONS)
        assert_requests_sent_once(recorder)


@pytest.mark.parametrize(
    "stop", [datetime(2025, 1, 1), datetime(2025, 3, 9, 2, 30, 2), datetime(2026, 1, 1)]
)
def test_resumed_run_matches_uninterrupted_run(spark, awkward_tables, stop):
    columns = ["row_id", "bt_en", *RATINGS]
    resumed_df = resume_annotation(spark, awkward_tables, stop)
    assert to_multiset(resumed_df.select(columns)) == to_multiset(
        annotate_dataset(spark, awkward_tables).select(columns)
    )


@pytest.mark.parametrize("between", ["translated.tsv", "translated.parquet"])
def test_back_translate_and_judge_run_as_separate_jobs(
    spark, tmp_path, source, between
):
    recorder = make_annotation_recorder(tmp_path, needs_journal=False)
    jobs.back_translate(spark, source, tmp_path / between, recorder.model)
    judged_df = jobs.judge(
        spark, tmp_path / between, tmp_path / "out", recorder.model
    ).rows
    expected = [("good", "rated", 2)] * 2 + [
        ("wordy", "unparsed", None),
        ("no_judge", "failed", None),
    ]
    assert to_multiset(
        judged_df.select("mt_de", "status", "error_severity")
    ) == to_multiset(expected)
    translated_unrated_row = (
        "en",
        "no_judge",
        "back no_judge",
        "HIDDEN",
        *EMPTY_RATINGS,
    )
    assert read_tsv_output(tmp_path / "out")[1] == to_multiset(
        [*EXPECTED_ANNOTATIONS[:4], translated_unrated_row, EXPECTED_ANNOTATIONS[5]]
    )
    assert_requests_sent_once(recorder)


def test_exhausted_requests_are_resent_on_demand(spark, tmp_path):
    outage_marker = tmp_path / "outage"

    def respond(request):
        if request.rows[0]["mt_de"] == "refused":
            raise BadRequest
        if outage_marker.exists() and request.rows[0]["mt_de"] == request.task:
            raise ConnectionError("no route")
        return ["1 2 3 4 5"]

    def run_annotation(model, **options):
        return jobs.annotate(
            spark, source, tmp_path / "out", model, tmp_path / "work", **options
        ).report

    texts = ["fine", "refused", "backtranslate", "judge"]
    source = write_text_tsv(tmp_path / "in.tsv", *(("en", text) for text in texts))
    recorder = RequestRecorder(tmp_path, respond)
    outage_marker.touch()
    assert [
        tuple(failure.values())
        for failure in run_annotation(recorder.model)["failures"]
    ] == [
        ("backtranslate", "bad_request", "BadRequest", 1),
        ("backtranslate", "exhausted", "ConnectionError: no route", 1),
        ("judge", "exhausted", "ConnectionError: no route", 1),
    ]
    outage_marker.unlink()
    other_model = RequestRecorder(tmp_path, respond, namespace="other").model
    reports = [
        run_annotation(recorder.model),
        run_annotation(recorder.model, resend=True),
        run_annotation(recorder.model),
        run_annotation(other_model),
    ]
    counts = [
        (report["requests_sent"], report["requests_resent"], report["unrated_rows"])
        for report in reports
    ]
    assert counts == [(0, 0, 3), (3, 2, 1), (0, 0, 1), (7, 0, 1)]


def test_journal_is_listed_once_per_task_and_compacted(
    spark, tmp_path, source, monkeypatch
):
    listed_uris, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda location: listed_uris.append(location.uri) or original_names(location),
    )
    monkeypatch.setattr("pairsmith.inference.journal.COMMITS_PER_SNAPSHOT", 3)
    recorder = make_annotation_recorder(tmp_path, partitions=1, commit_every=1)
    for n_runs in (1, 2):
        jobs.back_translate(
            spark, source, tmp_path / "out", recorder.model, tmp_path / "work"
        )
        assert sum(uri.endswith("/finished") for uri in listed_uris) == n_runs
    assert len(recorder.attempts()) == 5
    assert [
        name.split("-")[-1] for name in Store(spark, tmp_path / "work").names()
    ] == ["commit"] * 5 + ["snapshot"]
