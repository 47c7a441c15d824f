"""Tests for model inference: retries, idempotency keys, and the hosted client."""

import io
import json
import urllib.error
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairsmith.inference import BadRequest, HostedClient, Request, RetryPolicy
from pairsmith.inference.client import IMMEDIATE_RETRIES, send
from pairsmith.inference.hosted import API_KEY_ENV_VAR
from pairsmith.queries.annotation import model_map
from pairsmith.tasks import BACKTRANSLATE, REINJECT
from tests.helpers import to_multiset, create_df, read_table_rows
from tests.recording import RequestRecorder

# Dummy request and API key, used only in tests.
REQUEST = Request(
    "key-1", "judge", None, 0.0, 20, [{"role": "user", "content": "Hallo"}], []
)
API_KEY = "not-a-real-key"


def create_requests_df(spark, *texts):
    request_col = BACKTRANSLATE.row_request()
    return create_df(spark, "row_id bigint, mt_de string", enumerate(texts)).withColumn(
        "request", request_col
    )


def test_model_map_matches_stub_model_outcomes(spark, tables):
    def get_expected_outcome(text):
        if text is None:
            return "skipped", 0, None
        if len(text) % 19 == 0:
            return "bad_request", 1, None
        if len(text) % 31 == 0:
            return "exhausted", 6, None
        return "ok", 3 if len(text) % 17 == 0 else 1, f"EN: {text}"

    rows = model_map(spark, tables).collect()
    expected = [
        (row["row_id"], *get_expected_outcome(row["mt_de"]))
        for row in read_table_rows(tables, "judge_pairs")
    ]
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected)
    assert all((row.request_key is None) == (row.status == "skipped") for row in rows)
    keys = [row.request_key for row in rows if row.request_key]
    assert len(set(keys)) == len(keys)
    assert to_multiset(model_map(spark, tables)) == to_multiset(rows)


@pytest.mark.parametrize("threads", [1, 3])
def test_each_attempt_makes_one_call_with_same_idempotency_key(
    spark, tmp_path, threads
):
    def respond(request):
        error = {"refused": BadRequest(), "down": OSError()}.get(
            request.rows[0]["mt_de"]
        )
        if error:
            raise error
        return ["fine"]

    recorder = RequestRecorder(tmp_path, respond, threads=threads)
    responses_df = recorder.model.answer(
        create_requests_df(spark, "good", "good", "refused", "down", None),
        BACKTRANSLATE,
    )
    rows = (
        responses_df.filter(F.col("answer.attempts") >= 0)
        .select("mt_de", "answer.*")
        .collect()
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        [("good", "ok", 1)] * 2
        + [
            ("refused", "bad_request", 1),
            ("down", "exhausted", 6),
            (None, "skipped", 0),
        ]
    )
    calls_per_key = Counter(attempt["key"] for attempt in recorder.attempts())
    assert calls_per_key == {
        row.request_key: row.attempts for row in rows if row.attempts
    }


def test_idempotency_keys_differ_between_passes_and_namespaces(spark, tmp_path):
    def get_request_key(task, **options):
        model = RequestRecorder(tmp_path, lambda _: [], **options).model
        pair_df = create_df(
            spark, "error_pairs", [(1, 1, "a", "same", "gleich", "NUM")]
        )
        return (
            model.answer(pair_df.withColumn("request", task.row_request()), task)
            .first()
            .answer.request_key
        )

    assert (
        len(
            {
                get_request_key(REINJECT),
                get_request_key(REINJECT.in_pass(2)),
                get_request_key(REINJECT, namespace="again"),
            }
        )
        == 3
    )
    assert get_request_key(REINJECT) == get_request_key(REINJECT, partitions=3)


def test_exponential_backoff_does_not_sleep_after_last_attempt(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    error = "ZeroDivisionError: division by zero"
    assert send(lambda _: 1 / 0, REQUEST, RetryPolicy()) == {
        "status": "exhausted",
        "attempts": 6,
        "error": error,
    }
    assert [int(delay) for delay in delays] == [1, 2, 4, 8, 16]
    assert all(delay % 1 <= 0.6 for delay in delays)


@pytest.mark.parametrize(
    ("codes", "expected"),
    [
        (
            [429, 503, 200],
            {"status": "ok", "attempts": 3, "response": '{"output_text": "Grüße"}'},
        ),
        (
            [500, 400],
            {"status": "bad_request", "attempts": 2, "error": "BadRequest: failed"},
        ),
    ],
)
def test_hosted_client(monkeypatch, codes, expected):
    http_requests = []

    def fake_urlopen(http_request, timeout):
        http_requests.append(http_request)
        if (status_code := codes[len(http_requests) - 1]) != 200:
            raise urllib.error.HTTPError(
                http_request.full_url, status_code, "failed", {}, None
            )
        return io.BytesIO('{"output_text": "Grüße"}'.encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv(API_KEY_ENV_VAR, API_KEY)
    assert (
        send(
            HostedClient("https://models.example/responses", "big"),
            REQUEST,
            IMMEDIATE_RETRIES,
        )
        == expected
    )
    for http_request in http_requests:
        assert http_request.get_header("Authorization") == f"Bearer {API_KEY}"
        assert http_request.get_header("Idempotency-key") == REQUEST.key
        expected_body = {
            "model": "big",
            "input": REQUEST.messages,
            "temperature": 0.0,
            "max_output_tokens": 20,
        }
        assert json.loads(http_request.data) == expected_body


def test_hosted_client_requires_api_key(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=API_KEY_ENV_VAR):
        HostedClient("https://models.example/responses", "big")
