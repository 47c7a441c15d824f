"""Fake clients for dry runs without a model service.

They fail deterministically based on text length, so a dry run exercises retries, rejected requests
and repair passes, and always gives the same result. Their responses are not usable as data.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterable
from http import HTTPStatus

from pyspark import cloudpickle

from pairsmith.inference.client import BadRequest, Request, ServiceError

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_response_json(texts: Iterable[str]) -> str:
    content = [{"text": text} for text in texts]
    return json.dumps(
        {"output": [{"type": "message", "role": "assistant", "content": content}]}
    )


class FlakyTranslator:
    """Echoes the text with an 'EN: ' prefix. Some requests are rejected, fail to connect, or time out twice first."""

    def __init__(self):
        self._stumbles = Counter()

    def __call__(self, request: Request) -> str:
        text = request.rows[0]["mt_de"]
        if len(text) % 19 == 0:
            raise BadRequest("refused")
        if len(text) % 31 == 0:
            raise ConnectionError("down")
        if len(text) % 17 == 0 and self._stumbles[request.key] < 2:
            self._stumbles[request.key] += 1
            raise TimeoutError("slow")
        del self._stumbles[request.key]
        return f"EN: {text}"


class TaggingInjector:
    """Appends the error type to each translation. Some are rejected or, outside repair passes, returned blank."""

    def __call__(self, request: Request) -> str:
        return _build_response_json(
            self._rewrite(row, is_repair=request.pass_no is not None)
            for row in request.rows
        )

    @staticmethod
    def _rewrite(row: dict[str, str], is_repair: bool) -> str:
        if len(row["mt_de"]) % 19 == 0:
            raise BadRequest("refused")
        if len(row["mt_de"]) % 11 < 3 and not is_repair:
            return " "
        return f"{row['mt_de']} [{row['target_err']}]"


class LengthBasedAnnotator:
    """Back-translates by adding a prefix and rates by text length. Some requests are rejected or rated 'unsure'."""

    def __call__(self, request: Request) -> str:
        (row,) = request.rows
        return json.dumps(
            {"output_text": self._rate(row) if "bt_en" in row else self._translate(row)}
        )

    @staticmethod
    def _translate(row: dict[str, str]) -> str:
        if len(row["mt_de"]) % 19 == 0:
            raise BadRequest("refused")
        return f"EN: {row['mt_de']}"

    @staticmethod
    def _rate(row: dict[str, str]) -> str:
        src_length = len(row["src_en"])
        bt_length = len(row["bt_en"])
        if src_length % 23 == 0:
            raise BadRequest("refused")
        if src_length % 13 == 0:
            return "unsure"
        return "\t".join(str(1 + (src_length + i * bt_length) % 5) for i in range(1, 6))


class BatchLengthInjector:
    """Appends the batch's total text length to each translation to show how rows were batched. Some are left blank."""

    def __call__(self, request: Request) -> str:
        texts = [row["mt_de"] for row in request.rows]
        total = sum(map(len, texts))
        if total % 7 == 0:
            raise BadRequest("refused")
        return _build_response_json(
            " " if i == total % 7 else f"{text}#{total}"
            for i, text in enumerate(texts, start=1)
        )


class UnreliableService:
    """Echoes any task's German texts, injecting transient and permanent errors that include the attempt number."""

    def __init__(self):
        self._attempts = Counter()

    def __call__(self, request: Request) -> str:
        self._attempts[request.key] += 1
        attempt = self._attempts[request.key]
        length = len(request.rows[0]["src_en" if request.task == "judge" else "mt_de"])
        if length % 31 == 0:
            raise ServiceError(
                f"server_error {attempt}", HTTPStatus.SERVICE_UNAVAILABLE
            )
        if length % 5 == 0 and attempt == 1:
            raise ServiceError(f"rate_limit {attempt}", HTTPStatus.TOO_MANY_REQUESTS)
        if length % 7 == 0 and attempt <= 2:
            raise TimeoutError(f"timeout {attempt}")
        del self._attempts[request.key]
        if length % 19 == 0:
            raise BadRequest(f"bad_request {attempt}")
        return _build_response_json(row["mt_de"] for row in request.rows)
