"""Executor-side request handling: call the user-supplied client, with retries."""

import random
import sys
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus

from pyspark import cloudpickle

from pairsmith.tasks import INITIAL_BACKOFF_SECONDS, JITTER_SECONDS, MAX_ATTEMPTS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fields recorded for each attempt. Timestamps are in UTC.
CALL_FIELDS = "started_at timestamp_ntz, latency_ms int, outcome string, error string"

_OUTCOMES_BY_STATUS = {
    HTTPStatus.BAD_REQUEST: "bad_request",
    HTTPStatus.REQUEST_TIMEOUT: "timeout",
    HTTPStatus.TOO_MANY_REQUESTS: "rate_limit",
}
_OUTCOMES_BY_NAME = {
    "Timeout": "timeout",
    "Connection": "connection",
    "URLError": "connection",
}


@dataclass(frozen=True)
class Request:
    """A request passed to a client. `key` is the idempotency key, shared by all of the request's attempts."""

    key: str
    task: str
    pass_no: int | None
    temperature: float
    max_output_tokens: int
    messages: list[dict[str, str]]
    rows: list[dict[str, str]]


# A client makes a single attempt and either returns the response text or raises.
Client = Callable[[Request], str]


class ServiceError(Exception):
    """The service responded with an error `status_code`."""

    def __init__(self, message: str, status_code: int):
        super().__init__(message)
        self.status_code = status_code


class BadRequest(Exception):
    """The service rejected the request as invalid. This error is not retryable.

    Any other exception with a `status_code` of 400, as raised by most HTTP SDKs, is treated the same way.
    """

    status_code = HTTPStatus.BAD_REQUEST


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff. Defaults to six attempts, with delays of 1, 2, 4, 8 and 16 s plus up to 0.6 s of jitter."""

    max_attempts: int = MAX_ATTEMPTS
    first_wait_seconds: float = INITIAL_BACKOFF_SECONDS
    jitter_seconds: float = JITTER_SECONDS

    def waits(self) -> list[float]:
        """Return the delay in seconds before each attempt."""
        backoff = [
            self.first_wait_seconds * 2**retry for retry in range(self.max_attempts - 1)
        ]
        return [
            0.0,
            *(seconds + random.random() * self.jitter_seconds for seconds in backoff),
        ]


STANDARD_RETRIES = RetryPolicy()
IMMEDIATE_RETRIES = RetryPolicy(first_wait_seconds=0.0, jitter_seconds=0.0)


def classify_error(error: Exception) -> str | None:
    """Map an exception to a call-log outcome, or None if unrecognized. Only 'bad_request' is non-retryable."""
    status = getattr(error, "status_code", None)
    if isinstance(status, int) and (
        status in _OUTCOMES_BY_STATUS or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    ):
        return _OUTCOMES_BY_STATUS.get(status, "server_error")
    # Match on class names: client libraries define their own exceptions, and `urllib` wraps the cause in `reason`.
    names = " ".join(
        cls.__name__
        for cause in (error, getattr(error, "reason", None))
        for cls in type(cause).__mro__
    )
    return next(
        (outcome for keyword, outcome in _OUTCOMES_BY_NAME.items() if keyword in names),
        None,
    )


def send(
    client: Client,
    request: Request,
    retry_policy: RetryPolicy,
    on_attempt: Callable[[dict], None] | None = None,
) -> dict[str, str | int]:
    """Send a request with retries and return its `status`, `attempts`, and `response` or last `error`.

    Client exceptions are never propagated. `on_attempt` is called with the `CALL_FIELDS` of each attempt.
    """
    for attempt, delay in enumerate(retry_policy.waits(), start=1):
        if delay:
            time.sleep(delay)
        started_at = datetime.now(timezone.utc).replace(tzinfo=None)
        start = time.monotonic()
        try:
            result, outcome, message = {"response": client(request)}, "ok", None
        except Exception as error:
            outcome, message = classify_error(error), str(error)
            result = {"error": f"{type(error).__name__}: {message}".removesuffix(": ")}
        if on_attempt:
            latency_ms = int(1000 * (time.monotonic() - start))
            on_attempt(
                {
                    "started_at": started_at,
                    "latency_ms": latency_ms,
                    "outcome": outcome,
                    "error": message,
                }
            )
        if outcome in ("ok", "bad_request"):
            return {"status": outcome, "attempts": attempt, **result}
    return {"status": "exhausted", "attempts": attempt, **result}
