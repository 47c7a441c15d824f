"""Model interfaces that jobs depend on."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.inference.attempt_log import AttemptLog
from pairsmith.tasks import Task

ANSWER_FIELDS = (
    "status string, attempts int, response string, error string, call_id bigint"
)
# Statuses of a request with no final outcome: all attempts failed, or the log has only some or none of them.
UNANSWERED_STATUSES = ("exhausted", "open", "no_call")


class InferenceBackend(Protocol):
    """Answers a whole DataFrame of requests at once, so implementations can use either a join or service calls."""

    def answer(self, requests: DataFrame, task: Task) -> DataFrame:
        """Replace the `request` column with `answer`, preserving all rows and all other columns.

        `row_id` identifies a request, and `Task` describes its schema. An answer has the number of `attempts`,
        a `response` on success or else the last `error`, the `call_id` if it comes from a log, and a `status`:
        'ok', 'bad_request', one of `UNANSWERED_STATUSES`, 'skipped' for a null request, or 'pending' if the model
        stopped before answering.
        """
        ...


class Model(InferenceBackend, Protocol):
    """An `InferenceBackend` that also supports journaling and attempt logging."""

    # False if the model never stops early and its answers are free to recompute.
    needs_journal: bool
    # Identifies the model. Stored answers are reused only for the same identity.
    identity: str

    def requests_per_commit(self, spark: SparkSession) -> int | None:
        """Return how many requests a journal may send between commits, or None for no limit."""
        ...

    def lanes(self, spark: SparkSession) -> Sequence["Model"]:
        """Split this model into concurrent workers whose combined load on the service does not exceed its own."""
        ...

    def logging_to(self, log: AttemptLog) -> "Model":
        """Return a version of this model that records every call in `log`."""
        ...


def build_empty_answer(status: str) -> Column:
    """Build the answer struct for a request that was never sent."""
    return F.struct(*map(F.lit, (status, 0, None, None, None))).cast(
        f"struct<{ANSWER_FIELDS}>"
    )
