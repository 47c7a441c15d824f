"""A model that replays the service's call log to reproduce a dataset exactly, at no inference cost."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.inference.attempt_log import AttemptLog
from pairsmith.inference.model import build_empty_answer
from pairsmith.operators.call_log import (
    get_final_or_last_calls,
    is_final,
    successful_response,
)
from pairsmith.tasks import MAX_ATTEMPTS, Task


@dataclass(frozen=True)
class ReplayModel:
    """Answers each request with the final outcome logged for its task and `row_id`.

    Attempts beyond `max_attempts` are ignored. If no outcome is final, the last attempt supplies the error.
    `until` sets a cutoff time: requests with no final outcome before it stay pending. Logs from different
    models need different `identity` values.
    """

    calls: DataFrame
    until: datetime | None = None
    max_attempts: int = MAX_ATTEMPTS
    identity: str = "replay"

    @property
    def needs_journal(self) -> bool:
        return self.until is not None

    def requests_per_commit(self, spark: SparkSession) -> None:
        """Return None: a single join answers any number of requests, so no batching is needed."""

    def lanes(self, spark: SparkSession) -> list["ReplayModel"]:
        return [self]

    def logging_to(self, log: AttemptLog) -> "ReplayModel":
        """Return this model unchanged, since a replay makes no calls to log."""
        return self

    def _logged(self, task: Task) -> DataFrame:
        """Return the answer for each `row_id` that has a logged call."""
        calls = self.calls.filter(
            (F.col("task") == task.name)
            & F.col("attempt").between(1, self.max_attempts)
        )
        if task.pass_no is not None:
            calls = calls.filter(F.col("pass_no") == task.pass_no)
        last_calls = get_final_or_last_calls(
            calls, ["row_id"], ["response", "started_at"]
        )
        if self.until is not None:
            cutoff = F.lit(self.until.isoformat()).cast("timestamp_ntz")
            last_calls = last_calls.filter(is_final() & (F.col("started_at") < cutoff))
        outcome = F.coalesce("outcome", F.lit("unknown"))
        unanswered_status = F.when(
            F.col("attempt") == self.max_attempts, "exhausted"
        ).otherwise("open")
        logged_answer = F.struct(
            F.when(is_final(), outcome).otherwise(unanswered_status).alias("status"),
            F.col("attempt").alias("attempts"),
            successful_response().alias("response"),
            F.nullif(outcome, F.lit("ok")).alias("error"),
            "call_id",
        )
        return last_calls.select("row_id", logged_answer.alias("_logged"))

    def answer(self, requests: DataFrame, task: Task) -> DataFrame:
        """See `Model`. The prompts are not needed, so they are dropped before the join."""
        fallback = build_empty_answer("no_call" if self.until is None else "pending")
        answer = F.when(F.col("_sent"), F.coalesce("_logged", fallback)).otherwise(
            build_empty_answer("skipped")
        )
        return (
            requests.withColumn("_sent", F.isnotnull("request"))
            .drop("request")
            .join(self._logged(task), "row_id", "left")
            .withColumn("answer", answer)
            .drop("_sent", "_logged")
        )
