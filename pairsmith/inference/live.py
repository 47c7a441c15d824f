"""Distributed batch inference: each Spark task calls the model for its partition of the requests."""

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pairsmith.inference.attempt_log import AttemptLog
from pairsmith.inference.client import (
    CALL_FIELDS,
    STANDARD_RETRIES,
    Client,
    Request,
    RetryPolicy,
    send,
)
from pairsmith.inference.model import ANSWER_FIELDS
from pairsmith.sources.scratch import materialize
from pairsmith.tasks import Task

# Maximum number of workers, each running one Spark job at a time. Above this, a worker gets multiple Spark tasks.
MAX_CONCURRENCY = 32


def _get_qualified_name(func: Callable) -> str:
    if isinstance(func, partial):
        string_args = (
            value
            for value in (*func.args, *func.keywords.values())
            if isinstance(value, str)
        )
        return " ".join([_get_qualified_name(func.func), *string_args])
    return getattr(func, "__qualname__", type(func).__qualname__)


@dataclass(frozen=True)
class LiveModel:
    """Calls a live model service through a client that `connect` creates once per Spark task.

    Each of `partitions` tasks (one per core by default) has up to `threads` requests in flight, so together
    they determine the load on the service. Idempotency keys are stable across runs, which lets the service
    deduplicate calls from a retried task; use a new `namespace` to get fresh samples.

    A model is identified by its `namespace`, the name of `connect`, and any strings bound to it with `partial`.
    If two models match on all of these, give them different namespaces.

    If `log` is set, requests are sent eagerly and every attempt is logged to it.
    """

    connect: Callable[[], Client]
    retry: RetryPolicy = STANDARD_RETRIES
    partitions: int | None = None
    threads: int = 1
    namespace: str = ""
    needs_journal: bool = True
    commit_every: int = 500
    log: AttemptLog | None = None

    @property
    def identity(self) -> str:
        return f"{_get_qualified_name(self.connect)}/{self.namespace}"

    def _n_tasks(self, spark: SparkSession) -> int:
        return self.partitions or spark.sparkContext.defaultParallelism

    def requests_per_commit(self, spark: SparkSession) -> int:
        """Allow `commit_every` requests per thread, so an interruption loses about the same time at any cluster size."""
        return self._n_tasks(spark) * self.threads * self.commit_every

    def lanes(self, spark: SparkSession) -> list["LiveModel"]:
        """See `Model`. Distributes the Spark tasks evenly across workers, one each where possible."""
        n_tasks = self._n_tasks(spark)
        n_workers = min(n_tasks, MAX_CONCURRENCY)
        return [
            replace(self, partitions=len(range(i, n_tasks, n_workers)))
            for i in range(n_workers)
        ]

    def logging_to(self, log: AttemptLog) -> "LiveModel":
        return replace(self, log=log)

    def answer(self, requests: DataFrame, task: Task) -> DataFrame:
        """See `Model`. Each answer also includes its `request_key`. Only the request is serialized out of the JVM."""
        request = F.col("request")
        payload = F.struct(
            task.messages(request).alias("messages"), request.alias("rows")
        )
        answered = (
            requests.repartition(self._n_tasks(requests.sparkSession), "row_id")
            .withColumn("_key", self._request_key(task))
            .withColumn("answer", self._calls(task)("_key", F.to_json(payload)))
            .withColumn(
                "answer", F.col("answer").withField("request_key", F.col("_key"))
            )
        )
        if self.log is None:
            return answered.drop("request", "_key")
        materialized = materialize(
            answered.withColumn("_n_rows", F.size(request)).drop("request", "_key"),
            "calls",
        )
        file_id = (
            F.col("file_id")
            if "file_id" in materialized.columns
            else F.lit(None).alias("file_id")
        )
        self.log.add(
            materialized.select(
                "row_id", file_id, F.col("_n_rows").alias("n_rows"), "answer.*"
            ),
            task,
        )
        return materialized.withColumn(
            "answer", F.col("answer").dropFields("calls")
        ).drop("_n_rows")

    def _request_key(self, task: Task) -> Column:
        """Build the idempotency key: stable for a given row and request, and distinct across rows and passes."""
        key_prefix = F.lit(self.identity + task.digest())
        return F.sha2(
            F.concat(key_prefix, F.col("row_id").cast("string"), F.to_json("request")),
            256,
        )

    def _calls(self, task: Task) -> Callable[..., Column]:
        connect = self.connect
        retry = self.retry
        threads = self.threads
        settings = (task.name, task.pass_no, task.temperature, task.max_output_tokens)
        logging_enabled = self.log is not None
        answer_ddl = (
            f"{ANSWER_FIELDS}, calls array<struct<{CALL_FIELDS}>>"
            if logging_enabled
            else ANSWER_FIELDS
        )
        answer_type = to_arrow_type(StructType.fromDDL(answer_ddl))

        @F.arrow_udf(answer_ddl)
        def call_model(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            client = connect()

            def send_request(key: str | None, request: str) -> dict:
                if key is None:
                    return {"status": "skipped", "attempts": 0}
                calls: list[dict] = []
                on_attempt = calls.append if logging_enabled else None
                return {
                    **send(
                        client,
                        Request(key, *settings, **json.loads(request)),
                        retry,
                        on_attempt,
                    ),
                    "calls": calls,
                }

            with ThreadPoolExecutor(threads) as pool:
                map_fn = pool.map if threads > 1 else map
                for keys, requests in batches:
                    yield pa.array(
                        list(
                            map_fn(send_request, keys.to_pylist(), requests.to_pylist())
                        ),
                        answer_type,
                    )

        # The optimizer may duplicate a deterministic UDF across filters and projections, which would repeat calls.
        return call_model.asNondeterministic()
