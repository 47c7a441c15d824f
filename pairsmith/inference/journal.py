"""Checkpoints any model's answers so that a restarted run only pays for the remaining requests."""

from collections import Counter, deque
from collections.abc import Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import suppress
from math import ceil
from threading import Lock
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.inference.model import (
    ANSWER_FIELDS,
    UNANSWERED_STATUSES,
    Model,
    build_empty_answer,
)
from pairsmith.operators.columns import observe_counts
from pairsmith.sources.filesystem import literal_path
from pairsmith.sources.scratch import scratch_path, scratch_scope
from pairsmith.sources.store import Store
from pairsmith.tasks import Task

# Once a task has this many commits, they are compacted into a snapshot that later runs read instead.
COMMITS_PER_SNAPSHOT = 200

_KEY_COLUMNS = ["row_id", "request_hash"]
_ANSWER_COLUMNS = [field.split()[0] for field in ANSWER_FIELDS.split(",")]
_ENTRY_DDL = f"row_id bigint, request_hash bigint, {ANSWER_FIELDS}, is_resent boolean, run_no int"


class _CommitStore:
    """The committed answers for one task. Lists the store once up front rather than on every commit."""

    def __init__(self, store: Store, task: Task):
        self._store = store
        self._prefix = f"answers-{task.name}-{task.pass_no or 1}-"
        names = store.names(self._prefix)
        self._next_no = int(names[-1].split("-")[3]) + 1 if names else 0
        self._names = names[
            max(
                (i for i, name in enumerate(names) if name.endswith("-snapshot")),
                default=0,
            ) :
        ]
        self._lock = Lock()

    def add(self, entries: DataFrame, kind: str = "commit") -> None:
        """Write the entries to the store. Thread-safe."""
        with self._lock:
            name = f"{self._prefix}{self._next_no:08d}-{kind}"
            self._next_no += 1
        self._store.put(name, entries)
        self._names.append(name)

    def compact(self) -> None:
        if len(self._names) >= COMMITS_PER_SNAPSHOT:
            self.add(self.latest().select(*_KEY_COLUMNS, "answer.*"), "snapshot")
            del self._names[:-1]

    def latest(self) -> DataFrame:
        """Return the latest non-pending `answer` for each request."""
        entries = self._store.get(self._names, _ENTRY_DDL).filter(
            F.col("status") != "pending"
        )
        return entries.groupBy(_KEY_COLUMNS).agg(
            F.max_by(F.struct(*_ANSWER_COLUMNS, "run_no"), "run_no").alias("answer")
        )


class _RequestBatch(NamedTuple):
    """The pending requests in `files` whose row index modulo `n_parts` equals `part`."""

    files: list[str]
    part: int
    n_parts: int


class _StoredRequests:
    """A task's rows, materialized once to scratch storage. `request` is null for rows that need not be sent."""

    def __init__(self, rows: DataFrame, rows_per_file: int | None):
        self._folder = scratch_path(rows.sparkSession, "requests")
        rows.write.option("maxRecordsPerFile", rows_per_file or 0).parquet(self._folder)
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self.rows = self._read("")

    def _read(self, *file_names: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(literal_path(f"{self._folder}/{n}") for n in file_names)
        )

    def instalments(
        self, target_batch_size: int, n_workers: int
    ) -> Iterator[_RequestBatch]:
        """Split pending requests into batches of about `target_batch_size`, or smaller to give every worker a batch."""
        counts_table = (
            self.rows.filter(F.isnotnull("request"))
            .groupBy("_metadata.file_name")
            .count()
            .toArrow()
        )
        file_counts = sorted(zip(*counts_table.to_pydict().values()))
        batch_size = min(
            target_batch_size, ceil(sum(count for _, count in file_counts) / n_workers)
        )
        files, n_pending = [], 0
        for name, count in file_counts:
            files, n_pending = [*files, name], n_pending + count
            if n_pending >= batch_size or name == file_counts[-1][0]:
                n_parts = max(round(n_pending / batch_size), 1)
                yield from (
                    _RequestBatch(files, part, n_parts) for part in range(n_parts)
                )
                files, n_pending = [], 0

    def open_requests(self, batch: _RequestBatch | None = None) -> DataFrame:
        rows = self.rows
        if batch:
            files, part, n_parts = batch
            rows = self._read(*files).filter(
                F.col("_metadata.row_index") % n_parts == part
            )
        columns = (*_KEY_COLUMNS, "file_id", "request", "is_resent")
        return rows.filter(F.isnotnull("request")).select(
            [name for name in columns if name in self._schema.names]
        )


def _drain_queue(queue: deque) -> Iterator:
    """Pop and yield items until the queue is empty. Safe with concurrent consumers."""
    with suppress(IndexError):
        while True:
            yield queue.popleft()


class JournaledModel:
    """Wraps one run of `model`, persisting its answers to `store` and skipping requests already answered there.

    Entries are keyed by the model's identity and the request's content, so a request is sent again if the
    model, row or prompt changes. Failures are stored like answers, with their last error. Requests that an
    earlier run left unanswered are retried only if `resend` is set.

    Each worker (see `Model.lanes`) takes the next batch as soon as it has committed its previous one. A request
    awaiting a retry therefore never blocks other workers, and in-flight requests stay within the model's concurrency
    limit. `counts` tracks the requests `sent`, `resent` and left `pending` so far.
    """

    def __init__(self, model: Model, store: Store, resend: bool = False):
        self._model = model
        self._store = store
        self._resend = resend
        self.run_no = store.begin_run()
        self.counts: Counter[str] = Counter()

    def answer(self, requests: DataFrame, task: Task) -> DataFrame:
        """See `InferenceBackend`. Sends pending requests eagerly; each answer includes the `run_no` that produced it."""
        commits = _CommitStore(self._store, task)
        workers = self._model.lanes(requests.sparkSession)
        batch_size = workers[0].requests_per_commit(requests.sparkSession)
        stored = _StoredRequests(self._mark_open(requests, task, commits), batch_size)
        if batch_size is None:
            self.counts += self._commit(
                self._model.answer(stored.open_requests(), task), commits
            )
        else:
            self._work_off(stored, workers, task, commits)
        commits.compact()

        fallback = F.when(
            F.isnull("request_hash"), build_empty_answer("skipped")
        ).otherwise(build_empty_answer("pending"))
        return (
            stored.rows.drop("request", "is_resent")
            .join(commits.latest(), _KEY_COLUMNS, "left")
            .withColumn(
                "answer",
                F.coalesce("answer", fallback.withField("run_no", F.lit(None))),
            )
            .drop("request_hash")
        )

    def _work_off(
        self,
        stored: _StoredRequests,
        workers: Sequence[Model],
        task: Task,
        commits: _CommitStore,
    ) -> None:
        spark = self._store.spark
        pending = deque(
            stored.instalments(workers[0].requests_per_commit(spark), len(workers))
        )

        def run_worker(worker: Model) -> Counter[str]:
            counts: Counter[str] = Counter()
            for batch in _drain_queue(pending):
                with scratch_scope(spark):
                    counts += self._commit(
                        worker.answer(stored.open_requests(batch), task), commits
                    )
            return counts

        with ThreadPoolExecutor(len(workers)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_worker), worker)
                for worker in workers
            ]
            try:
                wait(futures, return_when=FIRST_EXCEPTION)
            finally:
                # On failure or interrupt, the remaining workers commit their current batch and then exit.
                pending.clear()
        self.counts = sum((future.result() for future in futures), self.counts)

    def _mark_open(
        self, requests: DataFrame, task: Task, commits: _CommitStore
    ) -> DataFrame:
        """Add `request_hash` and `is_resent`, and set `request` to null where it need not be sent."""
        content_hash = F.xxhash64(
            F.lit(self._model.identity), F.lit(task.digest()), F.to_json("request")
        )
        prev_status = F.col("_status_before")
        should_send = prev_status.isNull() | (
            prev_status.isin(*UNANSWERED_STATUSES) & F.lit(self._resend)
        )
        return (
            requests.withColumn(
                "request_hash", F.when(F.isnotnull("request"), content_hash)
            )
            .join(
                commits.latest().select(
                    *_KEY_COLUMNS, F.col("answer.status").alias("_status_before")
                ),
                _KEY_COLUMNS,
                "left",
            )
            .withColumns(
                {
                    "request": F.when(should_send, F.col("request")),
                    "is_resent": prev_status.isNotNull(),
                }
            )
            .drop("_status_before")
        )

    def _commit(self, answered: DataFrame, commits: _CommitStore) -> Counter[str]:
        answers = answered.select(
            *_KEY_COLUMNS, *(f"answer.{name}" for name in _ANSWER_COLUMNS), "is_resent"
        )
        conditions = {
            "sent": True,
            "resent": F.col("is_resent"),
            "pending": F.col("status") == "pending",
        }
        entries, get_counts = observe_counts(
            answers.withColumn("run_no", F.lit(self.run_no)), **conditions
        )
        commits.add(entries)
        return Counter(get_counts())
