"""Shared job utilities: results, reports and model execution."""

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.inference import AttemptLog, JournaledModel, Model
from pairsmith.inference.model import InferenceBackend
from pairsmith.operators.audit import LABEL_COLUMN, label_distribution
from pairsmith.operators.failures import FAILURE_GROUP_COLUMNS
from pairsmith.schemas import LABELS, PAIR_COLUMNS
from pairsmith.sources.filesystem import Location, is_within_folder
from pairsmith.sources.publishing import check_replaceable
from pairsmith.sources.scratch import materialize, scratch_path
from pairsmith.sources.store import Store
from pairsmith.sources.tables import save_stage

ModelStage = Callable[[InferenceBackend], DataFrame]


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, including any metadata columns, and its report."""

    rows: DataFrame
    report: dict


@dataclass(frozen=True)
class ReportTable:
    """A report section that is stored as a table because its size is unbounded.

    Iteration yields rows as dicts without collecting them all at once, sorted by `n_rows` descending if present.
    """

    rows: DataFrame

    def __iter__(self) -> Iterator[dict]:
        sort_keys = [F.desc("n_rows")] if "n_rows" in self.rows.columns else []
        return (
            row.asDict()
            for row in self.rows.orderBy(
                *sort_keys, *self.rows.columns
            ).toLocalIterator()
        )

    def __str__(self) -> str:
        return f"a table of {', '.join(self.rows.columns)}"


class RunStoppedError(RuntimeError):
    """Raised when a model run stops early. Responses received so far are persisted, but no output is written."""


def finish_job(job: str, rows: DataFrame, **report: object) -> JobResult:
    """Log the report and return it with the rows as a `JobResult`."""
    logging.getLogger("pairsmith").info(
        "%s: %s", job, json.dumps(report, ensure_ascii=False, default=str)
    )
    return JobResult(rows, report)


def count_where(rows: DataFrame, **conditions: Column | bool) -> dict[str, int]:
    """Count the rows matching each named condition in a single pass."""
    counts = (
        F.count_if(F.lit(condition)).alias(name)
        for name, condition in conditions.items()
    )
    return rows.agg(*counts).first().asDict()


def build_label_report(
    rows: DataFrame, label_column: str = "target_err", by: tuple[str, ...] = ()
) -> ReportTable:
    """Build a report of row counts per label."""
    return ReportTable(
        materialize(label_distribution(rows, label_column, by), "label-counts")
    )


def save_dataset(
    rows: DataFrame, output: str, n_partitions: int = 0, **conditions: Column
) -> dict:
    """Save a labelled dataset and return `rows_written`, `rows_per_label` and the row count for each condition.

    Counts are computed during the write. An extra query runs only if there are unknown labels to count.
    """
    label = F.col(LABEL_COLUMN)
    label_conditions = {name: label == name for name in LABELS}
    is_unknown_label = ~label.isin(*LABELS)
    counts = save_stage(
        rows,
        PAIR_COLUMNS,
        output,
        n_partitions,
        **conditions,
        rows_written=True,
        **label_conditions,
        strays=is_unknown_label,
    )
    known_label_counts = pa.table(
        {LABEL_COLUMN: LABELS, "n_rows": [counts.pop(name) for name in LABELS]}
    )
    label_counts = rows.sparkSession.createDataFrame(known_label_counts).filter(
        "n_rows > 0"
    )
    if counts.pop("strays"):
        label_counts = label_counts.union(
            build_label_report(rows.filter(is_unknown_label)).rows
        )
    return {**counts, "rows_per_label": ReportTable(label_counts)}


def build_failure_report(failures: DataFrame) -> ReportTable:
    """Build a report of failed row counts by task, reason and last error."""
    return ReportTable(
        materialize(
            failures.groupBy(*FAILURE_GROUP_COLUMNS).agg(F.count("*").alias("n_rows")),
            "failure-counts",
        )
    )


def check_output(spark: SparkSession, output: str, *others: str | None) -> None:
    """Fail fast if `output` overlaps a path in `others` or contains unrelated files."""
    output_uri = Location(spark, output).uri
    for other in filter(None, others):
        other_uri = Location(spark, other).uri
        if is_within_folder(other_uri, output_uri):
            raise ValueError(f"Writing to {output} would replace {other}")
        if is_within_folder(output_uri, other_uri):
            raise ValueError(f"{output} would become part of {other}")
    check_replaceable(spark, output)


def with_call_log(spark: SparkSession, model: Model, call_log: str | None) -> Model:
    """Return the model, configured to log every attempt to the `call_log` folder if one is given."""
    return model if call_log is None else model.logging_to(AttemptLog(spark, call_log))


def _run_journaled_stage(
    spark: SparkSession,
    model: Model,
    work: str | None,
    stage: ModelStage,
    resend: bool = False,
) -> tuple[DataFrame, dict]:
    if work is None and resend:
        raise ValueError("Resending needs the work folder of the earlier run")
    if work is None and not model.needs_journal:
        return stage(model), {}
    journal = JournaledModel(
        model, Store(spark, work or scratch_path(spark, "journal")), resend
    )
    rows = stage(journal)
    if n_pending := journal.counts["pending"]:
        raise RunStoppedError(
            f"Run {journal.run_no} stopped with {n_pending} requests unanswered"
        )
    request_counts = {
        "requests_sent": journal.counts["sent"],
        "requests_resent": journal.counts["resent"],
    }
    return rows, {"run_no": journal.run_no, **request_counts}


def run_model(
    spark: SparkSession,
    model: Model,
    work: str | None,
    stage: ModelStage,
    resend: bool = False,
) -> tuple[DataFrame, dict]:
    """Materialize `stage(model)` and return its rows and run statistics. Responses are journaled in `work`.

    Without `work` the run cannot be resumed, but a model that needs a journal gets a temporary one. With `resend`,
    requests that failed in an earlier run are retried.
    """
    rows, run_stats = _run_journaled_stage(spark, model, work, stage, resend)
    return materialize(rows, "answered"), run_stats


def run_checkpointed_stage(
    store: Store, name: str, model: Model, stage: ModelStage
) -> DataFrame:
    """Return the checkpointed rows of `stage(model)`, skipping a completed stage and resuming an interrupted one."""
    work = store.location if model.needs_journal else None
    return store.ensure(
        name, lambda: _run_journaled_stage(store.spark, model, work, stage)[0]
    )
