"""Jobs that back-translate and rate translations, together or as separate stages.

With a `work` directory, rerunning an interrupted job sends only the requests that have no stored response. After an
outage, `resend` also retries abandoned requests. With a `call_log` directory, every attempt is appended to the log.

Rows are written in input order. Unparseable replies are saved alongside the output for manual review.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.functions.ratings import REPLY_PARSE_ERRORS
from pairsmith.inference import Model
from pairsmith.operators import annotation
from pairsmith.operators.columns import cast_text, head_rows
from pairsmith.operators.failures import get_annotation_failures, unparsed_replies
from pairsmith.plans.job import (
    JobResult,
    check_output,
    build_failure_report,
    finish_job,
    run_model,
    with_call_log,
)
from pairsmith.schemas import JUDGE_INPUT_COLUMNS, JUDGED_COLUMNS, RATINGS
from pairsmith.sources.filesystem import literal_path
from pairsmith.sources.publishing import published_together
from pairsmith.sources.tables import load_rows, save_rows, save_stage


def _load_pairs(spark: SparkSession, source: str, limit: int) -> DataFrame:
    pairs_df = load_rows(spark, source, JUDGE_INPUT_COLUMNS, headed=False)
    return cast_text(head_rows(pairs_df, limit), JUDGE_INPUT_COLUMNS)


def _outcome_conditions() -> dict[str, Column]:
    status = F.col("status")
    return {
        "rows_written": F.lit(True),
        "failed_rows": status.isin("failed", "skipped"),
        "unparseable_replies": status == "unparsed",
        "unrated_rows": status != "rated",
    }


def _finish_with_failure_report(
    job: str, rows: DataFrame, **metrics: object
) -> JobResult:
    return finish_job(
        job,
        rows,
        **metrics,
        failures=build_failure_report(get_annotation_failures(rows)),
    )


def get_unparsed_path(output: str) -> str:
    """Return the path of the unparsed replies for the judged table at `output`."""
    return f"{str(output).rstrip('/')}.unparsed.parquet"


def read_unparsed(spark: SparkSession, output: str) -> DataFrame:
    """Read the `unparsed_replies` saved by the run that wrote the judged table at `output`."""
    return spark.read.parquet(literal_path(get_unparsed_path(output)))


def check_judged_output(spark: SparkSession, output: str, *others: str | None) -> None:
    """Run `check_output` on both paths that `save_judged` writes to."""
    for path in (output, get_unparsed_path(output)):
        check_output(spark, path, *others)


def save_judged(rows: DataFrame, output: str) -> dict:
    """Publish a judged table together with its unparsed replies, and return the outcome counts."""
    parse_error_conditions = {
        reason: F.col("bad_reply.reason") == reason for reason in REPLY_PARSE_ERRORS
    }
    with published_together(rows.sparkSession):
        counts = save_stage(
            rows,
            JUDGED_COLUMNS,
            output,
            **_outcome_conditions(),
            **parse_error_conditions,
        )
        save_rows(unparsed_replies(rows), get_unparsed_path(output))
    counts_by_reason = {reason: counts.pop(reason) for reason in REPLY_PARSE_ERRORS}
    return {**counts, "unparseable_per_reason": counts_by_reason}


def annotate(
    spark: SparkSession,
    source: str,
    output: str,
    model: Model,
    work: str | None = None,
    prompts: Prompts = DEFAULT_PROMPTS,
    limit: int = 0,
    resend: bool = False,
    call_log: str | None = None,
) -> JobResult:
    """Back-translate and rate the first `limit` rows (all rows if 0) of headerless source/German/label files."""
    check_judged_output(spark, output, source, work, call_log)
    stage = partial(
        annotation.annotate_dataset, _load_pairs(spark, source, limit), prompts=prompts
    )
    result_df, run_metrics = run_model(
        spark, with_call_log(spark, model, call_log), work, stage, resend
    )
    return _finish_with_failure_report(
        "annotate", result_df, **save_judged(result_df, output), **run_metrics
    )


def back_translate(
    spark: SparkSession,
    source: str,
    output: str,
    model: Model,
    work: str | None = None,
    prompts: Prompts = DEFAULT_PROMPTS,
    limit: int = 0,
    resend: bool = False,
    call_log: str | None = None,
) -> JobResult:
    """Run only the back-translation stage. The output is a judged table with null ratings, ready for `judge`."""
    check_output(spark, output, source, work, call_log)
    unrated_df = _load_pairs(spark, source, limit).withColumns(
        {name: F.lit(None).cast("int") for name in RATINGS}
    )
    stage = partial(annotation.back_translate, unrated_df, prompts=prompts)
    result_df, run_metrics = run_model(
        spark, with_call_log(spark, model, call_log), work, stage, resend
    )
    return _finish_with_failure_report(
        "back_translate",
        result_df,
        **save_stage(result_df, JUDGED_COLUMNS, output, **_outcome_conditions()),
        **run_metrics,
    )


def judge(
    spark: SparkSession,
    source: str,
    output: str,
    model: Model,
    work: str | None = None,
    prompts: Prompts = DEFAULT_PROMPTS,
    resend: bool = False,
    call_log: str | None = None,
) -> JobResult:
    """Rate the rows of a judged table that have a back-translation but no ratings.

    The full table is written with all other rows unchanged. The result contains only the rows sent to the model.
    """
    check_judged_output(spark, output, source, work, call_log)
    input_df = load_rows(spark, source, JUDGED_COLUMNS)
    pending_df = input_df.filter(annotation.needs_ratings())
    stage = partial(annotation.judge_translations, pending_df, prompts=prompts)
    result_df, run_metrics = run_model(
        spark, with_call_log(spark, model, call_log), work, stage, resend
    )
    unchanged_df = input_df.filter(~annotation.needs_ratings())
    rated_df = result_df.select(
        *(F.col(name).cast(dtype) for name, dtype in unchanged_df.dtypes),
        "status",
        "bad_reply",
    )
    return _finish_with_failure_report(
        "judge",
        result_df,
        **save_judged(
            rated_df.unionByName(unchanged_df, allowMissingColumns=True), output
        ),
        **run_metrics,
    )
