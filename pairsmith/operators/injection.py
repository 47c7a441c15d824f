"""Use a model to inject a requested error into each correct translation, and retry blank outputs.

Results are lazy, so every action on them calls a live model again. Materialize a result before reusing
it or passing it to a repair, as the jobs in `pairsmith.plans` do.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.functions.responses import assistant_texts
from pairsmith.functions.text import all_not_null, is_blank, strip
from pairsmith.inference.model import InferenceBackend
from pairsmith.operators.batching import (
    BATCH_SIZE,
    align_outputs,
    assign_batches,
    collect_batches,
)
from pairsmith.operators.columns import filter_blank, filter_filled
from pairsmith.tasks import INJECT, REINJECT, Task

INJECTED_TEXT_COLUMN = "mt_de_injected"


def has_request_fields() -> Column:
    """Check that all three request fields are non-null. Blank values are sent as is."""
    return all_not_null(*INJECT.shown)


def build_injection_batches(
    rows: DataFrame, rows_per_request: int = BATCH_SIZE
) -> DataFrame:
    """Group the rows that have all request fields into deterministic batches."""
    return collect_batches(
        rows.filter(has_request_fields()), INJECT.shown, rows_per_request
    )


def rewrites(
    rows: DataFrame,
    model: InferenceBackend,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = BATCH_SIZE,
    task: Task = INJECT,
) -> DataFrame:
    """Return the sendable rows with `mt_de_injected` ('' on failure) and the request outcome in `call`.

    Each batch embeds its input rows, so no join is needed to match responses back to them.
    """
    batches_df = build_injection_batches(
        rows.drop(INJECTED_TEXT_COLUMN, "call"), rows_per_request
    )
    responses_df = model.answer(batches_df, task.with_instruction(prompts.inject))
    responses_df = responses_df.withColumn(
        "call", F.col("answer").dropFields("response")
    )
    aligned_df = align_outputs(
        responses_df, assistant_texts("answer.response"), INJECTED_TEXT_COLUMN, "call"
    )
    return aligned_df.withColumn(
        "call", F.col("call").withField("is_aligned", F.col("is_aligned"))
    ).drop("is_aligned")


def inject_errors(
    rows: DataFrame,
    model: InferenceBackend,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = BATCH_SIZE,
    task: Task = INJECT,
) -> DataFrame:
    """Add `mt_de_injected` and `call` to every row. Rows that cannot be sent get '' and a null `call`."""
    unsent_df = (
        rows.filter(~has_request_fields())
        .drop("call")
        .withColumn(INJECTED_TEXT_COLUMN, F.lit(""))
    )
    return rewrites(rows, model, prompts, rows_per_request, task).unionByName(
        unsent_df, allowMissingColumns=True
    )


def merge_repairs(rows: DataFrame, retried_df: DataFrame) -> DataFrame:
    """Union the non-blank rows, unchanged, with the retry results for the blank rows."""
    return filter_filled(rows, INJECTED_TEXT_COLUMN).unionByName(
        retried_df, allowMissingColumns=True
    )


def reinject_errors(
    rows: DataFrame,
    model: InferenceBackend,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = BATCH_SIZE,
    pass_no: int = 1,
) -> DataFrame:
    """Retry the blank rows in new batches. `call` is null for rows not sent in this pass."""
    blank_df = filter_blank(rows, INJECTED_TEXT_COLUMN)
    retried_df = inject_errors(
        blank_df, model, prompts, rows_per_request, REINJECT.in_pass(pass_no)
    )
    return merge_repairs(rows.drop("call"), retried_df)


def repair_worklist(rows: DataFrame, rows_per_request: int = BATCH_SIZE) -> DataFrame:
    """Return each blank row with its `blank_kind` and, if it is sendable, its repair batch number and slot."""
    blank_kind = (
        F.when(F.isnull(INJECTED_TEXT_COLUMN), "null")
        .when(F.col(INJECTED_TEXT_COLUMN) == "", "empty")
        .otherwise("white_space")
    )
    blank_df = filter_blank(rows, INJECTED_TEXT_COLUMN).select(
        "row_id",
        "file_id",
        blank_kind.alias("blank_kind"),
        has_request_fields().alias("sendable"),
    )
    batch_columns = {
        name: F.when(F.col("sendable"), F.col(name)) for name in ("batch_no", "slot")
    }
    batched_df = assign_batches(
        blank_df, rows_per_request, within=["file_id", "sendable"]
    )
    return batched_df.withColumns(batch_columns).drop("sendable")


def build_injection_requests(
    rows: DataFrame, prompts: Prompts, rows_per_request: int = BATCH_SIZE
) -> DataFrame:
    """Return the messages `inject_errors` would send, one per row. A batch's system message has a null `row_id`."""
    messages = INJECT.with_instruction(prompts.inject).messages(INJECT.row_request())
    is_user = F.col("role") == "user"
    return (
        assign_batches(rows.filter(has_request_fields()), rows_per_request)
        .select("*", F.inline(messages))
        .filter(is_user | (F.col("slot") == 0))
        .select(
            "file_id",
            "batch_no",
            F.when(is_user, F.col("slot") + 1).otherwise(0).alias("message_no"),
            "role",
            F.when(is_user, F.col("row_id")).alias("row_id"),
            "content",
        )
    )


def injection_yield(rows: DataFrame) -> DataFrame:
    """Count the blank, unchanged and changed translations after injection, per error type."""
    blank = is_blank(INJECTED_TEXT_COLUMN)
    return (
        rows.filter(F.isnotnull("target_err"))
        .groupBy("target_err")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(blank).alias("n_blank"),
            F.count_if(~blank & (strip(INJECTED_TEXT_COLUMN) == strip("mt_de"))).alias(
                "n_unchanged"
            ),
        )
        .withColumn(
            "n_changed", F.col("n_rows") - F.col("n_blank") - F.col("n_unchanged")
        )
        .withColumn("changed_share", F.col("n_changed") / F.col("n_rows"))
    )
