"""Report why model inference produced no result for a row.

`reason` is 'not_sent', the final status of a failed request, or the problem with an invalid response:
'wrong_count' or 'blank_text' for an injection, and 'unparsed' for a rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.operators.injection import INJECTED_TEXT_COLUMN
from pairsmith.tasks import BACKTRANSLATE, INJECT, JUDGE, Task

FAILURE_GROUP_COLUMNS = ("task", "reason", "last_error")


def _select_failures(
    df: DataFrame, task: Column, call: Column, invalid_reason: Column
) -> DataFrame:
    status = F.coalesce(call["status"], F.lit("skipped"))
    return df.select(
        task.alias("task"),
        "row_id",
        F.when(status == "skipped", "not_sent")
        .when(status == "ok", invalid_reason)
        .otherwise(status)
        .alias("reason"),
        call["call_id"].alias("call_id"),
        call["error"].alias("last_error"),
    )


def get_injection_failures(df: DataFrame, task: Task = INJECT) -> DataFrame:
    """Return `task`, `row_id`, `reason`, `call_id` and `last_error` for rows left blank by an injection or repair."""
    invalid_reason = F.when(F.col("call.is_aligned"), "blank_text").otherwise(
        "wrong_count"
    )
    return _select_failures(
        df.filter(F.col(INJECTED_TEXT_COLUMN) == ""),
        F.lit(task.name),
        F.col("call"),
        invalid_reason,
    )


def get_annotation_failures(df: DataFrame) -> DataFrame:
    """Return back-translation and judging failures, reporting the first step that failed for each row.

    The output has the same schema as `get_injection_failures`.
    """
    bt_call, judge_call = (
        F.col(name) if name in df.columns else F.lit(None)
        for name in ("bt_call", "judge_call")
    )
    reached_judge = (
        bt_call["status"] == "ok" if "bt_call" in df.columns else F.lit(True)
    )
    return _select_failures(
        df.filter(~F.col("status").isin("ok", "rated")),
        F.when(reached_judge, JUDGE.name).otherwise(BACKTRANSLATE.name),
        F.when(reached_judge, judge_call).otherwise(bt_call),
        F.lit("unparsed"),
    )


def unparsed_replies(df: DataFrame) -> DataFrame:
    """Return the texts, `reply`, `reason`, `n_values` and `bad_value` for judge responses that failed to parse."""
    return df.filter(F.col("status") == "unparsed").select(
        "row_id", *JUDGE.shown, "bad_reply.*"
    )
