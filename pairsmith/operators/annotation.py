"""Back-translation and model-based rating of translations on five scales.

Skipped rows get a null request and pass through. This keeps the query plan from branching, so a single
action calls the model once per row and task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.functions.ratings import rating_columns, reply_fault, reply_ratings
from pairsmith.functions.responses import response_text
from pairsmith.functions.text import all_not_null, is_missing
from pairsmith.inference.model import InferenceBackend
from pairsmith.schemas import RATINGS
from pairsmith.tasks import BACKTRANSLATE, JUDGE, Task


def _render_requests(rows: DataFrame, task: Task) -> DataFrame:
    return rows.filter(
        all_not_null(*task.shown) & F.lit(task.instruction is not None)
    ).select(
        "row_id",
        F.inline(task.messages(task.row_request())),
        F.lit(task.temperature).alias("temperature"),
        F.lit(task.max_output_tokens).alias("max_output_tokens"),
    )


def build_backtranslation_requests(rows: DataFrame, prompts: Prompts) -> DataFrame:
    """Return the messages and settings `back_translate` would send per row; empty if there is no instruction."""
    return _render_requests(rows, BACKTRANSLATE.with_instruction(prompts.backtranslate))


def build_judge_requests(rows: DataFrame, prompts: Prompts) -> DataFrame:
    """Return the messages and settings `judge_translations` would send per row; empty if there is no rubric."""
    return _render_requests(rows, JUDGE.with_instruction(prompts.judge))


def call_model_per_row(
    rows: DataFrame, model: InferenceBackend, task: Task, only: Column | bool = True
) -> DataFrame:
    """Send one request per row and add its `answer`. Skip rows that have a null input or do not match `only`."""
    return model.answer(
        rows.withColumn("request", F.when(F.lit(only), task.row_request())), task
    )


def back_translate(
    rows: DataFrame,
    model: InferenceBackend,
    prompts: Prompts = DEFAULT_PROMPTS,
    only: Column | bool = True,
) -> DataFrame:
    """Add `bt_en` ('' unless the call succeeded), `bt_call`, and a `status` of 'ok', 'failed' or 'skipped'."""
    responses_df = call_model_per_row(
        rows, model, BACKTRANSLATE.with_instruction(prompts.backtranslate), only
    )
    status = F.col("answer.status")
    output_columns = {
        "bt_en": response_text("answer.response")["text"],
        "status": F.when(status.isin("ok", "skipped"), status).otherwise("failed"),
        "bt_call": F.col("answer").dropFields("response"),
    }
    return responses_df.withColumns(output_columns).drop("answer")


def judge_translations(
    rows: DataFrame,
    model: InferenceBackend,
    prompts: Prompts = DEFAULT_PROMPTS,
    only: Column | bool = True,
) -> DataFrame:
    """Add the ratings, `judge_call`, and a `status` of 'rated', 'unparsed' or 'failed'.

    An unparseable response is not retried, since temperature 0 would give the same output. It is stored with its
    parse error in `bad_reply`.
    """
    responses_df = call_model_per_row(
        rows, model, JUDGE.with_instruction(prompts.judge), only
    )
    scores = F.col("_scores")
    succeeded = F.col("answer.status") == "ok"
    parse_status = F.when(scores.isNull(), "unparsed").otherwise("rated")
    output_columns = {
        **rating_columns(scores),
        "status": F.when(succeeded, parse_status).otherwise("failed"),
        "bad_reply": F.when(succeeded & scores.isNull(), reply_fault("_reply")),
        "judge_call": F.col("answer").dropFields("response"),
    }
    texts_df = responses_df.withColumn(
        "_reply", response_text("answer.response")["text"]
    )
    parsed_df = texts_df.withColumn("_scores", reply_ratings("_reply")["scores"])
    return parsed_df.withColumns(output_columns).drop("answer", "_reply", "_scores")


def annotate_dataset(
    rows: DataFrame, model: InferenceBackend, prompts: Prompts = DEFAULT_PROMPTS
) -> DataFrame:
    """Back-translate and then judge every row. If either step fails, `bt_en` is '' and the ratings are null."""
    translated_df = back_translate(rows, model, prompts, only=F.isnotnull("src_en"))
    judged_df = judge_translations(
        translated_df, model, prompts, only=F.col("status") == "ok"
    )
    return judged_df.withColumn(
        "bt_en", F.when(F.col("status") == "failed", "").otherwise(F.col("bt_en"))
    )


def needs_ratings() -> Column:
    """Return a predicate matching rows that have all judge inputs but no ratings."""
    return (
        all_not_null("src_en", "mt_de")
        & ~is_missing("bt_en")
        & F.coalesce(*RATINGS).isNull()
    )
