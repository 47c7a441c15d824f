"""Queries for back-translating and rating translations."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.prompts import Prompts
from pairsmith.inference import LiveModel, ReplayModel
from pairsmith.inference.client import IMMEDIATE_RETRIES
from pairsmith.inference.stand_ins import FlakyTranslator
from pairsmith.operators import annotation
from pairsmith.plans import annotation as jobs
from pairsmith.plans.job import RunStoppedError
from pairsmith.queries.injection import FIRST_RUN_STOP
from pairsmith.queries.sql_parts import RATINGS_FROM_SCORES, first_final_calls_sql
from pairsmith.schemas import JUDGED_COLUMNS, RATINGS
from pairsmith.sources.scratch import scratch_path
from pairsmith.sources.tables import read_table, table_path
from pairsmith.tasks import BACKTRANSLATE, MAX_ATTEMPTS

_ANNOTATED = f"""(
    SELECT p.*, p.src_en IS NOT NULL AND p.mt_de IS NOT NULL AS sent,
           b.outcome AS bt_outcome, b.started_at AS bt_started, j.started_at AS judge_started,
           if(sent AND b.outcome = 'ok' AND j.outcome = 'ok', b.reply, '') AS bt_en,
           if(sent AND b.outcome = 'ok', j.scores, NULL) AS scores
    FROM judge_pairs p
    LEFT JOIN {first_final_calls_sql("backtranslate")} b USING (row_id)
    LEFT JOIN {first_final_calls_sql("judge")} j USING (row_id))"""


def _build_replay_model(
    spark: SparkSession, folder: str, until: datetime | None = None
) -> ReplayModel:
    return ReplayModel(read_table(spark, folder, "model_calls"), until)


def _judged_path(spark: SparkSession) -> str:
    """Return an output path nested in a scratch folder, so that the table's sidecar files are stored there too."""
    return f"{scratch_path(spark, 'annotation')}/judged"


def annotate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row with its back-translation and five ratings."""
    source = table_path(folder, "judge_pairs")
    output = _judged_path(spark)
    return jobs.annotate(
        spark, source, output, _build_replay_model(spark, folder)
    ).rows.select("row_id", *JUDGED_COLUMNS)


ANNOTATE_DATASET_SQL = f"SELECT row_id, src_en, mt_de, bt_en, label, {RATINGS_FROM_SCORES} FROM {_ANNOTATED}"


def unparsed_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unparseable judge responses and failure reasons that an annotation run stores for review."""
    output = _judged_path(spark)
    jobs.annotate(
        spark,
        table_path(folder, "judge_pairs"),
        output,
        _build_replay_model(spark, folder),
    )
    return jobs.read_unparsed(spark, output)


UNPARSED_REPLIES_SQL = f"""
    SELECT row_id, src_en, mt_de, b.reply AS bt_en, j.reply, j.verdict AS reason,
           if(j.verdict = 'empty', 0, len(j.tokens))::INT AS n_values,
           CASE j.verdict WHEN 'not_integer' THEN [t FOR t IN j.tokens IF t NOT SIMILAR TO '[+-]?[0-9]+'][1]
                WHEN 'out_of_range' THEN [t FOR t IN j.tokens IF coalesce(try_cast(t AS INT), 0) NOT BETWEEN 1 AND 5][1]
           END AS bad_value
    FROM judge_pairs JOIN {first_final_calls_sql("backtranslate")} b USING (row_id) JOIN {first_final_calls_sql("judge")} j USING (row_id)
    WHERE src_en IS NOT NULL AND mt_de IS NOT NULL AND b.outcome = 'ok' AND j.outcome = 'ok' AND j.verdict <> 'ok'"""


def resume_annotation(
    spark: SparkSession, folder: str, stop: datetime = FIRST_RUN_STOP
) -> DataFrame:
    """Interrupt annotation at `stop`, resume it, and return each row with the step at which it resumed."""
    source = table_path(folder, "judge_pairs")
    output = _judged_path(spark)
    work = scratch_path(spark, "work")
    with suppress(RunStoppedError):
        jobs.annotate(
            spark, source, output, _build_replay_model(spark, folder, stop), work
        )
    resumed_run = jobs.annotate(
        spark, source, output, _build_replay_model(spark, folder), work
    )
    run_no = resumed_run.report["run_no"]
    resumed_at = (
        F.when(F.col("bt_call.run_no") == run_no, "backtranslate")
        .when(F.col("judge_call.run_no") == run_no, "judge")
        .otherwise("none")
    )
    return resumed_run.rows.select(
        "row_id", "bt_en", *RATINGS, resumed_at.alias("resumed_at")
    )


RESUME_ANNOTATION_SQL = f"""
    SELECT row_id, bt_en, {RATINGS_FROM_SCORES},
           CASE WHEN NOT sent THEN 'none'
                WHEN (bt_started < '{FIRST_RUN_STOP}') IS NOT TRUE THEN 'backtranslate'
                WHEN bt_outcome = 'ok' AND (judge_started < '{FIRST_RUN_STOP}') IS NOT TRUE THEN 'judge'
                ELSE 'none' END AS resumed_at
    FROM {_ANNOTATED}"""


def recover_annotation(spark: SparkSession, folder: str) -> DataFrame:
    """Run annotation, then retry the failed requests in a second run with up to six more attempts each."""
    source = table_path(folder, "judge_pairs")
    calls = read_table(spark, folder, "model_calls")
    output = _judged_path(spark)
    work = scratch_path(spark, "work")
    jobs.annotate(spark, source, output, ReplayModel(calls), work)
    retry_run = jobs.annotate(
        spark,
        source,
        output,
        ReplayModel(calls, max_attempts=2 * MAX_ATTEMPTS),
        work,
        resend=True,
    )
    bt_sent, judge_sent = (
        F.col(f"{step}_call.run_no").eqNullSafe(retry_run.report["run_no"])
        for step in ("bt", "judge")
    )
    resent_step = (
        F.when(bt_sent, "backtranslate").when(judge_sent, "judge").otherwise("none")
    )
    n_requests = bt_sent.cast("int") + judge_sent.cast("int")
    return retry_run.rows.select(
        "row_id",
        "bt_en",
        *RATINGS,
        resent_step.alias("resent"),
        n_requests.alias("n_requests"),
    )


RECOVER_ANNOTATION_SQL = f"""
    SELECT row_id, bt_en, {RATINGS_FROM_SCORES}, resent,
           CASE resent WHEN 'none' THEN 0 WHEN 'judge' THEN 1 ELSE if(translated, 2, 1) END AS n_requests
    FROM (SELECT row_id, p.src_en IS NOT NULL AND p.mt_de IS NOT NULL AS sent, sent AND b.outcome = 'ok' AS translated,
                 if(translated AND j.outcome = 'ok', b.reply, '') AS bt_en, if(translated, j.scores, NULL) AS scores,
                 CASE WHEN sent AND coalesce(b.attempt, 7) > 6 THEN 'backtranslate'
                      WHEN translated AND coalesce(j.attempt, 7) > 6 THEN 'judge' ELSE 'none' END AS resent
          FROM judge_pairs p
          LEFT JOIN {first_final_calls_sql("backtranslate", 12)} b USING (row_id)
          LEFT JOIN {first_final_calls_sql("judge", 12)} j USING (row_id))"""


def back_translate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the English back-translation of each German translation."""
    source = table_path(folder, "judge_pairs")
    output = scratch_path(spark, "back-translated")
    result = jobs.back_translate(
        spark, source, output, _build_replay_model(spark, folder)
    )
    return result.rows.select("row_id", "mt_de", "bt_en", "status")


BACK_TRANSLATE_SQL = f"""
    SELECT row_id, mt_de, if(mt_de IS NOT NULL AND outcome = 'ok', reply, '') AS bt_en,
           CASE WHEN mt_de IS NULL THEN 'skipped' WHEN outcome = 'ok' THEN 'ok' ELSE 'failed' END AS status
    FROM judge_pairs LEFT JOIN {first_final_calls_sql("backtranslate")} USING (row_id)"""


def judge_translations(spark: SparkSession, folder: str) -> DataFrame:
    """Rate the rows that have a back-translation but no ratings yet."""
    source = table_path(folder, "rated_pairs")
    output = _judged_path(spark)
    return jobs.judge(
        spark, source, output, _build_replay_model(spark, folder)
    ).rows.select("row_id", "status", *RATINGS)


JUDGE_TRANSLATIONS_SQL = f"""
    SELECT row_id, CASE WHEN verdict = 'ok' THEN 'rated' WHEN outcome = 'ok' THEN 'unparsed'
                        ELSE 'failed' END AS status,
           {RATINGS_FROM_SCORES}
    FROM (SELECT row_id FROM rated_pairs
          WHERE coalesce({", ".join(RATINGS)}) IS NULL
            AND src_en IS NOT NULL AND mt_de IS NOT NULL AND bt_en <> '')
    LEFT JOIN {first_final_calls_sql("judge")} USING (row_id)"""


def model_map(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate distributed inference by sending each German text to a stub model that fails intermittently."""
    model = LiveModel(FlakyTranslator, IMMEDIATE_RETRIES)
    responses = annotation.call_model_per_row(
        read_table(spark, folder, "judge_pairs"), model, BACKTRANSLATE
    )
    reply = F.col("answer.response").alias("reply")
    return responses.select(
        "row_id", "answer.status", "answer.attempts", reply, "answer.request_key"
    )


def backtranslation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the back-translation request for each row."""
    prompts = Prompts.from_table(read_table(spark, folder, "prompt_texts"))
    return annotation.build_backtranslation_requests(
        read_table(spark, folder, "judge_pairs"), prompts
    )


BACKTRANSLATION_REQUESTS_SQL = """
    SELECT row_id, 'user' AS role,
           (SELECT instruction FROM prompt_texts WHERE task = 'backtranslate')
               || chr(10) || chr(10) || 'DE: ' || mt_de AS content,
           0.2::DOUBLE AS temperature, 200 AS max_output_tokens
    FROM judge_pairs WHERE content IS NOT NULL"""


def judge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rating request for each row."""
    prompts = Prompts.from_table(read_table(spark, folder, "prompt_texts"))
    return annotation.build_judge_requests(
        read_table(spark, folder, "rated_pairs"), prompts
    )


JUDGE_REQUESTS_SQL = """
    SELECT row_id, 'user' AS role,
           'Source (src_en): ' || src_en || chr(10) || 'Translation (mt_de): ' || mt_de || chr(10)
               || 'Back-translation (bt_en): ' || bt_en || chr(10) || chr(10)
               || (SELECT instruction FROM prompt_texts WHERE task = 'judge') AS content,
           0::DOUBLE AS temperature, 20 AS max_output_tokens
    FROM rated_pairs WHERE content IS NOT NULL"""
