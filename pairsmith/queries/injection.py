"""Queries that inject errors, repair blank outputs and resume interrupted runs."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.functions.responses import assistant_texts
from pairsmith.inference import LiveModel, ReplayModel
from pairsmith.inference.client import IMMEDIATE_RETRIES
from pairsmith.inference.stand_ins import TaggingInjector
from pairsmith.operators import batching, call_log, injection
from pairsmith.operators.columns import filter_blank
from pairsmith.operators.injection import INJECTED_TEXT_COLUMN
from pairsmith.plans import injection as jobs
from pairsmith.plans.job import RunStoppedError
from pairsmith.queries.sql_parts import (
    BLANK_INJECTIONS,
    HAS_REQUEST_FIELDS,
    assign_batches_sql,
    is_blank_sql,
    align_outputs_sql,
    strip_sql,
)
from pairsmith.schemas import INJECTED_COLUMNS
from pairsmith.sources.scratch import scratch_path
from pairsmith.sources.tables import read_table, table_path
from pairsmith.tasks import INJECT, REINJECT

# Default cutoff time at which the resume queries interrupt their first run.
FIRST_RUN_STOP = datetime(2025, 3, 12)


def _build_replay_model(
    spark: SparkSession, folder: str, until: datetime | None = None
) -> ReplayModel:
    return ReplayModel(read_table(spark, folder, "model_calls"), until)


def inject_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Add a corrupted version of each correct translation, requested in batches of five rows."""
    source = table_path(folder, "error_pairs")
    output = scratch_path(spark, "injected")
    return jobs.inject(
        spark, source, output, _build_replay_model(spark, folder)
    ).rows.select("row_id", *INJECTED_COLUMNS)


INJECT_ERRORS_SQL = f"""
    SELECT row_id, rid, src_en, mt_de, target_err, coalesce(text, '') AS mt_de_injected
    FROM error_pairs LEFT JOIN {align_outputs_sql("error_pairs", "inject")} USING (row_id)"""


def resume_injection(
    spark: SparkSession, folder: str, stop: datetime = FIRST_RUN_STOP
) -> DataFrame:
    """Interrupt injection at `stop`, resume it, and report which run completed each row."""
    source = table_path(folder, "error_pairs")
    output = scratch_path(spark, "injected")
    work_dir = scratch_path(spark, "work")
    with suppress(RunStoppedError):
        jobs.inject(
            spark, source, output, _build_replay_model(spark, folder, stop), work_dir
        )
    resumed_result = jobs.inject(
        spark, source, output, _build_replay_model(spark, folder), work_dir
    )
    return resumed_result.rows.select("row_id", INJECTED_TEXT_COLUMN, "call.run_no")


RESUME_INJECTION_SQL = f"""
    SELECT row_id, coalesce(text, '') AS mt_de_injected,
           CASE WHEN started_at < '{FIRST_RUN_STOP}' THEN 1 WHEN {HAS_REQUEST_FIELDS} THEN 2 END AS run_no
    FROM error_pairs LEFT JOIN {align_outputs_sql("error_pairs", "inject")} USING (row_id)"""


def inject_errors_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """Run injection and repair with one row per request, making live calls to a stub model."""
    model = LiveModel(TaggingInjector, IMMEDIATE_RETRIES, needs_journal=False)
    prompts = Prompts.from_table(
        read_table(spark, folder, "prompt_texts"), DEFAULT_PROMPTS
    )
    output = scratch_path(spark, "injected")
    work_dir = scratch_path(spark, "work")
    result = jobs.inject_and_repair(
        spark, table_path(folder, "error_pairs"), output, model, work_dir, prompts
    )
    return result.rows.select("row_id", *INJECTED_COLUMNS, "passes")


_TAGGED = strip_sql("mt_de || ' [' || target_err || ']'")
INJECT_ERRORS_PER_ROW_SQL = f"""
    SELECT row_id, rid, src_en, mt_de, target_err,
           if({HAS_REQUEST_FIELDS} AND length(mt_de) % 19 <> 0, {_TAGGED}, '') AS mt_de_injected,
           CASE WHEN NOT {HAS_REQUEST_FIELDS} THEN 0 WHEN length(mt_de) % 19 = 0 OR length(mt_de) % 11 < 3 THEN 2
                ELSE 1 END AS passes
    FROM error_pairs"""


def reinject_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Run one repair pass over the blank rows and return all injected rows."""
    source = table_path(folder, "injected_pairs")
    output = scratch_path(spark, "reinjected")
    return jobs.reinject(
        spark, source, output, _build_replay_model(spark, folder)
    ).rows.select("row_id", *INJECTED_COLUMNS)


REINJECT_ERRORS_SQL = f"""
    SELECT row_id, rid, src_en, mt_de, target_err,
           if({is_blank_sql(INJECTED_TEXT_COLUMN)}, coalesce(text, ''), mt_de_injected) AS mt_de_injected
    FROM injected_pairs LEFT JOIN {align_outputs_sql(BLANK_INJECTIONS, "reinject")} USING (row_id)"""


def reinject_until_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Run repair passes until they stop making progress, and report which pass filled each row."""
    source = table_path(folder, "injected_pairs")
    output = scratch_path(spark, "reinjected")
    work_dir = scratch_path(spark, "work")
    result = jobs.repair_until_filled(
        spark, source, output, _build_replay_model(spark, folder), work_dir
    )
    return result.rows.select("row_id", INJECTED_TEXT_COLUMN, "filled_in_pass")


def upsert_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the results of a repair pass into the stored table of injected rows and return the table."""
    source = table_path(folder, "injected_pairs")
    location = scratch_path(spark, "injected-table")
    result = jobs.repair_table(
        spark, source, location, _build_replay_model(spark, folder)
    )
    return result.rows.select(
        "row_id", "file_id", "rid", INJECTED_TEXT_COLUMN, "merge_state"
    )


UPSERT_REPAIRS_SQL = f"""
    SELECT row_id, file_id, rid, if(text <> '', text, mt_de_injected) AS mt_de_injected,
           CASE WHEN text <> '' THEN 'updated' WHEN {is_blank_sql(INJECTED_TEXT_COLUMN)} THEN 'still_blank'
                ELSE 'kept' END AS merge_state
    FROM injected_pairs LEFT JOIN {align_outputs_sql(BLANK_INJECTIONS, "reinject")} USING (row_id)"""


def merge_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the non-blank and retried rows, flagging those for which a repair request was made."""
    injected_df = read_table(spark, folder, "injected_pairs")
    retried_df = injection.inject_errors(
        filter_blank(injected_df, INJECTED_TEXT_COLUMN),
        _build_replay_model(spark, folder),
        task=REINJECT,
    )
    merged_df = injection.merge_repairs(injected_df, retried_df)
    return merged_df.select(
        "row_id", INJECTED_TEXT_COLUMN, F.isnotnull("call").alias("retried")
    )


MERGE_REPAIRS_SQL = f"""
    SELECT row_id, mt_de_injected, false AS retried FROM injected_pairs WHERE NOT {is_blank_sql(INJECTED_TEXT_COLUMN)}
    UNION ALL SELECT row_id, coalesce(text, ''), text IS NOT NULL
    FROM {BLANK_INJECTIONS} LEFT JOIN {align_outputs_sql(BLANK_INJECTIONS, "reinject")} USING (row_id)"""


def align_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Match each submitted row to its response text by batch position, and include the call ID."""
    calls_df = read_table(spark, folder, "model_calls").filter(
        F.col("task") == INJECT.name
    )
    batches_df = injection.build_injection_batches(
        read_table(spark, folder, "error_pairs")
    )
    responses_df = batches_df.join(
        call_log.get_first_final_calls(calls_df, ["row_id"], ["response"]),
        "row_id",
        "left",
    )
    aligned_df = batching.align_outputs(
        responses_df,
        assistant_texts(call_log.successful_response()),
        INJECTED_TEXT_COLUMN,
        "call_id",
    )
    return aligned_df.select("row_id", INJECTED_TEXT_COLUMN, "call_id")


ALIGN_OUTPUTS_SQL = f"SELECT row_id, text AS mt_de_injected, call_id FROM {align_outputs_sql('error_pairs', 'inject')}"


def repair_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the blank rows with their batch assignments for a repair pass."""
    return injection.repair_worklist(read_table(spark, folder, "injected_pairs"))


REPAIR_WORKLIST_SQL = f"""
    SELECT row_id, file_id,
           CASE WHEN mt_de_injected IS NULL THEN 'null' WHEN mt_de_injected = '' THEN 'empty'
                ELSE 'white_space' END AS blank_kind,
           batch_no, slot
    FROM {BLANK_INJECTIONS}
    LEFT JOIN (SELECT row_id, batch_no, slot FROM {assign_batches_sql(BLANK_INJECTIONS)}) USING (row_id)"""


def injection_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the chat messages for every injection request."""
    prompts = Prompts.from_table(read_table(spark, folder, "prompt_texts"))
    return injection.build_injection_requests(
        read_table(spark, folder, "error_pairs"), prompts
    )


INJECTION_REQUESTS_SQL = f"""
    WITH placed AS {assign_batches_sql("error_pairs")}
    SELECT file_id, batch_no, slot + 1 AS message_no, 'user' AS role, row_id,
           concat_ws(chr(10), 'Source (EN): ' || src_en, 'German (DE): ' || mt_de,
                     'Inject error type: ' || target_err) AS content
    FROM placed
    UNION ALL SELECT file_id, batch_no, 0, 'system', NULL,
                     (SELECT instruction FROM prompt_texts WHERE task = 'inject')
    FROM placed WHERE slot = 0"""


def injection_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of translations the model changed, per error type."""
    return injection.injection_yield(read_table(spark, folder, "injected_pairs"))


INJECTION_YIELD_SQL = f"""
    SELECT target_err, count(*) AS n_rows, count(*) FILTER (kind = 'blank') AS n_blank,
           count(*) FILTER (kind = 'unchanged') AS n_unchanged, count(*) FILTER (kind = 'changed') AS n_changed,
           n_changed / n_rows AS changed_share
    FROM (SELECT target_err, CASE WHEN {is_blank_sql(INJECTED_TEXT_COLUMN)} THEN 'blank'
                                  WHEN {strip_sql(INJECTED_TEXT_COLUMN)} = {strip_sql("mt_de")} THEN 'unchanged'
                                  ELSE 'changed' END AS kind
          FROM injected_pairs WHERE target_err IS NOT NULL)
    GROUP BY target_err"""
