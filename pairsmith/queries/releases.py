"""Queries that run multi-job pipelines."""

from pyspark.sql import DataFrame, SparkSession

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.inference import AttemptLog, LiveModel, ReplayModel
from pairsmith.inference.client import IMMEDIATE_RETRIES
from pairsmith.inference.stand_ins import LengthBasedAnnotator, UnreliableService
from pairsmith.plans import annotation, injection, releases
from pairsmith.queries.datasets import PUBLISH_SPLITS_SQL
from pairsmith.queries.sql_parts import (
    PARSED_CALLS,
    IS_BLOCKLISTED,
    RATINGS_FROM_SCORES,
    assign_batches_sql,
    align_outputs_sql,
    strip_sql,
)
from pairsmith.schemas import INJECTED_COLUMNS
from pairsmith.sources.scratch import scratch_path
from pairsmith.sources.tables import read_table, table_path


def chain_stage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run injection, repair, assembly and blocklist filtering as separate jobs and return their numbered records."""
    input_paths = (
        table_path(folder, name)
        for name in ("error_pairs", "clean_pairs", "eval_id_lines")
    )
    model = ReplayModel(read_table(spark, folder, "model_calls"))
    return releases.chain_stages(
        spark, *input_paths, scratch_path(spark, "stages"), model
    ).rows


CHAIN_STAGE_FILES_SQL = f"""
    WITH injected AS (
        SELECT e.*, coalesce(text, '') AS mt_de_injected
        FROM error_pairs e LEFT JOIN {align_outputs_sql("error_pairs", "inject")} USING (row_id)
    ), blanks AS (
        FROM injected WHERE mt_de_injected = ''
    ), repaired AS (
        SELECT i.* REPLACE (coalesce(text, i.mt_de_injected) AS mt_de_injected), (i.mt_de_injected = '')::INT AS turn
        FROM injected i LEFT JOIN {align_outputs_sql("blanks", "reinject")} USING (row_id)
    ), assembled AS (
        SELECT turn, row_id, rid, src_en, mt_de_injected AS mt_de, target_err FROM repaired
        UNION ALL SELECT 2, row_id, rid, src_en, mt_de, target_err FROM clean_pairs
    )
    SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY turn, row_id) AS record_no,
           {", ".join(f"nullif({name}, '') AS {name}" for name in INJECTED_COLUMNS)}
    FROM (SELECT 'injected' AS stage, * FROM injected
          UNION ALL BY NAME SELECT 'repaired' AS stage, * FROM repaired
          UNION ALL BY NAME SELECT 'assembled' AS stage, * FROM assembled
          UNION ALL BY NAME SELECT 'train' AS stage, * FROM assembled WHERE NOT {IS_BLOCKLISTED})"""


def build_release(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a release: build both splits and annotate the evaluation rows with live calls to a stub model."""
    input_paths = (
        table_path(folder, name)
        for name in ("injected_pairs", "clean_pairs", "eval_id_lines")
    )
    model = LiveModel(LengthBasedAnnotator, IMMEDIATE_RETRIES, needs_journal=False)
    prompts = Prompts.from_table(
        read_table(spark, folder, "prompt_texts"), DEFAULT_PROMPTS
    )
    return releases.build_release(
        spark, *input_paths, scratch_path(spark, "release"), model, prompts=prompts
    ).rows


_BACK_TRANSLATION = strip_sql("'EN: ' || mt_de")
BUILD_RELEASE_SQL = f"""
    WITH splits AS ({PUBLISH_SPLITS_SQL}), judged AS (
        SELECT 'judged' AS split, src_en, mt_de, target_err, length(src_en) AS s,
               if(length(mt_de) % 19 <> 0 AND s % 23 <> 0, {_BACK_TRANSLATION}, NULL) AS bt_en
        FROM splits WHERE splits.split = 'eval'
    )
    SELECT split AS part, rid, src_en, mt_de, bt_en, target_err AS label, {RATINGS_FROM_SCORES}
    FROM (FROM splits UNION ALL BY NAME
          SELECT *, [(1 + (s + i * length(bt_en)) % 5)::INT FOR i IN range(1, 6) IF s % 13 <> 0] AS scores
          FROM judged)"""


def failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Report the failure reason and last error for each row left blank by injection or unrated by annotation."""
    input_paths = (table_path(folder, name) for name in ("error_pairs", "judge_pairs"))
    model = ReplayModel(read_table(spark, folder, "model_calls"))
    return releases.explain_failures(
        spark, *input_paths, scratch_path(spark, "failures"), model
    ).rows


FAILURE_REASONS_SQL = f"""
    WITH closing AS (
        SELECT *, coalesce(outcome IN ('ok', 'bad_request'), false) AS decides
        FROM {PARSED_CALLS} WHERE attempt BETWEEN 1 AND 6
        QUALIFY 1 = row_number() OVER (PARTITION BY task, row_id ORDER BY
            if(decides, attempt, 7), if(decides, call_id, 0), attempt DESC, call_id DESC)
    ), requests AS (
        SELECT 'inject' AS task, row_id, first_id, slot, batch_size
        FROM error_pairs LEFT JOIN {assign_batches_sql("error_pairs")} USING (row_id)
        UNION ALL
        SELECT if(sent AND outcome = 'ok', 'judge', 'backtranslate'), row_id, if(sent, row_id, NULL), NULL, NULL
        FROM (SELECT row_id, src_en IS NOT NULL AND mt_de IS NOT NULL AS sent FROM judge_pairs)
        LEFT JOIN (FROM closing WHERE task = 'backtranslate') USING (row_id)
    )
    SELECT r.task, r.row_id,
           CASE WHEN first_id IS NULL THEN 'not_sent' WHEN call_id IS NULL THEN 'no_call'
                WHEN NOT decides THEN if(attempt = 6, 'exhausted', 'open') WHEN outcome <> 'ok' THEN outcome
                WHEN r.task = 'judge' THEN if(verdict = 'ok', NULL, 'unparsed')
                WHEN len(texts) <> batch_size THEN 'wrong_count' WHEN texts[slot + 1] = '' THEN 'blank_text'
           END AS reason,
           call_id, if(call_id IS NULL, NULL, nullif(coalesce(outcome, 'unknown'), 'ok')) AS last_error
    FROM requests r LEFT JOIN closing c ON c.task = r.task AND c.row_id = first_id WHERE reason IS NOT NULL"""


def log_model_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Run injection and annotation against a flaky stub service and return every logged attempt."""
    model = LiveModel(UnreliableService, IMMEDIATE_RETRIES, needs_journal=False)
    run_dir = scratch_path(spark, "logged-run")
    log = AttemptLog(spark, f"{run_dir}/calls")
    injection.inject(
        spark,
        table_path(folder, "error_pairs"),
        f"{run_dir}/injected",
        model,
        call_log=log.location,
    )
    annotation.annotate(
        spark,
        table_path(folder, "judge_pairs"),
        f"{run_dir}/judged",
        model,
        call_log=log.location,
    )
    calls_df = log.added_calls()
    return calls_df.select(
        "task",
        "row_id",
        "attempt",
        "file_id",
        "n_rows",
        "outcome",
        "error",
        "call_id",
        "request_key",
    )


# Covers all columns of `log_model_attempts` except the identifiers `call_id` and `request_key`.
LOGGED_ATTEMPTS_SQL = f"""
    WITH pairs AS (FROM judge_pairs WHERE src_en IS NOT NULL AND mt_de IS NOT NULL), requests AS (
        SELECT 'inject' AS task, row_id, file_id, batch_size::INT AS n_rows, length(mt_de) AS n
        FROM {assign_batches_sql("error_pairs")} WHERE slot = 0
        UNION ALL SELECT 'backtranslate', row_id, file_id, 1, length(mt_de) FROM pairs
        UNION ALL SELECT 'judge', row_id, file_id, 1, length(src_en) FROM pairs
        WHERE length(mt_de) % 31 <> 0 AND length(mt_de) % 19 <> 0
    )
    SELECT task, row_id, attempt::INT AS attempt, file_id, n_rows,
           CASE WHEN n % 31 = 0 THEN 'server_error' WHEN n % 5 = 0 AND attempt = 1 THEN 'rate_limit'
                WHEN n % 7 = 0 AND attempt <= 2 THEN 'timeout' WHEN n % 19 = 0 THEN 'bad_request' ELSE 'ok'
           END AS outcome,
           nullif(outcome, 'ok') || ' ' || attempt AS error
    FROM (SELECT *, unnest(generate_series(1, CASE WHEN n % 31 = 0 THEN 6 WHEN n % 7 = 0 THEN 3
                                                   WHEN n % 5 = 0 THEN 2 ELSE 1 END)) AS attempt
          FROM requests)"""
