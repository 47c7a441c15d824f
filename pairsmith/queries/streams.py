"""Streaming queries. Each resumes from `location`, or starts in a new scratch directory if none is given."""

from pyspark.sql import DataFrame, SparkSession

from pairsmith.operators.blocking import listed_ids
from pairsmith.queries.sql_parts import (
    ASSEMBLED_DATASET,
    IS_BLOCKLISTED,
    RATINGS_FROM_SCORES,
    first_final_calls_sql,
    align_outputs_sql,
)
from pairsmith.sources.scratch import scratch_path
from pairsmith.sources.tables import read_table, table_path
from pairsmith.streaming import crawl, datasets, replies
from pairsmith.streaming.runner import read_stream


def _read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(folder, name), name)


def stream_train_set(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming error-injected and clean rows to the training set."""
    input_streams = _read_table_stream(
        spark, folder, "injected_pairs"
    ), _read_table_stream(spark, folder, "clean_pairs")
    eval_ids_df = listed_ids(read_table(spark, folder, "eval_id_lines"))
    location = location or scratch_path(spark, "train-set")
    return datasets.append_train_rows(
        *input_streams, eval_ids_df, location, interval=interval
    )


STREAM_TRAIN_SET_SQL = f"SELECT * FROM {ASSEMBLED_DATASET} WHERE NOT {IS_BLOCKLISTED}"


def stream_blocklist_deletes(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Delete rows that match incoming evaluation IDs from a stored training set."""
    train_df = read_table(spark, folder, "labelled_pairs")
    id_lines_stream = _read_table_stream(spark, folder, "eval_id_lines")
    location = location or scratch_path(spark, "train-table")
    return datasets.delete_blocklisted_rows(
        train_df, id_lines_stream, location, interval=interval
    ).drop("file_id")


STREAM_BLOCKLIST_DELETES_SQL = (
    f"SELECT * EXCLUDE file_id FROM labelled_pairs WHERE NOT {IS_BLOCKLISTED}"
)


def stream_dataset_audit(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain per-file counts of rows, labels and missing values as dataset rows arrive."""
    location = location or scratch_path(spark, "audit")
    return datasets.upsert_audit_counts(
        _read_table_stream(spark, folder, "labelled_pairs"), location, interval=interval
    )


STREAM_DATASET_AUDIT_SQL = """
    SELECT file_id, 'rows' AS metric, '' AS item, count(*) AS n FROM labelled_pairs GROUP BY ALL
    UNION ALL SELECT file_id, 'label', target_err, count(*) FROM labelled_pairs WHERE target_err <> '' GROUP BY ALL
    UNION ALL SELECT file_id, 'missing', name, count(*)
    FROM labelled_pairs UNPIVOT INCLUDE NULLS (value FOR name IN (rid, src_en, mt_de, target_err))
    WHERE coalesce(value, '') = '' GROUP BY ALL"""


def stream_page_bodies(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest paragraph text for each URL as fetches arrive."""
    location = location or scratch_path(spark, "bodies")
    return crawl.upsert_page_bodies(
        _read_table_stream(spark, folder, "crawl_pages"), location, interval=interval
    )


def stream_injection_replies(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join incoming injection replies to their source rows and upsert the results."""
    pairs_df = read_table(spark, folder, "error_pairs")
    calls_stream = _read_table_stream(spark, folder, "model_calls")
    location = location or scratch_path(spark, "injections")
    return replies.upsert_injections(
        pairs_df, calls_stream, location, interval=interval
    ).drop("attempt")


STREAM_INJECTION_REPLIES_SQL = f"""
    SELECT row_id, call_id, text AS mt_de_injected
    FROM {align_outputs_sql("error_pairs", "inject")} WHERE call_id IS NOT NULL"""


def stream_annotations(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the completed annotations as back-translations and judge replies arrive."""
    location = location or scratch_path(spark, "annotations")
    return replies.upsert_annotations(
        _read_table_stream(spark, folder, "model_calls"), location, interval=interval
    )


STREAM_ANNOTATIONS_SQL = f"""
    SELECT row_id, bt_en, {RATINGS_FROM_SCORES}
    FROM (SELECT row_id, reply AS bt_en FROM {first_final_calls_sql("backtranslate")} WHERE outcome = 'ok')
    JOIN (SELECT row_id, scores FROM {first_final_calls_sql("judge")} WHERE outcome = 'ok') USING (row_id)"""


def stream_call_failures(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain retry and failure counts per hour and task as calls are logged."""
    location = location or scratch_path(spark, "failures")
    return replies.upsert_call_failures(
        _read_table_stream(spark, folder, "model_calls"), location, interval=interval
    )


STREAM_CALL_FAILURES_SQL = """
    SELECT date_trunc('hour', started_at) AS hour_start, task, count(*) AS n_calls,
           count(*) FILTER (attempt > 1) AS n_retries, count(*) FILTER (outcome = 'ok') AS n_ok,
           count(*) FILTER (outcome = 'bad_request') AS n_bad_request,
           n_calls - n_ok - n_bad_request AS n_transient
    FROM (SELECT DISTINCT * FROM model_calls) GROUP BY hour_start, task"""
