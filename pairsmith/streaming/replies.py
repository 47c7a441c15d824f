"""Incrementally update model results and health metrics from a call log with out-of-order and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.ratings import rating_columns, response_ratings
from pairsmith.functions.responses import assistant_texts, response_text
from pairsmith.functions.text import all_not_null
from pairsmith.operators.batching import BATCH_SIZE, align_outputs
from pairsmith.operators.call_log import (
    is_final_within_limit,
    get_first_final_calls,
    first_call,
    hourly_outcomes,
    successful_response,
)
from pairsmith.operators.injection import INJECTED_TEXT_COLUMN, build_injection_batches
from pairsmith.schemas import RATING_FIELDS
from pairsmith.sources.store import KeyedTable, Store
from pairsmith.streaming.runner import deduplicate_stream, run_stream
from pairsmith.tasks import BACKTRANSLATE, INJECT, JUDGE

_HOURLY_KEYS = ["hour_start", "task"]
_HOURLY_COUNTS = ("n_calls", "n_retries", "n_ok", "n_bad_request", "n_transient")


def injections_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table for `upsert_injections`. The earliest call takes precedence regardless of write order."""
    schema = "row_id bigint, attempt int, call_id bigint, mt_de_injected string"
    earliest_first = [F.bitwise_not("attempt"), F.bitwise_not("call_id")]
    return KeyedTable(
        Store(spark, location), schema, ["row_id"], precedence=earliest_first
    )


def upsert_injections(
    pairs_df: DataFrame,
    calls_df: DataFrame,
    location: str,
    rows_per_request: int = BATCH_SIZE,
    interval: str | None = None,
) -> DataFrame:
    """Upsert injection responses for the static `pairs_df`. Request batches are computed and stored once."""
    table = injections_table(calls_df.sparkSession, location)
    member_ids = F.transform(
        "members", lambda row: F.struct(row.row_id.alias("row_id"))
    ).alias("members")
    planned_batches_df = build_injection_batches(pairs_df, rows_per_request).select(
        "row_id", member_ids
    )
    request_batches_df = table.store.ensure("members", lambda: planned_batches_df)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        responses_df = request_batches_df.join(
            get_first_final_calls(batch_df, ["row_id"], ["response"]), "row_id"
        )
        texts = assistant_texts(successful_response())
        table.upsert(
            align_outputs(
                responses_df, texts, INJECTED_TEXT_COLUMN, "attempt", "call_id"
            )
        )

    final_calls_df = calls_df.filter(
        (F.col("task") == INJECT.name) & is_final_within_limit()
    )
    run_stream(
        final_calls_df.select("row_id", "attempt", "call_id", "outcome", "response"),
        table.store,
        upsert_batch,
        interval,
    )
    return table.read()


def annotations_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table for `upsert_annotations`."""
    return KeyedTable(
        Store(spark, location),
        f"row_id bigint, bt_en string, {RATING_FIELDS}",
        ["row_id"],
    )


def upsert_annotations(
    calls_df: DataFrame, location: str, interval: str | None = None
) -> DataFrame:
    """Upsert rows whose back-translation and judge requests have both succeeded.

    Streaming state tracks the earliest final call per row and task, so one response is buffered until the other arrives.
    If an earlier rejected call arrives late, the row is deleted from the table.
    """
    table = annotations_table(calls_df.sparkSession, location)
    is_backtranslate = F.col("task") == BACKTRANSLATE.name
    is_judge = F.col("task") == JUDGE.name
    annotations_df = (
        calls_df.filter((is_backtranslate | is_judge) & is_final_within_limit())
        .withColumn(
            "bt_en", F.when(is_backtranslate, response_text("response")["text"])
        )
        .withColumn("scores", F.when(is_judge, response_ratings("response")["scores"]))
        .groupBy("row_id")
        .agg(
            first_call(is_backtranslate, "bt_en").alias("translation"),
            first_call(is_judge, "scores").alias("rating"),
        )
        .filter(all_not_null("translation", "rating"))
        .withColumns(
            {
                "bt_en": F.col("translation.bt_en"),
                **rating_columns(F.col("rating.scores")),
            }
        )
    )
    has_failed = (F.col("translation.outcome") != "ok") | (
        F.col("rating.outcome") != "ok"
    )
    run_stream(
        annotations_df,
        table.store,
        lambda df, _: table.upsert(df, delete_where=has_failed),
        interval,
    )
    return table.read()


def failures_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table for `upsert_call_failures`. `batch_no` is the last micro-batch applied to each row."""
    count_fields = ", ".join(f"{name} bigint" for name in _HOURLY_COUNTS)
    schema = f"hour_start timestamp_ntz, task string, {count_fields}, batch_no bigint"
    return KeyedTable(Store(spark, location), schema, _HOURLY_KEYS)


def upsert_call_failures(
    calls_df: DataFrame, location: str, interval: str | None = None
) -> DataFrame:
    """Maintain call, retry and failure counts per hour and task."""
    table = failures_table(calls_df.sparkSession, location)

    def increment_counts(batch_df: DataFrame, batch_no: int) -> None:
        joined_df = (
            hourly_outcomes(batch_df)
            .alias("new")
            .join(table.read().alias("old"), _HOURLY_KEYS, "left")
        )
        pending_df = joined_df.filter(~F.col("old.batch_no").eqNullSafe(batch_no))
        totals = [
            (F.col(f"new.{name}") + F.zeroifnull(f"old.{name}")).alias(name)
            for name in _HOURLY_COUNTS
        ]
        table.upsert(
            pending_df.select(*_HOURLY_KEYS, *totals, F.lit(batch_no).alias("batch_no"))
        )

    deduplicated_df = deduplicate_stream(
        calls_df.select("call_id", "task", "started_at", "attempt", "outcome")
    )
    run_stream(deduplicated_df, table.store, increment_counts, interval)
    return table.read().drop("batch_no")
