"""Reports on the model service's call log, which has one row per attempt.

The log may deliver a call twice. Duplicates are identical in every column, so each report deduplicates
only after projecting the few values it needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.functions.once import with_pushdown_barrier
from pairsmith.functions.ratings import rating_columns, response_ratings
from pairsmith.functions.responses import assistant_texts, response_text
from pairsmith.operators.skew import lookup_join
from pairsmith.tasks import (
    BACKTRANSLATE,
    INITIAL_BACKOFF_SECONDS,
    INJECT,
    JUDGE,
    MAX_ATTEMPTS,
    REINJECT,
    TASKS,
    Task,
)

CALL_METRICS = ("latency_ms", "input_tokens", "output_tokens")


def is_final() -> Column:
    """Return a predicate matching final outcomes, which are not retried."""
    return F.col("outcome").isin("ok", "bad_request")


def is_final_within_limit() -> Column:
    """Return a predicate matching final outcomes within the attempt limit. All others, even null, are transient."""
    return is_final() & F.col("attempt").between(1, MAX_ATTEMPTS)


def first_call(condition: Column, *columns: str) -> Column:
    """Aggregate to the `attempt`, `call_id`, `outcome` and `columns` of the first call matching `condition`."""
    return F.min(F.when(condition, F.struct("attempt", "call_id", "outcome", *columns)))


def get_first_final_calls(
    calls_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's first final call within the attempt limit, if any, ordered by `attempt` and `call_id`."""
    first_final = first_call(F.lit(True), *columns).alias("first")
    return (
        calls_df.filter(is_final_within_limit())
        .groupBy(*keys)
        .agg(first_final)
        .select(*keys, "first.*")
    )


def get_final_or_last_calls(
    calls_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each key's first call with a final outcome, falling back to its last call."""
    last_call = F.max(
        F.when(
            ~is_final().eqNullSafe(True),
            F.struct("attempt", "call_id", "outcome", *columns),
        )
    )
    selected_call = F.coalesce(first_call(is_final(), *columns), last_call).alias(
        "closing"
    )
    return calls_df.groupBy(*keys).agg(selected_call).select(*keys, "closing.*")


def successful_response() -> Column:
    """Return a call's response, or null if the call failed."""
    return F.when(F.col("outcome") == "ok", F.col("response"))


def _filter_successful_calls(calls_df: DataFrame, *tasks: Task) -> DataFrame:
    return calls_df.filter(
        F.col("task").isin([task.name for task in tasks]) & (F.col("outcome") == "ok")
    )


def extract_injection_texts(calls_df: DataFrame) -> DataFrame:
    """Extract the assistant texts from each successful injection call, with a 1-based `text_no`."""
    exploded_texts = F.posexplode(assistant_texts("response")).alias("position", "text")
    texts_df = _filter_successful_calls(calls_df, INJECT, REINJECT).select(
        "call_id", exploded_texts
    )
    return texts_df.select(
        "call_id", (F.col("position") + 1).alias("text_no"), "text"
    ).distinct()


def extract_annotation_texts(calls_df: DataFrame) -> DataFrame:
    """Extract the text of each successful back-translation or judge call, with its source in `taken_from`."""
    responses_df = _filter_successful_calls(calls_df, BACKTRANSLATE, JUDGE).select(
        "call_id", response_text("response").alias("reply")
    )
    return responses_df.select("call_id", "reply.*").distinct()


def parse_judge_responses(calls_df: DataFrame) -> DataFrame:
    """Parse the ratings from each successful judge call. If there are none, `verdict` gives the reason."""
    parsed_df = _filter_successful_calls(calls_df, JUDGE).select(
        "call_id", response_ratings("response").alias("parsed")
    )
    ratings_df = parsed_df.select("call_id", "parsed.*").withColumns(
        rating_columns(F.col("scores"))
    )
    return ratings_df.drop("scores").distinct()


def get_valid_judgements(calls_df: DataFrame) -> DataFrame:
    """Return the `row_id` and five ratings of each judge request whose first final call has valid ratings."""
    final_calls_df = calls_df.filter(
        (F.col("task") == JUDGE.name) & is_final_within_limit()
    )
    parsed_df = final_calls_df.withColumn(
        "scores", response_ratings(successful_response())["scores"]
    )
    valid_df = get_first_final_calls(
        parsed_df, ["row_id", "request_key"], ["scores"]
    ).filter(F.isnotnull("scores"))
    return (
        valid_df.select("row_id", "scores")
        .withColumns(rating_columns(F.col("scores")))
        .drop("scores")
    )


def batch_reply_mismatches(calls_df: DataFrame) -> DataFrame:
    """Find injection responses that have too few or too many texts to align with their input rows."""
    n_texts = with_pushdown_barrier(F.size(assistant_texts("response")))
    count_diff = F.col("n_texts") - F.col("n_rows")
    return (
        _filter_successful_calls(calls_df, INJECT, REINJECT)
        .select(
            "call_id", "task", "file_id", "row_id", "n_rows", n_texts.alias("n_texts")
        )
        .filter(count_diff != 0)
        .distinct()
        .withColumn("rows_unanswered", F.greatest(-count_diff, F.lit(0)))
        .withColumn("texts_unused", F.greatest(count_diff, F.lit(0)))
    )


def request_outcomes(calls_df: DataFrame) -> DataFrame:
    """Report each request's status: its first final outcome, 'exhausted' if it ran out of attempts, or 'open'."""
    requests_df = (
        calls_df.select(
            "call_id", "request_key", "task", "attempt", "outcome", "started_at"
        )
        .distinct()
        .groupBy("request_key")
        .agg(
            F.min_by("task", "call_id").alias("task"),
            first_call(is_final_within_limit()).alias("deciding"),
            F.max("attempt").alias("last_attempt"),
            F.count("*").alias("n_calls"),
            F.min("started_at").alias("first_started_at"),
        )
    )
    fallback_status = F.when(
        F.col("last_attempt") >= MAX_ATTEMPTS, "exhausted"
    ).otherwise("open")
    return requests_df.select(
        "request_key",
        "task",
        F.coalesce("deciding.outcome", fallback_status).alias("status"),
        F.col("deciding.call_id").alias("deciding_call_id"),
        F.coalesce(
            "deciding.attempt", F.least("last_attempt", F.lit(MAX_ATTEMPTS))
        ).alias("attempts"),
        "n_calls",
        "first_started_at",
    )


def _find_calls_after_final(calls_df: DataFrame) -> DataFrame:
    """Find calls made after their request's first final outcome. Few requests have any, so the join is small."""
    sort_key = F.struct("attempt", "call_id")
    violating_requests_df = (
        calls_df.groupBy("request_key")
        .agg(
            F.min(F.when(is_final(), sort_key)).alias("first_final"),
            F.max(sort_key).alias("last"),
        )
        .filter(F.col("last") > F.col("first_final"))
        .drop("last")
    )
    joined_df = lookup_join(
        calls_df, violating_requests_df, ["request_key"], "inner", identity=["call_id"]
    )
    return joined_df.filter(sort_key > F.col("first_final"))


def _find_backoff_violations(calls_df: DataFrame) -> DataFrame:
    """Find retries that started before the backoff elapsed. Only the first call of each attempt is checked.

    Calls are first aggregated to one row per attempt, so a request's window has at most six rows.
    """
    latency = F.coalesce("latency_ms", F.lit(0))
    attempts_df = (
        calls_df.filter(F.col("attempt").between(1, MAX_ATTEMPTS))
        .groupBy("request_key", "attempt")
        .agg(
            F.min("call_id").alias("call_id"),
            F.min_by("started_at", "call_id").alias("started_at"),
            F.max_by(
                F.timestamp_add("MILLISECOND", latency, "started_at"), "call_id"
            ).alias("ended_at"),
        )
    )
    previous = F.lag(F.struct("attempt", "ended_at")).over(
        Window.partitionBy("request_key").orderBy("attempt")
    )
    backoff_ms = (F.pow(2, F.col("attempt") - 2) * INITIAL_BACKOFF_SECONDS * 1000).cast(
        "int"
    )
    return attempts_df.withColumn("previous", previous).filter(
        (F.col("previous.attempt") == F.col("attempt") - 1)
        & (
            F.col("started_at")
            < F.timestamp_add("MILLISECOND", backoff_ms, "previous.ended_at")
        )
    )


def find_retry_violations(calls_df: DataFrame) -> DataFrame:
    """Return one row per call and retry policy violation: 'too_many', 'after_final' or 'too_soon'."""

    def tag_violation(name: str, violations_df: DataFrame) -> DataFrame:
        return violations_df.select(
            "call_id", F.lit(name).alias("breach"), "request_key", "attempt"
        )

    return (
        tag_violation("too_many", calls_df.filter(F.col("attempt") > MAX_ATTEMPTS))
        .unionByName(tag_violation("after_final", _find_calls_after_final(calls_df)))
        .distinct()
        .unionByName(tag_violation("too_soon", _find_backoff_violations(calls_df)))
    )


def usage_by_file(calls_df: DataFrame) -> DataFrame:
    """Count requests, calls, failures, tokens and responses truncated at the token limit, per file and task."""
    token_limits = F.create_map(
        *(F.lit(item) for task in TASKS for item in (task.name, task.max_output_tokens))
    )
    succeeded = F.col("outcome").eqNullSafe("ok").alias("ok")
    at_limit = F.col("ok") & (
        F.col("output_tokens") >= F.try_element_at(token_limits, "task")
    )
    return (
        calls_df.select(
            "call_id",
            "file_id",
            "task",
            "request_key",
            succeeded,
            "input_tokens",
            "output_tokens",
        )
        .distinct()
        .groupBy("file_id", "task")
        .agg(
            F.count_distinct("request_key").alias("n_requests"),
            F.count("*").alias("n_calls"),
            F.count_if(~F.col("ok")).alias("n_failed"),
            F.sum(F.zeroifnull("input_tokens")).alias("input_tokens"),
            F.sum(F.zeroifnull("output_tokens")).alias("output_tokens"),
            F.count_if(at_limit).alias("n_at_limit"),
        )
    )


def call_quantiles(
    calls_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate latency and token percentiles of successful calls per task, with rank error up to 1/`accuracy`."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        calls_df.filter(F.col("outcome") == "ok")
        .select("call_id", "task", *CALL_METRICS)
        .distinct()
        .unpivot("task", list(CALL_METRICS), "measure", "value")
        .filter(F.isnotnull("value"))
        .groupBy("task", "measure")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile", "estimate"))
        .select("task", "measure", "percentile", "n_values", "estimate")
    )


def hourly_outcomes(calls_df: DataFrame) -> DataFrame:
    """Count calls, retries and outcomes per task and clock hour. The input must already be deduplicated."""
    # Avoid `date_trunc`: it converts through the session time zone, shifting timestamps in the DST gap.
    hour_start = F.timestamp_add(
        "HOUR", F.hour("started_at"), F.to_date("started_at").cast("timestamp_ntz")
    )
    return calls_df.groupBy(hour_start.alias("hour_start"), "task").agg(
        F.count("*").alias("n_calls"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") == "bad_request").alias("n_bad_request"),
        F.count_if(~is_final().eqNullSafe(True)).alias("n_transient"),
    )
