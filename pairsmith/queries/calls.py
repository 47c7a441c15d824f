"""Reports on the model service's call log."""

from pyspark.sql import DataFrame, SparkSession

from pairsmith.operators import call_log, rating_reports
from pairsmith.queries.sql_parts import PARSED_CALLS, RATINGS_FROM_SCORES
from pairsmith.schemas import RATINGS
from pairsmith.sources.tables import read_table

_INJECTION_REPLIES = (
    f"(FROM {PARSED_CALLS} WHERE task IN ('inject', 'reinject') AND outcome = 'ok')"
)


def assistant_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the assistant texts from each logged injection response, in order."""
    return call_log.extract_injection_texts(read_table(spark, folder, "model_calls"))


ASSISTANT_TEXTS_SQL = f"""
    SELECT call_id, generate_subscripts(texts, 1)::INT AS text_no, unnest(texts) AS text
    FROM {_INJECTION_REPLIES}"""


def response_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each logged back-translation or judge response as a single string."""
    return call_log.extract_annotation_texts(read_table(spark, folder, "model_calls"))


RESPONSE_TEXT_SQL = f"""
    SELECT call_id, taken_from, reply AS text
    FROM {PARSED_CALLS} WHERE task IN ('backtranslate', 'judge') AND outcome = 'ok'"""


def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each judge response into five ratings or a rejection reason."""
    return call_log.parse_judge_responses(read_table(spark, folder, "model_calls"))


PARSE_RATINGS_SQL = f"""
    SELECT call_id, verdict, {RATINGS_FROM_SCORES} FROM {PARSED_CALLS} WHERE task = 'judge' AND outcome = 'ok'"""


def annotation_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure judge agreement per rating scale, using rows that were judged more than once."""
    return rating_reports.inter_rater_agreement(
        call_log.get_valid_judgements(read_table(spark, folder, "model_calls"))
    )


ANNOTATION_AGREEMENT_SQL = f"""
    WITH judged AS (
        FROM {PARSED_CALLS} WHERE task = 'judge' AND attempt BETWEEN 1 AND 6 AND outcome IN ('ok', 'bad_request')
        QUALIFY row_number() OVER (PARTITION BY row_id, request_key ORDER BY attempt, call_id) = 1 AND verdict = 'ok'
    ), pairs AS (
        SELECT a.row_id, unnest({list(RATINGS)}) AS rating, unnest(a.scores) AS x, unnest(b.scores) AS y
        FROM judged a JOIN judged b ON a.row_id = b.row_id AND a.request_key < b.request_key
    )
    SELECT rating, count(DISTINCT row_id) AS n_rows, count(x) AS n_pairs, avg((x = y)::INT) AS equal_share,
           avg((abs(x - y) <= 1)::INT) AS within_one_share, avg(abs(x - y)) AS mean_abs_diff,
           avg((x - y) * (x - y)) / nullif(avg(x * x + y * y) - pow(avg(x + y), 2) / 2, 0) AS noise_ratio
    FROM (SELECT unnest({list(RATINGS)}) AS rating) LEFT JOIN pairs USING (rating) GROUP BY rating"""


def batch_reply_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find batch responses where positional matching would drop or misalign rows."""
    return call_log.batch_reply_mismatches(read_table(spark, folder, "model_calls"))


BATCH_REPLY_MISMATCHES_SQL = f"""
    SELECT call_id, task, file_id, row_id, n_rows, len(texts)::INT AS n_texts,
           greatest(n_rows - n_texts, 0) AS rows_unanswered, greatest(n_texts - n_rows, 0) AS texts_unused
    FROM {_INJECTION_REPLIES} WHERE n_texts <> n_rows"""


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the outcome of each request."""
    return call_log.request_outcomes(read_table(spark, folder, "model_calls"))


REQUEST_OUTCOMES_SQL = """
    WITH decided AS (
        SELECT request_key, outcome, call_id, attempt FROM model_calls
        WHERE attempt BETWEEN 1 AND 6 AND outcome IN ('ok', 'bad_request')
        QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY attempt, call_id) = 1
    ), requests AS (
        SELECT request_key, arg_min(task, call_id) AS task, max(attempt) AS highest,
               count(DISTINCT call_id) AS n_calls, min(started_at) AS first_started_at
        FROM model_calls GROUP BY request_key
    )
    SELECT request_key, task, coalesce(outcome, if(highest >= 6, 'exhausted', 'open')) AS status,
           call_id AS deciding_call_id, coalesce(attempt, least(highest, 6)) AS attempts,
           n_calls, first_started_at
    FROM requests LEFT JOIN decided USING (request_key)"""


def retry_rule_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find logged calls that violated the retry policy."""
    return call_log.find_retry_violations(read_table(spark, folder, "model_calls"))


RETRY_RULE_BREACHES_SQL = """
    WITH checked AS (
        SELECT call_id, request_key, attempt, attempt > 6 AS too_many,
               bool_or(outcome IN ('ok', 'bad_request'))
                   OVER (request ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_final,
               attempt BETWEEN 2 AND 6 AND lag(attempt) OVER request = attempt - 1
                   AND epoch_us(started_at)
                       - lag(epoch_us(started_at) + 1000::BIGINT * coalesce(latency_ms, 0)) OVER request
                       < 1000000 * pow(2, attempt - 2) AS too_soon
        FROM (SELECT DISTINCT * FROM model_calls)
        WINDOW request AS (PARTITION BY request_key ORDER BY attempt, call_id)
    )
    SELECT call_id, breach, request_key, attempt
    FROM checked UNPIVOT (broken FOR breach IN (too_many, after_final, too_soon)) WHERE broken"""


def model_usage_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests, failed calls and token usage by input file and task."""
    return call_log.usage_by_file(read_table(spark, folder, "model_calls"))


MODEL_USAGE_BY_FILE_SQL = """
    SELECT file_id, task, count(DISTINCT request_key) AS n_requests, count(*) AS n_calls,
           count(*) FILTER (outcome IS DISTINCT FROM 'ok') AS n_failed,
           coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
           coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
           count(*) FILTER (outcome = 'ok' AND calls.output_tokens >= CASE task
               WHEN 'inject' THEN 220 WHEN 'reinject' THEN 220
               WHEN 'backtranslate' THEN 200 WHEN 'judge' THEN 20 END) AS n_at_limit
    FROM (SELECT DISTINCT * FROM model_calls) calls GROUP BY file_id, task"""


def approx_call_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate latency and token usage quantiles per task, for sizing timeouts and output limits."""
    return call_log.call_quantiles(read_table(spark, folder, "model_calls"))
