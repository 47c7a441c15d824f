"""Queries that train models on the dataset and evaluate them on held-out rows."""

from pyspark.sql import DataFrame, SparkSession

from pairsmith.functions.clues import surface_mismatch
from pairsmith.plans import learning
from pairsmith.queries.sql_parts import is_blank_sql
from pairsmith.schemas import LABELS, RATINGS
from pairsmith.sources.scratch import scratch_path
from pairsmith.sources.tables import table_path


def learn_error_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Train a detector and predict the probability of a critical error for each evaluation row."""
    input_paths = table_path(folder, "labelled_pairs"), table_path(
        folder, "eval_id_lines"
    )
    result = learning.train_detector(
        spark, *input_paths, scratch_path(spark, "detector")
    )
    return result.rows.select("row_id", "is_error", "score", "predicted")


def learn_error_types(spark: SparkSession, folder: str) -> DataFrame:
    """Train an error type classifier and return the true and predicted label for each evaluation row."""
    input_paths = table_path(folder, "labelled_pairs"), table_path(
        folder, "eval_id_lines"
    )
    result = learning.train_error_types(
        spark, *input_paths, scratch_path(spark, "type-classifier")
    )
    return result.rows.select("row_id", "target_err", "predicted")


def learn_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every rating for each judged row, including rows the judge failed to rate."""
    return learning.train_ratings(
        spark, table_path(folder, "rated_pairs"), scratch_path(spark, "rater")
    ).rows


def score_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the number and negation mismatch heuristic on rated rows: overall, per label and per rating level."""
    output = scratch_path(spark, "detector-scores")
    return learning.score_detector(
        spark, table_path(folder, "rated_pairs"), output, surface_mismatch
    ).rows


_RATING_LEVELS = ", ".join(
    f"if({name} BETWEEN 1 AND 5, {name}::VARCHAR, 'unrated') AS {name}"
    for name in RATINGS
)
SCORE_DETECTOR_SQL = f"""
    WITH flags AS (
        SELECT '' AS "all", label, {_RATING_LEVELS}, label <> 'NOT' AS is_error,
               list_sort(list_distinct(regexp_extract_all(src_en, '[0-9]+')))
                   <> list_sort(list_distinct(regexp_extract_all(mt_de, '[0-9]+')))
               OR contains(src_en, ' not ') <> contains(mt_de, ' nicht ') AS flagged
        FROM rated_pairs WHERE label IN {LABELS} AND NOT {is_blank_sql("src_en")} AND NOT {is_blank_sql("mt_de")}
    ), counts AS (
        SELECT dimension, level, count(*) FILTER (is_error AND flagged) AS tp,
               count(*) FILTER (is_error AND NOT flagged) AS fn, count(*) FILTER (flagged AND NOT is_error) AS fp,
               count(*) FILTER (NOT is_error AND NOT flagged) AS tn
        FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (is_error, flagged)) INTO NAME dimension VALUE level) GROUP BY ALL
    )
    SELECT *, tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
           (tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc
    FROM counts"""
