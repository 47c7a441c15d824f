"""Data quality checks for a final dataset and its ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.operators import audit, rating_reports
from pairsmith.plans import inspection
from pairsmith.queries.sql_parts import is_blank_sql
from pairsmith.schemas import JUDGED_COLUMNS, LABELS, RATINGS
from pairsmith.sources.scratch import scratch_path
from pairsmith.sources.tables import read_table, table_path

_GIVEN_SCORES = " UNION ALL ".join(
    f"SELECT label, '{name}' AS rating, if({name} BETWEEN 1 AND 5, {name}, NULL) AS score FROM rated_pairs"
    for name in RATINGS
)


def preview_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten rows of the dataset."""
    return inspection.preview(spark, table_path(folder, "labelled_pairs")).rows.drop(
        "file_id"
    )


PREVIEW_DATASET_SQL = """
    SELECT (row_number() OVER (ORDER BY row_id))::INT AS row_no, * EXCLUDE file_id
    FROM labelled_pairs QUALIFY row_no <= 10"""


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset's row count, column count and column names."""
    return audit.table_shape(read_table(spark, folder, "labelled_pairs"))


TABLE_SHAPE_SQL = """
    SELECT count(*) AS n_rows, 6 AS n_columns, 'row_id,file_id,rid,src_en,mt_de,target_err' AS column_names
    FROM labelled_pairs"""


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per label, most frequent first."""
    counts = audit.label_distribution(read_table(spark, folder, "labelled_pairs"))
    return counts.orderBy(F.desc("n_rows"), "target_err")


LABEL_DISTRIBUTION_SQL = """
    SELECT target_err, count(*) AS n_rows FROM labelled_pairs WHERE target_err IS NOT NULL
    GROUP BY target_err ORDER BY n_rows DESC, target_err"""


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in the judged dataset per file and column."""
    return audit.missing_counts(
        read_table(spark, folder, "rated_pairs"), JUDGED_COLUMNS, by=["file_id"]
    )


MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT file_id, '{name}' AS column_name,
               count(*) FILTER (coalesce({name}::VARCHAR, '') = '') AS n_missing, count(*) AS n_rows
        FROM rated_pairs GROUP BY file_id HAVING n_missing > 0"""
    for name in JUDGED_COLUMNS
)


def approx_dataset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of IDs and source sentences per label."""
    return audit.estimate_distinct_counts(read_table(spark, folder, "labelled_pairs"))


def validate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and quarantined rows separately, and return each row's validation result."""
    outputs = scratch_path(spark, "valid"), scratch_path(spark, "quarantine")
    result = inspection.validate(spark, table_path(folder, "labelled_pairs"), *outputs)
    return result.rows.select("row_id", "is_valid", "problems")


VALIDATE_DATASET_SQL = f"""
    SELECT row_id, problems = '' AS is_valid, problems
    FROM (SELECT row_id, concat_ws(',', if({is_blank_sql("rid")}, 'blank_rid', NULL),
                                        if({is_blank_sql("src_en")}, 'blank_src_en', NULL),
                                        if({is_blank_sql("mt_de")}, 'blank_mt_de', NULL),
                                        if(target_err IN {LABELS}, NULL, 'bad_label')) AS problems
          FROM labelled_pairs)"""


def rating_scale_use(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score distribution per rating, to check that the judge uses the full scale as its rubric asks."""
    return rating_reports.score_distribution(read_table(spark, folder, "rated_pairs"))


RATING_SCALE_USE_SQL = f"""
    SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY rating), 0) AS share
    FROM (SELECT rating, score, count(given.score) AS n_rows
          FROM (SELECT rating, unnest([1, 2, 3, 4, 5]) AS score FROM unnest({list(RATINGS)}) names(rating))
          LEFT JOIN ({_GIVEN_SCORES}) given USING (rating, score)
          GROUP BY rating, score)"""


def ratings_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return rating statistics per label, showing how obvious and severe the judge found each error type."""
    return rating_reports.rating_stats_by_label(
        read_table(spark, folder, "rated_pairs")
    )


RATINGS_BY_LABEL_SQL = f"""
    SELECT label, rating, count(*) AS n_rows, count(score) AS n_rated, avg(score) AS mean_score,
           count(*) FILTER (score IN (1, 5)) / nullif(count(score), 0) AS extreme_share
    FROM ({_GIVEN_SCORES}) WHERE label IS NOT NULL GROUP BY label, rating"""
