"""Queries that run individual job steps, each on the table a job applies it to."""

from pyspark.sql import DataFrame, SparkSession

from pairsmith.operators import assembly, batching, columns
from pairsmith.queries.sql_parts import is_blank_sql, strip_sql
from pairsmith.schemas import JUDGED_COLUMNS, PAIR_COLUMNS, RATINGS
from pairsmith.sources.tables import read_table


def filter_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows where injection failed and left the text blank."""
    return columns.filter_blank(
        read_table(spark, folder, "injected_pairs"), "mt_de_injected"
    )


FILTER_BLANK_SQL = (
    f"SELECT * FROM injected_pairs WHERE {is_blank_sql('mt_de_injected')}"
)


def filter_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows where injection produced non-blank text."""
    return columns.filter_filled(
        read_table(spark, folder, "injected_pairs"), "mt_de_injected"
    )


FILTER_FILLED_SQL = (
    f"SELECT * FROM injected_pairs WHERE NOT {is_blank_sql('mt_de_injected')}"
)


def promote_injected(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the correct translation with the corrupted one in each injected row."""
    return assembly.promote_injected(read_table(spark, folder, "injected_pairs"))


PROMOTE_INJECTED_SQL = """
    SELECT row_id, file_id, rid, src_en, mt_de_injected AS mt_de, target_err FROM injected_pairs"""


def select_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Select the four columns of the dataset file schema from the clean rows."""
    return columns.select_contract(
        read_table(spark, folder, "clean_pairs"), PAIR_COLUMNS
    )


SELECT_CONTRACT_SQL = "SELECT rid, src_en, mt_de, target_err FROM clean_pairs"


def order_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the judged rows with text and rating columns first, followed by metadata columns."""
    return columns.order_columns(
        read_table(spark, folder, "rated_pairs"), JUDGED_COLUMNS
    )


ORDER_COLUMNS_SQL = (
    f"SELECT {', '.join(JUDGED_COLUMNS)}, row_id, file_id FROM rated_pairs"
)


def cast_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the IDs and ratings of the judged rows to strings."""
    return columns.cast_text(
        read_table(spark, folder, "rated_pairs"), ["row_id", "file_id", *RATINGS]
    )


CAST_TEXT_SQL = "SELECT COLUMNS(*)::VARCHAR FROM rated_pairs"


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing whitespace from the dataset's ID, text and label columns."""
    return columns.strip_text(read_table(spark, folder, "labelled_pairs"), PAIR_COLUMNS)


_STRIPPED_COLUMNS = ", ".join(f"{strip_sql(name)} AS {name}" for name in PAIR_COLUMNS)
STRIP_TEXT_SQL = f"SELECT row_id, file_id, {_STRIPPED_COLUMNS} FROM labelled_pairs"


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Split each file into batches of five and return each row's batch number and slot."""
    return batching.assign_batches(
        read_table(spark, folder, "error_pairs").select("row_id", "file_id")
    )


ASSIGN_BATCHES_SQL = """
    SELECT row_id, file_id, k // 5 AS batch_no, (k % 5)::INT AS slot
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY row_id) - 1 AS k FROM error_pairs)"""


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that an annotation run with a limit of ten would process."""
    return columns.head_rows(read_table(spark, folder, "judge_pairs"), 10)


HEAD_ROWS_SQL = "SELECT * FROM judge_pairs ORDER BY row_id LIMIT 10"
