"""Queries that read, audit and write dataset files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.operators.audit import audit_records
from pairsmith.queries.sql_parts import BLOCKLIST_IDS
from pairsmith.schemas import (
    CORPUS_COLUMNS,
    INJECTED_COLUMNS,
    JUDGE_INPUT_COLUMNS,
    JUDGED_COLUMNS,
    PAIR_COLUMNS,
)
from pairsmith.sources import tables, tsv
from pairsmith.sources.scratch import scratch_path
from pairsmith.sources.tsv_records import parse_file_records

_HEADERLESS_STAGE = "judge_input"
_HEADED_STAGES = {
    "corpus": CORPUS_COLUMNS,
    "injected": INJECTED_COLUMNS,
    "final": PAIR_COLUMNS,
    "judged": JUDGED_COLUMNS,
}


def _files(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    return tables.read_table(spark, folder, "tsv_files").filter(F.col("stage") == stage)


def read_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid dataset files into one DataFrame."""
    return tsv.read_tsv(spark, _files(spark, folder, "final"), PAIR_COLUMNS).rows.drop(
        "file_path", "stage"
    )


def read_tsv_headerless(spark: SparkSession, folder: str) -> DataFrame:
    """Read the headerless judge input files."""
    result = tsv.read_tsv_headerless(
        spark, _files(spark, folder, _HEADERLESS_STAGE), JUDGE_INPUT_COLUMNS
    )
    return result.rows.drop("file_path", "stage")


def read_rated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the judged files, casting ratings to integers and flagging invalid values."""
    return tsv.read_rated_files(spark, _files(spark, folder, "judged")).rows.drop(
        "file_path", "stage"
    )


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files rejected by each stage's reader, with the reason, so they can be resubmitted."""
    headerless_df = _files(spark, folder, _HEADERLESS_STAGE)
    rejected_df = tsv.read_tsv_headerless(
        spark, headerless_df, JUDGE_INPUT_COLUMNS
    ).rejected
    for stage, columns in _HEADED_STAGES.items():
        rejected_df = rejected_df.unionByName(
            tsv.read_tsv(spark, _files(spark, folder, stage), columns).rejected
        )
    return rejected_df


def audit_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the rows, columns, labels and missing values of every file with a header, regardless of schema."""
    files_df = tables.read_table(spark, folder, "tsv_files").filter(
        F.col("stage") != _HEADERLESS_STAGE
    )
    return audit_records(parse_file_records(files_df), by=["tsv_id", "file_path"])


def preview_files(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the first ten records of every file with a header into cells, using the file's own column names."""
    files_df = tables.read_table(spark, folder, "tsv_files").filter(
        F.col("stage") != _HEADERLESS_STAGE
    )
    return tsv.explode_cells(
        parse_file_records(files_df.select("tsv_id", "file_text"), n_records=10)
    ).rows


def read_id_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct evaluation IDs."""
    return tables.read_id_list(spark, tables.table_path(folder, "eval_id_lines"))


READ_ID_LIST_SQL = f"SELECT DISTINCT rid FROM {BLOCKLIST_IDS}"


def write_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the injected rows as TSV and read them back."""
    injected_df = tables.read_table(spark, folder, "injected_pairs")
    output = scratch_path(spark, "export")
    tsv.write_tsv(injected_df, output)
    return tsv.read_written_tsv(spark, output, injected_df.schema)


_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in INJECTED_COLUMNS)
WRITE_TSV_SQL = f"SELECT row_id, file_id, {_EMPTY_AS_NULL} FROM injected_pairs"
