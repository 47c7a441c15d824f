"""Dataset inspection jobs: preview, audit and validation."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.operators import audit
from pairsmith.plans.job import JobResult, ReportTable, check_output, finish_job
from pairsmith.schemas import OUTPUT_PARTITION_COLUMN, PAIR_COLUMNS
from pairsmith.sources.filesystem import Location
from pairsmith.sources.input_files import InputFiles
from pairsmith.sources.publishing import published_together
from pairsmith.sources.scratch import materialize
from pairsmith.sources.tables import load_head, open_partitioned_input, save_stage
from pairsmith.sources.tsv import explode_cells
from pairsmith.sources.tsv_heads import parse_heads
from pairsmith.sources.tsv_manifest import TsvFiles
from pairsmith.sources.tsv_records import parse_file_records


def preview(spark: SparkSession, dataset: str, n_rows: int = 10) -> JobResult:
    """Return the first rows of a dataset with any schema, as a sanity check."""
    return finish_job(
        "preview",
        audit.preview(load_head(spark, dataset, n_rows), n_rows).select(
            "row_no", "record.*"
        ),
    )


def preview_files(spark: SparkSession, path: str, n_records: int = 10) -> JobResult:
    """Return the first records of each TSV file at `path`, one row per cell, and report files that cannot be previewed.

    Files must have a header. Records may have any length, and corruption after the previewed records is ignored.
    Spark tasks read the files in parallel.
    """
    files = InputFiles(spark, path)
    files.any_file()
    rows, rejected_files = explode_cells(
        materialize(parse_heads(files, n_records).drop("file_id"), "heads")
    )
    return finish_job(
        "preview_files",
        rows.orderBy("file_path", "record_no", "column_no"),
        not_shown=ReportTable(rejected_files),
    )


def _build_error_records(
    spark: SparkSession, paths: list[str], reason: str
) -> DataFrame:
    """Build a record table with one row per path and `problem` set to `reason`."""
    path_array = pa.array(paths, pa.string())
    file_table = pa.table(
        {
            "path": path_array,
            "file_path": path_array,
            "file_text": pa.nulls(len(path_array), pa.string()),
        }
    )
    return parse_file_records(spark.createDataFrame(file_table)).withColumn(
        "problem", F.lit(reason)
    )


def audit_files(spark: SparkSession, *paths: str) -> JobResult:
    """Count rows, columns, labels and missing values in TSV files with any schema.

    Folders are expanded to their files, with folder totals reported under a null `file_path`. Missing or unreadable files
    are reported without aborting or restarting the scan, however many there are. Every path gets a row,
    so an empty folder counts as unreadable. The report includes the reason for each unreadable file.
    """
    paths = list(dict.fromkeys(map(str, paths)))
    missing_paths = sorted(path for path in paths if not Location(spark, path).exists())
    records = file_statuses = _build_error_records(spark, missing_paths, "not_found")
    if existing_paths := sorted(set(paths) - set(missing_paths)):
        files = TsvFiles(InputFiles(spark, *existing_paths))
        empty_folders = _build_error_records(spark, existing_paths, "no_files").join(
            files.manifest, "path", "left_anti"
        )
        file_statuses = file_statuses.unionByName(empty_folders).unionByName(
            files.verdicts().drop("file_id")
        )
        records = file_statuses.unionByName(files.data_records(["path", "file_path"]))
    metrics = materialize(audit.audit_records(records, ["path", "file_path"]), "audit")
    folders = [path for path in existing_paths if not Location(spark, path).is_file()]
    folder_totals = (
        metrics.filter(
            F.col("path").isin(folders)
            & F.col("metric").isin("rows", "label", "missing")
        )
        .groupBy("path", "metric", "item")
        .agg(F.sum("n").alias("n"))
    )
    rows = metrics.unionByName(folder_totals, allowMissingColumns=True).orderBy(
        "path", "file_path", "metric", "item"
    )
    read_errors = file_statuses.filter(F.col("problem") != "not_found").select(
        "file_path", F.col("problem").alias("reason")
    )
    return finish_job(
        "audit_files",
        rows,
        not_found=missing_paths,
        unreadable=ReportTable(read_errors.distinct()),
    )


def validate(
    spark: SparkSession, dataset: str, output: str, quarantine: str
) -> JobResult:
    """Write valid rows unchanged with all their columns, and quarantine invalid rows with their validation errors."""
    check_output(spark, output, dataset, quarantine)
    check_output(spark, quarantine, dataset, output)
    source = open_partitioned_input(spark, dataset, PAIR_COLUMNS, whole=True)
    rows = audit.validate_rows(source.rows)
    is_valid = F.col("is_valid")
    invalid_rows = rows.filter(~is_valid).withColumn(
        "record", F.col("record").dropFields("row_id", "problems")
    )
    with published_together(spark):
        valid_counts = save_stage(
            rows.filter(is_valid), ["record.*"], output, source.n_parts, valid_rows=True
        )
        columns = ["row_id", "record.*", "problems"]
        invalid_counts = save_stage(
            invalid_rows,
            columns,
            quarantine,
            source.n_parts,
            quarantined_rows=True,
            **audit.get_validation_rules(),
        )
    return finish_job(
        "validate", rows.drop(OUTPUT_PARTITION_COLUMN), **valid_counts, **invalid_counts
    )
