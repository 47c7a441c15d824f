"""Read and write job inputs and outputs: Parquet tables, TSV files and ID lists."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.operators.blocking import listed_ids
from pairsmith.operators.columns import (
    observe_counts,
    require_columns,
    get_order_column,
    select_contract,
)
from pairsmith.operators.skew import lookup_join
from pairsmith.schemas import (
    JUDGED_COLUMNS,
    OUTPUT_PARTITION_COLUMN,
    ROW_IDENTITY_COLUMNS,
    ROW_ORDER_COLUMN,
    TABLE_SCHEMAS,
)
from pairsmith.sources.filesystem import literal_path
from pairsmith.sources.input_files import InputFiles
from pairsmith.sources.publishing import write_staged
from pairsmith.sources.scratch import persistent_path
from pairsmith.sources.tsv import (
    bind_columns,
    read_written_tsv,
    cast_ratings,
    build_record_struct,
    write_tsv,
)
from pairsmith.sources.tsv_heads import parse_heads
from pairsmith.sources.tsv_manifest import TsvFiles

# Number of low bits in `row_id` reserved for the record number. The high bits hold the file ID.
_RECORD_BITS = 40
_REJECTS_IN_MESSAGE = 5
# Spark zero-pads part file numbers to five digits, so file names stop sorting correctly beyond this limit.
_MOST_PART_FILES = 100_000


class Input(NamedTuple):
    """Input `rows` and a callable that counts them without reading their text."""

    rows: DataFrame
    count_rows: Callable[[], int]


class PartitionedInput(NamedTuple):
    """An `Input` with a zero-based `output_part` column that increases in row order, absent if `n_parts` is 0."""

    rows: DataFrame
    count_rows: Callable[[], int]
    n_parts: int


def table_path(folder: str, name: str) -> str:
    """Return the path of the input table `name` in `folder`."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        literal_path(table_path(folder, name))
    )


def _has_parquet_suffix(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def _is_parquet_input(files: InputFiles, path: str) -> bool:
    return _has_parquet_suffix(files.any_file()) or _has_parquet_suffix(path)


def _scan_parquet(files: InputFiles) -> DataFrame:
    return files.scan("parquet", recursiveFileLookup=False)


def _row_id(record_no: Column) -> Column:
    return (F.shiftleft("file_id", _RECORD_BITS) + record_no).alias("row_id")


def _load_parquet(files: InputFiles, columns: Sequence[str], whole: bool) -> DataFrame:
    rows = require_columns(_scan_parquet(files), columns)
    projection: list[Column | str] = (
        [*columns, ROW_ORDER_COLUMN]
        if ROW_ORDER_COLUMN in rows.columns
        else list(columns)
    )
    if whole:
        projection.append(F.struct("*").alias("record"))
    if {"row_id", "file_id"} <= {
        name for name, dtype in rows.dtypes if dtype in ("bigint", "int")
    }:
        return rows.select("row_id", "file_id", *projection)
    indexed_rows = rows.select(
        F.col("_metadata.file_path").alias("scan_path"),
        "_metadata.row_index",
        *projection,
    )
    file_ids = files.listing().select("scan_path", "file_id")
    joined = lookup_join(
        indexed_rows, file_ids, ["scan_path"], "inner", identity=["row_index"]
    )
    return joined.select(
        _row_id(F.col("row_index") + 1), "file_id", *indexed_rows.columns[2:]
    )


def _require_valid_records(
    file_statuses: DataFrame, records: DataFrame, columns: Sequence[str], whole: bool
) -> DataFrame:
    """Return a record table's rows with IDs. If any files are rejected, write a report of all of them and raise."""
    rejected = bind_columns(file_statuses, columns).rejected.select(
        "file_path", "reason"
    )
    if examples := rejected.orderBy("file_path").take(_REJECTS_IN_MESSAGE):
        report_path = persistent_path(records.sparkSession, "rejected-files")
        write_tsv(rejected, report_path)
        details = "; ".join(
            f"{example.file_path} ({example.reason})" for example in examples
        )
        raise ValueError(
            f"Unusable input files: {rejected.count()}, all listed in {report_path}. They begin with {details}"
        )
    extra_columns = {"record": build_record_struct(file_statuses)} if whole else {}
    partition_columns = (
        [OUTPUT_PARTITION_COLUMN] if OUTPUT_PARTITION_COLUMN in records.columns else []
    )
    rows = bind_columns(records.withColumns(extra_columns), columns).rows
    return rows.select(
        _row_id(F.col("record_no")),
        "file_id",
        *columns,
        *extra_columns,
        *partition_columns,
    )


def _load_tsv(
    tsv_files: TsvFiles, columns: Sequence[str], whole: bool, n_parts: int = 0
) -> DataFrame:
    records = tsv_files.data_records(
        ["series_id", "records_before", "all_records_before"]
    )
    if n_parts:
        global_index = F.col("all_records_before") + F.col("record_no") - 1
        rows_per_part = tsv_files.n_records // n_parts + 1
        records = records.withColumn(
            OUTPUT_PARTITION_COLUMN,
            F.call_function("div", global_index, F.lit(rows_per_part)).cast("int"),
        )
    series_columns = {
        "file_id": F.col("series_id"),
        "record_no": F.col("records_before") + F.col("record_no"),
    }
    return _require_valid_records(
        tsv_files.verdicts(), records.withColumns(series_columns), columns, whole
    )


def open_input(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    headed: bool = True,
    whole: bool = False,
    as_one_file: bool = False,
) -> Input:
    """Open a stage's Parquet or TSV input, selecting `row_id`, `file_id`, `columns` and, if present, `row_order`.

    Unless a Parquet table already has both IDs, they are derived from file order and record position, so they are
    deterministic across runs. TSV part files in a directory are treated as one file, so the IDs do not depend on how
    the upstream stage partitioned its output. `as_one_file` treats all files as one. `whole` adds a `record` struct
    with every input column, regardless of name. A missing path, missing column or corrupt file raises an error.
    """
    files = InputFiles(spark, path)
    if _is_parquet_input(files, path):
        rows = _load_parquet(files, columns, whole)
        return Input(
            (
                rows.withColumn("file_id", F.lit(0).cast("bigint"))
                if as_one_file
                else rows
            ),
            rows.count,
        )
    tsv_files = TsvFiles(files, None if headed else columns, one_series=as_one_file)
    return Input(_load_tsv(tsv_files, columns, whole), lambda: tsv_files.n_records)


def open_partitioned_input(
    spark: SparkSession, path: str, columns: Sequence[str], whole: bool = False
) -> PartitionedInput:
    """Like `open_input`, but assign output partitions for a job that preserves input order.

    The TSV manifest gives each record's global position, so records are distributed evenly across output partitions
    of roughly one input split each, even if file sizes are skewed. Parquet rows are not assigned partitions.
    """
    files = InputFiles(spark, path)
    if _is_parquet_input(files, path):
        rows = _load_parquet(files, columns, whole)
        return PartitionedInput(rows, rows.count, 0)
    tsv_files = TsvFiles(files)
    n_parts = ceil(tsv_files.n_bytes / files.split_bytes(tsv_files.n_bytes))
    return PartitionedInput(
        _load_tsv(tsv_files, columns, whole, n_parts),
        lambda: tsv_files.n_records,
        n_parts,
    )


def load_rows(
    spark: SparkSession, path: str, columns: Sequence[str], **options: bool
) -> DataFrame:
    """Return only the rows from `open_input`."""
    return open_input(spark, path, columns, **options).rows


def load_head(spark: SparkSession, path: str, n_rows: int) -> DataFrame:
    """Load at least the first `n_rows` rows, in the format of `load_rows` with `whole=True`.

    For TSV input, only the start of each file is read, and files beyond those needed to reach `n_rows` are ignored.
    """
    files = InputFiles(spark, path)
    if _is_parquet_input(files, path):
        return _load_parquet(files, [], whole=True)
    # The first `n_rows` files are enough unless some have no records; otherwise fall back to all files.
    for n_files in (n_rows, None):
        heads = parse_heads(files, n_rows, n_files)
        first_records = heads.filter("record_no > 0").orderBy("file_id").limit(n_rows)
        n_found, last_file_id = first_records.agg(
            F.count("*"), F.max("file_id")
        ).first()
        if n_found == n_rows:
            heads = heads.filter(F.col("file_id") <= F.lit(last_file_id))
            break
    return _require_valid_records(heads, heads, [], whole=True)


def load_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Load all columns of TSV files with headers, preceded by a `record_no` that runs across files in name order."""
    rows = load_rows(spark, path, [], whole=True, as_one_file=True)
    return rows.select(F.col("row_id").alias("record_no"), "record.*")


def load_rated_rows(spark: SparkSession, path: str) -> DataFrame:
    """Load a judged table with integer ratings from Parquet or TSV."""
    rows = load_rows(spark, path, JUDGED_COLUMNS)
    return (
        rows
        if _is_parquet_input(InputFiles(spark, path), path)
        else cast_ratings(rows).drop("rating_state")
    )


def load_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a Parquet table from any path, requiring the columns declared for the input table `name`."""
    columns = [field.split()[0] for field in TABLE_SCHEMAS[name].split(",")]
    return select_contract(_scan_parquet(InputFiles(spark, path)), columns)


def read_id_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `raw_line` values from UTF-8 text files or from a Parquet table with that column."""
    files = InputFiles(spark, path)
    if _is_parquet_input(files, path):
        return select_contract(_scan_parquet(files), ["raw_line"])
    # Fail on invalid UTF-8: IDs in another encoding would match nothing, so every evaluation row would leak through.
    return files.scan("text").select(F.validate_utf8("value").alias("raw_line"))


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct IDs as `rid` from a list with one ID per line. A missing path raises an error."""
    return listed_ids(read_id_lines(spark, path))


def save_rows(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with a staged write, as Parquet if it ends in '.parquet' and as TSV otherwise."""
    if _has_parquet_suffix(path):
        write_staged(rows.sparkSession, path, rows.write.parquet)
    else:
        write_tsv(rows, path)


def _with_identity_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    selected_columns = rows.select(*columns).columns
    return [
        *(
            name
            for name in ROW_IDENTITY_COLUMNS
            if name in rows.columns and name not in selected_columns
        ),
        *columns,
    ]


def _repartition_and_sort(rows: DataFrame, n_parts: int) -> DataFrame:
    if not n_parts or OUTPUT_PARTITION_COLUMN not in rows.columns:
        return rows.orderBy(get_order_column(rows))
    parts_per_file = ceil(n_parts / _MOST_PART_FILES)
    partition_id = F.floor(F.col(OUTPUT_PARTITION_COLUMN) / parts_per_file).cast("int")
    return rows.repartitionById(
        ceil(n_parts / parts_per_file), partition_id
    ).sortWithinPartitions(get_order_column(rows))


def save_stage(
    rows: DataFrame,
    columns: Sequence[str],
    path: str,
    n_parts: int = 0,
    **conditions: Column | bool,
) -> dict[str, int]:
    """Save `columns` in row order, regardless of partitioning. Use `record.*` to select the full record.

    Parquet output also includes the ID and order columns, so row identity is preserved for the next stage. Return the
    number of rows matching each named condition, counted during the write.

    Rows from `open_partitioned_input` are scanned once if their `n_parts` is passed. Other rows are scanned twice,
    because the global sort samples them first.
    """
    if _has_parquet_suffix(path):
        columns = _with_identity_columns(rows, columns)
    sorted_rows, get_counts = observe_counts(
        _repartition_and_sort(rows, n_parts), **conditions
    )
    save_rows(sorted_rows.select(*columns), path)
    return get_counts()


def save_intermediate_table(
    rows: DataFrame, columns: Sequence[str], table_location: str
) -> None:
    """Save a Parquet table that gives the next stage the same row IDs and order as `save_stage` would.

    The sort is skipped if both ID columns are present, since the columns already encode identity and order.
    """
    if {"row_id", "file_id"} <= set(rows.columns):
        save_rows(rows.select(*_with_identity_columns(rows, columns)), table_location)
    else:
        save_stage(rows, columns, table_location)


def read_saved_rows(rows: DataFrame, path: str) -> DataFrame:
    """Read back the output of `save_rows(rows, path)`."""
    if _has_parquet_suffix(path):
        return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))
    return read_written_tsv(rows.sparkSession, path, rows.schema)
