"""Read dataset files as string columns, and write tables as TSV.

There is no type inference: '007' stays '007', and the German word 'null' stays a string. Only an empty
field is null.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsmith.functions.ratings import rating_columns, parse_rating_fields
from pairsmith.schemas import JUDGED_COLUMNS
from pairsmith.sources.filesystem import literal_path
from pairsmith.sources.input_files import InputFiles
from pairsmith.sources.publishing import write_staged
from pairsmith.sources.tsv_manifest import TsvFiles
from pairsmith.sources.tsv_records import RECORD_COLUMNS, parse_file_records

# Spark's defaults would trim values, treat backslash and NUL as special characters, and write '' as two quotes.
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A file path, a directory path, or a DataFrame with each file's full content in `file_text`.
TsvSource = str | DataFrame


class TsvContent(NamedTuple):
    """The `rows` of valid files with their `record_no`, and the `rejected` files with a `reason`."""

    rows: DataFrame
    rejected: DataFrame


def bind_columns(
    records: DataFrame, columns: Sequence[str], na_values: Sequence[str] = ()
) -> TsvContent:
    """Select `columns` from a record table using each file's header. Reject files with missing columns."""

    def extract_field(name: str) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return F.when(~field.isin("", *na_values), field).alias(name)

    identity_columns = [name for name in records.columns if name not in RECORD_COLUMNS]
    missing_columns = F.concat_ws(
        ", ", *(F.when(~F.array_contains("header", name), name) for name in columns)
    )
    reason = F.coalesce(
        "problem",
        F.when(
            missing_columns != "", F.concat(F.lit("missing_columns: "), missing_columns)
        ),
    )
    is_data = F.col("record_no") > 0
    return TsvContent(
        rows=records.filter(is_data & reason.isNull()).select(
            *identity_columns, "record_no", *map(extract_field, columns)
        ),
        rejected=records.filter(~is_data & reason.isNotNull()).select(
            *identity_columns, reason.alias("reason")
        ),
    )


def build_record_struct(records: DataFrame) -> Column:
    """Build a struct of all columns across a record table's files, in order of first appearance.

    Duplicate names within a header are preserved. Only distinct headers are collected to the driver.
    """
    valid_files = records.filter("record_no = 0 AND problem IS NULL")
    headers = (
        valid_files.groupBy("header")
        .agg(F.min("file_path").alias("first"))
        .orderBy("first")
    )
    columns: dict[tuple[str, int], None] = {}
    for header, _ in headers.toLocalIterator():
        name_counts = Counter()
        for name in header:
            columns[name, name_counts[name]] = None
            name_counts[name] += 1

    def extract_field(name: str, occurrence: int) -> Column:
        position = F.array_position("header", name).cast("int") - 1
        if occurrence:
            position = F.get(
                F.array_compact(
                    F.transform("header", lambda x, i: F.when(x == name, i))
                ),
                occurrence,
            )
        return F.nullif(F.get("fields", position), F.lit("")).alias(name)

    return F.struct(*(extract_field(*column) for column in columns))


def explode_cells(records: DataFrame) -> TsvContent:
    """Explode a record table into one row per cell, with `column_no`, `column_name` and `value`.

    The columns of a header-only file are emitted with record number 0.
    """
    identity_columns = [name for name in records.columns if name not in RECORD_COLUMNS]
    is_data = F.col("record_no") > 0
    has_data = F.some(is_data).over(Window.partitionBy(*identity_columns))
    valid_records = (
        records.filter(F.isnull("problem"))
        .withColumn("has_data", has_data)
        .filter(is_data | ~F.col("has_data"))
    )
    return TsvContent(
        rows=valid_records.select(
            "*", F.posexplode("header").alias("position", "column_name")
        ).select(
            *identity_columns,
            F.col("record_no").cast("int").alias("record_no"),
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            F.when(is_data, F.nullif(F.get("fields", "position"), F.lit(""))).alias(
                "value"
            ),
        ),
        rejected=records.filter(F.isnotnull("problem")).select(
            *identity_columns, F.col("problem").alias("reason")
        ),
    )


def _read(
    spark: SparkSession,
    source: TsvSource,
    columns: Sequence[str],
    na_values: Sequence[str],
    headed: bool,
) -> TsvContent:
    names = None if headed else columns
    if isinstance(source, DataFrame):
        return bind_columns(parse_file_records(source, names), columns, na_values)
    tsv_files = TsvFiles(InputFiles(spark, source), names)
    rows = bind_columns(tsv_files.data_records(), columns, na_values).rows
    return TsvContent(rows, bind_columns(tsv_files.verdicts(), columns).rejected)


def read_tsv(
    spark: SparkSession,
    source: TsvSource,
    columns: Sequence[str],
    na_values: Sequence[str] = (),
) -> TsvContent:
    """Read TSV files with headers, in any column order. `na_values` lists additional strings to treat as null.

    Each file is either read in full or rejected, including files that cannot be opened. The returned rows are a lazy
    scan of the source files.
    """
    return _read(spark, source, columns, na_values, headed=True)


def read_tsv_headerless(
    spark: SparkSession,
    source: TsvSource,
    names: Sequence[str],
    na_values: Sequence[str] = (),
) -> TsvContent:
    """Like `read_tsv`, but for files without a header. `names` are assigned to fields by position."""
    return _read(spark, source, names, na_values, headed=False)


def cast_ratings(rows: DataFrame) -> DataFrame:
    """Cast string ratings to integers and add `rating_state`: 'rated', 'unrated' or 'invalid'."""
    typed_columns = {
        **rating_columns(F.col("written.scores")),
        "rating_state": F.col("written.verdict"),
    }
    return (
        rows.withColumn("written", parse_rating_fields())
        .withColumns(typed_columns)
        .drop("written")
    )


def read_rated_files(spark: SparkSession, source: TsvSource) -> TsvContent:
    """Read judged files, validating their ratings and casting them to integers."""
    rows, rejected = read_tsv(spark, source, JUDGED_COLUMNS)
    return TsvContent(cast_ratings(rows), rejected)


def write_tsv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with a directory of UTF-8 TSV files, each with a header. A failed write leaves it unchanged."""
    # Readers skip blank lines, so null and empty values in single-column output are written as two quotes.
    empty_value_options = (
        dict.fromkeys(("nullValue", "emptyValue"), '""')
        if len(rows.columns) == 1
        else {}
    )
    write_staged(
        rows.sparkSession,
        path,
        rows.write.options(extension="tsv", **_TSV_OPTIONS | empty_value_options).csv,
    )


def read_written_tsv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read back the output of `write_tsv`. It is known to be well-formed, so Spark's CSV reader is sufficient."""
    return spark.read.csv(literal_path(path), schema, multiLine=True, **_TSV_OPTIONS)
