"""Parse the text of TSV files into numbered records.

Spark's CSV reader uses one header for all files, and silently accepts unclosed quotes and extra fields.
This parser uses each file's own header, and detects and rejects a malformed file as a whole.

The result is a *record table*. In addition to the columns that identify the file, it has:

    header      the file's column names
    problem     the reason the file cannot be read, or null
    record_no   1-based for data records; 0 for the status row that every file has, even if rejected
    fields      the record's values

`problem` is the first applicable error code out of 'not_found', 'read_error', 'not_utf8', 'unclosed_quote',
'record_too_long', 'no_header' and 'too_many_fields'.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions import tsv
from pairsmith.functions.once import built_once, let

# Files up to this size are parsed whole, and larger ones line by line across tasks. Both give the same result.
WHOLE_FILE_BYTES = 2**20
# Session config key for the maximum record size in bytes, excluding the line terminator. Two stray quotes far apart
# could produce a value too large for a task's memory, so a file with a longer record is rejected.
MAX_RECORD_BYTES_KEY = "spark.pairsmith.tsv.maxRecordBytes"

RECORD_COLUMNS = ("header", "problem", "record_no", "fields")


def get_max_record_bytes(spark: SparkSession) -> int:
    """Return the limit configured under `MAX_RECORD_BYTES_KEY`, defaulting to 1 GiB."""
    return int(spark.conf.get(MAX_RECORD_BYTES_KEY, str(2**30)))


@built_once
def _build_parse_result(
    names: tuple[str, ...] | None, n_records: int | None, most_bytes: int
) -> Column:
    text = F.col("file_text")

    def validate_records(records: Column, rows: Column) -> Column:
        is_utf8 = F.is_valid_utf8(text)
        if n_records is not None:
            # Splitting has already replaced invalid UTF-8 bytes with U+FFFD.
            is_utf8 |= ~F.exists(
                records, lambda record: record.contains("\N{REPLACEMENT CHARACTER}")
            )
        header = F.lit(list(names)) if names else F.get(rows, 0)
        has_oversized_record = F.exists(
            records, lambda record: F.octet_length(record) > most_bytes
        )
        error = F.coalesce(
            F.when(text.isNull(), "not_found"),
            tsv.detect_parse_error(
                is_utf8,
                tsv.ends_in_quotes(F.try_element_at(records, F.lit(-1))),
                has_oversized_record,
            ),
            tsv.detect_shape_error(header, F.array_max(F.transform(rows, F.size))),
        )
        rows_with_header = F.concat(F.array(header), rows) if names else rows
        return F.struct(
            header.alias("header"),
            error.alias("problem"),
            rows_with_header.alias("rows"),
        )

    def parse_records(records: Column) -> Column:
        return let(
            F.transform(records, tsv.fields),
            lambda rows: validate_records(records, rows),
        )

    selected_records = (
        tsv.records(text)
        if n_records is None
        else F.slice(tsv.records(text), 1, n_records + (not names))
    )
    return let(selected_records, parse_records)


def parse_file_texts(
    files: DataFrame, names: Sequence[str] | None = None, n_records: int | None = None
) -> DataFrame:
    """Replace `file_text` with `header`, `problem` and `rows` (the header, then the records), one row per file.

    Null text indicates a missing file. If `names` is given, files are headerless and fields are named by position.
    If `n_records` is given, everything after that many data records is ignored, including malformed content.
    """
    identity_columns = [name for name in files.columns if name != "file_text"]
    parse_result = _build_parse_result(
        names and tuple(names), n_records, get_max_record_bytes(files.sparkSession)
    )
    # Expand the struct with a generator so its fields are evaluated once, regardless of downstream filters.
    return files.select(*identity_columns, F.inline(F.array(parse_result)))


def parse_file_records(
    files: DataFrame, names: Sequence[str] | None = None, n_records: int | None = None
) -> DataFrame:
    """Parse the `file_text` column into a record table without a shuffle. See `parse_file_texts` for the options."""
    output_rows = F.when(F.isnull("problem"), F.col("rows")).otherwise(
        F.array("header")
    )
    records = parse_file_texts(files, names, n_records).select(
        "*", F.posexplode(output_rows).alias("record_no", "fields")
    )
    return records.withColumn("record_no", F.col("record_no").cast("bigint")).drop(
        "rows"
    )
