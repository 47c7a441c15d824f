"""Read the first records of TSV files on executors, without copying files or scanning large ones in full."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions import tsv
from pairsmith.sources.input_files import (
    WHOLE_FILE_SPLIT_BYTES,
    InputFiles,
    is_incomplete_read,
    is_compressed,
)
from pairsmith.sources.tsv_records import (
    WHOLE_FILE_BYTES,
    get_max_record_bytes,
    parse_file_records,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _take_records(
    lines: Iterator[tuple[bytes, bool, bool]], n_records: int, max_record_bytes: int
) -> tuple[bytes, str]:
    """Return the text of the first `n_records` records and the stop reason: 'count', 'file' or 'record_too_long'.

    Each line has two flags: whether it ends inside quotes when starting outside them, and when starting inside.
    """
    text = bytearray()
    record_start = 0
    in_quotes = False
    for line, if_outside, if_inside in lines:
        in_quotes = if_inside if in_quotes else if_outside
        record_bytes = (
            len(text)
            - record_start
            + len(line)
            - (line.endswith(b"\r") and not in_quotes)
        )
        if record_bytes > max_record_bytes:
            return b"", "record_too_long"
        text += line + b"\n"
        if not in_quotes:
            record_start = len(text)
            n_records = n_records - (record_bytes > 0)
            if not n_records:
                return bytes(text), "count"
    return bytes(text), "file"


def read_heads(files: InputFiles, file_filter: Column, n_records: int) -> DataFrame:
    """Read the first `n_records` records of files matching `file_filter`, as `scan_path`, `file_text` and `ended_by`.

    Each file is read by one task, which stops as soon as it has enough records, regardless of their length. A read
    error is treated as EOF, and a file that yields no lines produces no row.
    """
    max_record_bytes = get_max_record_bytes(files.spark)

    def take_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan_path = None

        def iter_lines() -> Iterator[tuple[bytes, bool, bool]]:
            nonlocal scan_path
            for batch in batches:
                scan_path = batch["scan_path"][:1]
                yield from (
                    tuple(value.as_py() for value in line)
                    for line in zip(*batch.columns[1:])
                )

        text, stop_reason = _take_records(iter_lines(), n_records, max_record_bytes)
        if scan_path is not None:
            yield pa.record_batch(
                {"scan_path": scan_path, "file_text": [text], "ended_by": [stop_reason]}
            )

    line = F.col("line")
    end_states = tsv.ends_in_quotes(line).alias(
        "if_outside"
    ), tsv.continuation_ends_in_quotes(line).alias("if_inside")
    lines = files.lines(file_filter, WHOLE_FILE_SPLIT_BYTES, lenient=True).select(
        "scan_path", line.cast("binary"), *end_states
    )
    heads = lines.mapInArrow(
        take_head, "scan_path string, file_text binary, ended_by string"
    )
    return heads.withColumn("file_text", F.col("file_text").cast("string"))


def _read_large_file_heads(
    files: InputFiles, file_filter: Column, n_records: int
) -> DataFrame:
    """Return `scan_path`, `file_text`, any known `failure`, and `bytes_read` for uncompressed files at apparent EOF."""
    reached_eof = F.col("ended_by") == "file"
    text_bytes = F.octet_length("file_text")
    suspect_paths = (
        read_heads(files, file_filter & is_compressed(), n_records)
        .filter(reached_eof)
        .select("scan_path")
        .toArrow()[0]
    )
    unreadable_paths = (
        files.unreadable(F.col("_metadata.file_path").isin(suspect_paths.to_pylist()))
        if len(suspect_paths)
        else []
    )
    return read_heads(files, file_filter, n_records).select(
        "scan_path",
        "file_text",
        F.when(F.col("ended_by") == "record_too_long", "record_too_long")
        .when(F.col("scan_path").isin(unreadable_paths), "read_error")
        .alias("failure"),
        F.when(reached_eof & ~is_compressed("scan_path"), text_bytes).alias(
            "bytes_read"
        ),
    )


def parse_heads(
    files: InputFiles,
    n_records: int,
    n_files: int | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse each file's header and first `n_records` records into a record table with `file_id` and `file_path`.

    Corruption after those records is ignored, except that small files must be readable in full. If `n_files` is set,
    only the first `n_files` files are opened.
    """
    listing = files.listing(files.sizes()).drop("path")
    file_filter = F.lit(True)
    if n_files is not None:
        first_files = listing.filter(F.col("file_id") < n_files).toArrow()
        listing = files.spark.createDataFrame(first_files)
        file_filter = F.col("_metadata.file_path").isin(
            first_files["scan_path"].to_pylist()
        )
    is_large = F.col("_metadata.file_size") > whole_file_bytes
    texts = _read_large_file_heads(
        files, file_filter & is_large, n_records + 1
    ).unionByName(
        files.texts(file_filter & ~is_large, lenient=True), allowMissingColumns=True
    )
    records = listing.join(
        parse_file_records(texts, n_records=n_records).hint("merge"),
        "scan_path",
        "left",
    )
    is_unmatched = F.isnull("record_no")
    bytes_read = F.col("bytes_read")
    error = (
        F.when(F.isnull("size"), "no_header")
        .when(
            is_unmatched
            | (bytes_read.isNotNull() & is_incomplete_read(bytes_read, F.col("size"))),
            "read_error",
        )
        .otherwise(F.coalesce("failure", "problem"))
    )
    validated_records = records.withColumns(
        {"problem": error, "record_no": F.zeroifnull("record_no")}
    )
    output_records = validated_records.filter(
        F.isnull("problem") | (F.col("record_no") == 0)
    )
    return output_records.select(
        "file_id", "file_path", "header", "problem", "record_no", "fields"
    )
