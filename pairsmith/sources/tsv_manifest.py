"""Read TSV files in place: validate every file in one distributed pass, then read the records with a plain scan.

Validation results are stored in the *manifest*, a table with one row per file. The records are not materialized,
so the source files must not change while their records are in use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.functions import tsv
from pairsmith.operators.skew import lookup_join
from pairsmith.sources.input_files import InputFiles, is_incomplete_read, is_compressed
from pairsmith.sources.scratch import materialize, materialize_with_metrics
from pairsmith.sources.tsv_heads import read_heads
from pairsmith.sources.tsv_lines import (
    resolve_split_states,
    assemble_records,
    aggregate_file_stats,
)
from pairsmith.sources.tsv_records import (
    WHOLE_FILE_BYTES,
    parse_file_texts,
    get_max_record_bytes,
)

FILE_IDENTITY_COLUMNS = ("file_id", "path", "file_path")


def _add_series_offsets(files: DataFrame, one_series: bool) -> DataFrame:
    series_key = (
        F.lit("")
        if one_series
        else F.regexp_replace("file_path", r"/part-\d[^/]*\z", "/")
    )
    series_window = Window.partitionBy("path", series_key).orderBy("file_id")
    series_offset = F.sum("n_records").over(series_window) - F.col("n_records")
    global_offset = F.sum("n_records").over(Window.orderBy("file_id")) - F.col(
        "n_records"
    )
    with_offset = files.withColumn("all_records_before", global_offset)
    return with_offset.withColumns(
        {
            "series_id": F.min("file_id").over(series_window),
            "records_before": series_offset,
        }
    )


class TsvFiles:
    """A set of TSV files, headerless if `names` is given. Corrupt files are flagged in `problem` instead of raising.

    The `manifest` has the `FILE_IDENTITY_COLUMNS` from `InputFiles.listing`, plus each file's `size`, `header`,
    `problem` and `n_records`. Part files in a directory form one *series*, since their boundaries are arbitrary. Any
    other file is its own series, unless `one_series` groups all files together. `series_id` is the first `file_id` in
    the series, `records_before` is the file's record offset within it, and `all_records_before` is its global offset.
    """

    def __init__(
        self,
        files: InputFiles,
        names: Sequence[str] | None = None,
        one_series: bool = False,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ):
        self._files = files
        self._names = names
        self._whole_file_bytes = whole_file_bytes
        self._is_long = F.col("_metadata.file_size") > whole_file_bytes
        self._splits: DataFrame | None = None
        self._failed: list[str] = []
        small_files = parse_file_texts(files.texts(~self._is_long, lenient=True), names)
        small_file_stats = small_files.withColumn(
            "n_records", F.zeroifnull(F.size("rows")).cast("bigint") - 1
        ).drop("rows")
        listing = files.listing(
            files.sizes(), small_file_stats, *self._survey_long_files()
        )
        self.manifest, metrics = materialize_with_metrics(
            _add_series_offsets(self._judge(listing), one_series),
            "tsv-manifest",
            n_records=F.sum("n_records"),
            n_bytes=F.sum("size"),
            failed=F.collect_set(
                F.when(F.col("problem") == "read_error", F.col("scan_path"))
            ),
        )
        self.n_records = metrics["n_records"] or 0
        self.n_bytes = metrics["n_bytes"] or 0
        self._failed = metrics["failed"] or []

    def _survey_long_files(self) -> list[DataFrame]:
        """Return DataFrames with the statistics and any headers of large files, or an empty list if there are none."""
        files = self._files
        large_files = self._files.sizes().filter(F.col("size") > self._whole_file_bytes)
        total_bytes, has_compressed_files = large_files.agg(
            F.sum("size"), F.some(is_compressed("scan_path"))
        ).first()
        if not total_bytes:
            return []
        if has_compressed_files:
            self._failed = files.unreadable(self._is_long & is_compressed())
        self._split_bytes = files.split_bytes(total_bytes)
        lines = files.lines(self._is_long, self._split_bytes, lenient=True)
        self._splits = materialize(resolve_split_states(lines), "tsv-splits")
        file_stats = aggregate_file_stats(
            self._splits, get_max_record_bytes(files.spark)
        )
        if self._names:
            return [file_stats]
        header = tsv.fields(F.get(tsv.records(F.col("file_text")), 0)).alias("header")
        headers = read_heads(files, self._is_long, 1).select("scan_path", header)
        return [file_stats.withColumn("n_records", F.col("n_records") - 1), headers]

    def _judge(self, listing: DataFrame) -> DataFrame:
        """Resolve each file's `header`, `problem` and `n_records`. A small file with no text is empty or unreadable."""
        header = F.lit(list(self._names)) if self._names else F.col("header")
        size = F.col("size")
        read_failed = size.isNotNull() & F.isnull("n_records")
        max_fields = F.lit(0)
        if self._splits is not None:
            is_truncated = is_incomplete_read(F.col("bytes_read"), size)
            large_read_failed = F.when(
                is_compressed("scan_path"), F.col("scan_path").isin(self._failed)
            ).otherwise(is_truncated)
            read_failed = F.when(
                size > self._whole_file_bytes, large_read_failed
            ).otherwise(read_failed)
            max_fields = F.col("widest")
        error = F.coalesce(
            F.when(read_failed, "read_error"),
            "problem",
            tsv.detect_shape_error(header, max_fields),
        )
        n_records = F.zeroifnull(F.when(error.isNull(), F.col("n_records")))
        resolved_columns = {"header": header, "problem": error, "n_records": n_records}
        return listing.withColumns(resolved_columns).select(
            *FILE_IDENTITY_COLUMNS, "scan_path", "size", *resolved_columns
        )

    def _scan(self) -> DataFrame:
        """Scan the raw record text. Known unreadable files are excluded by path, so new read errors still surface."""
        is_readable = ~F.col("_metadata.file_path").isin(self._failed)
        texts = self._files.texts(is_readable & ~self._is_long)
        records = texts.select(
            "scan_path",
            F.posexplode(tsv.records(F.col("file_text"))).alias("position", "record"),
        )
        if self._splits is None:
            return records
        lines = self._files.lines(is_readable & self._is_long, self._split_bytes)
        return records.union(assemble_records(lines, self._splits))

    def data_records(self, columns: Sequence[str] = FILE_IDENTITY_COLUMNS) -> DataFrame:
        """Return the record table's data rows, joined with the given manifest `columns`."""
        record_no = F.col("position").cast("bigint") + (1 if self._names else 0)
        fields = tsv.fields(F.col("record")).alias("fields")
        records = (
            self._scan()
            .filter(record_no > 0)
            .select("scan_path", record_no.alias("record_no"), fields)
        )
        valid_files = self.manifest.filter(F.isnull("problem"))
        record_counts = valid_files.groupBy("scan_path").agg(
            F.max("n_records").alias("count")
        )
        joined = lookup_join(
            records,
            valid_files,
            ["scan_path"],
            "inner",
            ["record_no"],
            counts=record_counts,
        )
        return joined.select(*columns, "header", "problem", "record_no", "fields")

    def verdicts(self) -> DataFrame:
        """Return each file's status row (`record_no` 0) in the record table."""
        header_record = F.lit(0).cast("bigint").alias("record_no"), F.col(
            "header"
        ).alias("fields")
        return self.manifest.select(
            *FILE_IDENTITY_COLUMNS, "header", "problem", *header_record
        )

    def records(self) -> DataFrame:
        """Return the full record table: status rows and data rows."""
        return self.verdicts().union(self.data_records())
