"""Listing and scanning of a job's input files."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial, reduce
from hashlib import sha256

import pyarrow as pa
from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsmith.session import session_settings
from pairsmith.sources.filesystem import (
    Location,
    is_within_folder,
    literal_path,
    to_metadata_path,
)

# Larger than any input file, so each file is read as a single split.
WHOLE_FILE_SPLIT_BYTES = 2**44

_IGNORED_FILE_PATTERN = re.compile(r"[_.].*|.*\._COPYING_", re.DOTALL)
# File extensions that Spark recognizes as compressed.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_FAILED_READ_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+)\.\s"
)
_BYTE_ORDER_MARK_BYTES = 3
_FILE_PATHS_STRUCT = pa.struct(
    {
        "path_no": pa.int32(),
        **dict.fromkeys(("path", "file_path", "scan_path"), pa.string()),
    }
)


def is_compressed(path: Column | str = "_metadata.file_path") -> Column:
    """Check whether a file has an extension that Spark decompresses on read."""
    return F.rlike(path, F.lit(_COMPRESSED_FILE_PATTERN))


def is_incomplete_read(bytes_read: Column, file_size: Column) -> Column:
    """Check whether the bytes read, including LFs, fall short of an uncompressed file's size, allowing for a BOM."""
    return F.zeroifnull(bytes_read) + _BYTE_ORDER_MARK_BYTES < file_size


def _deduplicate_nested_paths(uris: list[str]) -> list[str]:
    """Drop duplicate and nested paths so that no file is read twice."""
    root_uris: list[str] = []
    for uri in sorted(uris, key=lambda uri: uri.split("/")):
        if not root_uris or not is_within_folder(uri, root_uris[-1]):
            root_uris.append(uri)
    return root_uris


class InputFiles:
    """A set of input files and recursively scanned directories. A missing path raises `FileNotFoundError`.

    Within a directory, names that start with '_' or '.' are treated as metadata and skipped. Spark skips such a file
    even when it is passed explicitly, so in that case it is mounted under a non-hidden name in Hadoop ViewFS. No data
    is copied. A file's `scan_path` is the path that scans report, and its `file_path` is the actual path.
    """

    def __init__(self, spark: SparkSession, *paths: str):
        self.spark = spark
        self._named: list[tuple[int, str, str, str]] = []
        self._folders: list[tuple[int, str, str]] = []
        self._mounts: dict[str, str] = {}
        self._roots = _deduplicate_nested_paths(
            [self._add(path_no, str(path)) for path_no, path in enumerate(paths)]
        )

    def _add(self, path_no: int, path: str) -> str:
        """Register an input path and return the URI that Spark should read it from."""
        location = Location(self.spark, path).require()
        uri = location.uri
        if not location.is_file():
            self._folders.append((path_no, path, uri))
            return uri
        scan_path = file_path = location.encoded_uri
        if _IGNORED_FILE_PATTERN.fullmatch(uri.rpartition("/")[2]):
            mount_table = f"file-{sha256(uri.encode()).hexdigest()[:32]}"
            link_name = "data" + re.search(r"(\.\w+)?\Z", uri)[0]
            self._mounts[f"fs.viewfs.mounttable.{mount_table}.link./{link_name}"] = (
                file_path
            )
            scan_path = uri = f"viewfs://{mount_table}/{link_name}"
        self._named.append((path_no, path, file_path, scan_path))
        return uri

    def scan(self, file_format: str, **options: object) -> DataFrame:
        """Read all input files in the given format."""
        options = {"recursiveFileLookup": True, **self._mounts, **options}
        return self.spark.read.load(
            list(map(literal_path, self._roots)), file_format, **options
        )

    @cached_property
    def _names_by_folder(self) -> list[JavaArray]:
        """One JVM array of file URIs per input directory. Unlike a scan, this includes empty files."""
        scan_dfs = (
            self.spark.read.text(literal_path(uri), recursiveFileLookup=True)
            for *_, uri in self._folders
        )
        return [scan_df._jdf.inputFiles() for scan_df in scan_dfs]

    def any_file(self) -> str:
        """Return the URI of one input file. Raise if there are none, so this is not mistaken for an empty dataset."""
        uris = [uri for *_, uri in self._named] or [
            file_uris[0] for file_uris in self._names_by_folder if len(file_uris)
        ]
        if not uris:
            raise FileNotFoundError(f"No data files in {', '.join(self._roots)}")
        return uris[0]

    @cached_property
    def _statuses(self) -> DataFrame:
        return self.scan("binaryFile")

    def sizes(self) -> DataFrame:
        """Return the `scan_path` and `size` of every non-empty file without reading its contents."""
        return self._statuses.select(
            F.col("_metadata.file_path").alias("scan_path"),
            F.col("length").alias("size"),
        )

    def fingerprint(self) -> int | None:
        """Return a hash that changes when a file is added, removed or rewritten. Only file metadata is read."""
        return self._statuses.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def _names(self) -> DataFrame:
        """Return one row per input path and file. Directory listings go from Spark to the tasks, bypassing Python."""
        spark, jvm = self.spark, self.spark._jvm
        explicit_files = pa.Table.from_struct_array(
            pa.array(self._named, _FILE_PATHS_STRUCT)
        )
        listing_dfs = [spark.createDataFrame(explicit_files)] if self._named else []
        for (path_no, path, _), file_uris in zip(self._folders, self._names_by_folder):
            uri_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(file_uris)
            listing_jdf = spark._jsparkSession.createDataset(
                uri_seq, jvm.org.apache.spark.sql.Encoders.STRING()
            )
            uri = F.regexp_replace("value", r"\A(\w+:)///", "$1/")
            listing_dfs.append(
                DataFrame(listing_jdf, spark).select(
                    F.lit(path_no), F.lit(path), uri, uri
                )
            )
        return reduce(DataFrame.union, listing_dfs).toDF(*_FILE_PATHS_STRUCT.names)

    def listing(self, *metadata_dfs: DataFrame) -> DataFrame:
        """List each file's `file_id` (from 0, ordered by input path and name), `path`, `file_path` and `scan_path`.

        The result also includes the columns of `metadata_dfs`, each of which has at most one row per `scan_path`. The
        rows are narrow, with only a few per file, so they are merged and numbered in a single partition.
        """
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            metadata_dfs,
            self._names(),
        )
        metadata_columns = combined_df.columns[len(_FILE_PATHS_STRUCT) :]
        file_window = Window.partitionBy("scan_path")
        enriched_df = combined_df.repartition(1).withColumns(
            {
                column: F.first(column, ignorenulls=True).over(file_window)
                for column in metadata_columns
            }
        )
        decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
        file_id = (
            F.row_number().over(Window.orderBy("path_no", decoded_path)) - 1
        ).cast("bigint")
        return enriched_df.filter(F.isnotnull("path")).select(
            file_id.alias("file_id"), *_FILE_PATHS_STRUCT.names[1:], *metadata_columns
        )

    def texts(self, file_filter: Column, lenient: bool = False) -> DataFrame:
        """Return the `scan_path` and full `file_text` of each file whose `_metadata` matches `file_filter`.

        If `lenient` is set, unreadable files are skipped instead of failing the job.
        """
        scan_df = self.scan("text", wholetext=True, ignoreCorruptFiles=lenient).filter(
            file_filter
        )
        return scan_df.select(
            F.col("_metadata.file_path").alias("scan_path"),
            F.col("value").alias("file_text"),
        )

    def lines(
        self, file_filter: Column, split_bytes: int, lenient: bool = False
    ) -> DataFrame:
        """Return each LF-delimited `line` with its `scan_path` and `split_start`. Each task reads one split in order.

        Spark would normally recompute the splits for each action, based on the current cluster size. They are planned
        once here so that per-split results stay valid across passes. If `lenient` is set, a read error silently skips
        the rest of its split.
        """
        scan_df = self.scan("text", lineSep="\n", ignoreCorruptFiles=lenient).filter(
            file_filter
        )
        lines_jdf = scan_df.select(
            "_metadata.file_path", "_metadata.file_block_start", "value"
        )._jdf
        split_settings = {
            "maxPartitionBytes": split_bytes,
            "openCostInBytes": split_bytes,
            "maxPartitionNum": 2**31 - 1,
        }
        with session_settings(
            self.spark,
            {f"spark.sql.files.{key}": value for key, value in split_settings.items()},
        ):
            splits_rdd = lines_jdf.queryExecution().toRdd()
        planned_jdf = self.spark._jsparkSession.internalCreateDataFrame(
            splits_rdd, lines_jdf.schema(), False
        )
        return DataFrame(planned_jdf, self.spark).toDF(
            "scan_path", "split_start", "line"
        )

    def split_bytes(self, total_bytes: int) -> int:
        """Compute the split size for a scan of `total_bytes` from the Spark config."""
        sql_conf = self.spark._jsparkSession.sessionState().conf()
        bytes_per_core = total_bytes // self.spark.sparkContext.defaultParallelism
        return min(
            sql_conf.filesMaxPartitionBytes(),
            max(sql_conf.filesOpenCostInBytes(), bytes_per_core, 1),
        )

    def unreadable(self, file_filter: Column) -> list[str]:
        """Return the `scan_path` of each file matching `file_filter` that cannot be read in full.

        Intended for compressed files, whose size does not show whether a lenient read was truncated. Only a job failure
        does, so all files are read in one job first. If that fails, each is read in its own job, concurrently.
        """
        validation_rdd = (
            self.lines(file_filter, WHOLE_FILE_SPLIT_BYTES)
            .filter(F.octet_length("line") < 0)
            .rdd
        )
        sc = self.spark.sparkContext
        all_partition_ids = list(range(validation_rdd.getNumPartitions()))

        def find_unreadable_file(*partition_ids: int) -> str | None:
            try:
                sc.runJob(validation_rdd, list, partition_ids)
            except (Py4JJavaError, PySparkException) as error:
                if not (path_match := _FAILED_READ_PATTERN.search(str(error))):
                    raise
                return to_metadata_path(path_match[1])
            return None

        if not all_partition_ids or not find_unreadable_file(*all_partition_ids):
            return []
        with ThreadPoolExecutor(sc.defaultParallelism) as pool:
            return list(filter(None, pool.map(find_unreadable_file, all_partition_ids)))
