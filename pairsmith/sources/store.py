"""Crash-safe Parquet storage for completed job stages and keyed tables that support upserts.

Data is never overwritten. Each table is written to a new directory and committed by an empty marker
file named after that directory, so an interruption at any point leaves the previous state readable.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsmith.sources.filesystem import Location, literal_path
from pairsmith.sources.input_files import InputFiles
from pairsmith.sources.scratch import materialize, scratch_scope

PARTITION_COLUMN = "hash_part"
# Session config key for the partition count of a new `KeyedTable`. The default depends on the initial row count.
TABLE_PARTITIONS_KEY = "spark.pairsmith.tableParts"
ROWS_PER_PARTITION = 1_000_000

_MIN_PARTITIONS = 8
# False on each partition's placeholder row, which ensures the partition is written even if all its rows are deleted.
_IS_ROW_COLUMN = "_is_row"


def hash_settings(*settings: object) -> str:
    """Return a short hash that identifies the given settings."""
    return sha256(repr(settings).encode()).hexdigest()[:32]


class Store:
    """A directory of named, write-once tables, each committed atomically.

    Only `names` refreshes the directory listing. A single writer is assumed, so `put` and `get` rely on the cached
    listing plus any later writes, and their cost does not grow with the number of tables.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._listed: dict[str, str] | None = None
        self._written: set[str] = set()

    def _markers(self, marker_type: str) -> list[str]:
        return Location(self.spark, f"{self.location}/{marker_type}").names()

    def _mark(self, marker_type: str, name: str) -> None:
        Location(self.spark, f"{self.location}/{marker_type}/{name}").touch()

    def _folders(self) -> dict[str, str]:
        if self._listed is None:
            self._listed = {
                table_dir.rpartition(".")[0]: table_dir
                for table_dir in self._markers("finished")
            }
        return self._listed

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the committed tables that start with `prefix`."""
        self._listed = None
        return sorted(name for name in self._folders() if name.startswith(prefix))

    def put(self, name: str, df: DataFrame) -> None:
        """Write `df` as table `name` unless it is already committed, partitioning by `PARTITION_COLUMN` if present."""
        if name not in self._folders():
            table_dir = f"{name}.{uuid4().hex}"
            df.write.parquet(
                f"{self.location}/tables/{table_dir}",
                partitionBy=(
                    PARTITION_COLUMN if PARTITION_COLUMN in df.columns else None
                ),
            )
            self._mark("finished", table_dir)
            self._folders()[name] = table_dir
            self._written.add(name)

    def get(
        self, names: Sequence[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the named tables into one DataFrame. `schema` is required if `names` may be empty."""
        if not names:
            # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(literal_path(self.paths(name)[1]) for name in names))

    def ensure(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, building it only if it has not already been committed."""
        if name in self._folders():
            return self.get([name])
        df = build_fn()
        self.put(name, df)
        return self.get([name], df.schema)

    def paths(self, name: str) -> tuple[str, str]:
        """Return the paths of a table's commit marker and data directory, in safe deletion order."""
        table_dir = self._folders()[name]
        return (
            f"{self.location}/finished/{table_dir}",
            f"{self.location}/tables/{table_dir}",
        )

    def retire(self, names: Sequence[str]) -> None:
        """Delete the named tables, skipping any that were not written by this instance."""
        for name in self._written.intersection(names):
            for path in self.paths(name):
                Location(self.spark, path).remove()
            self._written.remove(name)
            del self._folders()[name]

    def setting(self, name: str, default_factory: Callable[[], int]) -> int:
        """Return a persisted integer setting, initializing it from `default_factory` on first use."""
        if not self._markers(name):
            self._mark(name, str(default_factory()))
        return int(self._markers(name)[0])

    def begin_run(self) -> int:
        """Record the start of a run on this store and return its 1-based run number."""
        run_no = len(self._markers("runs")) + 1
        self._mark("runs", str(run_no))
        return run_no

    def tie_to(self, input_path: str, *settings: object) -> "Store":
        """Fail if the store was filled from another input, model or settings, as it would be stale."""
        digest = hash_settings(
            InputFiles(self.spark, input_path).fingerprint(), *settings
        )
        if self._markers("origin") not in ([], [digest]):
            raise ValueError(
                f"{self.location} holds work on another input, model or settings; use a new folder"
            )
        self._mark("origin", digest)
        return self


class KeyedTable:
    """A Parquet table with one row per key, hash-partitioned on `parted_by` (the key columns by default).

    Upserts are copy-on-write: the affected partitions are merged with an anti join and a union, then written as one
    new table in the store. Reads use the latest version of each partition. For each key, the row with the highest
    `precedence` is kept and ties go to the latest write, so upserts are idempotent. A single writer is assumed.
    """

    def __init__(
        self,
        store: Store,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[Column | str] = (),
        parted_by: Sequence[str] | None = None,
    ):
        self.store = store
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._precedence = precedence
        self._parted_by = list(parted_by or keys)

    def _newest_copies(self) -> dict[int, str]:
        """Map each partition to the name of the store table that holds its latest version."""
        latest_versions: dict[int, str] = {}
        versions = self.store.names("parts-")
        num_partitions = self.store.setting("parts", int) if versions else 0
        while versions and len(latest_versions) < num_partitions:
            version = versions.pop()
            entries = Location(self.store.spark, self.store.paths(version)[1]).names()
            latest_versions = {
                int(entry.removeprefix(f"{PARTITION_COLUMN}=")): version
                for entry in entries
                if entry.startswith(PARTITION_COLUMN)
            } | latest_versions
        return latest_versions

    def _read(
        self, latest_versions: dict[int, str], partitions: Sequence[int]
    ) -> DataFrame:
        partition_dirs = [
            f"{self.store.paths(latest_versions[partition])[1]}/{PARTITION_COLUMN}={partition}"
            for partition in partitions
            if partition in latest_versions
        ]
        if not partition_dirs:
            return self.store.get([], self._schema)
        stored_df = self.store.spark.read.schema(
            f"{self._schema}, {_IS_ROW_COLUMN} boolean"
        ).parquet(*map(literal_path, partition_dirs))
        return stored_df.filter(_IS_ROW_COLUMN).drop(_IS_ROW_COLUMN)

    def _part(self, df: DataFrame) -> Column:
        def choose_num_partitions() -> int:
            configured_count = self.store.spark.conf.get(TABLE_PARTITIONS_KEY, None)
            return int(
                configured_count
                or max(df.count() // ROWS_PER_PARTITION, _MIN_PARTITIONS)
            )

        return F.pmod(
            F.xxhash64(*self._parted_by),
            F.lit(self.store.setting("parts", choose_num_partitions)),
        ).alias(PARTITION_COLUMN)

    def _parts_of(self, df: DataFrame) -> list[int]:
        return df.agg(F.collect_set(self._part(df))).first()[0]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `near` is given, prune to the partitions that its `parted_by` values hash to."""
        latest_versions = self._newest_copies()
        return self._read(
            latest_versions,
            list(latest_versions) if near is None else self._parts_of(near),
        )

    def create(self, df: DataFrame) -> None:
        """Initialize the table with `df` unless it already exists."""
        if not self.store.names("parts-"):
            self.upsert(df)

    def upsert(self, df: DataFrame, delete_where: Column | bool = False) -> None:
        """Upsert `df`, which must have unique keys. Rows matching `delete_where` delete their key instead.

        Superseded versions written by this run are retained until the next upsert, so in-flight reads can finish.
        """
        cast_columns = (
            F.col(field.name).cast(field.dataType) for field in self._fields
        )
        is_upsert = ~F.lit(delete_where).eqNullSafe(True)
        latest_versions = self._newest_copies()
        existing_versions = self.store.names("parts-")
        with scratch_scope(self.store.spark):
            changes_df = materialize(
                df.select(*cast_columns, is_upsert.alias(_IS_ROW_COLUMN)), "changes"
            )
            affected_partitions = self._parts_of(changes_df)
            merged_df = self._merge(
                self._read(latest_versions, affected_partitions).withColumn(
                    _IS_ROW_COLUMN, F.lit(True)
                ),
                changes_df,
            )
            placeholders_df = changes_df.sparkSession.range(1).select(
                F.explode(F.lit(affected_partitions).cast("array<bigint>")).alias(
                    PARTITION_COLUMN
                )
            )
            output_df = merged_df.select("*", self._part(changes_df)).unionByName(
                placeholders_df, allowMissingColumns=True
            )
            version_no = (
                int(existing_versions[-1].removeprefix("parts-")) + 1
                if existing_versions
                else 0
            )
            # Unlike repartitioning, the rebalance hint lets multiple tasks write a skewed partition.
            self.store.put(
                f"parts-{version_no:012d}",
                output_df.fillna({_IS_ROW_COLUMN: False}).hint(
                    "rebalance", PARTITION_COLUMN
                ),
            )
        self.store.retire(
            [
                version
                for version in existing_versions
                if version not in latest_versions.values()
            ]
        )

    def _merge(self, current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_key = F.struct(*self._keys)
        changed_keys_df = changes_df.select(F.struct(*self._keys).alias("_key"))
        if self._precedence:
            matched_df = current_df.join(
                changed_keys_df, join_key == F.col("_key"), "left_semi"
            ).withColumn("_is_new", F.lit(False))
            top_ranked_row = F.max_by(
                F.struct(*changes_df.columns), F.struct(*self._precedence, "_is_new")
            ).alias("winner")
            candidates_df = changes_df.withColumn("_is_new", F.lit(True)).union(
                matched_df
            )
            changes_df = (
                candidates_df.groupBy(self._keys).agg(top_ranked_row).select("winner.*")
            )
        return changes_df.filter(_IS_ROW_COLUMN).union(
            current_df.join(changed_keys_df, join_key == F.col("_key"), "left_anti")
        )
