"""Incremental exact deduplication using a persistent index of SHA-256 digests."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.llm.frames import select_id_and_text, checkpoint_table
from pairsmith.operators.skew import lookup_join
from pairsmith.sources.filesystem import Location

DIGESTS_PER_BUCKET = 4_000_000

_BUCKETS_MARKER = "_buckets-"


class DigestIndex:
    """A Parquet table at `location` with one row per distinct text: its `digest` and retained document's `keep_id`.

    The table is bucketed and sorted by digest, so incoming batches can be joined to it without shuffling the index.
    `n_buckets` applies only when creating the index; use one bucket per `DIGESTS_PER_BUCKET` expected texts.
    Later sessions can reopen the same location. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, n_buckets: int = 1024):
        self._spark = spark
        index_dir = Location(spark, location)
        markers = [
            name for name in index_dir.names() if name.startswith(_BUCKETS_MARKER)
        ]
        if not markers and index_dir.names():
            raise FileExistsError(
                f"{index_dir.uri} holds files that are not a digest index"
            )
        self.n_buckets = (
            int(markers[0].removeprefix(_BUCKETS_MARKER)) if markers else n_buckets
        )
        Location(spark, f"{index_dir.uri}/{_BUCKETS_MARKER}{self.n_buckets}").touch()
        self._table = f"digest_index_{sha256(index_dir.uri.encode()).hexdigest()[:24]}_{self.n_buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION {{uri}}",
            uri=index_dir.uri,
        )

    def entries(self) -> DataFrame:
        """Refresh and return the index table."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti join."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and flag which of its rows to keep.

        Returns `doc_id`, `keep_id`, `group_size` (rows in this batch with the same text), `kept` and `text_sha256`.
        Texts are compared byte for byte. An already indexed text retains its `keep_id`; for a new text, the row with
        the largest `doc_id` is kept. The operation is idempotent, so an interrupted batch can be retried.
        Digests are shuffled rather than texts. Counts use map-side aggregation, and hot keys are salted with a
        checkpointed row number, so even fully identical rows are distributed across tasks.

        Null is treated as '', and texts are hashed without truncation. A null `doc_id` ranks below any other, and
        exactly one row is kept on ties in ID and text. Other columns are dropped. Empty input gives an empty result.
        """
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        row_no = F.monotonically_increasing_id().alias("row_no")
        digests = checkpoint_table(
            select_id_and_text(docs).select("doc_id", digest, row_no), "digests"
        )
        aggregated = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"),
            F.coalesce(F.max_by("row_no", "doc_id"), F.min("row_no")).alias("best_row"),
            F.count("*").alias("group_size"),
        )
        groups = checkpoint_table(aggregated, "digest-groups")
        new_entries = self.unseen(groups.select("digest", "keep_id"))
        new_entries.repartition(self.n_buckets, "digest").write.insertInto(self._table)

        lookup = groups.drop("keep_id").join(self.entries().hint("merge"), "digest")
        group_sizes = groups.select("digest", F.col("group_size").alias("count"))
        return lookup_join(
            digests,
            lookup,
            ["digest"],
            "inner",
            identity=["row_no"],
            counts=group_sizes,
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            (
                F.col("doc_id").eqNullSafe(F.col("keep_id"))
                & (F.col("row_no") == F.col("best_row"))
            ).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
