"""Helpers for reading streams and running Structured Streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.schemas import TABLE_SCHEMAS
from pairsmith.session import session_settings
from pairsmith.sources.filesystem import Location, literal_path
from pairsmith.sources.store import Store

# State is retained to handle arbitrarily late rows, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema of `table_name`."""
    location = Location(spark, path).require()
    pattern = literal_path(location.uri)
    if location.is_file():
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, _, filename = pattern.rpartition("/")
        pattern = f"{parent_dir}/{{{filename}}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**options)
        .parquet(pattern)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation combines them before
    the shuffle. In a stream, `current_timestamp` is the micro-batch timestamp, which is stable across replays.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def run_stream(
    df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> None:
    """Call `process_batch` with each micro-batch of new or updated rows and its batch number.

    The last micro-batch may be replayed after a restart, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    missing_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if df.sparkSession.conf.get(key, None) is None
    }
    with session_settings(df.sparkSession, missing_conf):
        query = writer.start(checkpointLocation=f"{store.location}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()
