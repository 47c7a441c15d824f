"""Incrementally update training sets and audit counts from streams of rows and evaluation IDs."""

from pyspark.sql import DataFrame, SparkSession

from pairsmith.operators.assembly import assemble_dataset
from pairsmith.operators.audit import audit_rows
from pairsmith.operators.blocking import block_ids, parse_id_lines, keep_ids
from pairsmith.schemas import TABLE_SCHEMAS
from pairsmith.sources.store import KeyedTable, Store
from pairsmith.streaming.runner import run_stream

_TRAIN_SCHEMA = "origin string, row_id bigint, rid string, src_en string, mt_de string, target_err string"


def read_appended_train_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read all rows written so far by `append_train_rows`."""
    store = Store(spark, location)
    return store.get(store.names("batch-"), _TRAIN_SCHEMA)


def append_train_rows(
    injected_df: DataFrame,
    clean_df: DataFrame,
    blocklist_df: DataFrame,
    location: str,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming error-injected and clean rows, excluding IDs in the static `blocklist_df`."""
    store = Store(blocklist_df.sparkSession, location)

    def append_batch(batch_df: DataFrame, batch_no: int) -> None:
        store.put(f"batch-{batch_no}", block_ids(batch_df, blocklist_df))

    run_stream(assemble_dataset(injected_df, clean_df), store, append_batch, interval)
    return read_appended_train_rows(store.spark, location)


def train_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table for `delete_blocklisted_rows`."""
    return KeyedTable(
        Store(spark, location),
        TABLE_SCHEMAS["labelled_pairs"],
        ["row_id"],
        parted_by=["rid"],
    )


def delete_blocklisted_rows(
    initial_df: DataFrame,
    id_lines_df: DataFrame,
    location: str,
    interval: str | None = None,
) -> DataFrame:
    """Initialize the table once from `initial_df`, then delete rows whose ID arrives in `id_lines_df`."""
    table = train_table(id_lines_df.sparkSession, location)
    table.create(initial_df)

    def delete_matching_rows(ids_df: DataFrame, _: int) -> None:
        table.upsert(
            keep_ids(table.read(near=ids_df), ids_df.distinct()), delete_where=True
        )

    run_stream(parse_id_lines(id_lines_df), table.store, delete_matching_rows, interval)
    return table.read()


def audit_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table for `upsert_audit_counts`."""
    schema = "file_id bigint, metric string, item string, n bigint"
    return KeyedTable(Store(spark, location), schema, ["file_id", "metric", "item"])


def upsert_audit_counts(
    df: DataFrame, location: str, interval: str | None = None
) -> DataFrame:
    """Maintain row, label and missing-value counts per file. Each micro-batch upserts only the changed totals."""
    table = audit_table(df.sparkSession, location)
    run_stream(
        audit_rows(df),
        table.store,
        lambda totals_df, _: table.upsert(totals_df),
        interval,
    )
    return table.read()
