"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.sources.filesystem import literal_path
from pairsmith.sources.scratch import scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STRIPE_CELLS = 2**15
_SUM_FAN_IN = 256


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by ''."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD, for code that decodes the text."""
    return F.make_valid_utf8(text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other columns are pruned and cannot collide with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions (at least one) needed for about `partition_bytes` of text each."""
    return ceil(
        (docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 1)
        / partition_bytes
    )


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`. Nulls and other values are ignored; conflicting labels resolve to 1."""
    label = F.col(column).try_cast("int")
    valid_labels = labels.filter(label.isin(0, 1) & F.isnotnull("doc_id"))
    return valid_labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(label).alias("label")
    )


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def checkpoint_table(df: DataFrame, purpose: str) -> DataFrame:
    """Truncate the lineage of `df` by writing it to the shared checkpoint directory, which survives executor loss."""
    return materialize_at(df, scratch_path(df.sparkSession, purpose))


def sum_stripes(
    df: DataFrame,
    stripe_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]],
) -> DataFrame:
    """Apply `stripe_fn` to each partition and sum the resulting float64 arrays by `stripe` into the `cells` column."""
    schema = "stripe bigint, part bigint, cells binary"

    def serialize_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_group = TaskContext.get().partitionId() // _SUM_FAN_IN
        for stripe, cells in stripe_fn(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                {
                    "stripe": [stripe],
                    "part": [partition_group],
                    "cells": [cells.tobytes()],
                }
            )

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(np.frombuffer(cells.as_buffer()) for cells in batch["cells"])
        yield batch.slice(0, 1).set_column(2, "cells", pa.array([total.tobytes()]))

    partial_sums = (
        df.mapInArrow(serialize_stripes, schema)
        .groupBy("stripe", "part")
        .applyInArrow(sum_group, schema)
    )
    return partial_sums.groupBy("stripe").applyInArrow(sum_group, schema)


def sum_matrices(
    df: DataFrame,
    matrix_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the sum of `matrix_fn(batch)` over all batches of `df`.

    Each partition computes a partial sum. These are split into stripes and tree-aggregated in two shuffles, so
    the driver collects only one matrix regardless of the number of partitions.
    """

    def sum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        total = sum(matrix_fn(batch).astype(np.float64).ravel() for batch in batches)
        if isinstance(total, np.ndarray):
            for stripe in range(0, len(total), _STRIPE_CELLS):
                yield stripe, total[stripe : stripe + _STRIPE_CELLS]

    stripes = sum_stripes(df, sum_partition).toArrow().sort_by("stripe")
    return np.frombuffer(
        b"".join(stripes["cells"].to_pylist()) or bytes(8 * prod(shape))
    ).reshape(shape)
