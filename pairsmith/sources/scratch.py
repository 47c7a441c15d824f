"""Intermediate tables, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pairsmith.sources.filesystem import Location, literal_path

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


@cache
def _get_local_scratch_dir() -> str:
    """Return the temporary directory used in local mode when no checkpoint directory is configured."""
    return f"file:{tempfile.mkdtemp(prefix='pairsmith-')}"


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_dir()


def persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_scratch_dir(spark).rstrip('/')}/pairsmith-{app_id}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a `persistent_path` registered for cleanup by the enclosing `scratch_scope`, if any."""
    path = persistent_path(spark, prefix)
    _scoped_paths.get([]).append(path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back, so that later actions do not repeat parsing or model calls."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize_with_metrics(
    df: DataFrame, prefix: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the aggregates observed during the write, which may be None if it is empty."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        prefix,
    )
    return materialized_df, dict.fromkeys(aggregates) | observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within the block.

    DataFrames backed by those directories must be consumed inside the block.
    """
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            Location(spark, path).remove()
