"""Spark session setup for the CLI and local development.

The library requires a classic session, not Spark Connect, because it calls the JVM for size estimates and listings.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Repair passes and micro-batches rerun the same plans, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_spark_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the `spark-submit` cluster, or in local mode if `local_cores` is set."""
    builder = SparkSession.builder.appName("pairsmith").config(map=_DEFAULT_SPARK_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.python.unix.domain.socket.enabled", os.name == "posix")
        )
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
