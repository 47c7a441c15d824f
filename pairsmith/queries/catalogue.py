"""Look up and run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pairsmith.plans.job import JobResult, check_output, finish_job
from pairsmith.queries import (
    annotation,
    audits,
    calls,
    crawl,
    datasets,
    files,
    injection,
    learning,
    releases,
    steps,
    streams,
)
from pairsmith.schemas import TABLE_SCHEMAS
from pairsmith.sources.tables import save_rows, read_saved_rows, table_path

_QUERY_MODULES = (
    annotation,
    audits,
    calls,
    crawl,
    datasets,
    files,
    injection,
    learning,
    releases,
    steps,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _find_function(name: str, prefix: str = "") -> Callable[..., DataFrame]:
    choices = {
        query_name: query
        for query_name, query in all_queries().items()
        if query_name.startswith(prefix)
    }
    if name not in choices:
        raise ValueError(
            f"There is no {name!r}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]


def save_query(spark: SparkSession, name: str, tables: str, output: str) -> JobResult:
    """Run a query, such as dead_links or model_usage_by_file, on a folder of tables, and write its result."""
    query = _find_function(name)
    check_output(spark, output, *(table_path(tables, table) for table in TABLE_SCHEMAS))
    result_df = query(spark, tables)
    save_rows(result_df, output)
    written_df = read_saved_rows(result_df, output)
    return finish_job(name, written_df, rows_written=written_df.count())


def follow(
    spark: SparkSession,
    name: str,
    tables: str,
    location: str,
    interval: str | None = None,
) -> JobResult:
    """Run a streaming job, such as stream_call_failures, on a folder of tables to update its output table.

    With a trigger `interval`, such as '1 minute', keep running until stopped.
    """
    result_df = _find_function(name, prefix="stream_")(
        spark, tables, location, interval
    )
    return finish_job(name, result_df, rows_stored=result_df.count())
