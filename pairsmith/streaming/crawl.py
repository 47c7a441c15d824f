"""Incrementally update page text from a stream of fetches."""

from pyspark.sql import DataFrame, SparkSession

from pairsmith.operators.corpus import (
    LAYOUTS,
    Layouts,
    extract_body,
    latest_fetches,
    usable_fetches,
)
from pairsmith.sources.store import KeyedTable, Store
from pairsmith.streaming.runner import run_stream


def bodies_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the target table of `upsert_page_bodies`. It keeps the latest fetch per URL, regardless of write order."""
    schema = "url string, source string, fetch_id bigint, fetched_at timestamp_ntz, text string"
    return KeyedTable(
        Store(spark, location), schema, ["url"], precedence=["fetched_at", "fetch_id"]
    )


def upsert_page_bodies(
    fetches: DataFrame,
    location: str,
    layouts: Layouts = LAYOUTS,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest paragraph text for each URL. Only the latest fetch per URL in each micro-batch is parsed."""
    table = bodies_table(fetches.sparkSession, location)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(
            extract_body(
                latest_fetches(batch, "source", "fetch_id", "fetched_at", "html"),
                layouts,
            )
        )

    run_stream(usable_fetches(fetches, layouts), table.store, upsert_batch, interval)
    return table.read()
