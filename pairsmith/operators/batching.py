"""Batching of rows into model requests, and alignment of responses with their input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH_SIZE = 5
# A block spans 2**12 values of `row_id`, which is unique, so it has at most 4,096 rows.
BLOCK_BITS = 12
# A region spans 2**26 blocks, and there are at most 2**26 regions, however sparse the IDs are.
_REGION_BITS = 26


def _compute_block_offsets(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute the row offset of each block except a file's first: its region's offset plus its offset in the region."""
    region_keys = [*within, "_region"]
    block_keys = [*region_keys, "_block"]
    is_block = F.isnotnull("_block")
    # One window computes running totals at both levels: blocks within a region, and regions within a file.
    level_window = Window.partitionBy(
        *within, F.when(is_block, F.col("_region"))
    ).orderBy("_region", "_block")
    region_offset = F.max(F.when(~is_block, F.col("_before"))).over(
        Window.partitionBy(*region_keys)
    )
    return (
        df.withColumn("_region", F.shiftright("_block", _REGION_BITS))
        .groupingSets([block_keys, region_keys], *block_keys)
        .count()
        .withColumn("_before", F.sum("count").over(level_window) - F.col("count"))
        .select(*within, "_block", (region_offset + F.col("_before")).alias("_start"))
        .filter(is_block & (F.col("_start") > 0))
    )


def assign_batches(
    df: DataFrame,
    batch_size: int = BATCH_SIZE,
    within: Sequence[str] = ("file_id",),
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Split each file's rows, ordered by `row_id`, into batches of `batch_size`, adding 0-based `batch_no` and `slot`.

    A window partitioned by file would put a huge file into one task. Instead, rows are ranked within small
    blocks of `row_id`, and each block is offset by the running total of the preceding blocks' row counts.
    """
    if batch_size < 1:
        raise ValueError(f"A batch needs at least one row, not {batch_size}")
    block_keys = [*within, "_block"]
    with_block_df = df.withColumn("_block", F.shiftright("row_id", block_bits))
    offsets_df = _compute_block_offsets(with_block_df, within)
    rank = F.row_number().over(Window.partitionBy(*block_keys).orderBy("row_id"))
    return (
        with_block_df.join(offsets_df, block_keys, "left")
        .withColumn("_position", F.coalesce("_start", F.lit(0)) + rank - 1)
        .select(
            *df.columns,
            F.expr(f"_position div {batch_size:d}").alias("batch_no"),
            (F.col("_position") % batch_size).cast("int").alias("slot"),
        )
    )


def collect_batches(
    df: DataFrame, columns: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row per batch: its first row's IDs, the full rows as `members`, and their `columns` as `request`."""
    row_struct = F.struct(*df.columns)
    if batch_size == 1:
        batches_df = df.select("row_id", F.array(row_struct).alias("members"))
    else:
        sorted_members = F.array_sort(
            F.collect_list(row_struct),
            lambda a, b: F.when(a.row_id < b.row_id, -1).otherwise(1),
        )
        grouped = assign_batches(df, batch_size).groupBy("file_id", "batch_no")
        batches_df = grouped.agg(
            F.min("row_id").alias("row_id"), sorted_members.alias("members")
        )
    request = F.transform(
        "members", lambda row: F.struct(*(row[name].alias(name) for name in columns))
    )
    file_id = (
        [F.col("members")[0]["file_id"].alias("file_id")]
        if "file_id" in df.columns
        else []
    )
    return batches_df.select("row_id", *file_id, "members", request.alias("request"))


def align_outputs(
    batches_df: DataFrame, texts: Column, output_column: str, *passthrough_columns: str
) -> DataFrame:
    """Explode `members` into rows, adding the text at each row's position as `output_column` and an `is_aligned` flag.

    Texts are matched to rows by position only. If a response has too few or too many texts, any of them may
    be misaligned, so the whole batch gets '' and is left for a repair pass.
    """
    aligned_text = F.coalesce(
        F.when(F.col("is_aligned"), F.get("_texts", F.col("_slot"))), F.lit("")
    )
    return (
        batches_df.select("members", texts.alias("_texts"), *passthrough_columns)
        .withColumn("is_aligned", F.size("_texts") == F.size("members"))
        .select("*", F.posexplode("members").alias("_slot", "_member"))
        .select(
            "_member.*",
            aligned_text.alias(output_column),
            *passthrough_columns,
            "is_aligned",
        )
    )
