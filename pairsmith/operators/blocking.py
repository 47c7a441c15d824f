"""Blocklist filtering to exclude evaluation rows from the training set, and checks for leakage.

IDs are compared as exact, case-sensitive strings. Only blocklist lines are stripped, never a row's `rid`.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.text import is_blank, plain_id, strip
from pairsmith.operators.columns import cast_text, require_columns
from pairsmith.operators.skew import can_broadcast, lookup_join


def parse_id_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a `rid` from each non-blank `raw_line`, keeping duplicates."""
    return lines_df.filter(~is_blank("raw_line")).select(strip("raw_line").alias("rid"))


def listed_ids(lines_df: DataFrame) -> DataFrame:
    """Parse the distinct IDs from a blocklist. No line is treated as a header or a comment."""
    return parse_id_lines(lines_df).distinct()


def _join_ids(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        cast_text(require_columns(df, ["rid"]), ["rid"]), ids_df, ["rid"], how
    )


def block_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose `rid` is in the ID set `ids_df`. Rows with a null `rid` are kept."""
    return _join_ids(df, ids_df, "left_anti")


def keep_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep only rows whose `rid` is in `ids_df`; the complement of `block_ids`."""
    return _join_ids(df, ids_df, "left_semi")


def assign_splits(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Add `split`: 'eval' for rows whose `rid` is in the ID set `ids_df`, and 'train' otherwise."""
    return _join_ids(df, ids_df.withColumn("split", F.lit("eval")), "left").fillna(
        {"split": "train"}
    )


def blocklist_coverage(
    lines_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each blocklist ID's `n_lines`, its blocked row count `n_<name>` per table, and whether it is `unused`.

    All inputs are unioned into one aggregation, so hot keys are partially aggregated before the shuffle.
    """
    tagged_dfs = [
        table.select("rid", F.lit(name).alias("found_in"))
        for name, table in tables.items()
    ]
    combined_df = reduce(DataFrame.unionByName, tagged_dfs)
    blocklist_df = parse_id_lines(lines_df)
    if can_broadcast(blocklist_df):
        combined_df = combined_df.join(F.broadcast(blocklist_df), "rid", "left_semi")
    return (
        combined_df.unionByName(blocklist_df, allowMissingColumns=True)
        .groupBy("rid")
        .agg(
            F.count_if(F.isnull("found_in")).alias("n_lines"),
            *(
                F.count_if(F.col("found_in") == name).alias(f"n_{name}")
                for name in tables
            ),
            (F.count("found_in") == 0).alias("unused"),
        )
        .filter(F.col("n_lines") > 0)
    )


def find_id_format_leaks(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Find rows that match the blocklist only after ID normalisation, each with the matching `listed_id`."""
    variants_df = ids_df.groupBy(plain_id("rid").alias("plain")).agg(
        F.collect_set("rid").alias("listed")
    )
    matched_df = lookup_join(
        df.select("row_id", "rid", plain_id("rid").alias("plain")),
        variants_df,
        ["plain"],
        "inner",
    )
    leaked_df = matched_df.filter(~F.array_contains("listed", F.col("rid")))
    return leaked_df.select("row_id", "rid", F.array_min("listed").alias("listed_id"))
