"""Assembly of error-injected and clean rows into one labelled dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.operators.columns import cast_text, require_columns, select_contract
from pairsmith.schemas import OUTPUT_PARTITION_COLUMN, PAIR_COLUMNS, ROW_ORDER_COLUMN


def promote_injected(injected_df: DataFrame) -> DataFrame:
    """Replace `mt_de` with the error-injected translation and drop `mt_de_injected`."""
    require_columns(injected_df, ["mt_de_injected"])
    return injected_df.withColumn("mt_de", F.col("mt_de_injected")).drop(
        "mt_de_injected"
    )


def assemble_dataset(injected_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Union two batch or streaming inputs, adding `origin` and keeping the `row_id` and ordering columns they share.

    Nothing is filtered or deduplicated: a blank injection keeps its error label.
    """
    metadata_columns = [
        name
        for name in ("row_id", ROW_ORDER_COLUMN, OUTPUT_PARTITION_COLUMN)
        if name in injected_df.columns and name in clean_df.columns
    ]

    def tag_origin(df: DataFrame, origin: str) -> DataFrame:
        pairs_df = cast_text(
            select_contract(df, [*metadata_columns, *PAIR_COLUMNS]), PAIR_COLUMNS
        )
        return pairs_df.select(F.lit(origin).alias("origin"), "*")

    return tag_origin(promote_injected(injected_df), "injected").unionByName(
        tag_origin(clean_df, "clean")
    )
