"""Dataset profiling and quality checks: size, label balance, missing values, invalid rows and duplicate IDs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.functions.text import is_blank, is_missing
from pairsmith.operators.assembly import assemble_dataset
from pairsmith.operators.blocking import assign_splits
from pairsmith.operators.columns import require_columns, get_order_column
from pairsmith.schemas import LABELS, PAIR_COLUMNS

LABEL_COLUMN = "target_err"


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and comma-separated column names."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(",".join(df.columns)).alias("column_names"),
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` rows with a 1-based `row_no`."""
    if n < 1:
        raise ValueError(f"A preview needs at least one row, not {n}")
    order_column = get_order_column(df)
    return (
        df.orderBy(order_column)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(order_column)).alias("row_no"), "*")
    )


def label_distribution(
    df: DataFrame, label: str = LABEL_COLUMN, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per `by` group and exact non-null label. The result is empty if the label column is missing."""
    labelled_df = (
        df if label in df.columns else df.withColumn(label, F.lit(None).cast("string"))
    )
    return (
        labelled_df.filter(F.isnotnull(label))
        .groupBy(*by, label)
        .agg(F.count("*").alias("n_rows"))
    )


def rank_labels(df: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Return the label distribution with a `label_rank`, most frequent first. The window has one row per label."""
    frequency_window = Window.orderBy(F.desc("n_rows"), label)
    return label_distribution(df, label).withColumn(
        "label_rank", F.row_number().over(frequency_window)
    )


def label_balance_by_split(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return each label's row count and share in the training and evaluation splits."""
    splits = ("train", "eval")
    counts_df = (
        assign_splits(df.filter(F.isnotnull(LABEL_COLUMN)), ids_df)
        .groupBy(LABEL_COLUMN)
        .agg(
            *(
                F.count_if(F.col("split") == split).alias(f"n_{split}")
                for split in splits
            )
        )
    )
    global_window = Window.partitionBy()
    return counts_df.withColumns(
        {
            f"{split}_share": F.try_divide(
                f"n_{split}", F.sum(f"n_{split}").over(global_window)
            )
            for split in splits
        }
    )


def stage_row_counts(
    injected_df: DataFrame, clean_df: DataFrame, ids_df: DataFrame
) -> DataFrame:
    """Count the rows at each `stage`, from injection to the training set, in a single pass."""
    is_injected = F.col("origin") == "injected"
    has_blank_translation = is_blank("mt_de")
    kind = (
        F.when(~is_injected, "clean")
        .when(has_blank_translation, "blank")
        .otherwise("filled")
    )
    dataset_df = assign_splits(
        assemble_dataset(injected_df, clean_df).withColumn("kind", kind), ids_df
    ).select("kind", "split")
    combined_df = dataset_df.unionByName(
        ids_df.select(F.lit("id").alias("kind")), allowMissingColumns=True
    )
    stages = {
        "injected": F.col("kind").isin("blank", "filled"),
        "blank": F.col("kind") == "blank",
        "filled": F.col("kind") == "filled",
        "clean": F.col("kind") == "clean",
        "assembled": F.col("kind") != "id",
        "listed_ids": F.col("kind") == "id",
        "blocked": F.col("split") == "eval",
        "train": F.col("split") == "train",
    }
    counts_df = combined_df.agg(
        *(F.count_if(condition).alias(stage) for stage, condition in stages.items())
    )
    return counts_df.unpivot([], list(stages), "stage", "n")


def missing_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    only_nonzero: bool = True,
) -> DataFrame:
    """Count null or empty values per `by` group and `column_name`, along with the group's row count."""
    counts_df = (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(is_missing(name)).alias(name) for name in columns),
        )
        .unpivot([*by, "n_rows"], list(columns), "column_name", "n_missing")
        .select(*by, "column_name", "n_missing", "n_rows")
    )
    return counts_df.filter(F.col("n_missing") > 0) if only_nonzero else counts_df


def estimate_distinct_counts(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return exact row counts and approximate distinct ID and source counts per label (about 1% error by default).

    Only HyperLogLog sketches of a few kilobytes are shuffled; exact counts would shuffle every sentence.
    """

    def estimate_cardinality(name: str) -> Column:
        # Hash the values first: the sketch ignores '', which must count as a value here.
        value_hash = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, precision_bits))

    return (
        df.filter(F.isnotnull(LABEL_COLUMN))
        .groupBy(LABEL_COLUMN)
        .agg(
            F.count("*").alias("n_rows"),
            estimate_cardinality("rid").alias("distinct_rids"),
            estimate_cardinality("src_en").alias("distinct_sources"),
        )
    )


def get_validation_rules() -> dict[str, Column]:
    """Map each validation error name to a predicate matching the rows that have that error."""
    return {
        "blank_rid": is_blank("rid"),
        "blank_src_en": is_blank("src_en"),
        "blank_mt_de": is_blank("mt_de"),
        "bad_label": ~F.col(LABEL_COLUMN).isin(*LABELS).eqNullSafe(True),
    }


def validate_rows(df: DataFrame) -> DataFrame:
    """Add comma-separated validation errors as `problems`, and an `is_valid` flag for rows with none."""
    errors = F.concat_ws(
        ",",
        *(
            F.when(condition, error)
            for error, condition in get_validation_rules().items()
        ),
    )
    validated_df = require_columns(df, PAIR_COLUMNS).withColumn("problems", errors)
    return validated_df.withColumn("is_valid", F.col("problems") == "")


def rid_conflicts(df: DataFrame) -> DataFrame:
    """Find duplicate IDs in an assembled dataset, with row counts by origin and distinct source and label counts."""
    return (
        df.filter(F.isnotnull("rid"))
        .groupBy("rid")
        .agg(
            F.count_if(F.col("origin") == "injected").alias("n_injected"),
            F.count_if(F.col("origin") == "clean").alias("n_clean"),
            F.count_distinct("src_en").alias("n_sources"),
            F.count_distinct(LABEL_COLUMN).alias("n_labels"),
        )
        .filter(F.col("n_injected") + F.col("n_clean") > 1)
    )


def _metric_struct(
    metric: Column | str, item: Column | str = "", n: Column | int | None = 1
) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        F.lit(item).alias("item"),
        F.lit(n).cast("bigint").alias("n"),
    )


def _aggregate_metrics(df: DataFrame, by: Sequence[str], metrics: Column) -> DataFrame:
    metrics_df = df.select(*by, F.inline(metrics)).filter(F.isnotnull("metric"))
    return metrics_df.groupBy(*by, "metric", "item").agg(F.sum("n").alias("n"))


def audit_rows(
    df: DataFrame,
    columns: Sequence[str] = PAIR_COLUMNS,
    by: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Compute 'rows', 'label' (per value) and 'missing' (per column) metrics per `by` group, in batch or streaming."""
    label_metric = F.when(
        ~is_missing(LABEL_COLUMN), _metric_struct("label", F.col(LABEL_COLUMN))
    )
    missing_metrics = [
        F.when(is_missing(name), _metric_struct("missing", name)) for name in columns
    ]
    return _aggregate_metrics(
        df, by, F.array(_metric_struct("rows"), label_metric, *missing_metrics)
    )


def audit_records(records_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the `audit_rows` metrics for each file in a record table, using its own header; `by` identifies a file.

    Also emits a 'column' row with the position of each column name. A file that cannot be audited gets a
    single 'not_found' or 'unreadable' row.
    """

    def is_first_occurrence(name: Column, index: Column) -> Column:
        return F.array_position("header", name) == index + 1

    def build_column_metric(name: Column, index: Column) -> Column:
        return F.when(
            is_first_occurrence(name, index), _metric_struct("column", name, index + 1)
        )

    def build_missing_metric(name: Column, index: Column) -> Column:
        return F.when(
            is_missing(F.get("fields", index)) & is_first_occurrence(name, index),
            _metric_struct("missing", name),
        )

    label = F.get("fields", F.array_position("header", LABEL_COLUMN).cast("int") - 1)
    row_metrics = F.array(
        _metric_struct("rows"),
        F.when(~is_missing(label), _metric_struct("label", label)),
    )
    failure_reason = F.when(F.col("problem") == "not_found", "not_found").otherwise(
        "unreadable"
    )
    metrics = (
        F.when(
            F.col("record_no") > 0,
            F.concat(row_metrics, F.transform("header", build_missing_metric)),
        )
        .when(
            F.isnull("problem"),
            F.concat(
                F.array(_metric_struct("rows", n=0)),
                F.transform("header", build_column_metric),
            ),
        )
        .otherwise(F.array(_metric_struct(failure_reason, n=None)))
    )
    return _aggregate_metrics(records_df, by, metrics)
