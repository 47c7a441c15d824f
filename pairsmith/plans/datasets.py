"""Jobs that assemble, split and publish datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.inference import Model
from pairsmith.operators.assembly import assemble_dataset
from pairsmith.operators.batching import BATCH_SIZE
from pairsmith.operators.blocking import assign_splits, block_ids
from pairsmith.operators.columns import order_by_group
from pairsmith.plans.injection import two_passes
from pairsmith.plans.job import (
    JobResult,
    check_output,
    finish_job,
    build_label_report,
    save_dataset,
    with_call_log,
)
from pairsmith.schemas import OUTPUT_PARTITION_COLUMN, PAIR_COLUMNS
from pairsmith.sources.publishing import published_together
from pairsmith.sources.scratch import materialize
from pairsmith.sources.store import Store
from pairsmith.sources.tables import (
    PartitionedInput,
    load_rows,
    open_input,
    open_partitioned_input,
    read_id_list,
    save_stage,
    read_saved_rows,
)

# Assembly drops the correct translation, so that column is not required in the input.
_CORRUPTED_COLUMNS = ("rid", "src_en", "target_err", "mt_de_injected")


def _assemble_in_order(injected: DataFrame, clean: DataFrame) -> DataFrame:
    """Assemble the dataset with corrupted rows first.

    Row IDs may collide across the two inputs, so rows are keyed by `origin` and `origin_row_id`.
    """
    assembled_df = assemble_dataset(
        order_by_group(injected, 0), order_by_group(clean, 1)
    )
    return assembled_df.withColumnRenamed("row_id", "origin_row_id")


def assemble(spark: SparkSession, injected: str, clean: str, output: str) -> JobResult:
    """Write the corrupted rows followed by the clean rows as one labelled four-column dataset."""
    check_output(spark, output, injected, clean)
    injected_input = open_partitioned_input(spark, injected, _CORRUPTED_COLUMNS)
    clean_input = open_partitioned_input(spark, clean, PAIR_COLUMNS)
    df = _assemble_in_order(injected_input.rows, clean_input.rows)
    is_injected = F.col("origin") == "injected"
    if OUTPUT_PARTITION_COLUMN in df.columns:
        df = df.withColumn(
            OUTPUT_PARTITION_COLUMN,
            F.col(OUTPUT_PARTITION_COLUMN)
            + F.when(is_injected, 0).otherwise(injected_input.n_parts),
        )
    n_partitions = injected_input.n_parts + clean_input.n_parts
    counts = save_dataset(
        df, output, n_partitions, injected_rows=is_injected, clean_rows=~is_injected
    )
    return finish_job("assemble", df.drop(OUTPUT_PARTITION_COLUMN), **counts)


def _snapshot_blocklist(spark: SparkSession, blocklist: str) -> DataFrame:
    """Snapshot the blocklist so the output, report and returned rows stay consistent even if IDs are added later."""
    return materialize(read_id_list(spark, blocklist), "listed-ids")


def _save_unblocked(
    job: str,
    dataset_input: PartitionedInput,
    blocklist_df: DataFrame,
    columns: Sequence[str],
    output: str,
    store: bool = False,
) -> JobResult:
    unblocked_df = block_ids(dataset_input.rows, blocklist_df)
    if store:
        unblocked_df = materialize(unblocked_df, "unblocked")
    counts = save_stage(
        unblocked_df, columns, output, dataset_input.n_parts, rows_kept=True
    )
    return finish_job(
        job,
        unblocked_df.drop(OUTPUT_PARTITION_COLUMN),
        rows_loaded=dataset_input.count_rows(),
        listed_ids=blocklist_df.count(),
        **counts
    )


def block(spark: SparkSession, dataset: str, blocklist: str, output: str) -> JobResult:
    """Write the dataset's four columns, excluding rows whose ID is on the evaluation blocklist."""
    check_output(spark, output, dataset, blocklist)
    blocklist_df = _snapshot_blocklist(spark, blocklist)
    dataset_input = open_partitioned_input(spark, dataset, PAIR_COLUMNS)
    # Rows without output partitions are sorted. Materialize them so the sort's sampling pass and the returned
    # result do not each recompute the join.
    return _save_unblocked(
        "block",
        dataset_input,
        blocklist_df,
        PAIR_COLUMNS,
        output,
        store=not dataset_input.n_parts,
    )


def block_files(
    spark: SparkSession, dataset: str, blocklist: str, output: str
) -> JobResult:
    """Drop the evaluation rows from any files with a `rid` column, preserving all columns and the record order."""
    check_output(spark, output, dataset, blocklist)
    blocklist_df = _snapshot_blocklist(spark, blocklist)
    return _save_unblocked(
        "block_files",
        open_partitioned_input(spark, dataset, ["rid"], whole=True),
        blocklist_df,
        ["record.*"],
        output,
    )


def split_dataset(
    spark: SparkSession, injected: str, clean: str, blocklist: str
) -> DataFrame:
    """Assemble the dataset and assign each row a `split`.

    The result is materialized, so later blocklist changes cannot move rows between splits.
    """
    blocklist_df = read_id_list(spark, blocklist)
    assembled_df = _assemble_in_order(
        load_rows(spark, injected, _CORRUPTED_COLUMNS),
        load_rows(spark, clean, PAIR_COLUMNS),
    )
    return materialize(assign_splits(assembled_df, blocklist_df), "splits")


def save_splits(df: DataFrame, train_output: str, eval_output: str) -> None:
    """Write each split from `split_dataset` to its output path, and publish both together."""
    with published_together(df.sparkSession):
        for split, output in (("train", train_output), ("eval", eval_output)):
            save_stage(df.filter(F.col("split") == split), PAIR_COLUMNS, output)


def read_saved_splits(df: DataFrame, train_output: str, eval_output: str) -> DataFrame:
    """Read back the files written by `save_splits`, adding a `split` column."""
    train_df, eval_df = (
        read_saved_rows(df.select(*PAIR_COLUMNS), output).select(
            F.lit(split).alias("split"), "*"
        )
        for split, output in (("train", train_output), ("eval", eval_output))
    )
    return train_df.union(eval_df)


def publish_splits(
    spark: SparkSession,
    injected: str,
    clean: str,
    blocklist: str,
    train_output: str,
    eval_output: str,
) -> JobResult:
    """Assemble the dataset and write training and evaluation files with disjoint IDs.

    Neither split is published until both are fully written. The returned rows are read from the published files.
    """
    check_output(spark, train_output, injected, clean, blocklist, eval_output)
    check_output(spark, eval_output, injected, clean, blocklist, train_output)
    splits_df = split_dataset(spark, injected, clean, blocklist)
    save_splits(splits_df, train_output, eval_output)
    published_df = read_saved_splits(splits_df, train_output, eval_output)
    return finish_job(
        "publish_splits",
        published_df,
        rows_per_split_and_label=build_label_report(splits_df, by=("split",)),
    )


def build_train_set(
    spark: SparkSession,
    source: str,
    clean: str,
    blocklist: str,
    output: str,
    model: Model,
    work: str,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = BATCH_SIZE,
    call_log: str | None = None,
) -> JobResult:
    """Run the full pipeline: inject errors, repair blanks, add the clean rows and exclude evaluation IDs.

    All inputs are validated before the model is called. A restart skips the stages checkpointed in `work`.
    """
    check_output(spark, output, source, clean, blocklist, work, call_log)
    blocklist_df = read_id_list(spark, blocklist)
    pairs_df = load_rows(spark, source, PAIR_COLUMNS)
    clean_input = open_input(spark, clean, PAIR_COLUMNS)
    store = Store(spark, work).tie_to(source, model.identity, prompts, rows_per_request)
    repaired_df, counts = two_passes(
        store,
        pairs_df,
        with_call_log(spark, model, call_log),
        prompts,
        rows_per_request,
    )
    repaired_df = order_by_group(repaired_df, F.col("passes") != 1)
    train_df = materialize(
        block_ids(_assemble_in_order(repaired_df, clean_input.rows), blocklist_df),
        "unblocked",
    )
    n_clean = clean_input.count_rows()
    write_counts = save_dataset(train_df, output)
    n_assembled = counts["rows_injected"] + n_clean
    counts.update(
        clean_rows=n_clean,
        rows_assembled=n_assembled,
        rows_blocked=n_assembled - write_counts["rows_written"],
    )
    return finish_job("build_train_set", train_df, **counts, **write_counts)
