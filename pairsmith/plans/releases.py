"""Composite jobs: a multi-stage pipeline, a full release build, and a combined failure report."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.inference import Model
from pairsmith.operators.annotation import annotate_dataset
from pairsmith.operators.batching import BATCH_SIZE
from pairsmith.operators.failures import get_annotation_failures, get_injection_failures
from pairsmith.operators.injection import inject_errors
from pairsmith.plans.annotation import check_judged_output, save_judged
from pairsmith.plans.datasets import (
    assemble,
    block,
    save_splits,
    read_saved_splits,
    split_dataset,
)
from pairsmith.plans.injection import inject, reinject
from pairsmith.plans.job import (
    JobResult,
    check_output,
    build_failure_report,
    finish_job,
    build_label_report,
    run_model,
)
from pairsmith.schemas import (
    INJECTED_COLUMNS,
    JUDGE_INPUT_COLUMNS,
    JUDGED_COLUMNS,
    PAIR_COLUMNS,
)
from pairsmith.sources.publishing import published_together
from pairsmith.sources.tables import (
    load_numbered_records,
    load_rows,
    save_intermediate_table,
    save_rows,
    read_saved_rows,
)

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def chain_stages(
    spark: SparkSession,
    source: str,
    clean: str,
    blocklist: str,
    folder: str,
    model: Model,
    work: str | None = None,
    prompts: Prompts = DEFAULT_PROMPTS,
) -> JobResult:
    """Run injection, repair, assembly and blocklist filtering as separate jobs, each reading the previous job's table.

    Each stage writes a Parquet table to `folder`, with columns that preserve row identity and order, plus TSV files with
    headers in the same row order under the stage's name. The returned rows are read back from those TSV files.
    """
    table_paths = {
        stage: f"{folder}/{stage}.parquet"
        for stage in ("injected", "repaired", "assembled", "train")
    }
    stages = {
        "injected": (
            INJECTED_COLUMNS,
            partial(inject, spark, source, model=model, work=work, prompts=prompts),
        ),
        "repaired": (
            INJECTED_COLUMNS,
            partial(
                reinject,
                spark,
                table_paths["injected"],
                model=model,
                work=work,
                prompts=prompts,
            ),
        ),
        "assembled": (
            PAIR_COLUMNS,
            partial(assemble, spark, table_paths["repaired"], clean),
        ),
        "train": (
            PAIR_COLUMNS,
            partial(block, spark, table_paths["assembled"], blocklist),
        ),
    }
    for stage, table_path in table_paths.items():
        for output in (table_path, f"{folder}/{stage}"):
            check_output(spark, output, source, clean, blocklist, work)
    reports, stage_dfs = {}, []
    for stage, (columns, job) in stages.items():
        result = job(f"{folder}/{stage}")
        save_intermediate_table(result.rows, columns, table_paths[stage])
        reports[stage] = result.report
        stage_dfs.append(
            load_numbered_records(spark, f"{folder}/{stage}").select(
                F.lit(stage).alias("stage"), "*"
            )
        )
    return finish_job("chain_stages", _union_by_name(stage_dfs), **reports)


def _prepare_eval_pairs(dataset: DataFrame) -> DataFrame:
    """Return the evaluation rows, normalized to match their saved form, with a deterministic `row_id`."""
    row_id = F.shiftleft(F.col("origin_row_id").cast("bigint"), 1) + (
        F.col("origin") == "clean"
    ).cast("int")
    normalized_columns = {name: F.nullif(name, F.lit("")) for name in PAIR_COLUMNS}
    eval_rows = dataset.filter(F.col("split") == "eval")
    return eval_rows.withColumns(
        {"row_id": row_id, **normalized_columns}
    ).withColumnRenamed("target_err", "label")


def build_release(
    spark: SparkSession,
    injected: str,
    clean: str,
    blocklist: str,
    folder: str,
    model: Model,
    work: str | None = None,
    prompts: Prompts = DEFAULT_PROMPTS,
) -> JobResult:
    """Write a full release to `folder`: `train`, `eval`, and `judged` (the evaluation rows with their ratings).

    Only evaluation texts are sent to the model. Nothing is published until all outputs are written, so an interrupted run
    leaves the previous release intact. The returned rows are read back from the published files.
    """
    train_path, eval_path, judged_path = (
        f"{folder}/{part}" for part in ("train", "eval", "judged")
    )
    for check, output in (
        (check_output, train_path),
        (check_output, eval_path),
        (check_judged_output, judged_path),
    ):
        check(spark, output, injected, clean, blocklist, work)
    dataset = split_dataset(spark, injected, clean, blocklist)
    annotated, run_stats = run_model(
        spark,
        model,
        work,
        partial(annotate_dataset, _prepare_eval_pairs(dataset), prompts=prompts),
    )
    with published_together(spark):
        save_splits(dataset, train_path, eval_path)
        judge_report = save_judged(annotated, judged_path)
    release_dfs = [
        read_saved_splits(dataset, train_path, eval_path).withColumnsRenamed(
            {"split": "part", "target_err": "label"}
        ),
        read_saved_rows(annotated.select(*JUDGED_COLUMNS), judged_path).withColumn(
            "part", F.lit("judged")
        ),
    ]
    rows = _union_by_name(release_dfs).select("part", "rid", *JUDGED_COLUMNS)
    counts = {
        name: judge_report[name]
        for name in ("failed_rows", "unparseable_replies", "unparseable_per_reason")
    }
    label_report = build_label_report(rows, "label", by=("part",))
    return finish_job(
        "build_release",
        rows,
        rows_per_part_and_label=label_report,
        **counts,
        **run_stats,
    )


def explain_failures(
    spark: SparkSession,
    to_inject: str,
    to_annotate: str,
    output: str,
    model: Model,
    work: str | None = None,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = BATCH_SIZE,
) -> JobResult:
    """Write the failure reason and last request error for each row left blank by injection or unrated by annotation.

    Pass the `work` folder of the original runs to reuse their stored responses without making new model calls.
    """
    check_output(spark, output, to_inject, to_annotate, work)
    pairs = load_rows(spark, to_inject, PAIR_COLUMNS)
    unrated = load_rows(spark, to_annotate, JUDGE_INPUT_COLUMNS, headed=False)

    def get_failures(model: Model) -> DataFrame:
        injection_failures = get_injection_failures(
            inject_errors(pairs, model, prompts, rows_per_request)
        )
        return injection_failures.unionByName(
            get_annotation_failures(annotate_dataset(unrated, model, prompts))
        )

    rows, run_stats = run_model(spark, model, work, get_failures)
    save_rows(rows, output)
    return finish_job(
        "explain_failures", rows, failures=build_failure_report(rows), **run_stats
    )
