"""Jobs that inject errors and repair blank injections.

A batch contains consecutive rows from one file, and the part files written by a job are treated as a single file. This
lets jobs exchange data through either TSV or Parquet. If `call_log` is set, every model attempt is appended to that folder.
"""

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.prompts import DEFAULT_PROMPTS, Prompts
from pairsmith.functions.text import is_blank
from pairsmith.inference import Model
from pairsmith.operators.batching import BATCH_SIZE
from pairsmith.operators.columns import filter_blank, filter_filled, order_by_group
from pairsmith.operators.failures import get_injection_failures
from pairsmith.operators.injection import (
    INJECTED_TEXT_COLUMN,
    inject_errors,
    has_request_fields,
    merge_repairs,
    reinject_errors,
    rewrites,
)
from pairsmith.plans.job import (
    JobResult,
    check_output,
    count_where,
    build_failure_report,
    finish_job,
    build_label_report,
    run_model,
    run_checkpointed_stage,
    with_call_log,
)
from pairsmith.schemas import (
    INJECTED_COLUMNS,
    PAIR_COLUMNS,
    ROW_ORDER_COLUMN,
    TABLE_SCHEMAS,
)
from pairsmith.sources.store import KeyedTable, Store, hash_settings
from pairsmith.sources.tables import load_rows, open_input, save_stage
from pairsmith.tasks import REINJECT


def inject(
    spark: SparkSession,
    source: str,
    output: str,
    model: Model,
    work: str | None = None,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = BATCH_SIZE,
    resend: bool = False,
    as_one_file: bool = False,
    call_log: str | None = None,
) -> JobResult:
    """Use the model to inject the requested error type into each translation.

    With a `work` folder, a resumed run sends only batches that have no stored response. `resend` also retries batches
    that previously failed. With `as_one_file`, batches span file boundaries, so batching does not depend on how the
    dataset is split into files.
    """
    check_output(spark, output, source, work, call_log)
    pairs, count_loaded = open_input(
        spark, source, PAIR_COLUMNS, as_one_file=as_one_file
    )
    stage = partial(
        inject_errors, pairs, prompts=prompts, rows_per_request=rows_per_request
    )
    rows, run_stats = run_model(
        spark, with_call_log(spark, model, call_log), work, stage, resend
    )
    counts = save_stage(
        rows,
        INJECTED_COLUMNS,
        output,
        rows_written=True,
        failed_rows=is_blank(INJECTED_TEXT_COLUMN),
    )
    failures = build_failure_report(get_injection_failures(rows))
    return finish_job(
        "inject",
        rows,
        rows_loaded=count_loaded(),
        **counts,
        failures=failures,
        **run_stats,
    )


def reinject(
    spark: SparkSession,
    source: str,
    output: str,
    model: Model,
    work: str | None = None,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = BATCH_SIZE,
    pass_no: int = 1,
    resend: bool = False,
    as_one_file: bool = False,
    call_log: str | None = None,
) -> JobResult:
    """Retry injection for rows with a blank result, leaving the other rows unchanged.

    Rows that were already filled are written first. Increment `pass_no` for each additional pass,
    or the service may treat its requests as duplicates. See `inject` for the other options.
    """
    check_output(spark, output, source, work, call_log)
    input_rows, count_loaded = open_input(
        spark, source, INJECTED_COLUMNS, as_one_file=as_one_file
    )
    injected = order_by_group(input_rows, is_blank(INJECTED_TEXT_COLUMN))
    stage = partial(
        reinject_errors,
        injected,
        prompts=prompts,
        rows_per_request=rows_per_request,
        pass_no=pass_no,
    )
    rows, run_stats = run_model(
        spark, with_call_log(spark, model, call_log), work, stage, resend
    )
    conditions = {
        "blank_rows_found": F.col(ROW_ORDER_COLUMN)[0] == 1,
        "rows_written": True,
        "failed_rows": is_blank(INJECTED_TEXT_COLUMN),
    }
    counts = save_stage(rows, INJECTED_COLUMNS, output, **conditions)
    failures = build_failure_report(get_injection_failures(rows, REINJECT))
    return finish_job(
        "reinject",
        rows,
        rows_loaded=count_loaded(),
        **counts,
        failures=failures,
        **run_stats,
    )


def two_passes(
    store: Store,
    pairs: DataFrame,
    model: Model,
    prompts: Prompts,
    rows_per_request: int,
) -> tuple[DataFrame, dict[str, int]]:
    """Run injection and one repair pass, checkpointing each. `passes` counts the requests that included each row."""
    settings = {"prompts": prompts, "rows_per_request": rows_per_request}
    was_sent = F.isnotnull("call").cast("int")
    injected = run_checkpointed_stage(
        store, "injected", model, partial(inject_errors, pairs, **settings)
    )
    repair_stage = partial(
        inject_errors,
        filter_blank(injected, INJECTED_TEXT_COLUMN),
        task=REINJECT,
        **settings,
    )
    retried = run_checkpointed_stage(store, "retried", model, repair_stage)
    rows = merge_repairs(
        injected.withColumn("passes", was_sent),
        retried.withColumn("passes", 2 * was_sent),
    )
    filled_in_first_pass = F.col("passes") == 1
    counts = count_where(
        rows,
        rows_injected=True,
        blank_after_injection=~filled_in_first_pass,
        blank_after_repair=is_blank(INJECTED_TEXT_COLUMN),
    )
    return rows, counts


def inject_and_repair(
    spark: SparkSession,
    source: str,
    output: str,
    model: Model,
    work: str,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = 1,
    call_log: str | None = None,
) -> JobResult:
    """Inject errors and retry blank results once. Defaults to one row per request to prevent misaligned responses."""
    check_output(spark, output, source, work, call_log)
    model = with_call_log(spark, model, call_log)
    pairs = load_rows(spark, source, PAIR_COLUMNS)
    store = Store(spark, work).tie_to(source, model.identity, prompts, rows_per_request)
    rows, counts = two_passes(store, pairs, model, prompts, rows_per_request)
    save_stage(rows, INJECTED_COLUMNS, output)
    return finish_job("inject_and_repair", rows, **counts)


def repair_until_filled(
    spark: SparkSession,
    source: str,
    output: str,
    model: Model,
    work: str,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = BATCH_SIZE,
    call_log: str | None = None,
) -> JobResult:
    """Run repair passes until a pass fills no rows, recording `filled_in_pass` for each row.

    Each pass reads only the previous pass's checkpoint, so the workload shrinks as blanks are filled. A restarted
    job resumes after the last completed pass.
    """
    check_output(spark, output, source, work, call_log)
    model = with_call_log(spark, model, call_log)
    injected = load_rows(spark, source, INJECTED_COLUMNS)
    store = Store(spark, work).tie_to(source, model.identity, prompts, rows_per_request)
    blank_rows = filter_blank(injected, INJECTED_TEXT_COLUMN).withColumn(
        INJECTED_TEXT_COLUMN, F.lit("")
    )
    filled_dfs = [
        filter_filled(injected, INJECTED_TEXT_COLUMN).withColumn(
            "filled_in_pass", F.lit(0)
        )
    ]
    pending = blank_rows.filter(has_request_fields())
    pass_stats = []
    for pass_no in count(1):
        task = REINJECT.in_pass(pass_no)
        stage = partial(
            inject_errors,
            pending,
            prompts=prompts,
            rows_per_request=rows_per_request,
            task=task,
        )
        retried = run_checkpointed_stage(store, f"pass-{pass_no}", model, stage).drop(
            "call"
        )
        pass_stats.append(
            {
                "pass_no": pass_no,
                **count_where(
                    retried, sent=True, filled=~is_blank(INJECTED_TEXT_COLUMN)
                ),
            }
        )
        if not pass_stats[-1]["filled"]:
            break
        filled_dfs.append(
            filter_filled(retried, INJECTED_TEXT_COLUMN).withColumn(
                "filled_in_pass", F.lit(pass_no)
            )
        )
        pending = filter_blank(retried, INJECTED_TEXT_COLUMN)
    unrepaired = retried.unionByName(blank_rows.filter(~has_request_fields()))
    rows = reduce(DataFrame.unionByName, filled_dfs).unionByName(
        unrepaired, allowMissingColumns=True
    )
    save_stage(rows, INJECTED_COLUMNS, output)
    return finish_job("repair_until_filled", rows, passes=pass_stats)


def injected_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the keyed table of injected rows maintained by `repair_table`."""
    return KeyedTable(
        Store(spark, location),
        f"{TABLE_SCHEMAS['injected_pairs']}, repaired boolean",
        ["row_id"],
    )


def upsert_repairs(table: KeyedTable, repairs: DataFrame) -> None:
    """Upsert new `mt_de_injected` values by `row_id`, updating only stored rows that are still blank."""
    blank_rows = filter_blank(table.read(), INJECTED_TEXT_COLUMN).drop(
        INJECTED_TEXT_COLUMN
    )
    updates = filter_filled(repairs, INJECTED_TEXT_COLUMN).select(
        "row_id", INJECTED_TEXT_COLUMN
    )
    table.upsert(blank_rows.join(updates, "row_id").withColumn("repaired", F.lit(True)))


def repair_table(
    spark: SparkSession,
    source: str,
    location: str,
    model: Model,
    prompts: Prompts = DEFAULT_PROMPTS,
    rows_per_request: int = BATCH_SIZE,
    pass_no: int = 1,
    call_log: str | None = None,
) -> JobResult:
    """Run a repair pass on the table at `location`, updating only the repaired rows.

    The table is initialized from `source`. Returned rows have a `merge_state` of 'updated', 'still_blank' or
    'kept'. Rerunning the same pass with the same model is idempotent and sends no requests.
    """
    table = injected_table(spark, location)
    model = with_call_log(spark, model, call_log)
    table.create(
        load_rows(spark, source, INJECTED_COLUMNS).withColumn("repaired", F.lit(False))
    )
    table.store.tie_to(source)
    blank_rows = filter_blank(table.read(), INJECTED_TEXT_COLUMN)
    task = REINJECT.in_pass(pass_no)
    stage = partial(
        rewrites,
        blank_rows,
        prompts=prompts,
        rows_per_request=rows_per_request,
        task=task,
    )
    checkpoint_name = (
        f"repairs-{pass_no}-{hash_settings(model.identity, prompts, rows_per_request)}"
    )
    upsert_repairs(
        table, run_checkpointed_stage(table.store, checkpoint_name, model, stage)
    )
    merge_state = (
        F.when(F.col("repaired"), "updated")
        .when(is_blank(INJECTED_TEXT_COLUMN), "still_blank")
        .otherwise("kept")
    )
    rows = table.read().withColumn("merge_state", merge_state)
    return finish_job(
        "repair_table", rows, rows_per_state=build_label_report(rows, "merge_state")
    )
