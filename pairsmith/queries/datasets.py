"""Queries that assemble the dataset and exclude evaluation rows from the training set."""

from pyspark.sql import DataFrame, SparkSession

from pairsmith.inference import ReplayModel
from pairsmith.operators import assembly, audit, blocking
from pairsmith.operators.id_summary import block_ids_approximately
from pairsmith.plans import datasets
from pairsmith.queries.sql_parts import (
    ASSEMBLED_DATASET,
    BLOCKLIST_IDS,
    IS_BLOCKLISTED,
    is_blank_sql,
    align_outputs_sql,
    strip_sql,
)
from pairsmith.schemas import PAIR_COLUMNS
from pairsmith.sources.scratch import scratch_path
from pairsmith.sources.tables import read_table, table_path


def _ids(spark: SparkSession, folder: str) -> DataFrame:
    return blocking.listed_ids(read_table(spark, folder, "eval_id_lines"))


def _read_injected_and_clean(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "injected_pairs"), read_table(
        spark, folder, "clean_pairs"
    )


def _table_paths(folder: str, *names: str) -> list[str]:
    return [table_path(folder, name) for name in names]


def assemble_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Union the injected and clean rows into one labelled dataset."""
    input_paths = _table_paths(folder, "injected_pairs", "clean_pairs")
    return datasets.assemble(
        spark, *input_paths, scratch_path(spark, "dataset")
    ).rows.select(*PAIR_COLUMNS)


ASSEMBLE_DATASET_SQL = f"SELECT rid, src_en, mt_de, target_err FROM {ASSEMBLED_DATASET}"


def block_eval_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out dataset rows whose ID is on the evaluation blocklist."""
    input_paths = _table_paths(folder, "labelled_pairs", "eval_id_lines")
    return datasets.block(
        spark, *input_paths, scratch_path(spark, "train")
    ).rows.select("row_id", *PAIR_COLUMNS)


BLOCK_EVAL_ROWS_SQL = (
    f"SELECT * EXCLUDE file_id FROM labelled_pairs WHERE NOT {IS_BLOCKLISTED}"
)


def block_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out blocklisted rows before injection, so a training build spends no model calls on them."""
    return blocking.block_ids(
        read_table(spark, folder, "error_pairs"), _ids(spark, folder)
    )


BLOCK_IDS_SQL = f"SELECT * FROM error_pairs WHERE NOT {IS_BLOCKLISTED}"


def approx_block_eval_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the blocklist as an approximate membership filter: no false negatives, under 1% false positives."""
    blocklist_df = blocking.parse_id_lines(read_table(spark, folder, "eval_id_lines"))
    return block_ids_approximately(
        read_table(spark, folder, "labelled_pairs"), blocklist_df
    ).drop("file_id")


def publish_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the training and evaluation splits and return the written rows."""
    input_paths = _table_paths(folder, "injected_pairs", "clean_pairs", "eval_id_lines")
    return datasets.publish_splits(
        spark, *input_paths, scratch_path(spark, "train"), scratch_path(spark, "eval")
    ).rows


PUBLISH_SPLITS_SQL = f"""
    SELECT if({IS_BLOCKLISTED}, 'eval', 'train') AS split, nullif(rid, '') AS rid, nullif(src_en, '') AS src_en,
           nullif(mt_de, '') AS mt_de, nullif(target_err, '') AS target_err
    FROM {ASSEMBLED_DATASET}"""


def build_train_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training set end to end from the correct translations."""
    input_paths = _table_paths(folder, "error_pairs", "clean_pairs", "eval_id_lines")
    model = ReplayModel(read_table(spark, folder, "model_calls"))
    output = scratch_path(spark, "train")
    work_dir = scratch_path(spark, "work")
    return datasets.build_train_set(
        spark, *input_paths, output, model, work_dir
    ).rows.select(*PAIR_COLUMNS)


BUILD_TRAIN_SET_SQL = f"""
    WITH first_pass AS (
        SELECT e.*, coalesce(text, '') AS first_text
        FROM error_pairs e LEFT JOIN {align_outputs_sql("error_pairs", "inject")} USING (row_id)
    ), blanks AS (
        FROM first_pass WHERE first_text = ''
    ), dataset AS (
        SELECT rid, src_en, coalesce(text, first_text) AS mt_de, target_err
        FROM first_pass LEFT JOIN {align_outputs_sql("blanks", "reinject")} USING (row_id)
        UNION ALL SELECT rid, src_en, mt_de, target_err FROM clean_pairs
    )
    SELECT * FROM dataset WHERE NOT {IS_BLOCKLISTED}"""


def train_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count training rows per label after excluding the evaluation rows."""
    assembled_df = assembly.assemble_dataset(*_read_injected_and_clean(spark, folder))
    return audit.rank_labels(blocking.block_ids(assembled_df, _ids(spark, folder)))


TRAIN_LABEL_COUNTS_SQL = f"""
    SELECT target_err, count(*) AS n_rows,
           (row_number() OVER (ORDER BY count(*) DESC, target_err))::INT AS label_rank
    FROM {ASSEMBLED_DATASET} WHERE target_err IS NOT NULL AND NOT {IS_BLOCKLISTED} GROUP BY target_err"""


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows at each stage from the injected table to the training set, to detect dropped rows."""
    return audit.stage_row_counts(
        *_read_injected_and_clean(spark, folder), _ids(spark, folder)
    )


STAGE_ROW_COUNTS_SQL = f"""
    SELECT 'injected' AS stage, count(*) AS n FROM injected_pairs
    UNION ALL SELECT 'blank', count(*) FROM injected_pairs WHERE {is_blank_sql("mt_de_injected")}
    UNION ALL SELECT 'filled', count(*) FROM injected_pairs WHERE NOT {is_blank_sql("mt_de_injected")}
    UNION ALL SELECT 'clean', count(*) FROM clean_pairs
    UNION ALL SELECT 'assembled', count(*) FROM {ASSEMBLED_DATASET}
    UNION ALL SELECT 'listed_ids', count(DISTINCT rid) FROM {BLOCKLIST_IDS}
    UNION ALL SELECT 'blocked', count(*) FROM {ASSEMBLED_DATASET} WHERE {IS_BLOCKLISTED}
    UNION ALL SELECT 'train', count(*) FROM {ASSEMBLED_DATASET} WHERE NOT {IS_BLOCKLISTED}"""


def label_balance_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the label distributions of the training and evaluation splits."""
    return audit.label_balance_by_split(
        read_table(spark, folder, "labelled_pairs"), _ids(spark, folder)
    )


LABEL_BALANCE_BY_SPLIT_SQL = f"""
    SELECT *, n_train / nullif(sum(n_train) OVER (), 0) AS train_share,
           n_eval / nullif(sum(n_eval) OVER (), 0) AS eval_share
    FROM (SELECT target_err, count(*) FILTER (NOT listed) AS n_train, count(*) FILTER (listed) AS n_eval
          FROM (SELECT target_err, {IS_BLOCKLISTED} AS listed FROM labelled_pairs WHERE target_err IS NOT NULL)
          GROUP BY target_err)"""


def rid_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate IDs in the assembled dataset, since the blocklist cannot distinguish rows that share an ID."""
    return audit.rid_conflicts(
        assembly.assemble_dataset(*_read_injected_and_clean(spark, folder))
    )


RID_CONFLICTS_SQL = f"""
    SELECT rid, count(*) FILTER (origin = 'injected') AS n_injected, count(*) FILTER (origin = 'clean') AS n_clean,
           count(DISTINCT src_en) AS n_sources, count(DISTINCT target_err) AS n_labels
    FROM {ASSEMBLED_DATASET} WHERE rid IS NOT NULL GROUP BY rid HAVING count(*) > 1"""


def blocklist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows each evaluation ID matches in each stage's table, and flag unused IDs."""
    stages = ("error", "injected", "clean", "labelled")
    stage_dfs = {stage: read_table(spark, folder, f"{stage}_pairs") for stage in stages}
    return blocking.blocklist_coverage(
        read_table(spark, folder, "eval_id_lines"), stage_dfs
    )


BLOCKLIST_COVERAGE_SQL = f"""
    SELECT *, n_error + n_injected + n_clean + n_labelled = 0 AS unused
    FROM (SELECT ids.*,
                 (SELECT count(*) FROM error_pairs WHERE rid = ids.rid) AS n_error,
                 (SELECT count(*) FROM injected_pairs WHERE rid = ids.rid) AS n_injected,
                 (SELECT count(*) FROM clean_pairs WHERE rid = ids.rid) AS n_clean,
                 (SELECT count(*) FROM labelled_pairs WHERE rid = ids.rid) AS n_labelled
          FROM (SELECT rid, count(*) AS n_lines FROM {BLOCKLIST_IDS} GROUP BY rid) ids)"""


def id_spelling_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find evaluation rows the blocklist misses because their ID is padded or uses a different numeric format."""
    return blocking.find_id_format_leaks(
        read_table(spark, folder, "labelled_pairs"), _ids(spark, folder)
    )


_PLAIN_ID = rf"regexp_replace({strip_sql('rid')}, '^0*([0-9]+)(\.0)?$', '\1')"
ID_SPELLING_LEAKS_SQL = f"""
    SELECT row_id, rid, min(listed_id) AS listed_id
    FROM (SELECT row_id, rid, {_PLAIN_ID} AS plain FROM labelled_pairs WHERE NOT {IS_BLOCKLISTED})
    JOIN (SELECT rid AS listed_id, {_PLAIN_ID} AS plain FROM {BLOCKLIST_IDS}) USING (plain)
    GROUP BY row_id, rid"""
