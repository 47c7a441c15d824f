"""Tests that jobs preserve input order across partitions without an intermediate copy or a sampling pass."""

import gzip
import random
from pathlib import Path

import pytest

from pairsmith.inference import ReplayModel
from pairsmith.plans import datasets, inspection, releases
from pairsmith.schemas import INJECTED_COLUMNS, PAIR_COLUMNS
from pairsmith.session import session_settings
from pairsmith.sources import tables
from pairsmith.sources.tables import (
    load_rows,
    open_partitioned_input,
    read_table,
    table_path,
)
from tests.helpers import (
    to_multiset,
    executed_plans,
    read_ordered_records,
    work_done,
    write_parquet,
    write_text_tsv,
)

# Exclusive end offset of each input file's records. One file has no records and one holds most of them.
FILE_END_OFFSETS = {
    "a.tsv": 3,
    "b.tsv": 3,
    "part-00000": 500,
    "part-00001": 560,
    "z.tsv": 600,
}


def pairs(n_rows, label, n_bytes=20):
    """Generate synthetic rows of random text, some with a line break. A third of them share the same ID."""
    rng = random.Random(label)
    return [
        (
            str(n % 3 and n),
            rng.randbytes(n_bytes).hex(),
            "de" + "\n" * (n % 7 == 0),
            label,
        )
        for n in range(n_rows)
    ]


def deliver(directory, header, records):
    directory.mkdir()
    for start, (name, end) in zip(
        [0, *FILE_END_OFFSETS.values()], FILE_END_OFFSETS.items()
    ):
        write_text_tsv(directory / name, header, *records[start:end])
    return directory


def count_part_files(directory):
    return len(list(directory.glob("part-*")))


def count_range_partitioned_plans(plans):
    return sum("rangepartitioning" in plan for plan in plans)


@pytest.fixture
def small_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        yield


def test_partitions_are_balanced_despite_skewed_file_sizes(
    spark, tmp_path, small_splits
):
    input_dir = deliver(tmp_path / "in", PAIR_COLUMNS, pairs(600, "NOT"))
    df, count_rows, n_partitions = open_partitioned_input(
        spark, input_dir, PAIR_COLUMNS
    )
    partition_ids = [row.output_part for row in df.orderBy("row_id").collect()]
    assert (
        partition_ids == sorted(partition_ids)
        and set(partition_ids) == set(range(n_partitions))
        and n_partitions > 10
    )
    assert (
        max(map(partition_ids.count, partition_ids)) <= count_rows() / n_partitions + 1
    )
    assert to_multiset(df.drop("output_part")) == to_multiset(
        load_rows(spark, input_dir, PAIR_COLUMNS)
    )


@pytest.mark.parametrize(
    ("job", "broadcast_bytes"), [(datasets.block, 2**20), (datasets.block_files, -1)]
)
def test_blocklist_filter_preserves_order_across_partitions(
    spark, tmp_path, small_splits, job, broadcast_bytes
):
    records = pairs(600, "NOT")
    blocked_ids = {str(n) for n in range(100, 300)}
    blocklist = write_text_tsv(tmp_path / "ids", *([rid] for rid in blocked_ids))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        with executed_plans(spark) as plans:
            result = job(
                spark,
                deliver(tmp_path / "in", PAIR_COLUMNS, records),
                blocklist,
                tmp_path / "out",
            )
    expected = [record for record in records if record[0] not in blocked_ids]
    assert (
        read_ordered_records(tmp_path / "out") == expected
        and count_part_files(tmp_path / "out") > 10
    )
    assert result.report == {
        "rows_loaded": 600,
        "listed_ids": 200,
        "rows_kept": len(expected),
    }
    assert not any("rangepartitioning(row_id" in plan for plan in plans)
    write_text_tsv(blocklist, ["0"])
    assert result.rows.count() == len(expected)


def test_assembly_writes_clean_rows_last_and_respects_part_file_limit(
    spark, tmp_path, small_splits, monkeypatch
):
    monkeypatch.setattr(tables, "_MOST_PART_FILES", 7)
    corrupted_rows = pairs(600, "NUM")
    clean_rows = pairs(600, "NOT")
    injected_path = deliver(
        tmp_path / "injected",
        INJECTED_COLUMNS,
        [(*row, row[2]) for row in corrupted_rows],
    )
    with executed_plans(spark) as plans:
        datasets.assemble(
            spark,
            injected_path,
            deliver(tmp_path / "clean", PAIR_COLUMNS, clean_rows),
            tmp_path / "out",
        )
    assert read_ordered_records(tmp_path / "out") == corrupted_rows + clean_rows
    assert (
        3 < count_part_files(tmp_path / "out") <= 7
        and count_range_partitioned_plans(plans) == 0
    )


def test_assembly_preserves_order_with_tsv_and_parquet_inputs(
    spark, tmp_path, small_splits
):
    corrupted_rows = pairs(600, "NUM")
    clean_rows = pairs(50, "NOT")
    injected_path = deliver(
        tmp_path / "injected",
        INJECTED_COLUMNS,
        [(*row, row[2]) for row in corrupted_rows],
    )
    reversed_rows = [(n, 1, *row) for n, row in enumerate(clean_rows)][::-1]
    clean_path = write_parquet(tmp_path / "clean.parquet", "clean_pairs", reversed_rows)
    datasets.assemble(spark, injected_path, clean_path, tmp_path / "out")
    assert read_ordered_records(tmp_path / "out") == corrupted_rows + clean_rows


def test_validation_preserves_order_in_both_outputs(spark, tmp_path, small_splits):
    records = [
        (*row[:3], "NOT" if n % 5 else "stray")
        for n, row in enumerate(pairs(600, "NOT"))
    ]
    inspection.validate(
        spark,
        deliver(tmp_path / "in", PAIR_COLUMNS, records),
        tmp_path / "valid",
        tmp_path / "bad",
    )
    assert read_ordered_records(tmp_path / "valid") == [
        record for record in records if record[3] == "NOT"
    ]
    assert [
        record[1:5] for record in read_ordered_records(tmp_path / "bad")
    ] == records[::5]


def test_header_only_gzip_input_produces_header_only_output(spark, tmp_path):
    (tmp_path / "in.gz").write_bytes(gzip.compress(b"output_part\trid\n"))
    result = datasets.block_files(
        spark,
        tmp_path / "in.gz",
        write_text_tsv(tmp_path / "ids", ["1"]),
        tmp_path / "out",
    )
    assert [
        part_file.read_text() for part_file in (tmp_path / "out").glob("part-*")
    ] == ["output_part\trid\n"]
    assert result.report == {"rows_loaded": 0, "listed_ids": 1, "rows_kept": 0}


def test_blocklist_filter_scans_large_file_once_to_validate_and_once_to_write(
    spark, tmp_path
):
    records = [
        (rid, source, "de", label)
        for rid, source, _, label in pairs(20_000, "NOT", n_bytes=200)
    ]
    dataset = write_text_tsv(tmp_path / "in.tsv", PAIR_COLUMNS, *records)
    with work_done(spark) as validation_metrics:
        open_partitioned_input(spark, dataset, ["rid"], whole=True)
    with work_done(spark) as job_metrics:
        datasets.block_files(
            spark, dataset, write_text_tsv(tmp_path / "ids", ["1"]), tmp_path / "out"
        )
    assert read_ordered_records(tmp_path / "out") == [
        record for record in records if record[0] != "1"
    ]
    assert (
        job_metrics["bytes_read"] - validation_metrics["bytes_read"]
        < 1.2 * Path(dataset).stat().st_size
    )


def test_chained_stages_sort_only_the_table_with_positional_ids(
    spark, tmp_path, supplied_tables
):
    inputs = (
        table_path(supplied_tables, name)
        for name in ("error_pairs", "clean_pairs", "eval_id_lines")
    )
    with executed_plans(spark) as plans:
        releases.chain_stages(
            spark,
            *inputs,
            tmp_path,
            ReplayModel(read_table(spark, supplied_tables, "model_calls")),
        )
    assert (
        count_range_partitioned_plans(
            plan for plan in plans if ".parquet.draft-" in plan
        )
        == 1
    )
    for stage in ("injected", "assembled", "train"):
        df = (
            load_rows(spark, tmp_path / f"{stage}.parquet", PAIR_COLUMNS)
            .orderBy("row_id")
            .select(*PAIR_COLUMNS)
        )
        assert df.fillna("").collect() == [
            record[:4] for record in read_ordered_records(tmp_path / stage)
        ]
