"""Tests that existing outputs are replaced only after a write completes."""

import pytest
from pyspark.sql import functions as F

from pairsmith.plans import datasets
from pairsmith.schemas import INJECTED_COLUMNS, PAIR_COLUMNS
from pairsmith.sources.filesystem import Location
from pairsmith.sources.publishing import list_previous_outputs, published_together
from pairsmith.sources.tables import load_rows, save_rows, read_saved_rows
from tests.helpers import (
    to_multiset,
    executed_plans,
    create_df,
    read_ordered_records,
    write_parquet,
    write_text_tsv,
    get_written_columns,
)


def create_values_df(spark, *values):
    return create_df(spark, "v string", [(value,) for value in values])


def create_failing_df(spark):
    return spark.range(0, 2, 1, 2).select(
        F.when(F.col("id") == 0, "new").otherwise(F.raise_error("lost")).alias("v")
    )


def read_values(spark, path):
    return [row.v for row in load_rows(spark, path, ["v"]).orderBy("row_id").collect()]


@pytest.mark.parametrize("name", ["out", "out.parquet"])
def test_failed_write_leaves_output_unchanged_and_creates_no_backup(
    spark, tmp_path, name
):
    with pytest.raises(Exception, match="lost"):
        save_rows(create_failing_df(spark), tmp_path / name)
    assert not (tmp_path / name).exists()
    save_rows(create_values_df(spark, "old"), tmp_path / name)
    with pytest.raises(Exception, match="lost"):
        save_rows(create_failing_df(spark), tmp_path / name)
    assert (
        read_values(spark, tmp_path / name) == ["old"]
        and list_previous_outputs(spark, tmp_path / name) == []
    )


def test_replaced_outputs_are_retained_as_hidden_backups(spark, tmp_path):
    output = write_text_tsv(tmp_path / "out [1]", ["v"], ["first"])
    for value in ("second", "third"):
        save_rows(create_values_df(spark, value), output)
    assert [
        read_values(spark, path) for path in list_previous_outputs(spark, output)
    ] == [["first"], ["second"]]
    assert (
        read_values(spark, tmp_path) == ["third"] and len(list(tmp_path.iterdir())) == 3
    )


@pytest.mark.parametrize("failing_move", [None, 1, 2, 3, 4])
def test_failed_group_publish_rolls_back_all_outputs(
    spark, tmp_path, monkeypatch, failing_move
):
    outputs = [tmp_path / "a", tmp_path / "b"]
    moves = []
    original_move_to = Location.move_to
    for output in outputs:
        save_rows(create_values_df(spark, "old"), output)

    def move_or_fail(source, target):
        moves.append(target)
        if len(moves) == failing_move:
            raise OSError("lost")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    with pytest.raises(Exception, match="lost"), published_together(spark):
        save_rows(create_values_df(spark, "new"), outputs[0])
        save_rows(
            (
                create_values_df(spark, "new")
                if failing_move
                else create_failing_df(spark)
            ),
            outputs[1],
        )
    assert [read_ordered_records(output) for output in outputs] == [[("old",)]] * 2


def test_round_trip_preserves_empty_single_column_rows(spark, tmp_path):
    df = create_values_df(spark, "a", None, "", " ", '""', "\n").coalesce(1)
    save_rows(df, tmp_path / "out")
    expected = ["a", None, None, " ", '""', "\n"]
    assert read_ordered_records(tmp_path / "out") == [
        (value or "",) for value in expected
    ]
    assert read_values(spark, tmp_path / "out") == expected
    assert to_multiset(read_saved_rows(df, tmp_path / "out")) == to_multiset(
        (value,) for value in expected
    )


def test_blocklist_filter_preserves_empty_id_row_without_copying_input(spark, tmp_path):
    dataset = write_text_tsv(tmp_path / "in.tsv", ["rid"], ["1"], [""], ["2"])
    with executed_plans(spark) as plans:
        result = datasets.block_files(
            spark, dataset, write_text_tsv(tmp_path / "ids", ["2"]), tmp_path / "out"
        )
    assert result.report["rows_kept"] == 2 and read_ordered_records(
        tmp_path / "out"
    ) == [("1",), ("",)]
    assert not get_written_columns(plans) & {"fields", "record"}


@pytest.mark.parametrize(("label", "n_plans"), [("NOT", 1), (None, 1), ("stray", 2)])
def test_assembly_collects_row_counts_during_write(spark, tmp_path, label, n_plans):
    corrupted_rows = [
        {"row_id": n, "file_id": 1, **dict.fromkeys(INJECTED_COLUMNS, "NUM")}
        for n in range(30)
    ]
    clean_rows = [
        {"row_id": n, "file_id": 1, **dict.fromkeys(PAIR_COLUMNS, label)}
        for n in range(20)
    ]
    injected_path = write_parquet(
        tmp_path / "injected.parquet", "injected_pairs", corrupted_rows
    )
    clean_path = write_parquet(tmp_path / "clean.parquet", "clean_pairs", clean_rows)
    with executed_plans(spark) as plans:
        report = datasets.assemble(
            spark, injected_path, clean_path, tmp_path / "out"
        ).report
    assert len(plans) == n_plans
    assert (report["injected_rows"], report["clean_rows"], report["rows_written"]) == (
        30,
        20,
        50,
    )
    assert [tuple(entry.values()) for entry in report["rows_per_label"]] == [
        ("NUM", 30),
        (label, 20),
    ][: 1 + bool(label)]
