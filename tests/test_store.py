"""Tests for persisted state under failures, repeated writes and compaction, and for scratch data locations."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pairsmith.session import session_settings
from pairsmith.sources.filesystem import Location
from pairsmith.sources.scratch import materialize, scratch_path, scratch_scope
from pairsmith.sources.store import TABLE_PARTITIONS_KEY, KeyedTable, Store
from tests.helpers import to_multiset, create_df

SCHEMA = "key int, value int"


@pytest.mark.parametrize("starts_filled", [True, False])
def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, starts_filled
):
    rng = random.Random(2)
    table, expected = KeyedTable(Store(spark, tmp_path), SCHEMA, ["key"]), {}
    if starts_filled:
        expected = dict.fromkeys(range(5), 0)
        table.create(create_df(spark, SCHEMA, expected.items()))
    assert to_multiset(table.read()) == to_multiset(expected.items())
    for step in range(1, 8):
        changes = dict.fromkeys(
            rng.sample([None, *range(7)], 3), rng.choice([step, None])
        )
        if step % 3 == 2:
            table.upsert(create_df(spark, SCHEMA, changes.items()), delete_where=True)
            expected = {
                key: value for key, value in expected.items() if key not in changes
            }
        else:
            table.upsert(create_df(spark, SCHEMA, changes.items()))
            expected.update(changes)
        assert to_multiset(table.read()) == to_multiset(expected.items())


def test_precedence_overrides_write_order(spark, tmp_path):
    table = KeyedTable(Store(spark, tmp_path), SCHEMA, ["key"], precedence=["value"])
    table.upsert(create_df(spark, SCHEMA, [(1, 5), (2, 5), (3, 5)]))
    table.upsert(create_df(spark, SCHEMA, [(1, 4), (2, 6)]))
    assert to_multiset(table.read()) == to_multiset([(1, 5), (2, 6), (3, 5)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable(Store(spark, tmp_path), SCHEMA, ["key"])
    table.create(create_df(spark, SCHEMA, [(0, 0), (1, 0)]))
    failing_expr = F.when(F.col("id") == 0, 9).otherwise(F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(0, 2, 1, 2).select(
                F.col("id").alias("key"), failing_expr.alias("value")
            )
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("pairsmith.sources.filesystem.Location.touch", lambda _: 1 / 0)
        table.upsert(create_df(spark, SCHEMA, [(0, 8)]))
    assert to_multiset(table.read()) == to_multiset([(0, 0), (1, 0)])
    table.upsert(create_df(spark, SCHEMA, [(1, 7)]))
    assert to_multiset(table.read()) == to_multiset([(0, 0), (1, 7)])


def test_selective_reads_and_deletes_prune_partitions(spark, tmp_path):
    table = KeyedTable(Store(spark, tmp_path), SCHEMA, ["key"], parted_by=["value"])
    table.create(create_df(spark, SCHEMA, [(key, key // 2) for key in range(400)]))
    lookup_df = create_df(spark, "value int", [(7,)])
    reopened_table = KeyedTable(
        Store(spark, tmp_path), SCHEMA, ["key"], parted_by=["value"]
    )
    pruned_df = reopened_table.read(near=lookup_df)
    assert (
        pruned_df.select(F.input_file_name()).distinct().count()
        == 1
        < len(table.read().inputFiles())
    )
    unaffected_files = set(table.read().inputFiles()) - set(pruned_df.inputFiles())
    reopened_table.upsert(pruned_df.join(lookup_df, "value"), delete_where=True)
    assert unaffected_files < set(table.read().inputFiles())
    assert to_multiset(table.read()) == to_multiset(
        (key, key // 2) for key in range(400) if key not in (14, 15)
    )


def test_cleanup_removes_only_current_run_files_and_keeps_previous_snapshot_readable(
    spark, tmp_path
):
    with session_settings(spark, {TABLE_PARTITIONS_KEY: 1}):
        KeyedTable(Store(spark, tmp_path), SCHEMA, ["key"]).create(
            create_df(spark, SCHEMA, [(0, 0)])
        )
    table = KeyedTable(Store(spark, tmp_path), SCHEMA, ["key"])
    for key in (1, 2, 3, 4):
        snapshot_df = table.read()
        table.upsert(create_df(spark, SCHEMA, [(key, 0)]))
        assert snapshot_df.count() == key
    assert [int(name.removeprefix("parts-")) for name in table.store.names()] == [
        0,
        3,
        4,
    ]
    assert len(list((tmp_path / "tables").iterdir())) == 3 and table.read().count() == 5


def test_directory_listing(spark, tmp_path):
    assert (
        Location(spark, tmp_path).names()
        == Location(spark, tmp_path / "absent").names()
        == []
    )
    names = sorted(["a,b", "c}", "d e\n", ",file", "_SUCCESS"])
    for name in names:
        (tmp_path / name).touch()
    assert Location(spark, tmp_path).names() == names


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1), "before")
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1), "inside")
    assert [
        Location(spark, df.inputFiles()[0]).exists() for df in (outer_df, scoped_df)
    ] == [True, False]


def make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_shared_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs://shared/tmp/"})
    assert scratch_path(session, "rows").startswith(
        "hdfs://shared/tmp/pairsmith-app-1/rows-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_session("yarn", {}), "rows")
