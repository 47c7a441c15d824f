"""Tests that streaming results match a single-batch run despite out-of-order input, multiple batches and a crash."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from pairsmith import cli
from pairsmith.operators.blocking import listed_ids
from pairsmith.queries import streams
from pairsmith.sources.store import Store
from pairsmith.sources.tables import read_table
from pairsmith.streaming import crawl, datasets, replies
from pairsmith.streaming.runner import read_stream
from tests.helpers import (
    to_multiset,
    make_call_log_row,
    reply,
    read_table_rows,
    write_parquet,
)


class StreamingSourceSimulator:
    """Simulate file stream sources by writing each table's rows in random order, one third at a time."""

    def __init__(self, spark, tables, base_dir):
        self._spark = spark
        self._tables = tables
        self._folder = base_dir
        self.location = base_dir / "stored"
        self.thirds_delivered = 0

    def fixed(self, table_name):
        return read_table(self._spark, self._tables, table_name)

    def stream(self, table_name):
        rows = read_table_rows(self._tables, table_name)
        random.Random(3).shuffle(rows)
        for batch_index in range(self.thirds_delivered):
            if not (
                file_path := self._folder / table_name / f"{batch_index}.parquet"
            ).exists():
                write_parquet(file_path, table_name, rows[batch_index::3])
        return read_stream(
            self._spark, self._folder / table_name, table_name, files_per_batch=1
        )


JOBS = {
    streams.stream_train_set: lambda source: datasets.append_train_rows(
        source.stream("injected_pairs"),
        source.stream("clean_pairs"),
        listed_ids(source.fixed("eval_id_lines")),
        source.location,
    ),
    streams.stream_blocklist_deletes: lambda source: datasets.delete_blocklisted_rows(
        source.fixed("labelled_pairs"), source.stream("eval_id_lines"), source.location
    ),
    streams.stream_dataset_audit: lambda source: datasets.upsert_audit_counts(
        source.stream("labelled_pairs"), source.location
    ),
    streams.stream_page_bodies: lambda source: crawl.upsert_page_bodies(
        source.stream("crawl_pages"), source.location
    ),
    streams.stream_injection_replies: lambda source: replies.upsert_injections(
        source.fixed("error_pairs"), source.stream("model_calls"), source.location
    ),
    streams.stream_annotations: lambda source: replies.upsert_annotations(
        source.stream("model_calls"), source.location
    ),
    streams.stream_call_failures: lambda source: replies.upsert_call_failures(
        source.stream("model_calls"), source.location
    ),
}


@pytest.mark.parametrize("in_one_piece", JOBS)
def test_results_are_independent_of_order_batching_and_crashes(
    spark, awkward_tables, tmp_path, monkeypatch, in_one_piece
):
    run_job = JOBS[in_one_piece]
    source = StreamingSourceSimulator(spark, awkward_tables, tmp_path)
    original_put = Store.put
    source.thirds_delivered = 1
    assert not run_job(source).isEmpty()

    def crash_after_write(store, name, df):
        is_new = name not in store.names()
        original_put(store, name, df)
        if is_new:
            raise OSError("stopped between the write and the stream's own commit")

    source.thirds_delivered = 3
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped between"
    ):
        patch.setattr(Store, "put", crash_after_write)
        run_job(source)
    expected_df = in_one_piece(spark, awkward_tables)
    for _ in range(2):
        assert to_multiset(run_job(source).select(expected_df.columns)) == to_multiset(
            expected_df
        )


def test_annotation_requires_both_replies_and_prefers_earliest_call(spark, tmp_path):
    # The replies are synthetic test data.
    steps = [
        (make_call_log_row(5, "judge", 1, reply("1 2 3 4 5"), attempt=2), []),
        (
            make_call_log_row(4, "backtranslate", 1, reply("late")),
            [(1, "late", 1, 2, 3, 4, 5)],
        ),
        (
            make_call_log_row(3, "backtranslate", 1, reply("early")),
            [(1, "early", 1, 2, 3, 4, 5)],
        ),
        (make_call_log_row(6, "judge", 1, outcome="bad_request"), []),
    ]
    for call, expected in steps:
        write_parquet(
            tmp_path / "log" / f"{call['call_id']}.parquet", "model_calls", [call]
        )
        stream = read_stream(spark, tmp_path / "log", "model_calls")
        assert to_multiset(
            replies.upsert_annotations(stream, tmp_path / "stored")
        ) == to_multiset(expected)


def test_cli_follow_processes_new_files_until_stopped(spark, tmp_path, capsys):
    def add_input_file(row_id):
        write_parquet(
            tmp_path / "new.parquet",
            "labelled_pairs",
            [(row_id, 1, "a", "b", "c", "NOT")],
        )
        (tmp_path / "new.parquet").rename(input_dir / f"{row_id}.parquet")

    def wait_for_row_count(n_rows):
        expected = to_multiset([(1, "rows", "", n_rows), (1, "label", "NOT", n_rows)])
        deadline = time.monotonic() + 120
        while to_multiset(datasets.audit_table(spark, audit_path).read()) != expected:
            assert time.monotonic() < deadline and not cli_future.done()

    input_dir = tmp_path / "labelled_pairs.parquet"
    audit_path = str(tmp_path / "audit")
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        command = [
            "follow",
            "stream_dataset_audit",
            str(tmp_path),
            audit_path,
            "--interval",
            "1 second",
        ]
        cli_future = pool.submit(cli.main, command)
        try:
            for row_id in (1, 2):
                add_input_file(row_id)
                wait_for_row_count(row_id)
        finally:
            for query in spark.streams.active:
                query.stop()
        cli_future.result()
    assert json.loads(capsys.readouterr().out) == {"rows_stored": 2}


def test_streaming_query_preserves_session_config(spark, empty_tables):
    original_conf = spark.conf.getAll
    streams.stream_call_failures(spark, empty_tables)
    assert spark.conf.getAll == original_conf
