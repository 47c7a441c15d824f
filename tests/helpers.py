"""Test helpers for building inputs and comparing results."""

import csv
import json
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from pairsmith.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
BASE_TIMESTAMP = datetime(2025, 3, 1, 9)


def create_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or an input table name."""
    fields = dict(
        field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(",")
    )
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_multiset(rows):
    """Convert a DataFrame or list of tuples to a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def write_text_tsv(path, *records):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter="\t").writerows(records)
    return str(path)


def read_tsv_output(output_dir):
    """Return the header shared by all part files and a multiset of their records."""
    headers, records = set(), Counter()
    for part_file in Path(output_dir).glob("part-*"):
        with open(part_file, encoding="utf-8", newline="") as file:
            header, *data_rows = map(tuple, csv.reader(file, delimiter="\t"))
        headers.add(header)
        records.update(data_rows)
    (header,) = headers
    return header, records


def read_ordered_records(output_dir):
    """Read records from all part files in filename order, skipping headers."""
    records = []
    for part_file in sorted(Path(output_dir).glob("part-*")):
        with open(part_file, encoding="utf-8", newline="") as file:
            records += list(map(tuple, csv.reader(file, delimiter="\t")))[1:]
    return records


def reply(*texts, role="assistant"):
    """Build a JSON model response with a single message containing `texts`."""
    return json.dumps(
        {
            "output": [
                {
                    "type": "message",
                    "role": role,
                    "content": [{"text": t} for t in texts],
                }
            ]
        }
    )


def make_call_log_row(call_id, task, row_id, response=None, **overrides):
    """Build a call log row, defaulting to a successful first attempt."""
    return {
        "call_id": call_id,
        "request_key": f"{task}-{row_id}",
        "task": task,
        "pass_no": 1,
        "file_id": 1,
        "row_id": row_id,
        "n_rows": 1,
        "attempt": 1,
        "started_at": BASE_TIMESTAMP,
        "logged_at": BASE_TIMESTAMP,
        "outcome": "ok",
        "response": response,
        **overrides,
    }


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Capture the physical plans executed within the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(100)
        return [executions.apply(i) for i in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in get_recent_executions()
        if run.executionId() > baseline_id
    ]


def get_shuffled_columns(plans):
    """Return the names of all columns shuffled in the given plans."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def get_written_columns(plans):
    """Return the names of all columns written to files by the given plans."""
    inputs = re.findall(r"\) WriteFiles\nInput \[\d+\]: (.*)", "\n".join(plans))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@contextmanager
def work_done(spark):
    """Measure the block's Spark `jobs` and `bytes_read` from local files. The yielded counter is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def snapshot_metrics():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        n_bytes = sum(
            stats.getBytesRead() for stats in fs_stats if stats.getScheme() == "file"
        )
        return Counter(jobs=sc.dagScheduler().numTotalJobs(), bytes_read=n_bytes)

    baseline = snapshot_metrics()
    yield metrics
    metrics += snapshot_metrics() - baseline
