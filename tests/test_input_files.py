"""Tests that each file on disk yields rows or a rejection reason, and that corrupt files trigger no extra scans.

The truncated archives and altered bytes are deliberately corrupted test data.
"""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from pairsmith.plans.inspection import audit_files, preview, preview_files
from pairsmith.session import session_settings
from pairsmith.sources import tsv
from pairsmith.sources.input_files import InputFiles
from pairsmith.sources.tables import (
    load_numbered_records,
    load_rows,
    open_input,
    read_id_list,
)
from pairsmith.sources.tsv_heads import parse_heads
from pairsmith.sources.tsv_manifest import TsvFiles
from pairsmith.sources.tsv_records import MAX_RECORD_BYTES_KEY
from tests.awkward_tables import BOM
from tests.helpers import (
    to_multiset,
    executed_plans,
    work_done,
    write_parquet,
    write_text_tsv,
    get_written_columns,
)
from tests.test_tsv import to_parsed_format, parse

READERS = [(tsv.read_tsv, 1), (tsv.read_tsv_headerless, 0)]


def file_name_column():
    return F.substring_index("file_path", "/", -1)


def generate_hex_lines(n_lines):
    return random.Random(0).randbytes(40 * n_lines).hex("\n", 40).encode()


def write_with_failing_checksum(spark, path, content):
    """Write an uncompressed file that fails its Hadoop checksum halfway through, simulating disk corruption."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path
    )
    stream.write(content)
    stream.close()
    with open(path, "r+b") as file:
        file.seek(len(content) // 2)
        file.write(b"#")


@pytest.mark.parametrize(("read", "n_header_lines"), READERS)
@pytest.mark.parametrize(
    ("name", "n_lines"),
    [("_a.tsv", 3), (".b [1] ü%", 3), ("_c.gz", 3), ("_long.tsv", 20_000)],
)
def test_reads_explicit_paths_with_hidden_or_special_names(
    spark, tmp_path, read, n_header_lines, name, n_lines
):
    text = b"a\n" + generate_hex_lines(n_lines - 1)
    (tmp_path / name).write_bytes(gzip.compress(text) if name.endswith(".gz") else text)
    valid_df, rejected_df = read(spark, tmp_path / name, ["a"])
    counts_by_file = valid_df.groupBy(F.url_decode("file_path")).count().collect()
    assert (
        counts_by_file == [(f"file:{tmp_path / name}", n_lines - n_header_lines)]
        and rejected_df.isEmpty()
    )


def test_other_readers_accept_hidden_file_names(spark, tmp_path):
    assert read_id_list(
        spark, write_text_tsv(tmp_path / "_ids.txt", ["7"])
    ).collect() == [("7",)]
    assert load_rows(
        spark, write_parquet(tmp_path / "_t.parquet", "v string", "x"), ["v"]
    ).collect() == [(1, 0, "x")]
    path = write_text_tsv(tmp_path / "_a.tsv", ["a"], ["1"])
    assert (
        preview(spark, path).rows.collect() == [(1, "1")]
        and preview_files(spark, path).rows.first().value == "1"
    )
    original_fingerprint = InputFiles(spark, path).fingerprint()
    assert (
        InputFiles(spark, write_text_tsv(path, ["a"], ["changed"])).fingerprint()
        != original_fingerprint
    )


@pytest.mark.parametrize(("read", "n_header_lines"), READERS)
def test_files_are_read_or_rejected_without_materializing_text(
    spark, tmp_path, read, n_header_lines
):
    for size, n_lines in (("short", 100), ("long", 40_000)):
        text = b"a\n" + generate_hex_lines(n_lines - 1)
        archive = gzip.compress(text, 1)
        (tmp_path / f"{size}.tsv").write_bytes(BOM.encode() + text)
        (tmp_path / f"{size}.gz").write_bytes(archive)
        (tmp_path / f"{size}-cut.gz").write_bytes(archive[:-99])
        (tmp_path / f"{size}-altered.gz").write_bytes(
            archive[:-8] + b"0000" + archive[-4:]
        )
        write_with_failing_checksum(spark, tmp_path / f"{size}-altered.tsv", text)
    with executed_plans(spark) as plans:
        valid_df, rejected_df = read(spark, tmp_path, ["a"])
    valid_line_counts = {
        "short.tsv": 100,
        "short.gz": 100,
        "long.tsv": 40_000,
        "long.gz": 40_000,
    }
    assert to_multiset(valid_df.groupBy(file_name_column()).count()) == to_multiset(
        (name, n - n_header_lines) for name, n in valid_line_counts.items()
    )
    corrupt_files = [
        f"{size}-{suffix}"
        for size in ("short", "long")
        for suffix in ("cut.gz", "altered.gz", "altered.tsv")
    ]
    assert to_multiset(rejected_df.select(file_name_column(), "reason")) == to_multiset(
        (name, "read_error") for name in corrupt_files
    )
    assert not get_written_columns(plans) & {
        "file_text",
        "line",
        "record",
        "rows",
        "fields",
        "a",
    }


def test_read_fails_if_file_is_corrupted_after_validation(spark, tmp_path):
    write_text_tsv(tmp_path / "a.tsv", ["a"], ["1"])
    archive = gzip.compress(b"a\n" + generate_hex_lines(100))
    (tmp_path / "b.gz").write_bytes(archive)
    df = load_rows(spark, tmp_path, ["a"])
    (tmp_path / "b.gz").write_bytes(archive[:-8] + b"0000" + archive[-4:])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()


def test_large_corrupt_files_do_not_trigger_extra_scan(spark, tmp_path):
    archive = gzip.compress(generate_hex_lines(30_000), 1)[:1_100_000]
    metrics = {}
    for n_corrupt in (0, 8):
        (directory := tmp_path / str(n_corrupt)).mkdir()
        (directory / "sound.tsv").write_bytes(generate_hex_lines(300_000))
        for index in range(n_corrupt):
            (directory / f"cut {index}.gz").write_bytes(archive)
        with work_done(spark) as metrics[n_corrupt]:
            result = audit_files(spark, directory)
    assert [entry["reason"] for entry in result.report["unreadable"]] == [
        "read_error"
    ] * 8
    assert to_multiset(
        result.rows.filter("metric = 'rows'").select("n")
    ) == to_multiset([(299_999,)] * 2)
    assert metrics[8]["bytes_read"] - metrics[0]["bytes_read"] < 4.5 * 8 * len(archive)


def test_manifest_counts_and_numbers_records(spark, tmp_path):
    texts = {"a b.tsv": "v\n1\n2", "a!.tsv": "v\n3"}
    texts |= {"part-00000": "v\n4\n\n5\n", "part-00001": "v", "part-00002": "v\n6"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    manifest_df = TsvFiles(InputFiles(spark, tmp_path)).manifest.orderBy("file_id")
    counts = manifest_df.select("n_records", "series_id", "records_before").collect()
    assert counts == [(2, 0, 0), (1, 1, 0), (2, 2, 0), (0, 2, 2), (1, 2, 2)]
    assert to_multiset(load_numbered_records(spark, tmp_path)) == to_multiset(
        (n, str(n)) for n in range(1, 7)
    )
    df, count_rows = open_input(spark, tmp_path, ["v"])
    assert to_multiset(df.filter("v > 3")) == to_multiset(
        (2 * 2**40 + n, 2, str(n + 3)) for n in (1, 2, 3)
    )
    with executed_plans(spark) as plans:
        assert count_rows() == 6
    assert not any("Scan text" in plan for plan in plans)


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_parse_heads_matches_reference_parser(spark, tmp_path, whole_file_bytes):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(['"', "\n", "\r\n", "a", "a", "\t"], k=rng.randrange(30)))
        for _ in range(60)
    ]
    texts += [f"{BOM}\n\na\n1\n2\n3\t3", "\n" * 50]
    for index, text in enumerate(texts):
        name, codec = (
            (f"{index:02}.gz", gzip.compress)
            if text and index % 5 == 0
            else (f"{index:02}", bytes)
        )
        (tmp_path / name).write_bytes(codec(text.encode()))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        heads = to_parsed_format(
            parse_heads(
                InputFiles(spark, tmp_path), 2, whole_file_bytes=whole_file_bytes
            ),
            "file_id",
        )
    assert heads == {
        index: parse(text, n_records=2) for index, text in enumerate(texts)
    }


def test_preview_handles_very_long_records(spark, tmp_path):
    values = [f"{index} {'x' * 97}\n" * 30_000 for index in range(12)]
    path = write_text_tsv(
        tmp_path / "tall.tsv", ["text"], *([value] for value in values)
    )
    assert [row.value for row in preview_files(spark, path).rows.collect()] == values[
        :10
    ]
    assert [row.text for row in preview(spark, path).rows.collect()] == values[:10]
    with session_settings(spark, {MAX_RECORD_BYTES_KEY: 10**6}):
        assert [
            entry["reason"] for entry in preview_files(spark, path).report["not_shown"]
        ] == ["record_too_long"]


def test_preview_reports_read_errors_only_within_previewed_records(spark, tmp_path):
    for error_position, text in (
        ("early", b'a\n1\n"' + generate_hex_lines(60_000) + b'"'),
        ("late", generate_hex_lines(60_000)),
    ):
        (tmp_path / f"{error_position}.gz").write_bytes(gzip.compress(text, 1)[:-99])
        write_with_failing_checksum(spark, tmp_path / f"{error_position}.tsv", text)
    result = preview_files(spark, tmp_path)
    assert to_multiset(result.rows.groupBy(file_name_column()).count()) == to_multiset(
        [("late.gz", 10), ("late.tsv", 10)]
    )
    assert [entry["reason"] for entry in result.report["not_shown"]] == [
        "read_error"
    ] * 2


@pytest.mark.parametrize("job", [preview, preview_files])
def test_preview_avoids_full_scan_of_large_file(spark, tmp_path, job):
    (tmp_path / "long.tsv").write_bytes(b"a\n" + b"1234567\n" * 20_000_000)
    with work_done(spark) as metrics:
        assert len(job(spark, tmp_path).rows.collect()) == 10
    assert metrics["bytes_read"] < 40e6


@pytest.mark.parametrize("job", [preview, preview_files])
def test_preview_job_count_does_not_scale_with_file_count(spark, tmp_path, job):
    metrics = {}
    for n_files in (12, 60):
        for index in range(n_files):
            (tmp_path / f"{index:02}.tsv").write_bytes(
                b"a\n" + generate_hex_lines(20_000 if index % 4 == 0 else 20)
            )
        with work_done(spark) as metrics[n_files]:
            assert len(job(spark, tmp_path).rows.collect()) == (
                10 if job is preview else 10 * n_files
            )
    assert metrics[60]["jobs"] <= metrics[12]["jobs"] + 2


def test_preview_skips_header_only_files_and_stops_at_limit(spark, tmp_path):
    for index, text in enumerate(["a"] * 5 + ["a\n1", "b\n2\n3", 'c\n"never closed']):
        (tmp_path / f"{index}.tsv").write_text(text)
    assert preview(spark, tmp_path, 2).rows.collect() == [
        (1, "1", None),
        (2, None, "2"),
    ]
    with pytest.raises(ValueError, match="unclosed_quote"):
        preview(spark, tmp_path, 4)
