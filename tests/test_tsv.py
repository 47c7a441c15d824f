"""Test the TSV readers against a character-level reference parser, and the writer against both."""

import gzip
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairsmith.plans.inspection import audit_files, preview, preview_files
from pairsmith.queries import files
from pairsmith.schemas import (
    CORPUS_COLUMNS,
    INJECTED_COLUMNS,
    JUDGE_INPUT_COLUMNS,
    JUDGED_COLUMNS,
    PAIR_COLUMNS,
)
from pairsmith.session import session_settings
from pairsmith.sources import tsv
from pairsmith.sources.input_files import InputFiles
from pairsmith.sources.tables import load_rated_rows, load_rows, read_id_list
from pairsmith.sources.tsv_manifest import TsvFiles
from pairsmith.sources.tsv_records import MAX_RECORD_BYTES_KEY, parse_file_records
from tests.awkward_tables import BOM, NO_BREAK, TEXTS
from tests.helpers import (
    to_multiset,
    executed_plans,
    create_df,
    settings,
    get_shuffled_columns,
    read_table_rows,
    write_parquet,
    write_text_tsv,
    get_written_columns,
    read_tsv_output,
)

STAGE_COLUMNS = {
    "corpus": CORPUS_COLUMNS,
    "injected": INJECTED_COLUMNS,
    "final": PAIR_COLUMNS,
    "judged": JUDGED_COLUMNS,
    "judge_input": JUDGE_INPUT_COLUMNS,
}


def parse(text, names=None, n_records=None):
    """Parse TSV text and return its error code (or None), header and data records."""
    if text is None:
        return "not_found", None, []
    records, fields, state = [], [""], "line_start"
    for char in re.findall(r"(?s)\r\n|.", text.removeprefix(BOM)) + ["\n"]:
        if n_records is not None and len(records) > n_records:
            break
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
        elif char == "\t":
            state, fields = "field_start", [*fields, ""]
        elif char.endswith("\n"):
            records += [fields] * (state != "line_start")
            state, fields = "line_start", [""]
        else:
            state, fields[-1] = "plain", fields[-1] + char
    if state == "quoted":
        return "unclosed_quote", None, []
    if not names and not records:
        return "no_header", None, []
    header = list(names) if names else records.pop(0)
    if any(len(record) > len(header) for record in records):
        return "too_many_fields", None, []
    return None, header, records


def value(header, record, column):
    return (record + [""] * len(header))[header.index(column)] or None


def read_stage(tables_dir, stage):
    """Return the rows of a stage's valid files and the rejection reason for each invalid file."""
    columns = STAGE_COLUMNS[stage]
    rows = []
    rejection_reasons = {}
    for file in read_table_rows(tables_dir, "tsv_files"):
        if file["stage"] != stage:
            continue
        error, header, records = parse(
            file["file_text"], columns if stage == "judge_input" else None
        )
        if error:
            rejection_reasons[file["tsv_id"]] = error
        elif missing_columns := [name for name in columns if name not in header]:
            rejection_reasons[file["tsv_id"]] = (
                f"missing_columns: {', '.join(missing_columns)}"
            )
        else:
            for record_no, record in enumerate(records, start=1):
                rows.append(
                    (
                        file["tsv_id"],
                        record_no,
                        *(value(header, record, name) for name in columns),
                    )
                )
    return rows, rejection_reasons


def reference_audit(text):
    error, header, records = parse(text)
    if error:
        return [("not_found" if text is None else "unreadable", "", None)]
    counts = Counter(
        {
            ("rows", ""): len(records),
            **{("column", name): header.index(name) + 1 for name in header},
        }
    )
    for record, name in itertools.product(records, set(header)):
        if value(header, record, name) is None:
            counts["missing", name] += 1
        elif name == "target_err":
            counts["label", value(header, record, name)] += 1
    return [(*key, n) for key, n in counts.items()]


def to_parsed_format(records_df, key_column):
    """Collect a records DataFrame into a dict mapping each file to a `parse`-style result."""
    parsed_files = {}
    for row in records_df.orderBy("record_no").collect():
        if row.record_no == 0:
            assert row[key_column] not in parsed_files
            parsed_files[row[key_column]] = (
                row.problem,
                None if row.problem else row.header,
                [],
            )
        else:
            parsed_files[row[key_column]][2].append(row.fields)
            assert row.record_no == len(parsed_files[row[key_column]][2])
    return parsed_files


def test_reads_files_with_headers(spark, tables):
    assert to_multiset(files.read_tsv(spark, tables)) == to_multiset(
        read_stage(tables, "final")[0]
    )


def test_reads_headerless_files(spark, tables):
    assert to_multiset(files.read_tsv_headerless(spark, tables)) == to_multiset(
        read_stage(tables, "judge_input")[0]
    )


def test_reads_rated_files(spark, tables):
    expected = []
    for row in read_stage(tables, "judged")[0]:
        raw_ratings = row[-5:]
        if all(
            re.fullmatch(r"[1-5](\.0)?", (text or "").strip()) for text in raw_ratings
        ):
            expected.append(
                (*row[:-5], *(int(float(text)) for text in raw_ratings), "rated")
            )
        else:
            expected.append(
                (*row[:-5], *[None] * 5, "invalid" if any(raw_ratings) else "unrated")
            )
    assert to_multiset(files.read_rated_files(spark, tables)) == to_multiset(expected)


def test_reports_rejected_files(spark, tables):
    expected = [
        pair for stage in STAGE_COLUMNS for pair in read_stage(tables, stage)[1].items()
    ]
    assert to_multiset(
        files.rejected_files(spark, tables).select("tsv_id", "reason")
    ) == to_multiset(expected)


def test_audit_of_stored_files_matches_reference(spark, tables):
    expected = [
        (file["tsv_id"], file["file_path"], *finding)
        for file in read_table_rows(tables, "tsv_files")
        if file["stage"] != "judge_input"
        for finding in reference_audit(file["file_text"])
    ]
    assert to_multiset(files.audit_datasets(spark, tables)) == to_multiset(expected)


@pytest.mark.parametrize("names", [None, ("a", "b")])
def test_parser_matches_reference_on_all_short_inputs(spark, names):
    texts = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a"\t\r\n', repeat=n)
    ]
    records_df = parse_file_records(
        create_df(spark, "id int, file_text string", enumerate(texts)), names
    )
    assert to_parsed_format(records_df, "id") == {
        i: parse(text, names) for i, text in enumerate(texts)
    }


def test_long_fields_do_not_cause_stack_overflow(spark):
    text = 'a\tb\n"' + 'x""\r\n' * 200_000 + '"\t' + "y\r" * 200_000 + "z"
    expected = (None, ["a", "b"], [['x"\r\n' * 200_000, "y\r" * 200_000 + "z"]])
    assert to_parsed_format(
        parse_file_records(create_df(spark, "id int, file_text string", [(0, text)])),
        "id",
    ) == {0: expected}


@pytest.mark.parametrize("names", [None, ("a", "b", "c")])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_parses_large_files_across_partition_and_block_boundaries(
    spark, tmp_path, names, broadcast_limit
):
    rng = random.Random(5)
    fields = [
        "",
        "a",
        'x"',
        '"\n"',
        '"\n\n\r\n\nb"',
        '"a\t""\n"""',
        '""',
        '"\n"tail"',
        '"a\n\t"',
        "a\rb",
    ]
    texts = [
        "",
        "\n" * 30,
        f"{BOM}a\tb\n1\t2",
        "a\n" * 50 + '"open\n' + "b\n" * 50,
        "a\n" * 50 + "1\t2\t3\t4",
    ]
    for _ in range(12):
        lines = [
            "\t".join(rng.choices(fields, k=rng.randint(0, 3))) for _ in range(120)
        ]
        texts.append(
            rng.choice(["", BOM])
            + rng.choice(["\n", "\r\n"]).join(['a\t"b\nb"\tc', *lines])
        )
    texts += [
        "".join(rng.choices(['"', '"', "\n", "\r\n", "a"], k=60)) for _ in range(25)
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i:03}.tsv").write_bytes(text.encode())
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(
        spark,
        {**small_split_conf, "spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ):
        records_df = TsvFiles(
            InputFiles(spark, tmp_path), names, whole_file_bytes=12
        ).records()
    assert to_parsed_format(records_df, "file_id") == {
        i: parse(text, names) for i, text in enumerate(texts)
    }


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_rejects_non_utf8_files_and_reads_gzip_files(spark, tmp_path, whole_file_bytes):
    (tmp_path / "0.tsv").write_bytes("a\nÄpfel\n".encode("latin-1"))
    (tmp_path / "1.tsv.gz").write_bytes(gzip.compress("a\nÄpfel\n".encode()))
    records_df = TsvFiles(
        InputFiles(spark, tmp_path), whole_file_bytes=whole_file_bytes
    ).records()
    assert to_parsed_format(records_df, "file_id") == {
        0: ("not_utf8", None, []),
        1: (None, ["a"], [["Äpfel"]]),
    }


def test_directory_read_resolves_columns_from_each_file_header(spark, tmp_path):
    input_dir = tmp_path / "in [1] %20 ü"
    (input_dir / "deeper").mkdir(parents=True)
    write_text_tsv(input_dir / "one {a}.tsv", ["a", "b"], ["007", "null"])
    write_text_tsv(
        input_dir / "deeper" / "two.tsv", ["b", "x", "a"], ["B", "", "A"], ["short"]
    )
    write_text_tsv(input_dir / "three.tsv", ["b"], ["B"])
    write_text_tsv(input_dir / "four.tsv")
    valid_df, rejected_df = tsv.read_tsv(spark, input_dir, ["a", "b"])
    assert to_multiset(valid_df.select("record_no", "a", "b")) == to_multiset(
        [(1, "007", "null"), (1, "A", "B"), (2, None, "short")]
    )
    assert to_multiset(
        rejected_df.select(F.substring_index("file_path", "/", -1), "reason")
    ) == to_multiset([("three.tsv", "missing_columns: a"), ("four.tsv", "no_header")])
    assert tsv.read_tsv(spark, input_dir / "one {a}.tsv", ["a"]).rows.count() == 1
    assert (
        tsv.read_tsv_headerless(
            spark, input_dir / "one {a}.tsv", ["x", "y"]
        ).rows.count()
        == 2
    )


def test_missing_paths_raise_file_not_found(spark, tmp_path):
    missing_path = tmp_path / "absent"
    for reader in (tsv.read_rated_files, read_id_list, load_rated_rows):
        with pytest.raises(FileNotFoundError):
            reader(spark, missing_path)
    for reader in (tsv.read_tsv, tsv.read_tsv_headerless, load_rows):
        with pytest.raises(FileNotFoundError):
            reader(spark, missing_path, ["a"])


def test_loaded_rows_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "text").mkdir()
    for name, values in {"b": "z", "a": "xy"}.items():
        write_text_tsv(tmp_path / "text" / f"{name}.tsv", ["v"], *values)
        write_parquet(tmp_path / "columnar" / f"{name}.parquet", "v string", values)
    for subdir in ("text", "columnar"):
        rows = load_rows(spark, tmp_path / subdir, ["v"]).orderBy("row_id").collect()
        assert [tuple(row) for row in rows] == [
            (1, 0, "x"),
            (2, 0, "y"),
            (2**40 + 1, 1, "z"),
        ]


def test_load_rows_raises_on_malformed_file(spark, tmp_path):
    write_text_tsv(tmp_path / "good.tsv", ["a"], ["1"])
    (tmp_path / "cut.tsv").write_text('a\n"never closed')
    with pytest.raises(ValueError, match=r"cut.tsv \(unclosed_quote\)"):
        load_rows(spark, tmp_path, ["a"])


def test_reads_id_list_from_text_file(spark, tmp_path):
    (tmp_path / "ids.txt").write_bytes(
        f"{BOM}007\r\n\n 7{NO_BREAK}\n7\n# a b\nÄ".encode()
    )
    assert to_multiset(read_id_list(spark, tmp_path / "ids.txt")) == to_multiset(
        [("007",), ("7",), ("# a b",), ("Ä",)]
    )


def test_read_id_list_raises_on_missing_or_non_utf8_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No data files"):
        read_id_list(spark, tmp_path)
    (tmp_path / "ids.txt").write_text("007\n", encoding="utf-16")
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        read_id_list(spark, tmp_path).collect()


def test_audit_continues_after_missing_and_corrupt_files(spark, tmp_path):
    texts = {
        "good.tsv": "rid\ttarget_err\n1\tNOT\n\tNOT\n",
        "cut.tsv": 'a\n"x',
        "empty.tsv": "",
        "gone.tsv": None,
    }
    for name, text in texts.items():
        if text is not None:
            (tmp_path / name).write_text(text)
    (tmp_path / "broken.tsv.gz").write_text("not compressed at all")
    texts["broken.tsv.gz"] = ""
    findings_df = audit_files(
        spark, *(tmp_path / name for name in texts), tmp_path / "good.tsv"
    ).rows
    expected = [
        (str(tmp_path / name), *finding)
        for name, text in texts.items()
        for finding in reference_audit(text)
    ]
    assert to_multiset(findings_df.drop("file_path")) == to_multiset(expected)


def test_audit_reports_directory_totals_without_double_counting(spark, tmp_path):
    input_dir = str(tmp_path)
    file_path = write_text_tsv(tmp_path / "a.tsv", ["a"], ["1"])
    write_text_tsv(tmp_path / "b.tsv", ["a"], ["2"], ["3"])
    findings_df = audit_files(spark, input_dir, file_path).rows.filter(
        F.col("metric") == "rows"
    )
    expected = [
        (input_dir, True, 3),
        (input_dir, False, 1),
        (input_dir, False, 2),
        (file_path, False, 1),
    ]
    assert to_multiset(
        findings_df.select("path", F.isnull("file_path"), "n")
    ) == to_multiset(expected)


def test_reads_custom_na_values_as_null(spark, tmp_path):
    file_path = write_text_tsv(tmp_path / "a.tsv", ["a"], ["NA"], ["null"])
    assert to_multiset(
        tsv.read_tsv(spark, file_path, ["a"], na_values=["NA"]).rows.select("a")
    ) == to_multiset([(None,), ("null",)])


def test_write_read_round_trip_preserves_values(spark, tmp_path):
    values = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product('a"\t\r\n\\ #\0', repeat=n)
    ]
    pairs = [(text, text) for text in [*values, *TEXTS, BOM, "x" * 100_000]]
    df = create_df(spark, "a string, b string", pairs).repartition(3)
    tsv.write_tsv(df, tmp_path)
    expected = to_multiset((a or None, b or None) for a, b in pairs)
    assert read_tsv_output(tmp_path) == (
        ("a", "b"),
        to_multiset((a or "", b or "") for a, b in pairs),
    )
    assert (
        to_multiset(tsv.read_tsv(spark, tmp_path, ["a", "b"]).rows.select("a", "b"))
        == expected
    )
    assert to_multiset(tsv.read_written_tsv(spark, tmp_path, df.schema)) == expected


def test_write_overwrites_previous_output(spark, tmp_path):
    tsv.write_tsv(
        create_df(spark, "a string, b int", [("old", 1), ("older", 2)]).repartition(2),
        tmp_path,
    )
    tsv.write_tsv(create_df(spark, "a string, b int", []), tmp_path)
    assert read_tsv_output(tmp_path) == (("a", "b"), Counter())


def test_write_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        tsv.write_tsv(create_df(spark, "a string", []), tmp_path)
    assert (tmp_path / "notes.txt").exists()


def test_loads_large_file_without_materializing_or_shuffling_text(spark, tmp_path):
    file_path = write_text_tsv(
        tmp_path / "long.tsv",
        ["n", "text"],
        *((n, 'a "word"\t' * 9) for n in range(20_000)),
    )
    with executed_plans(spark) as plans, settings(
        spark, {"spark.sql.files.maxPartitionBytes": "300000"}
    ):
        rows = load_rows(spark, file_path, ["n", "text"]).collect()
    assert to_multiset(rows) == to_multiset(
        (n + 1, 0, str(n), 'a "word"\t' * 9) for n in range(20_000)
    )
    assert not get_shuffled_columns(plans) & {"line", "value", "text"}
    assert "n_records" in get_written_columns(plans) and not get_written_columns(
        plans
    ) & {"line", "record", "fields", "text"}


@pytest.mark.parametrize("n_bytes", [200_000, 3_000_000])
def test_truncated_gzip_is_unreadable_regardless_of_size(spark, tmp_path, n_bytes):
    text = random.Random(0).randbytes(n_bytes).hex("\n", 40)
    (tmp_path / "cut 1.tsv.gz").write_bytes(gzip.compress(text.encode(), 1)[:n_bytes])
    write_text_tsv(tmp_path / "good.tsv", ["a"], *[["x" * 99]] * (n_bytes // 100))
    findings_df = audit_files(spark, tmp_path).rows.filter(F.isnotnull("file_path"))
    assert to_multiset(findings_df.select("metric", "n")) == to_multiset(
        [("unreadable", None), ("column", 1), ("rows", n_bytes // 100)]
    )


def test_audit_reports_every_input_path(spark, tmp_path):
    (tmp_path / "bare").mkdir()
    paths = [write_text_tsv(tmp_path / "_x.tsv", ["a"], ["1"]), str(tmp_path / "bare")]
    expected = [
        (paths[0], "column", 1),
        (paths[0], "rows", 1),
        (paths[1], "unreadable", None),
    ]
    assert to_multiset(
        audit_files(spark, *paths).rows.select("path", "metric", "n")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("whole_file_bytes", "split_bytes"),
    [(0, 150), (0, 400), (0, 10**6), (10**6, 10**6)],
)
def test_max_record_bytes_applies_to_exact_record_size(
    spark, tmp_path, whole_file_bytes, split_bytes
):
    records_at_limit = [
        '"' + "line\n" * 199 + 'end"',
        "ä" * 500,
        '"\r\n' + "x" * 996 + '"',
    ]
    texts = [
        f"a\r\n\r\n{record}{suffix}\r\nlast\n"
        for suffix in ("", "+")
        for record in records_at_limit
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.tsv").write_bytes(text.encode())
    with session_settings(
        spark,
        {MAX_RECORD_BYTES_KEY: 1000, "spark.sql.files.maxPartitionBytes": split_bytes},
    ):
        records_df = TsvFiles(
            InputFiles(spark, tmp_path), whole_file_bytes=whole_file_bytes
        ).records()
    expected = [*map(parse, texts[:3]), *[("record_too_long", None, [])] * 3]
    assert to_parsed_format(records_df, "file_id") == dict(enumerate(expected))


def test_all_rejected_files_are_counted_and_listed(spark, tmp_path):
    for i in range(8):
        write_text_tsv(tmp_path / f"{i}.tsv", ["other"])
    with pytest.raises(ValueError, match="files: 8") as exc_info:
        load_rows(spark, tmp_path, ["a"])
    report_path = re.search(r"listed in (\S+)\. ", str(exc_info.value))[1]
    assert to_multiset(
        load_rows(spark, report_path, ["reason"]).select("reason")
    ) == to_multiset([("missing_columns: a",)] * 8)


def reference_first_cells(text, n_records):
    error, header, records = parse(text, n_records=n_records)
    for record_no, record in list(enumerate(records, start=1)) or [(0, [])] * (
        not error
    ):
        for column_no, (name, field) in enumerate(
            itertools.zip_longest(header, record), start=1
        ):
            yield record_no, column_no, name, field or None


def test_preview_of_stored_files_matches_reference(spark, tables):
    files_with_headers = [
        file
        for file in read_table_rows(tables, "tsv_files")
        if file["stage"] != "judge_input"
    ]
    expected = [
        (file["tsv_id"], *cell)
        for file in files_with_headers
        for cell in reference_first_cells(file["file_text"], 10)
    ]
    assert to_multiset(files.preview_files(spark, tables)) == to_multiset(expected)


def test_preview_of_files_on_disk_ignores_corruption_beyond_limit(spark, tmp_path):
    multiline_field = '"' + "x\n" * 50 + '"'
    texts = [
        f'{BOM}a\t\ta\r\n{multiline_field}\n\n1\t2\t3\n"never closed',
        "only\theader",
        "a\n1\t2\n",
        'a\n"open',
        "",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"file {i}").write_bytes(text.encode() + b"\xff" * (i == 0))
    (tmp_path / "file 5.gz").write_text("not compressed at all")
    result = preview_files(spark, tmp_path, 2)
    expected = [
        (str(i), *cell)
        for i, text in enumerate(texts)
        for cell in reference_first_cells(text, 2)
    ]
    assert to_multiset(
        result.rows.withColumn("file_path", F.right("file_path", F.lit(1)))
    ) == to_multiset(expected)
    reasons = [entry["reason"] for entry in result.report["not_shown"]]
    assert reasons == ["too_many_fields", "unclosed_quote", "no_header", "read_error"]
    with pytest.raises(FileNotFoundError):
        preview_files(spark, tmp_path / "absent")


def test_preview_accepts_arbitrary_columns_without_writing_data(spark, tmp_path):
    write_text_tsv(tmp_path / "1.tsv", ["x.y", "row_id"], ["first", "7"])
    write_text_tsv(
        tmp_path / "2.tsv", ["row_id", "z"], *((n, "word" * 30) for n in range(20_000))
    )
    with executed_plans(spark) as plans:
        preview_df = preview(spark, tmp_path, 2).rows
        assert preview_df.collect() == [
            (1, "first", "7", None),
            (2, None, "0", "word" * 30),
        ]
    assert preview_df.columns == ["row_no", "x.y", "row_id", "z"]
    assert not any("InsertInto" in plan for plan in plans)
