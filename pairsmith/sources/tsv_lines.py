"""Find record boundaries in TSV files that are too large for a single task.

Large files are read line by line, but whether a newline ends a record depends on every preceding quote.
Each input split is therefore first aggregated for both possible start states: outside and inside quotes.
A prefix scan over these one-row summaries resolves the actual states, and a second pass assembles the records.
Only lines of records with quoted newlines are shuffled; all others stay in the task that reads them.
"""

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.functions import tsv
from pairsmith.operators.skew import lookup_join

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE_STATES = ("outside", "inside")
_SPLIT_KEYS = ["scan_path", "split_start"]
# Metrics summed over the lines of each record.
_RECORD_METRICS = ("separators", "bytes")


def _select_by_quote_state(in_quotes: Column, name: str) -> Column:
    """Select `<name>_if_inside` if `in_quotes` is true, and `<name>_if_outside` otherwise."""
    return F.when(in_quotes, F.col(f"{name}_if_inside")).otherwise(
        F.col(f"{name}_if_outside")
    )


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _propagate_quote_state(
    if_outside: np.ndarray, if_inside: np.ndarray, initial_states: np.ndarray
) -> np.ndarray:
    """Return whether each text chunk ends inside quotes, with one row per entry in the column vector `initial_states`.

    `if_outside` and `if_inside` give each chunk's end state for the two start states. If they are equal, the chunk
    resets the state regardless of earlier input; otherwise it preserves or toggles it. The state after a chunk is
    therefore that of the last reset, toggled once for each toggling chunk since.
    """
    toggle_parity = np.logical_xor.accumulate(if_outside & ~if_inside)
    last_reset = np.maximum.accumulate(
        np.where(if_outside == if_inside, np.arange(len(toggle_parity)), -1)
    )
    return (
        np.where(
            last_reset < 0, initial_states, (if_inside ^ toggle_parity)[last_reset]
        )
        ^ toggle_parity
    )


def _cumsum_by_record(
    values: np.ndarray, starts_quoted: np.ndarray, initial_totals: np.ndarray
) -> np.ndarray:
    """Compute cumulative sums of per-line values, resetting at each line that starts outside quotes."""
    totals = initial_totals + np.cumsum(values, axis=-1)
    return totals - np.maximum.accumulate(
        np.where(starts_quoted, 0, totals - values), axis=-1
    )


def _annotate_lines(
    lines: DataFrame, metrics: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Add each line's `line_no` within its split, and its parser state for both possible split start states.

    The parser state is the quote state, the number of records `begun` so far, and each metric's running total within
    the record. A metric is a pair of per-line values: one for starting outside quotes and one for starting inside.
    """
    state_types = {
        "starts_quoted": "boolean",
        "begun": "bigint",
        **dict.fromkeys(metrics, "bigint"),
    }
    fields = {
        "line_no": "bigint",
        **{
            f"{name}_if_{state}": dtype
            for name, dtype in state_types.items()
            for state in _QUOTE_STATES
        },
    }
    field_names = list(fields)
    n_metrics = len(metrics)

    @F.arrow_udf(", ".join(map(" ".join, fields.items())))
    def compute_line_states(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        n_lines = 0
        in_quotes = np.array([[False], [True]])
        records_started = np.zeros((2, 1), np.int64)
        totals = np.zeros((n_metrics, 2, 1), np.int64)
        for batch in batches:
            if_outside, if_inside, is_empty, *metric_arrays = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            in_quotes = np.hstack(
                (
                    in_quotes[:, -1:],
                    _propagate_quote_state(if_outside, if_inside, in_quotes[:, -1:]),
                )
            )
            starts_quoted = in_quotes[:, :-1]
            batch_size = len(is_empty)
            records_started = records_started[:, -1:] + np.cumsum(
                ~starts_quoted & ~is_empty, axis=1
            )
            values = np.array(metric_arrays, np.int64).reshape(
                n_metrics, 2, 1, batch_size
            )
            values = np.where(starts_quoted, values[:, 1], values[:, 0])
            totals = _cumsum_by_record(values, starts_quoted, totals[..., -1:])
            columns = [
                n_lines + np.arange(batch_size),
                *starts_quoted,
                *records_started,
                *totals.reshape(-1, batch_size),
            ]
            yield pa.StructArray.from_arrays(columns, field_names)
            n_lines += batch_size

    line = F.col("line")
    end_states = {
        "ends_quoted_if_outside": tsv.ends_in_quotes(line),
        "ends_quoted_if_inside": tsv.continuation_ends_in_quotes(line),
    }
    # Mark the UDF nondeterministic to prevent filter pushdown: it counts lines, so it must see all of them.
    line_state = compute_line_states.asNondeterministic()(
        *end_states, _is_empty(line), *chain(*metrics.values())
    )
    return (
        lines.withColumns(end_states)
        .withColumn("place", line_state)
        .select(*lines.columns, *end_states, "place.*")
    )


def _aggregate_splits(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per split, with each metric's per-record maximum (`most`), `last` total and `lead` total.

    If a split starts inside quotes, its lead is the opening fragment that continues a record from an earlier split.
    """
    line = F.col("line")
    n_bytes = F.octet_length("line")
    metric_values = (
        tsv.count_separators(line, False),
        tsv.count_separators(line, True),
    ), (n_bytes, n_bytes + 1)
    annotated = _annotate_lines(lines, dict(zip(_RECORD_METRICS, metric_values)))
    aggregations = {}
    in_leading_fragment = F.col("starts_quoted_if_inside") & (
        F.col("begun_if_inside") == 0
    )
    for state in _QUOTE_STATES:
        ends_quoted = _select_by_quote_state(
            F.col(f"starts_quoted_if_{state}"), "ends_quoted"
        )
        terminator_bytes = (line.endswith("\r") & ~ends_quoted).cast("int")
        annotated = annotated.withColumn(
            f"bytes_if_{state}", F.col(f"bytes_if_{state}") - terminator_bytes
        )
        aggregations[f"ends_quoted_if_{state}"] = F.max_by(ends_quoted, "line_no")
        aggregations[f"begun_if_{state}"] = F.max(f"begun_if_{state}")
        for metric in _RECORD_METRICS:
            aggregations[f"most_{metric}_if_{state}"] = F.max(f"{metric}_if_{state}")
            aggregations[f"last_{metric}_if_{state}"] = F.max_by(
                f"{metric}_if_{state}", "line_no"
            )
    return annotated.groupBy(_SPLIT_KEYS).agg(
        F.count("*").alias("n_lines"),
        F.sum(n_bytes + 1).alias("bytes_read"),
        F.every(F.is_valid_utf8(line)).alias("is_utf8"),
        F.some("ends_quoted_if_outside").alias("has_open_quote"),
        *(
            F.max(F.when(in_leading_fragment, F.col(f"{metric}_if_inside"))).alias(
                f"lead_{metric}"
            )
            for metric in _RECORD_METRICS
        ),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )


def resolve_split_states(lines: DataFrame) -> DataFrame:
    """Summarize `InputFiles.lines` as one row per split, with its actual start state, record offset and statistics."""
    preceding_splits = (
        Window.partitionBy("scan_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Same algorithm as `_propagate_quote_state`, with each split as a chunk.
    if_outside = F.col("ends_quoted_if_outside")
    if_inside = F.col("ends_quoted_if_inside")
    toggle_parity = F.col("flipped")
    reset_state = F.last(
        F.when(if_outside == if_inside, if_inside != toggle_parity), ignorenulls=True
    ).over(preceding_splits)
    starts_quoted = F.col("split_starts_quoted")
    records_started = _select_by_quote_state(starts_quoted, "begun")

    def compute_record_max(metric: str) -> Column:
        """Return the metric's per-record maximum, including records that span splits.

        A spanning record's total is the `last` total of its first split plus the `lead` totals of the later ones.
        """
        initial_total = F.last(
            F.when(
                records_started > 0,
                _select_by_quote_state(starts_quoted, f"last_{metric}"),
            ),
            ignorenulls=True,
        ).over(preceding_splits)
        continuation_total = F.sum(F.when(starts_quoted, F.col(f"lead_{metric}"))).over(
            Window.partitionBy("scan_path", "begun_before")
        )
        return F.greatest(
            _select_by_quote_state(starts_quoted, f"most_{metric}"),
            initial_total + continuation_total,
        ).alias(f"most_{metric}")

    return (
        _aggregate_splits(lines)
        .withColumn(
            "flipped",
            F.count_if(if_outside & ~if_inside).over(preceding_splits) % 2 == 1,
        )
        .withColumn(
            "split_starts_quoted",
            F.coalesce(reset_state, F.lit(False)) != toggle_parity,
        )
        .withColumn(
            "begun_before", F.zeroifnull(F.sum(records_started).over(preceding_splits))
        )
        .select(
            *_SPLIT_KEYS,
            *(
                "split_starts_quoted",
                "begun_before",
                "n_lines",
                "bytes_read",
                "is_utf8",
                "has_open_quote",
            ),
            records_started.alias("begun"),
            _select_by_quote_state(starts_quoted, "ends_quoted").alias("ends_quoted"),
            *map(compute_record_max, _RECORD_METRICS),
        )
    )


def aggregate_file_stats(splits: DataFrame, max_record_bytes: int) -> DataFrame:
    """Compute `n_records` (including any header), `widest` (maximum field count), `bytes_read` and `problem` per file."""
    has_unclosed_quote = F.max_by("ends_quoted", "split_start")
    has_oversized_record = F.max("most_bytes") > max_record_bytes
    return splits.groupBy("scan_path").agg(
        F.sum("begun").alias("n_records"),
        (F.max("most_separators") + 1).alias("widest"),
        F.sum("bytes_read").alias("bytes_read"),
        tsv.detect_parse_error(
            F.every("is_utf8"), has_unclosed_quote, has_oversized_record
        ).alias("problem"),
    )


def assemble_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assemble each `record`, with its `scan_path` and zero-based `position`, from lines and materialized `splits`."""
    line = F.col("line")
    split_starts_quoted = F.col("split_starts_quoted")
    starts_quoted = _select_by_quote_state(split_starts_quoted, "starts_quoted")
    start_states = splits.select(*_SPLIT_KEYS, split_starts_quoted, "begun_before")
    line_counts = splits.select(*_SPLIT_KEYS, F.col("n_lines").alias("count"))
    annotated = lookup_join(
        _annotate_lines(lines, {}),
        start_states,
        _SPLIT_KEYS,
        "inner",
        ["line_no"],
        counts=line_counts,
    ).withColumns(
        {
            "position": F.col("begun_before")
            + _select_by_quote_state(split_starts_quoted, "begun")
            - 1,
            "is_part": starts_quoted
            | _select_by_quote_state(starts_quoted, "ends_quoted"),
        }
    )
    records = annotated.filter(~F.col("is_part") & ~_is_empty(line)).select(
        "scan_path", "position", line
    )
    if not splits.filter("has_open_quote").isEmpty():
        multiline_record = F.array_join(
            F.sort_array(F.collect_list(F.struct("split_start", "line_no", line)))[
                "line"
            ],
            "\n",
        )
        records = records.union(
            annotated.filter("is_part")
            .groupBy("scan_path", "position")
            .agg(multiline_record)
        )
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return records.select("scan_path", "position", without_cr.alias("record"))
