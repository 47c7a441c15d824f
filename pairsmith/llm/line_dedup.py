"""Deduplicate blocks of lines that repeat across the corpus, such as menus, footers and quoted text.

Lines are split on LF, and blank lines only count when inside a span. Content-defined chunking ends a *chunk* after
every line where the rolling hash of the line hashes is a strict local minimum. A boundary thus depends only on nearby
lines, so a long block is split the same way wherever it appears. Chunks have at least two lines, and three on average.
Duplicate chunks are removed first. The remaining duplicates (short blocks and the ends of long ones) are caught by
matching *pairs* of consecutive lines.

Chunks and pairs are shuffled as hashes and positions; only those with a repeated hash are fetched and compared by
content. Everything here uses built-in expressions, so no Python runs on the executors.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.once import with_pushdown_barrier, let
from pairsmith.functions.text import is_blank
from pairsmith.llm.frames import checkpoint_table, text_or_empty
from pairsmith.operators.skew import salted_join

_SPAN = ["first_line", "n_lines", "is_pair", "hash"]


def _document_key() -> Column:
    """Build the document join key. As a struct, it still matches itself when the ID is null."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the `window` line hashes ending at each line."""

    def rotate_lagged_hash(line_no: Column, lag: int) -> Column:
        value = F.coalesce(F.get(line_hashes, line_no - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    def hash_window(line_hash: Column, line_no: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(line_no, lag)),
            range(1, window),
            line_hash,
        )

    return F.transform(line_hashes, hash_window)


def _find_chunk_boundaries(rolling: Column) -> Column:
    """Return the zero-based index of each chunk's first line, followed by the line count."""

    def get_boundary_after(value: Column, line_no: Column) -> Column:
        is_local_min = (value < F.get(rolling, line_no - 1)) & (
            value < F.get(rolling, line_no + 1)
        )
        return F.when(is_local_min & (line_no + 2 < F.size(rolling)), line_no + 1)

    return F.concat(
        F.array(F.lit(0)),
        F.array_compact(F.transform(rolling, get_boundary_after)),
        F.array(F.size(rolling)),
    )


def line_spans(docs: DataFrame, window: int = 2, with_pairs: bool = True) -> DataFrame:
    """Return one row per chunk or line pair: `origin`, `first_line`, `n_lines`, `is_pair` and a content `hash`."""
    hashes = F.col("hashes")
    non_blank_indices = F.col("filled")

    def build_span(first: Column, last: Column, is_pair: bool) -> Column:
        """Build the span from `first` to a later line `last`, both indexed among the non-blank lines."""
        start = F.get(non_blank_indices, first)
        n_lines = F.when(last > first, F.get(non_blank_indices, last) - start + 1)
        span_hash = F.xxhash64(F.slice(hashes, start + 1, n_lines), F.lit(is_pair))
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(
                    (start, n_lines, F.lit(is_pair), span_hash), _SPAN
                )
            )
        )

    def build_chunks(boundaries: Column) -> Column:
        return F.transform(
            boundaries,
            lambda boundary, i: build_span(
                boundary, F.get(boundaries, i + 1) - 1, False
            ),
        )

    non_blank_hashes = F.transform(
        non_blank_indices, lambda line_no: F.get(hashes, line_no)
    )
    spans = let(
        let(
            let(non_blank_hashes, lambda values: _rolling_hashes(values, window)),
            _find_chunk_boundaries,
        ),
        build_chunks,
    )
    if with_pairs:
        spans = F.concat(
            spans,
            F.transform(non_blank_indices, lambda _, i: build_span(i, i + 1, True)),
        )

    def hash_lines(lines: Column) -> Column:
        non_blank = F.array_compact(
            F.transform(lines, lambda line, line_no: F.when(~is_blank(line), line_no))
        )
        return F.struct(
            F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
            non_blank.alias("filled"),
        )

    hashed_docs = docs.select(
        _document_key().alias("origin"),
        F.inline(F.array(let(F.split(text_or_empty(), "\n"), hash_lines))),
    )
    return hashed_docs.select("origin", F.inline_outer(spans)).filter(
        F.isnotnull("n_lines")
    )


def _join_by_hash(
    spans: DataFrame, lookup: DataFrame, how: str, counts: DataFrame
) -> DataFrame:
    return salted_join(
        spans, lookup, ["hash"], how, identity=["origin", "first_line"], counts=counts
    )


def _group_by_document(spans: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Collect the sorted spans for each `origin`. The result grows with the corpus, so it is never broadcast."""
    sorted_spans = F.sort_array(F.collect_set(F.struct(columns))).alias(name)
    return checkpoint_table(spans.groupBy("origin").agg(sorted_spans), name).hint(
        "merge"
    )


def _suspects(marked: DataFrame, is_pair: bool) -> DataFrame:
    """Return candidate duplicates: the chunks or pairs with a repeated hash, with their content in `bytes`."""

    def extract_candidates(lines: Column) -> Column:
        def with_bytes(span: Column) -> Column:
            return span.withField(
                "bytes",
                F.array_join(F.slice(lines, span.first_line + 1, span.n_lines), "\n"),
            )

        return F.transform(
            F.filter("suspects", lambda span: span.is_pair == is_pair), with_bytes
        )

    spans = F.inline_outer(let(_split_row_lines(), extract_candidates))
    return (
        marked.filter(F.isnotnull("suspects"))
        .select("origin", spans)
        .filter(F.isnotnull("hash"))
    )


def _find_duplicate_spans(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return every occurrence of a span except the first. Content is compared, so hash collisions remove nothing.

    First occurrences are found with map-side partial aggregation, and frequent spans are salted.
    """
    position = F.struct("origin", "first_line")
    first_occurrences = candidates.groupBy("hash", "bytes").agg(
        F.min(position).alias("first")
    )
    variants = first_occurrences.groupBy("hash").agg(
        F.collect_list(F.struct("bytes", "first")).alias("spellings")
    )
    first_position = F.filter(
        "spellings", lambda variant: variant.bytes == F.col("bytes")
    )[0]["first"]
    duplicates = _join_by_hash(candidates, variants, "inner", counts).filter(
        position != first_position
    )
    return checkpoint_table(
        duplicates.select("origin", "first_line", "n_lines"), "later-copies"
    )


def _remove_line_ranges() -> Column:
    """Return the `row` struct with the line ranges in `cuts` removed. Ranges may overlap but are never nested."""
    ranges = F.col("cuts")
    starts = F.concat(
        F.array(F.lit(0)),
        F.transform(ranges, lambda span: span.first_line + span.n_lines),
    )

    def drop_lines(lines: Column) -> Column:
        ends = F.concat(ranges.first_line, F.array(F.size(lines)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.slice(
                lines, start + 1, F.greatest(end, start) - start
            ),
        )
        return let(
            F.flatten(segments),
            lambda retained: _build_result_row(
                F.array_join(retained, "\n"), F.size(lines) - F.size(retained)
            ),
        )

    return F.when(ranges.isNull(), _build_result_row()).otherwise(
        let(_split_row_lines(), drop_lines)
    )


def _split_row_lines() -> Column:
    return F.split(F.col("row.text").cast("string"), "\n")


def _build_result_row(
    text: Column | None = None, n_removed: Column | int = 0
) -> Column:
    output_text = F.col("row.text").cast("string") if text is None else text
    return (
        F.col("row")
        .withField("text", output_text)
        .withField("n_lines_removed", F.lit(n_removed).cast("bigint"))
    )


def remove_repeated_blocks(
    docs: DataFrame, window: int = 2, take_leftovers: bool = True
) -> DataFrame:
    """Return every row with duplicate blocks of lines removed and an `n_lines_removed` column added.

    A block has at least two lines and starts and ends with a non-blank line, so a single repeated line is kept. Each
    block's first occurrence is also kept, ordered by `doc_id` (nulls first) and then by position. The rolling hash
    spans `window` lines. If `take_leftovers` is false, only whole chunks are removed, which is cheaper.

    Texts with nothing to remove, including null and '', are unchanged, and a later copy of a multi-line text becomes
    ''. Each text is processed as a single row, regardless of length. Rows with the same ID and text count as one
    document, and each gets the same result. Other columns pass through, but an existing `n_lines_removed` is
    overwritten. Empty input returns an empty DataFrame.
    """
    spans = checkpoint_table(line_spans(docs, window, take_leftovers), "line-spans")
    counts = checkpoint_table(
        spans.groupBy("hash").count().filter("count > 1"), "span-counts"
    )
    candidates = _group_by_document(
        _join_by_hash(spans, counts.select("hash"), "left_semi", counts),
        _SPAN,
        "suspects",
    )
    keyed_docs = docs.select(
        _document_key().alias("origin"), F.struct("*").alias("row")
    )
    marked = checkpoint_table(
        keyed_docs.join(candidates, "origin", "left"), "marked-documents"
    )

    duplicates = _find_duplicate_spans(_suspects(marked, is_pair=False), counts)
    if take_leftovers:
        pair_starts = F.explode(
            F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 2)
        )
        covered_pairs = duplicates.select(
            "origin", pair_starts.alias("first_line")
        ).hint("merge")
        remaining_pairs = _suspects(marked, is_pair=True).join(
            covered_pairs, ["origin", "first_line"], "left_anti"
        )
        duplicates = duplicates.union(
            _find_duplicate_spans(
                checkpoint_table(remaining_pairs, "leftover-pairs"), counts
            )
        )
    removal_ranges = _group_by_document(duplicates, ["first_line", "n_lines"], "cuts")
    deduplicated = (
        marked.filter(F.isnotnull("suspects"))
        .join(removal_ranges, "origin", "left")
        .select(with_pushdown_barrier(_remove_line_ranges()))
    )
    return (
        marked.filter(F.isnull("suspects"))
        .select(_build_result_row().alias("row"))
        .union(deduplicated)
        .select("row.*")
    )
