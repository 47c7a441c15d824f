"""Projections and filters shared across pipeline stages."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pairsmith.functions.text import is_blank, strip
from pairsmith.schemas import ROW_ORDER_COLUMN

# Maximum number of rows that a top-N query may gather into a single task.
MAX_SINGLE_TASK_ROWS = 10_000
_RADIX_BITS = 16


def require_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `rows` unchanged, or fail fast with a ValueError listing all missing columns."""
    actual_columns = rows.columns
    if missing_columns := [name for name in columns if name not in actual_columns]:
        raise ValueError(
            f"Missing columns: {', '.join(missing_columns)} (found: {', '.join(actual_columns)})"
        )
    return rows


def select_contract(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly the columns in a stage's schema contract, in order."""
    return require_columns(rows, columns).select(*columns)


def order_columns(rows: DataFrame, leading: Sequence[str]) -> DataFrame:
    """Move the `leading` columns to the front, preserving the order of the rest."""
    return select_contract(
        rows, [*leading, *(name for name in rows.columns if name not in leading)]
    )


def cast_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to string so that unions and joins do not coerce '007' to a number. Nulls are preserved."""
    return rows.withColumns({name: F.col(name).cast("string") for name in columns})


def strip_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from the given columns."""
    return rows.withColumns({name: strip(name) for name in columns})


def filter_blank(rows: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is null, empty or only whitespace."""
    return rows.filter(is_blank(column))


def filter_filled(rows: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is not blank, without stripping its values."""
    return rows.filter(~is_blank(column))


def observe_counts(
    rows: DataFrame, **conditions: Column | bool
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return the observed DataFrame and a function that gets the row count per named condition after the write.

    Do not shuffle downstream of the observation: a stage retry would double-count its rows.
    """
    if not conditions:
        return rows, dict
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *(
            F.count_if(F.lit(condition)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return observed_df, lambda: dict.fromkeys(conditions, 0) | dict(observation.get)


def get_order_column(rows: DataFrame) -> str:
    """Return the name of the column that defines the row order."""
    return ROW_ORDER_COLUMN if ROW_ORDER_COLUMN in rows.columns else "row_id"


def order_by_group(rows: DataFrame, group: Column | int) -> DataFrame:
    """Prepend `group` to the ascending sort key, preserving the order within each group. Does not sort the rows."""
    sort_key = (
        F.col(ROW_ORDER_COLUMN)
        if ROW_ORDER_COLUMN in rows.columns
        else F.array("row_id")
    )
    return rows.withColumn(
        ROW_ORDER_COLUMN, F.array_prepend(sort_key, F.lit(group).cast("bigint"))
    )


def _find_nth_row_id(rows: DataFrame, n: int) -> int:
    """Find the `n`-th smallest `row_id` by radix selection, or the largest if there are fewer than `n` rows."""
    prefix, candidates_df = 0, rows
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        bucket = F.shiftright("row_id", shift)
        counts = sorted(candidates_df.groupBy(bucket).count().take(2**_RADIX_BITS))
        for prefix, count in counts:
            if n <= count or prefix == counts[-1][0]:
                break
            n -= count
        candidates_df = rows.filter(
            F.col("row_id").between(prefix << shift, ((prefix + 1) << shift) - 1)
        )
    return prefix


def head_rows(rows: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows by `row_id`, or all rows if `n` < 1. For large `n`, partitioning is preserved."""
    if n > MAX_SINGLE_TASK_ROWS:
        return rows.filter(F.col("row_id") <= _find_nth_row_id(rows, n))
    return rows.orderBy("row_id").limit(n) if n > 0 else rows
