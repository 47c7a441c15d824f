"""Lookup joins that use salting to handle skewed join keys.

Placeholder IDs and pinned pages are typical skewed keys. Spark's built-in skew join optimization does not
help here, because it skips joins whose other side comes directly from an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.text import all_not_null, quoted

ROWS_PER_SALT = 10_000
# Caps the broadcast list of salted keys. Any key beyond the cap holds less than 1/10,000 of the rows and
# is joined without salting.
MAX_SALTED_KEYS = 10_000

_SALT_COLUMN = "_salt"
_N_SALTS_COLUMN = "_n_salts"


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's broadcast join threshold in bytes, which is negative if broadcasting is disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def can_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= broadcast_limit(df)


def _find_skewed_keys(
    counts: DataFrame, join_keys: list[str], rows_per_salt: int
) -> DataFrame:
    """Return the most frequent join keys with the number of salt buckets for each."""
    max_salts = 8 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        counts.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *join_keys)
        .limit(MAX_SALTED_KEYS)
        .select(
            *join_keys,
            F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(max_salts)).alias(
                _N_SALTS_COLUMN
            ),
        )
    )


def _restore_column_order(df: DataFrame, joined_df: DataFrame) -> DataFrame:
    left_columns = df.columns
    return joined_df.select(
        *map(
            quoted,
            [
                *left_columns,
                *(name for name in joined_df.columns if name not in left_columns),
            ],
        )
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    identity: Sequence[str] = ("row_id",),
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a `lookup_df` of any size with one row per key. `how` must be inner or a left join type.

    Rows with skewed or null keys are salted with a hash of their `identity` columns (or of all columns, if none
    of those exist), and only the lookup rows for skewed keys are replicated. The salt is deterministic, so a
    retried task sends its rows to the same partitions.

    Finding the skewed keys requires a scan of `df`. To skip it, pass `counts`, a DataFrame of the join keys and
    their row `count`. It only affects salting, so it may omit rare keys.
    """
    join_keys = list(join_keys)
    counts = df.groupBy(join_keys).count() if counts is None else counts
    skewed_keys_df = F.broadcast(_find_skewed_keys(counts, join_keys, rows_per_salt))
    n_salts = F.coalesce(_N_SALTS_COLUMN, F.lit(1))
    row_hash = F.xxhash64(
        *map(quoted, [name for name in identity if name in df.columns] or df.columns)
    )
    salt = F.when(all_not_null(*join_keys), F.pmod(row_hash, n_salts)).otherwise(
        row_hash
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_df = (
        df.join(skewed_keys_df, join_keys, "left")
        .withColumn(_SALT_COLUMN, salt)
        .drop(_N_SALTS_COLUMN)
    )
    replicated_df = (
        lookup_df.join(skewed_keys_df, join_keys, "left")
        .withColumn(_SALT_COLUMN, all_salts)
        .drop(_N_SALTS_COLUMN)
    )
    return _restore_column_order(
        df,
        salted_df.join(
            replicated_df.hint("merge"), [*join_keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    identity: Sequence[str] = ("row_id",),
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join to avoid a shuffle if `lookup_df` is small enough; otherwise fall back to `salted_join`."""
    if can_broadcast(lookup_df):
        return _restore_column_order(
            df, df.join(F.broadcast(lookup_df), list(join_keys), how)
        )
    return salted_join(df, lookup_df, join_keys, how, identity, rows_per_salt, counts)
