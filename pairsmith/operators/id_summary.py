"""Blocked Bloom filters for ID lists that are too large to broadcast.

A filter is a DataFrame with one row per block. Each ID hashes to one block and sets one bit in each of
its 64-bit words. The filter is built by an aggregation and probed by a join, so it has no size limit.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.operators.columns import cast_text
from pairsmith.operators.skew import broadcast_limit, can_broadcast, lookup_join

# At this load factor fewer than half of a word's bits are set, so each word rejects most absent IDs.
IDS_PER_BLOCK = 32
# Each extra word more than halves the expected false positive rate, keeping individual runs within the limit.
EXTRA_WORDS_PER_BLOCK = 2
MAX_BROADCAST_BYTES = 128 * 2**20
# Session config key for the maximum Bloom filter size per range. The default, 64 MiB, fits 45 million keys.
MAX_BLOOM_FILTER_BYTES_KEY = "spark.pairsmith.maxSummaryBytes"


def _block_index(key: str, n_blocks: int) -> Column:
    return F.when(F.isnotnull(key), F.pmod(F.xxhash64(key), F.lit(n_blocks))).alias(
        "_block"
    )


def _bit_mask(key: str, word_index: int) -> Column:
    return F.expr(f"shiftleft(1L, int(pmod(xxhash64({key}, {word_index:d}), 64)))")


def _build_bloom_filter(
    keys_df: DataFrame, key: str, n_blocks: int, n_words: int
) -> DataFrame:
    words = (F.bit_or(_bit_mask(key, i)).alias(f"_word_{i}") for i in range(n_words))
    return keys_df.groupBy(_block_index(key, n_blocks)).agg(*words)


def _is_definitely_absent(key: str, n_words: int) -> Column:
    """Check whether the key is definitely absent from the Bloom filter. Rows must already be joined to their block."""
    is_absent = F.isnull("_word_0")
    for i in range(n_words):
        is_absent |= F.col(f"_word_{i}").bitwiseAND(_bit_mask(key, i)) == 0
    return is_absent


def _build_range_predicates(
    keys_df: DataFrame, key: str, n_ranges: int
) -> list[Column]:
    """Build range predicates that split `keys_df` about evenly on an integer `key`, bounded by its min and max."""
    quantile_expr = F.percentile_approx(
        key, [i / n_ranges for i in range(n_ranges)], max(100 * n_ranges, 10_000)
    )
    min_key, quantiles, max_key = keys_df.agg(
        F.min(key), quantile_expr, F.max(key)
    ).first()
    starts = sorted({min_key, *quantiles[1:]}) if quantiles else []
    ends = [start - 1 for start in starts[1:]] + [max_key]
    return [F.col(key).between(start, end) for start, end in zip(starts, ends)] or [
        F.lit(False)
    ]


def bloom_prefilter_by_range(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> list[tuple[DataFrame, DataFrame]]:
    """Prefilter `df` to rows whose `keys` are in `keys_df`, without shuffling it. The false positive rate is about 1%.

    If `keys_df` is too large to broadcast, it is split into ranges of the first key, which must be an integer, so that
    each range's Bloom filter fits the size configured by `MAX_BLOOM_FILTER_BYTES_KEY`. Filters are broadcast regardless
    of the session's broadcast threshold, so process the ranges sequentially.

    Returns one (candidate rows, subset of `keys_df`) pair per range.
    """
    keys, n_words = list(keys), 5
    if can_broadcast(keys_df.select(keys)):
        return [
            (df.join(F.broadcast(keys_df.select(keys)), keys, "left_semi"), keys_df)
        ]
    max_blocks = int(
        df.sparkSession.conf.get(MAX_BLOOM_FILTER_BYTES_KEY, str(64 * 2**20))
    ) // (8 * (n_words + 1))
    total_blocks = keys_df.count() // IDS_PER_BLOCK + 1
    ranges = _build_range_predicates(
        keys_df, keys[0], math.ceil(total_blocks / max(max_blocks, 1))
    )
    n_blocks = math.ceil(total_blocks / len(ranges))
    key_hash = F.xxhash64(*keys).alias("_key")
    results = []
    for in_range in ranges:
        bloom_filter = F.broadcast(
            _build_bloom_filter(
                keys_df.filter(in_range).select(key_hash), "_key", n_blocks, n_words
            )
        )
        joined_df = (
            df.filter(in_range)
            .select("*", key_hash)
            .select("*", _block_index("_key", n_blocks))
            .join(bloom_filter, "_block")
        )
        results.append(
            (
                joined_df.filter(~_is_definitely_absent("_key", n_words)).select(
                    *df.columns
                ),
                keys_df.filter(in_range),
            )
        )
    return results


def block_ids_approximately(
    df: DataFrame,
    blocklist_df: DataFrame,
    false_positive_rate: float = 0.01,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop all rows whose `rid` is in `blocklist_df`, plus the rows of at most `false_positive_rate` of the other IDs.

    The default rate uses 20 bits per blocklisted ID, regardless of ID length. A Bloom filter within
    `max_broadcast_bytes` is broadcast to avoid shuffling `df`; a larger one goes through `lookup_join`.
    """
    if not 0 < false_positive_rate < 1:
        raise ValueError(
            f"The share of IDs that may be lost must lie between 0 and 1, not {false_positive_rate}"
        )
    n_ids = blocklist_df.agg(F.approx_count_distinct("rid")).first()[0]
    n_blocks = n_ids // IDS_PER_BLOCK + 1
    n_words = math.ceil(-math.log2(false_positive_rate)) + EXTRA_WORDS_PER_BLOCK
    bloom_filter = _build_bloom_filter(blocklist_df, "rid", n_blocks, n_words)

    probe_df = cast_text(df, ["rid"]).select("*", _block_index("rid", n_blocks))
    filter_bytes = 8 * n_blocks * len(bloom_filter.columns)
    if filter_bytes <= max_broadcast_bytes and broadcast_limit(bloom_filter) >= 0:
        joined_df = probe_df.join(F.broadcast(bloom_filter), "_block", "left")
    else:
        joined_df = lookup_join(probe_df, bloom_filter, ["_block"], "left")
    return joined_df.filter(_is_definitely_absent("rid", n_words)).select(*df.columns)
