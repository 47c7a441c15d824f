"""Near-duplicate detection using LSH on min-max signatures, with every link verified on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives with a matching band share a bucket. The smallest ID in a bucket is its *hub*, and the
   union of a hub's buckets is its *neighbourhood*. Every candidate pair therefore shares a neighbourhood,
   while only one row per member is generated.
3. The members of a neighbourhood are compared exactly within a task. Large neighbourhoods are hash-partitioned
   into bounded blocks with the hub replicated to each, which resolves a near-duplicate group in linear time.
4. Members left outside a large neighbourhood's largest component are compared with all of its blocks, so
   the block size does not affect recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.components import connected_components
from pairsmith.llm.frames import select_id_and_text, materialize_at, checkpoint_table
from pairsmith.llm.minmax_hash import (
    compute_band_keys,
    cluster_similar_sets,
    build_shingle_sets,
)
from pairsmith.llm.words import offsets_to_segment_ids, iter_batch_slices
from pairsmith.operators.skew import lookup_join
from pairsmith.sources.scratch import scratch_path, scratch_scope


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose `shingle_words`-word shingle sets reach `percent` Jaccard similarity.

    Two sets with similarity s share no band with probability (1 - s ** band_size) ** n_bands: 3e-6 at 80% and 1e-14
    at 90% with the defaults. Blocks are limited to roughly `block_shingles` shingles or `block_members` sets.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 42
    band_size: int = 6
    block_shingles: int = 500_000
    block_members: int = 200


def _join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    return lookup_join(df, lookup, [join_key], how, identity=["doc_id", "node"])


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's distinct shingle count, 128-bit shingle set digest, and LSH band keys."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], 2**19):
                shingles, offsets = build_shingle_sets(
                    batch["text"][row_slice], config.shingle_words
                )
                keys = compute_band_keys(
                    shingles, offsets, config.n_bands, config.band_size
                )
                digests = [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ]
                bands = pa.ListArray.from_arrays(
                    np.arange(len(offsets)) * config.n_bands, keys.ravel()
                )
                columns = [batch["doc_id"][row_slice], np.diff(offsets), digests, bands]
                yield pa.record_batch(
                    columns, names=["doc_id", "n_shingles", "digest", "bands"]
                )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>",
    )


def _block_load(config: SimilarityConfig) -> Column:
    """Sum the members' shingle counts, giving small sets a minimum weight to limit the members per block."""
    return F.sum(
        F.greatest("n_shingles", F.lit(config.block_shingles // config.block_members))
    )


def _build_neighbourhoods(
    representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per `hub` and member `node`, including the hub itself, with the neighbourhood's `n_blocks`."""
    entries = representatives.select(
        "node", "n_shingles", F.explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    shared_buckets = checkpoint_table(
        buckets.filter("size > 1").drop("size"), "buckets"
    )
    members = checkpoint_table(
        _join_lookup(entries, shared_buckets, "bucket")
        .select("hub", "node", "n_shingles")
        .distinct(),
        "members",
    )
    block_counts = members.groupBy("hub").agg(
        F.ceil(_block_load(config) / config.block_shingles).alias("n_blocks")
    )
    return checkpoint_table(
        _join_lookup(members, block_counts, "hub"), "neighbourhoods"
    )


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("hub", "node"), F.col(n_blocks_col))


def _verify_links(
    members: DataFrame, tile_ids: Column, config: SimilarityConfig
) -> DataFrame:
    """Replicate each member and its text to its `tile_ids`, and return a spanning forest of each tile's links."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        roots = cluster_similar_sets(
            *build_shingle_sets(tile["text"], config.shingle_words), config.percent
        )
        return pa.table({"node": tile["node"], "root": tile["node"].take(roots)})

    tile_members = members.select(
        "hub", F.explode(tile_ids).alias("tile"), "node", "text"
    )
    return tile_members.groupBy("hub", "tile").applyInArrow(
        cluster_tile, "node bigint, root bigint"
    )


def _prune_candidates(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Filter out members with too many unique shingles to match any other member of their neighbourhood.

    These are mostly short pages that share the same boilerplate and would otherwise be compared pairwise.
    """

    def count_doc_frequencies(block: pa.Table) -> pa.Table:
        shingles, offsets = build_shingle_sets(block["text"], config.shingle_words)
        distinct, first_idx, doc_counts = np.unique(
            shingles.view(np.int64), return_index=True, return_counts=True
        )
        first_docs = block.select(["hub", "node"]).take(
            offsets_to_segment_ids(offsets)[first_idx]
        )
        return first_docs.append_column("shingle", pa.array(distinct)).append_column(
            "n_holders", pa.array(doc_counts)
        )

    blocks = members.select(
        "hub", "node", "text", _assign_block("n_blocks").alias("block")
    ).groupBy("hub", "block")
    partial_counts = blocks.applyInArrow(
        count_doc_frequencies,
        "hub bigint, node bigint, shingle bigint, n_holders bigint",
    )
    doc_frequencies = partial_counts.groupBy("hub", "shingle").agg(
        F.min("node").alias("node"), F.sum("n_holders").alias("n_holders")
    )
    unique_counts = (
        doc_frequencies.filter("n_holders = 1")
        .groupBy("hub", "node")
        .agg(F.count("*").alias("n_own"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("n_own", F.lit(0))
    return members.join(unique_counts, ["hub", "node"], "left").filter(
        100 * n_shared >= config.percent * F.col("n_shingles")
    )


def _assign_component_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of neighbourhoods that have multiple components.

    Adds the largest component's root (`main`) and the block counts inside (`n_inner`) and outside (`n_outer`) it.
    """
    size = F.col("size")
    component_sizes = members.groupBy("hub", "root").agg(
        _block_load(config).alias("size")
    )
    block_counts = component_sizes.groupBy("hub").agg(
        F.max_by("root", F.struct(size, "root")).alias("main"),
        F.ceil(F.max(size) / config.block_shingles).alias("n_inner"),
        F.ceil((F.sum(size) - F.max(size)) / config.block_shingles).alias("n_outer"),
    )
    return _join_lookup(
        members.drop("main", "n_inner", "n_outer"),
        block_counts.filter("n_outer > 0"),
        "hub",
    )


def _get_block_pairs() -> Column:
    """Return the IDs of a member's block pairs, skipping pairs within the already connected main component."""
    is_inner = F.col("root") == F.col("main")
    n_outer = F.col("n_outer")
    n_blocks = n_outer + F.col("n_inner")
    block = F.when(is_inner, n_outer + _assign_block("n_inner")).otherwise(
        _assign_block("n_outer")
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_blocks) - 1
    )
    return F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * n_blocks + F.greatest(block, other),
    )


def _find_components(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(F.col("node") == F.col("hub"), all_blocks).otherwise(
        F.array(_assign_block("n_blocks"))
    )
    roots = connected_components(
        _verify_links(members.join(texts, "node"), blocks, config)
    )

    multi_block = (
        members.filter("n_blocks > 1")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    unresolved = checkpoint_table(
        _assign_component_blocks(multi_block, config), "unsettled"
    )
    if unresolved.isEmpty():
        return roots
    candidates = _assign_component_blocks(
        checkpoint_table(
            _prune_candidates(unresolved.join(texts, "node"), config), "contenders"
        ),
        config,
    )
    return connected_components(
        roots.union(_verify_links(candidates, _get_block_pairs(), config))
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest ID in the component) and `kept` for each row.

    ASCII letters are lowercased. A text with fewer words than a shingle counts as one shingle, and each text is
    compared in full within one task, regardless of length. Rows with no words or a null ID are never linked and are
    kept. Rows that share an ID form one node with the links of all their texts, and each gets an output row. Other
    columns are dropped, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    is_linkable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    result_path = scratch_path(spark, "near-duplicates")
    with scratch_scope(spark):
        sketches = checkpoint_table(
            _compute_sketches(texts, config).withColumn(
                "digest", F.when(is_linkable, F.col("digest"))
            ),
            "sketches",
        )
        sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "bands")]
        distinct_sketches = (
            sketches.filter(is_linkable)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), *sketch_aggs)
        )
        representatives = checkpoint_table(distinct_sketches, "representatives")
        members = _build_neighbourhoods(representatives, config)
        candidate_texts = texts.toDF("node", "text").join(
            members.select("node").distinct(), "node", "left_semi"
        )
        roots = _find_components(
            members, checkpoint_table(candidate_texts, "candidate-texts"), config
        )

        digest_roots = representatives.join(roots, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
        component = F.coalesce("root", "doc_id")
        groups = _join_lookup(
            sketches.drop("bands"), digest_roots, "digest", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize_at(groups, result_path)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest `doc_id` in each near-duplicate group and preserving all columns.

    Rows that share an ID are kept or dropped together, and rows with the same ID and text are reduced to one. These
    exact duplicates are partially deduplicated map-side, and skewed or null IDs are salted with a hash of the text.
    """
    groups = find_near_duplicate_groups(docs, config)
    id_stats = groups.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("count")
    )
    dropped_or_repeated = checkpoint_table(
        id_stats.filter("NOT kept OR count > 1"), "dropped-or-repeated"
    )
    distinct_docs = (
        docs
        if dropped_or_repeated.filter("count > 1").isEmpty()
        else docs.dropDuplicates(["doc_id", "text"])
    )
    keyed_docs = distinct_docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    dropped_ids = dropped_or_repeated.filter("NOT kept").select("doc_id")
    return lookup_join(
        keyed_docs,
        dropped_ids,
        ["doc_id"],
        "left_anti",
        identity=["text_hash"],
        counts=dropped_or_repeated,
    ).select("row.*")
