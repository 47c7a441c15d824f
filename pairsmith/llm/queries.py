"""Queries that run each corpus operator with its production settings, given a SparkSession and a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text). Queries expressible in SQL have an equivalent DuckDB query in an adjacent constant.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.llm.byte_pairs import BytePairEncoder
from pairsmith.llm.certified_packing import RepackingConfig, pack_best_fit
from pairsmith.llm.decontamination import find_leaks
from pairsmith.llm.exact_dedup import DIGESTS_PER_BUCKET, DigestIndex
from pairsmith.llm.frames import checkpoint_table
from pairsmith.llm.license_scan import scan_licenses
from pairsmith.llm.line_dedup import remove_repeated_blocks
from pairsmith.llm.lm_scoring import score_documents
from pairsmith.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from pairsmith.llm.periodic_runs import RepetitionConfig, collapse_runs
from pairsmith.llm.pitman_yor import fit_pitman_yor
from pairsmith.llm.quality import fit_quality, quality_score
from pairsmith.llm.source_divergence import (
    compute_peer_divergences,
    find_overrepresented_terms,
    compute_term_distributions,
)
from pairsmith.llm.stages import pack_for_training, read_corpus_table
from pairsmith.llm.substring_dedup import remove_repeated_windows
from pairsmith.llm.tokenizing import resolve_tokenizer_path
from pairsmith.llm.toxicity import fit_toxicity, toxicity_score
from pairsmith.operators.skew import salted_join
from pairsmith.sources.scratch import scratch_path

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _predict_held_out(
    docs_df: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _hash_normalized_text() -> Column:
    """Return the SHA-256 of `text` with whitespace trimmed and collapsed to single spaces."""
    return F.sha2(F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " ")), 256)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per document and leaked benchmark item."""
    return find_leaks(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document for its text, loading a new digest index in two batches.

    The batch with the higher IDs is loaded first, so the largest ID for each text is retained.
    """
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    n_buckets = max(
        ceil(docs_df.count() / DIGESTS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    index = DigestIndex(spark, scratch_path(spark, "digest-index"), n_buckets)
    is_above_median = (
        F.col("doc_id")
        > F.lit(docs_df.agg(F.percentile_approx("doc_id", 0.5)).first()[0])
    ).eqNullSafe(True)
    results_df = checkpoint_table(
        index.add(docs_df.filter(is_above_median)).union(
            index.add(docs_df.filter(~is_above_median))
        ),
        "verdicts",
    )
    group_sizes_df = checkpoint_table(
        results_df.groupBy("text_sha256").count(), "group-sizes"
    )
    joined_df = salted_join(
        results_df,
        group_sizes_df,
        ["text_sha256"],
        "inner",
        identity=["doc_id"],
        counts=group_sizes_df,
    )
    return joined_df.withColumn("group_size", F.col("count")).drop("count")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every license notice in the documents, with its differences from the standard wording."""
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents"))


def without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that occur earlier in the corpus."""
    return remove_repeated_blocks(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


WITHOUT_REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position, len(words) AS n FROM texts),
windows AS (
    SELECT *, CASE WHEN position + 35 <= n THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING) AS gone FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining words."""
    cleaned_df = remove_repeated_windows(
        read_corpus_table(spark, sf_dir, "documents"), window=35
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", _hash_normalized_text().alias("kept_sha256")
    )


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_SQL)} AS w FROM documents),
sets AS (
    SELECT doc_id, if(len(w) < 2, w, list_distinct([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) AS members
    FROM texts
),
shingles AS (SELECT doc_id, len(members) AS n, unnest(members) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM shingles a JOIN shingles b USING (shingle)
    WHERE 5 * least(a.n, b.n) >= 4 * greatest(a.n, b.n)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, len(members) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linked by Jaccard similarity >= 0.8 on two-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding the `held_out` third from training."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(1, 3)
    model = fit_quality(
        docs_df.filter(~is_held_out), read_corpus_table(spark, sf_dir, "labels")
    )
    return _predict_held_out(docs_df, is_held_out, quality_score(model), 0.5)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    return pack_for_training(
        spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir
    ).drop("ids")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, excluding the `held_out` quarter from training."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = fit_toxicity(
        docs_df.filter(~is_held_out), read_corpus_table(spark, sf_dir, "labels")
    )
    return _predict_held_out(docs_df, is_held_out, toxicity_score(model), 0.3)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity, excluding the `held_out` seventh from training."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, 7)
    model = fit_pitman_yor(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.summary.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


SOURCE_DIVERGENCES_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(coalesce({_LOWER_SQL}, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
uses AS (SELECT row_no, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 3),
counts AS (
    SELECT lang, source, term, in_lang, count(row_no) AS in_group
    FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000 * (in_group + 1) // sum(in_group + 1) OVER own AS p,
           1 + 1000000000 * (in_lang + 1) // sum(in_lang + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
),
gaps AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS gap
    FROM shares a JOIN shares b USING (lang) WHERE a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE in_group > 0 AND p > q
)
SELECT lang, source, part, item, gap::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY gap DESC, item))::INT AS rank
FROM gaps QUALIFY part = 'pair' OR rank <= 200
"""


def source_divergences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language, return each source's divergence from every other source and its top 200 overrepresented terms."""
    distributions = compute_term_distributions(
        read_corpus_table(spark, sf_dir, "documents"), min_documents=3
    )

    def to_output_schema(
        part_name: str, ranked_df: DataFrame, item_col: str
    ) -> DataFrame:
        selected_df = ranked_df.select(
            "lang", "source", F.lit(part_name), item_col, "divergence", "rank"
        )
        return selected_df.toDF("lang", "source", "part", "item", "value", "rank")

    return to_output_schema(
        "pair", compute_peer_divergences(distributions), "peer"
    ).union(
        to_output_schema("term", find_overrepresented_terms(distributions, 200), "term")
    )


def summarise_periodic_runs(docs_df: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the remaining words.

    Ties for the longest run are broken by earliest start, then smallest period. Its fields are null if there is no run.
    """
    collapsed_df = collapse_runs(docs_df, RepetitionConfig(min_words=6, min_repeats=4))
    longest_run = F.get(
        "runs",
        F.array_position("runs.length", F.array_max("runs.length")).cast("int") - 1,
    )
    formatted_runs = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return collapsed_df.withColumn("longest", longest_run).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(formatted_runs, ""), 256).alias("runs_sha256"),
        _hash_normalized_text().alias("collapsed_sha256"),
    )


def best_fit_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return piece positions after best-fit packing into 1,024-token sequences. Only longer documents are split."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    encoder = BytePairEncoder(resolve_tokenizer_path("byte_bpe_50k.json"))
    pieces_df = pack_best_fit(
        docs_df, encoder, end_id=2, rule=RepackingConfig(capacity=1024)
    ).pieces
    return pieces_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
