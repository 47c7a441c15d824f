"""Pipeline stages from raw documents to training sequences. Each takes (session, documents, table directory).

Every stage except packing returns exactly `DOCUMENT_COLUMNS`. All other input columns are dropped, regardless of
name; nulls in `lang`, `source` and `n_chars` pass through; and empty input produces empty output. No stage truncates
or splits long texts for processing, so a task needs about 20 times the size of the longest text in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.text import is_blank
from pairsmith.llm.decontamination import drop_leaks
from pairsmith.llm.line_dedup import remove_repeated_blocks
from pairsmith.llm.near_dedup import drop_near_duplicates
from pairsmith.llm.packing import pack_documents
from pairsmith.llm.quality import fit_quality, quality_score
from pairsmith.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from pairsmith.sources.filesystem import literal_path
from pairsmith.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_QUALITY_SCORE = 0.5
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_corpus_table(
    spark: SparkSession, directory: str, table_name: str
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from a directory."""
    return spark.read.parquet(literal_path(table_path(directory, table_name)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and keep rows scoring at least `MIN_QUALITY_SCORE`.

    Each row is scored on its text alone, with null treated as empty, so duplicate rows are kept or dropped together.
    If no document is labelled, all rows are kept.
    """
    model = fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.select(DOCUMENT_COLUMNS).filter(
        quality_score(model) >= MIN_QUALITY_SCORE
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated blocks of lines, update `n_chars`, and drop documents that become blank.

    Documents with no lines removed are unchanged, even if their text is null or empty. Ties are broken as in
    `remove_repeated_blocks`.
    """
    has_removed_lines = F.col("n_lines_removed") > 0
    return (
        remove_repeated_blocks(docs.select(DOCUMENT_COLUMNS))
        .filter(~(has_removed_lines & is_blank("text")))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each cluster of near-duplicates (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Rows with no words or a null ID never match and are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the benchmark in `sf_dir`.

    Null and empty texts never match. Rows with the same ID, including null, are kept or dropped together.
    """
    return drop_leaks(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the `pack_documents` chunks with a token ID checksum.

    A null or empty text produces only the end token. Duplicate rows are all packed.
    """
    chunks = pack_documents(
        docs, TextEncoder(resolve_tokenizer_path(TOKENIZER), by_word=True), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
