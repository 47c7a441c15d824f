"""Turn a directory of raw documents into packed training sequences.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pairsmith.llm import stages
from pairsmith.llm.frames import materialize_at
from pairsmith.session import get_spark_session
from pairsmith.sources.scratch import scratch_path, scratch_scope

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("line_dedup", stages.cut_repeated_lines),
    ("minhash_near_dedup", stages.keep_one_near_copy),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the segments of the packed sequences.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next stage.
    A stage's intermediate tables are deleted once its output is written.
    """
    docs = stages.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize_at(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )
    args = parser.parse_args()
    spark = get_spark_session(args.local_cores)
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
