"""Job that builds the source corpus from a stored crawl."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pairsmith.operators import corpus
from pairsmith.plans.job import JobResult, check_output, finish_job
from pairsmith.schemas import CORPUS_COLUMNS
from pairsmith.sources.scratch import materialize_with_metrics
from pairsmith.sources.tables import load_table, save_rows


def build_corpus(
    spark: SparkSession,
    sections: str,
    fetches: str,
    output: str,
    layouts: corpus.Layouts = corpus.LAYOUTS,
) -> JobResult:
    """Resolve the article links on each section's listing pages, and write the title and text for each link."""
    check_output(spark, output, sections, fetches)
    crawl_tables = load_table(spark, sections, "crawl_sections"), load_table(
        spark, fetches, "crawl_pages"
    )

    def build_source_metrics(source: str) -> Column:
        matches_source = F.col("source") == source
        counts = F.count_if(matches_source).alias("n_rows"), F.count_if(
            matches_source & ~F.col("page_found")
        ).alias("n_pages_failed")
        return F.struct(F.lit(source).alias("source"), *counts)

    source_metrics = F.array(*map(build_source_metrics, sorted(layouts)))
    corpus_df, metrics = materialize_with_metrics(
        corpus.build_corpus(*crawl_tables, layouts), "corpus", sources=source_metrics
    )
    save_rows(corpus_df.select(*CORPUS_COLUMNS), output)
    return finish_job(
        "build_corpus",
        corpus_df,
        sources=[row.asDict() for row in metrics["sources"] or [] if row.n_rows],
    )
