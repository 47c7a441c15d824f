"""Summary statistics for the judge's ratings. Scores outside 1 to 5 are ignored per column."""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.ratings import on_scale
from pairsmith.schemas import RATINGS, SCORES


def score_distribution(rated_df: DataFrame) -> DataFrame:
    """Return the row count and share of each score within each rating, including unused scores."""

    def build_score_stats(rating: str, score: int) -> Column:
        n_rows = F.count_if(F.col(rating) == score)
        return F.struct(
            F.lit(rating).alias("rating"),
            F.lit(score).alias("score"),
            n_rows.alias("n_rows"),
            F.try_divide(n_rows, F.count_if(on_scale(F.col(rating)))).alias("share"),
        )

    score_stats = F.array(
        *(build_score_stats(rating, score) for rating in RATINGS for score in SCORES)
    )
    return rated_df.agg(score_stats.alias("uses")).select(F.inline("uses"))


def rating_stats_by_label(rated_df: DataFrame) -> DataFrame:
    """Return the mean score and the share of scores at either end of the scale, per label and rating."""

    def build_rating_stats(rating: str) -> Column:
        score = F.when(on_scale(F.col(rating)), F.col(rating))
        return F.struct(
            F.lit(rating).alias("rating"),
            F.count("*").alias("n_rows"),
            F.count(score).alias("n_rated"),
            F.avg(score).alias("mean_score"),
            F.avg(score.isin(SCORES[0], SCORES[-1]).cast("int")).alias("extreme_share"),
        )

    return (
        rated_df.filter(F.isnotnull("label"))
        .groupBy("label")
        .agg(F.array(*map(build_rating_stats, RATINGS)).alias("profiles"))
        .select("label", F.inline("profiles"))
    )


def inter_rater_agreement(judgements_df: DataFrame) -> DataFrame:
    """Compute pairwise agreement between judgements of the same `row_id`, per rating.

    `noise_ratio` is the pairs' mean squared difference divided by twice the variance of their scores: 0 for a fully
    consistent model, and near 1 for one that rates at random. Pair counts are derived from each row's number of
    judgements per score, so the pairs are never materialized.
    """
    count_exprs = (
        F.count_if(F.col(rating) == score).alias(f"{rating}_{score}")
        for rating in RATINGS
        for score in SCORES
    )
    n = F.col("n_judgements")
    counts_df = (
        judgements_df.groupBy("row_id")
        .agg(F.count("*").alias("n_judgements"), *count_exprs)
        .filter(n > 1)
    )
    n_pairs = F.zeroifnull(F.sum(F.shiftright(n * (n - 1), 1)))

    def build_agreement_metrics(rating: str) -> Column:
        score_counts = {score: F.col(f"{rating}_{score}") for score in SCORES}

        def mean_over_pairs(distance_fn: Callable[[int], int]) -> Column:
            weighted_distances = (
                score_counts[low] * score_counts[high] * distance_fn(high - low)
                for low, high in combinations(SCORES, 2)
            )
            return F.try_divide(F.sum(sum(weighted_distances)), n_pairs)

        def moment(power: int) -> Column:
            row_total = sum(
                count * score**power for score, count in score_counts.items()
            )
            return F.try_divide(F.sum((n - 1) * row_total), 2 * n_pairs)

        return F.struct(
            F.lit(rating).alias("rating"),
            F.count("*").alias("n_rows"),
            n_pairs.alias("n_pairs"),
            (1 - mean_over_pairs(lambda diff: 1)).alias("equal_share"),
            (1 - mean_over_pairs(lambda diff: int(diff > 1))).alias("within_one_share"),
            mean_over_pairs(abs).alias("mean_abs_diff"),
            F.try_divide(
                mean_over_pairs(lambda diff: diff**2), 2 * (moment(2) - moment(1) ** 2)
            ).alias("noise_ratio"),
        )

    return counts_df.agg(
        F.array(*map(build_agreement_metrics, RATINGS)).alias("measures")
    ).select(F.inline("measures"))
