"""Evaluation of a critical-error detector on rated rows, to show which error types it misses."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.ratings import normalize_score
from pairsmith.operators.learning import detect_errors
from pairsmith.schemas import RATINGS

# A model from `fit_detector`, or a function (e.g. a vectorised UDF) mapping source and translation to an error flag.
Detector = PipelineModel | Callable[[Column, Column], Column]


def flag_errors(df: DataFrame, detector: Detector) -> DataFrame:
    """Add the detector's prediction as `flagged`, based only on `src_en` and `mt_de`. Null is treated as false."""
    if isinstance(detector, PipelineModel):
        return (
            detect_errors(detector, df)
            .withColumnRenamed("predicted", "flagged")
            .drop("score")
        )
    return df.withColumn(
        "flagged",
        detector(F.col("src_en"), F.col("mt_de")).cast("boolean").eqNullSafe(True),
    )


def compute_detection_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix, `recall`, `f1` and `mcc` from `is_error`, `flagged`, `label` and the ratings.

    Returns one row per `dimension` and `level` present in the data: 'all' with level '', 'label' with each label, and
    each rating with its scores and 'unrated'. A metric is null if its denominator is 0. Rows are pre-aggregated per
    combination of levels, so the texts are scanned once and the shuffle stays small.
    """
    levels = {
        name: F.coalesce(normalize_score(name), F.lit("unrated")) for name in RATINGS
    }
    dimensions = ["all", "label", *RATINGS]
    counts_df = (
        predictions_df.withColumns({"all": F.lit(""), **levels})
        .groupBy("is_error", "flagged", *dimensions)
        .count()
    )
    is_error = F.col("is_error")
    is_flagged = F.col("flagged")
    confusion_conditions = {
        "tp": is_error & is_flagged,
        "fn": is_error & ~is_flagged,
        "fp": ~is_error & is_flagged,
        "tn": ~is_error & ~is_flagged,
    }
    # Cast to double, since the product of four counts can easily overflow a 64-bit integer.
    tp, fn, fp, tn = (F.col(name).cast("double") for name in confusion_conditions)
    metrics = {
        "recall": F.try_divide(tp, tp + fn),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        "mcc": F.try_divide(
            tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
    }
    return (
        counts_df.unpivot(
            ["is_error", "flagged", "count"], dimensions, "dimension", "level"
        )
        .groupBy("dimension", "level")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in confusion_conditions.items()
            )
        )
        .withColumns(metrics)
    )
