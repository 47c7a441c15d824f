"""Jobs that train and save models, and evaluate them or any other detector on held-out data."""

from collections.abc import Callable
from os import PathLike

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.clues import surface_mismatch
from pairsmith.operators import learning
from pairsmith.operators.blocking import block_ids, keep_ids
from pairsmith.operators.detection import (
    Detector,
    compute_detection_metrics,
    flag_errors,
)
from pairsmith.plans.job import (
    JobResult,
    check_output,
    count_where,
    finish_job,
    build_label_report,
)
from pairsmith.schemas import JUDGED_COLUMNS, PAIR_COLUMNS, RATINGS
from pairsmith.sources.filesystem import Location
from pairsmith.sources.scratch import materialize
from pairsmith.sources.tables import (
    load_rated_rows,
    load_rows,
    open_input,
    read_id_list,
    save_rows,
)


def _fit_and_save(
    fit: Callable[[DataFrame], PipelineModel], examples: DataFrame, model_output: str
) -> PipelineModel:
    """Fit and save a model. Fail before training if `model_output` exists, so a saved model is never overwritten."""
    if Location(examples.sparkSession, model_output).exists():
        raise FileExistsError(
            f"{model_output} exists; give each trained model a place of its own"
        )
    model = fit(examples)
    model.save(str(model_output))
    return model


def _splits(
    spark: SparkSession, dataset: str, blocklist: str
) -> tuple[DataFrame, DataFrame]:
    eval_ids = read_id_list(spark, blocklist)
    examples = learning.prepare_labelled_examples(
        load_rows(spark, dataset, PAIR_COLUMNS)
    )
    return block_ids(examples, eval_ids), keep_ids(examples, eval_ids)


def train_detector(
    spark: SparkSession, dataset: str, blocklist: str, model_output: str
) -> JobResult:
    """Train an error detector on rows outside the evaluation blocklist, and score the held-out rows."""
    train_rows, eval_rows = _splits(spark, dataset, blocklist)
    model = _fit_and_save(learning.fit_detector, train_rows, model_output)
    rows = materialize(learning.detect_errors(model, eval_rows), "scores")
    is_error = F.col("is_error")
    predicted = F.col("predicted")
    confusion = count_where(
        rows,
        errors_found=is_error & predicted,
        errors_missed=is_error & ~predicted,
        false_alarms=~is_error & predicted,
        rightly_passed=~is_error & ~predicted,
    )
    roc_auc = None
    if (
        confusion["errors_found"] + confusion["errors_missed"]
        and confusion["false_alarms"] + confusion["rightly_passed"]
    ):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        roc_auc = evaluator.evaluate(
            rows.select("score", is_error.cast("double").alias("label"))
        )
    return finish_job("train_detector", rows, **confusion, area_under_roc=roc_auc)


def train_error_types(
    spark: SparkSession, dataset: str, blocklist: str, model_output: str
) -> JobResult:
    """Train an error type classifier on rows outside the evaluation blocklist, and classify the held-out rows."""
    train_rows, eval_rows = _splits(spark, dataset, blocklist)
    model = _fit_and_save(learning.fit_error_types, train_rows, model_output)
    rows = materialize(learning.predict_error_types(model, eval_rows), "error-types")
    return finish_job(
        "train_error_types",
        rows,
        confusion=build_label_report(rows, "predicted", by=("target_err",)),
    )


def train_ratings(spark: SparkSession, dataset: str, model_output: str) -> JobResult:
    """Train a model of the judge's ratings on 80% of the rated rows, and predict ratings for all rows."""
    examples = learning.prepare_rating_examples(load_rated_rows(spark, dataset))
    model = _fit_and_save(
        learning.fit_ratings, examples.filter(F.col("row_use") == "train"), model_output
    )
    predictions = learning.predict_ratings(model, examples).withColumn(
        "score", learning.actual_score()
    )
    rows = materialize(
        predictions.select("row_id", "rating", "score", "row_use", "estimate"),
        "estimates",
    )
    squared_error = F.when(
        F.col("row_use") == "test", (F.col("estimate") - F.col("score")) ** 2
    )
    test_mse = rows.agg(
        *(
            F.avg(F.when(F.col("rating") == name, squared_error)).alias(name)
            for name in RATINGS
        )
    )
    return finish_job(
        "train_ratings", rows, mean_squared_test_error=test_mse.first().asDict()
    )


def score_detector(
    spark: SparkSession,
    dataset: str,
    output: str,
    detector: Detector | str | None = None,
) -> JobResult:
    """Evaluate an error detector on a judged dataset: overall, per label, and per level of each rating.

    `detector` is the path to a model saved by train-detector or, from Python, any function of the two text columns.
    It defaults to a rule-based baseline that checks numbers and negation. Rows with blank text or an unknown label are
    excluded.
    """
    check_output(spark, output, dataset)
    judged, count_loaded = open_input(
        spark, dataset, [name for name in JUDGED_COLUMNS if name != "bt_en"]
    )
    if isinstance(detector, str | PathLike):
        detector = PipelineModel.load(str(detector))
    predictions = flag_errors(
        learning.prepare_labelled_examples(judged, "label"),
        detector or surface_mismatch,
    )
    rows = materialize(
        compute_detection_metrics(predictions).orderBy("dimension", "level"),
        "detector-scores",
    )
    save_rows(rows, output)
    n_scored = (
        rows.filter("dimension = 'all'")
        .agg(F.zeroifnull(F.sum(F.expr("tp + fn + fp + tn"))))
        .first()[0]
    )
    return finish_job(
        "score_detector",
        rows,
        rows_scored=n_scored,
        rows_left_out=count_loaded() - n_scored,
    )
