"""Baseline models for error detection, error type classification and rating prediction on the final dataset.

Each is a linear model over hashed features. Model size is independent of the data, and training makes
distributed passes over the rows without a shuffle. Each `fit_` function returns a model that can be saved,
loaded with `PipelineModel.load`, and passed to the matching scoring function with new data.
"""

from itertools import compress

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions.clues import extract_diff_features
from pairsmith.functions.ratings import on_scale
from pairsmith.functions.text import is_blank, is_missing
from pairsmith.schemas import CLEAN_LABEL, LABELS, RATINGS, SCORES

N_FEATURES = 2**14
_TRAINING_PARAMS = {"labelCol": "_target", "standardization": False, "maxIter": 20}
_INTERMEDIATE_COLUMNS = (
    "clues",
    "features",
    "rawPrediction",
    "probability",
    "prediction",
)


def _build_constant_stages(value: float) -> list[Transformer]:
    """Build pipeline stages that always predict `value`, for training data with at most one distinct target."""
    return [
        SQLTransformer(
            statement=f"SELECT *, CAST({value} AS DOUBLE) AS prediction FROM __THIS__"
        )
    ]


def _constant_stages_if_uniform(
    examples: DataFrame, default: float
) -> list[Transformer] | None:
    min_target, max_target = examples.agg(F.min("_target"), F.max("_target")).first()
    return (
        _build_constant_stages(default if min_target is None else min_target)
        if min_target == max_target
        else None
    )


def _fit_stages(
    examples: DataFrame, estimator: Estimator, n_features: int
) -> list[Transformer]:
    """Fit `estimator` to predict `_target` from the hashed `clues` column, and return the pipeline stages."""
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=n_features
    )
    # Persist because the estimator rereads its input, and feature extraction costs more than a training pass.
    train_df = hashing_tf.transform(examples).select("features", "_target").persist()
    try:
        model = estimator.fit(train_df)
    finally:
        train_df.unpersist()
    # The training summary references the session, which is not serializable once it has used an `Observation`.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return [hashing_tf, model]


def prepare_labelled_examples(
    df: DataFrame, label_column: str = "target_err"
) -> DataFrame:
    """Filter to rows with a known label and a non-blank source and translation, and add `is_error`."""
    valid_df = df.filter(
        F.col(label_column).isin(*LABELS) & ~is_blank("src_en") & ~is_blank("mt_de")
    )
    return valid_df.withColumn("is_error", F.col(label_column) != CLEAN_LABEL)


def _add_pair_features(df: DataFrame) -> DataFrame:
    return df.withColumn("clues", extract_diff_features("src_en", "mt_de"))


def fit_detector(examples: DataFrame, n_features: int = N_FEATURES) -> PipelineModel:
    """Fit a binary classifier that predicts `is_error` from `src_en` and `mt_de`."""
    train_df = _add_pair_features(examples).withColumn(
        "_target", F.col("is_error").cast("double")
    )
    estimator = LogisticRegression(regParam=0.001, **_TRAINING_PARAMS)
    return PipelineModel(
        _constant_stages_if_uniform(train_df, 0.0)
        or _fit_stages(train_df, estimator, n_features)
    )


def detect_errors(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the error probability as `score` and the binary prediction as `predicted`."""
    scored_df = model.transform(_add_pair_features(df))
    score = (
        vector_to_array(F.col("probability"))[1]
        if "probability" in scored_df.columns
        else F.col("prediction")
    )
    return (
        scored_df.withColumn("score", score)
        .withColumn("predicted", F.col("score") >= 0.5)
        .drop(*_INTERMEDIATE_COLUMNS)
    )


def fit_error_types(examples: DataFrame, n_features: int = N_FEATURES) -> PipelineModel:
    """Fit a classifier for `target_err` from `src_en` and `mt_de`. It predicts only labels seen in training."""
    label_present = examples.agg(
        *(F.bool_or(F.col("target_err") == label) for label in LABELS)
    ).first()
    labels = list(compress(LABELS, label_present)) or [CLEAN_LABEL]
    label_index = F.array_position(F.lit(labels), F.col("target_err")) - 1
    estimator = LogisticRegression(
        family="multinomial", regParam=0.001, **_TRAINING_PARAMS
    )
    train_df = _add_pair_features(examples).withColumn(
        "_target", label_index.cast("double")
    )
    stages = (
        _build_constant_stages(0)
        if len(labels) == 1
        else _fit_stages(train_df, estimator, n_features)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return PipelineModel([*stages, label_decoder])


def predict_error_types(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the `predicted` label."""
    return model.transform(_add_pair_features(df)).drop(*_INTERMEDIATE_COLUMNS)


def prepare_rating_examples(
    rated_df: DataFrame, test_fraction: float = 0.2
) -> DataFrame:
    """Filter to rows with all three texts, and set `row_use` to 'unrated' or, by `row_id` hash, 'train' or 'test'."""
    is_rated = F.forall(F.array(*RATINGS), on_scale)
    is_test = F.pmod(F.xxhash64("row_id"), F.lit(1000)) < 1000 * test_fraction
    complete_df = rated_df.filter(
        ~is_missing("src_en") & ~is_missing("mt_de") & ~is_missing("bt_en")
    )
    return complete_df.withColumn(
        "row_use", F.when(~is_rated, "unrated").when(is_test, "test").otherwise("train")
    )


def actual_score() -> Column:
    """Return the value of the rating column named by `rating`."""
    return F.coalesce(
        *(F.when(F.col("rating") == rating, F.col(rating)) for rating in RATINGS)
    )


def _build_rating_features(df: DataFrame) -> DataFrame:
    """Explode to one row per `rating`, prefixing features with its name so one model holds weights for all five.

    The source and back-translation are in the same language, so the few words that differ represent the error.
    """
    return (
        df.withColumn(
            "clues", F.array_append(extract_diff_features("src_en", "bt_en"), "always")
        )
        .withColumn("rating", F.explode(F.lit(list(RATINGS))))
        .withColumn(
            "clues",
            F.transform("clues", lambda feature: F.concat_ws(":", "rating", feature)),
        )
    )


def fit_ratings(examples: DataFrame, n_features: int = 2 * N_FEATURES) -> PipelineModel:
    """Fit a regression model that predicts the five ratings from `src_en` and `bt_en`."""
    train_df = _build_rating_features(examples).withColumn(
        "_target", actual_score().cast("double")
    )
    midpoint = (SCORES[0] + SCORES[-1]) / 2
    estimator = LinearRegression(regParam=0.002, solver="l-bfgs", **_TRAINING_PARAMS)
    return PipelineModel(
        _constant_stages_if_uniform(train_df, midpoint)
        or _fit_stages(train_df, estimator, n_features)
    )


def predict_ratings(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return five rows per input row, each with a `rating` and its `estimate` clipped to the score range."""
    estimate = F.greatest(F.lit(SCORES[0]), F.least(F.lit(SCORES[-1]), "prediction"))
    return (
        model.transform(_build_rating_features(df))
        .withColumn("estimate", estimate)
        .drop(*_INTERMEDIATE_COLUMNS)
    )
