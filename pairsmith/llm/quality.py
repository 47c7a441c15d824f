"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs only the
normal equations, which are accumulated per partition. All labelled rows are used.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.frames import (
    get_binary_labels,
    select_id_and_text,
    checkpoint_table,
    sum_matrices,
    text_or_empty,
)
from pairsmith.llm.text_statistics import STATISTICS, text_statistics
from pairsmith.sources.scratch import scratch_scope

# Bin width for calibrating ridge scores, which are clipped to [-1, 2].
_SCORE_BIN_WIDTH = 0.001
# Floor on the standard deviation, so standardisation does not amplify near-constant statistics.
_MIN_SPREAD = 0.02
_ROWS_PER_BATCH = 2048


class FourierMap(NamedTuple):
    """Maps statistics to features whose inner products approximate a Gaussian kernel on standardised values."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @staticmethod
    def draw(
        centre: np.ndarray, scale: np.ndarray, n_features: int, seed: int
    ) -> "FourierMap":
        """Sample a map for the kernel exp(-d / 2), where d is the mean squared difference in units of `scale`."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(centre), n_features)) / (
            scale[:, None] * np.sqrt(len(centre))
        )
        return FourierMap(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        )


class FeatureSupport(NamedTuple):
    """The range of each statistic over the positive training examples, and its kernel scale (`spread`)."""

    lowest: np.ndarray
    highest: np.ndarray
    spread: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return an upper bound on each text's kernel similarity to any positive example: 1 in range, less outside."""
        excess = (statistics - statistics.clip(self.lowest, self.highest)) / self.spread
        return np.exp(-np.mean(excess**2, axis=1) / 2)


class QualityModel(NamedTuple):
    """Ridge `weights` with the mean label `prior` as intercept, and an isotonic calibration curve (`knots`, `levels`).

    For out-of-distribution text the ridge score reverts to the prior, which would accept unseen kinds of low-quality
    text. To prevent this, the probability is multiplied by the text's `support`, if the model has one.
    """

    features: FourierMap
    weights: np.ndarray
    prior: float
    knots: np.ndarray
    levels: np.ndarray
    support: FeatureSupport | None = None

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        ridge_scores = np.concatenate(
            [self.features(chunk) @ self.weights for chunk in _split_rows(statistics)]
        )
        calibrated = np.interp(self.prior + ridge_scores, self.knots, self.levels)
        return calibrated * self.support(statistics) if self.support else calibrated


def _split_rows(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(_ROWS_PER_BATCH, len(matrix), _ROWS_PER_BATCH))


def _unpack_examples(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a batch of training rows into (statistics, labels) chunks."""
    statistics = np.asarray(batch["statistics"].flatten()).reshape(-1, len(STATISTICS))
    return list(zip(_split_rows(statistics), _split_rows(np.asarray(batch["label"]))))


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending (score, rows, positives) bins. Return pool endpoints and levels."""
    pools: list[tuple[float, float, int, int]] = []
    for high, n_rows, n_positives in bins:
        low = high
        while pools and pools[-1][3] * n_rows >= n_positives * pools[-1][2]:
            low, _, prev_rows, prev_positives = pools.pop()
            n_rows, n_positives = n_rows + prev_rows, n_positives + prev_positives
        pools.append((low, high, n_rows, n_positives))
    points = {
        knot: n_positives / n_rows
        for low, high, n_rows, n_positives in pools
        for knot in (low, high)
    }
    return np.array(list(points)), np.array(list(points.values()))


def _compute_statistics(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), text_statistics(texts).ravel()
        )

    return statistics_udf(text)


def _compute_calibration_bins(
    examples_df: DataFrame,
    feature_map: FourierMap,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
    prior: float,
) -> list[tuple[float, int, int]]:
    """Bin examples by their closed-form leave-one-out score and return sorted (score, rows, positives) tuples."""

    def compute_leave_one_out_scores(batches):
        for batch in batches:
            for statistics, labels in _unpack_examples(batch):
                features = feature_map(statistics)
                leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
                scores = prior + (features @ weights - leverage * (labels - prior)) / (
                    1 - leverage
                )
                yield pa.record_batch(
                    {
                        "step": np.rint(scores.clip(-1, 2) / _SCORE_BIN_WIDTH),
                        "label": labels,
                    }
                )

    scored_df = examples_df.mapInArrow(
        compute_leave_one_out_scores, "step double, label int"
    )
    bins = scored_df.groupBy("step").agg(F.count("*"), F.sum("label")).collect()
    return sorted(
        (bin_idx * _SCORE_BIN_WIDTH, n_rows, n_positives)
        for bin_idx, n_rows, n_positives in bins
    )


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    n_features: int = 384,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents that `labels_df` labels 0 or 1 in `label_col`, using features of their text only.

    Statistics are computed before the join, so the text is not joined. Null labels and IDs are ignored, documents
    are not deduplicated, and conflicting labels for an ID resolve to 1. With only one class, the model always
    predicts that class; with no labelled rows, it always predicts 0.5.
    """
    statistics_df = select_id_and_text(docs_df).select(
        "doc_id", _compute_statistics(F.col("text")).alias("statistics")
    )
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    with scratch_scope(docs_df.sparkSession):
        examples_df = checkpoint_table(
            statistics_df.join(get_binary_labels(labels_df, label_col), "doc_id").drop(
                "doc_id"
            ),
            "quality-examples",
        )
        moment_aggs = [
            F.array(*map(agg_fn, stat_cols)) for agg_fn in (F.avg, F.stddev_pop)
        ]
        positive_cols = [
            F.when(F.col("label") == 1, stat_col) for stat_col in stat_cols
        ]
        range_aggs = [F.array(*map(agg_fn, positive_cols)) for agg_fn in (F.min, F.max)]
        prior, mean, stddev, *ranges = examples_df.agg(
            F.avg("label"), *moment_aggs, *range_aggs
        ).first()
        if prior is None:
            placeholder_map = FourierMap.draw(
                np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), 1, seed
            )
            return QualityModel(
                placeholder_map, np.zeros(1), 0.5, np.zeros(1), np.full(1, 0.5)
            )
        stddev = np.maximum(stddev, _MIN_SPREAD)
        feature_map = FourierMap.draw(np.array(mean), stddev, n_features, seed)

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            chunks = (
                np.column_stack([feature_map(statistics), labels - prior])
                for statistics, labels in _unpack_examples(batch)
            )
            return sum(chunk.T @ chunk for chunk in chunks)[:-1]

        equations = sum_matrices(
            examples_df, compute_normal_equations, (n_features, n_features + 1)
        )
        gram_inverse = np.linalg.inv(
            equations[:, :-1] + l2_penalty * np.eye(n_features)
        )
        weights = gram_inverse @ equations[:, -1]
        curve = fit_isotonic_curve(
            _compute_calibration_bins(
                examples_df, feature_map, gram_inverse, weights, prior
            )
        )
    support = FeatureSupport(*map(np.array, ranges), stddev) if 0 < prior < 1 else None
    return QualityModel(feature_map, weights, prior, *curve, support)


def quality_score(model: QualityModel) -> Column:
    """Return a column with the probability that `text` is high quality. Needs no shuffle and reads no other column.

    Identical texts get identical scores. Null and '' are scored normally, with all statistics at 0. Text is never
    truncated, and computing its statistics takes about 17 times its size in memory.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    # Mark the UDF nondeterministic so Spark does not inline it into every filter and projection that uses its value.
    return score.asNondeterministic()(text_or_empty())
