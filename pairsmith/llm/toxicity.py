"""Score toxicity using the log-likelihood ratio between toxic and non-toxic language models."""

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.frames import (
    get_binary_labels,
    valid_utf8_text,
    select_id_and_text,
    checkpoint_table,
)
from pairsmith.llm.kneser_ney import ClassModels, hash_symbols
from pairsmith.llm.words import offsets_to_segment_ids, hash_pairs, iter_batch_slices
from pairsmith.sources.scratch import scratch_scope

_N_FOLDS = 4
# Log-likelihood ratios are calibrated on an arcsinh scale: linear up to this magnitude and logarithmic beyond it.
_SMALL_RATIO = 0.005


class ToxicityModel(NamedTuple):
    """The two language models and the logistic calibration that maps their log-likelihood ratio to a probability."""

    models: ClassModels
    intercept: float
    slope: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            self.intercept
            + self.slope * np.arcsinh(self.models.log_ratios(texts) / _SMALL_RATIO)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    log_ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the intercept and slope of a logistic regression with weak L2 regularization, using bounded Newton steps."""
    design = np.column_stack(
        [np.ones(len(log_ratios)), np.arcsinh(log_ratios / _SMALL_RATIO)]
    )
    coefficients, ridge = np.zeros(2), 0.1 * np.eye(2)
    for _ in range(100):
        predictions = _sigmoid(design @ coefficients)
        hessian = (
            design.T * weights * predictions * (1 - predictions)
        ) @ design + ridge
        step = np.linalg.solve(
            hessian,
            design.T @ (weights * (labels - predictions)) - ridge @ coefficients,
        )
        coefficients += step / max(1, 2 * np.abs(step).max())
    return coefficients.tolist()


def _sample_by_class(
    texts: DataFrame, labels: DataFrame, class_rows: int, class_bytes: int
) -> DataFrame:
    """Draw a deterministic stratified sample, giving each row a `fold` and a `weight` that restores its class size."""
    doc_sizes = texts.groupBy("doc_id").agg(
        F.sum(F.octet_length("text") + 1).alias("n_bytes")
    )
    labelled = checkpoint_table(doc_sizes.join(labels, "doc_id"), "toxicity-labels")
    class_counts = dict(labelled.groupBy("label").count().collect())
    sampled_rows = []
    for label, class_count in class_counts.items():
        eligible = labelled.filter(
            (F.col("label") == label) & (F.col("n_bytes") <= class_bytes)
        )
        candidates = eligible.orderBy(F.xxhash64("doc_id")).limit(class_rows).collect()
        selected = candidates[
            : np.searchsorted(
                np.cumsum([row.n_bytes for row in candidates]), class_bytes, "right"
            )
        ]
        sampled_rows += [
            {
                "doc_id": row.doc_id,
                "label": label,
                "weight": class_count / len(selected),
            }
            for row in selected
        ]
    table = pa.Table.from_pylist(
        sampled_rows,
        pa.schema({"doc_id": pa.int64(), "label": pa.int32(), "weight": pa.float64()}),
    )
    # At most 2 * `class_rows` rows are broadcast. Duplicate texts share a fold to prevent train/test leakage.
    sample = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(table)), "doc_id"
    )
    return sample.withColumns(
        {"text": valid_utf8_text(), "fold": F.pmod(F.hash("text"), F.lit(_N_FOLDS))}
    )


def _extract_distinct_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct bigrams, so repetition within one document does not inflate the counts."""
    for batch in batches:
        for rows in iter_batch_slices(batch["text"]):
            next_symbols, offsets = hash_symbols(batch["text"][rows])
            contexts, row_ids = np.roll(next_symbols, 1), offsets_to_segment_ids(
                offsets
            )
            first_idx = np.unique(
                hash_pairs(hash_pairs(contexts, next_symbols), row_ids.view("u8")),
                return_index=True,
            )[1]
            bigrams = {
                "context": contexts[first_idx].view(np.int64),
                "follower": next_symbols[first_idx].view(np.int64),
            }
            yield pa.record_batch(
                bigrams
                | {
                    name: batch[name][rows].take(row_ids[first_idx])
                    for name in ("fold", "label")
                }
            )


def _count_bigrams(sample: DataFrame) -> DataFrame:
    """Compute `ordinary` and `toxic` bigram counts with each `fold` held out. Fold -1 covers the full sample."""

    def count_excluding_fold(fold: int) -> Column:
        counts = (
            F.count_if((F.col("fold") != fold) & (F.col("label") == label))
            for label in (0, 1)
        )
        return F.struct(F.lit(fold), *counts).cast(
            "struct<fold: int, ordinary: int, toxic: int>"
        )

    return (
        sample.dropDuplicates(["fold", "text", "label"])
        .mapInArrow(
            _extract_distinct_bigrams,
            "context bigint, follower bigint, fold int, label int",
        )
        .groupBy("context", "follower")
        .agg(F.array(*map(count_excluding_fold, range(-1, _N_FOLDS))).alias("counts"))
        .select("context", "follower", F.inline("counts"))
        .filter("ordinary + toxic > 0")
    )


def _fit_fold(fold: tuple, texts: pa.Table, bigrams: pa.Table) -> pa.Table:
    """Return out-of-fold log-likelihood ratios for a fold's texts, or the fitted models for fold -1."""
    contexts, next_symbols, *counts = (
        bigrams[name].to_numpy()
        for name in ("context", "follower", "ordinary", "toxic")
    )
    models = ClassModels.estimate(
        contexts.view(np.uint64), next_symbols.view(np.uint64), np.array(counts)
    )
    if fold[0].as_py() < 0:
        result = tuple(models)
    else:
        result = np.array(
            [
                models.log_ratios(texts["text"]),
                texts["label"].to_numpy(),
                texts["weight"].to_numpy(),
            ]
        )
    return pa.table({"fold": [fold[0].as_py()], "result": [pickle.dumps(result)]})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    class_rows: int = 20_000,
    class_bytes: int = 4 * 2**20,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in `label_column` of `labels`, using only their text as input.

    Each class is represented by a sample of whole documents, capped at `class_rows` IDs and `class_bytes` of text.
    This bounds the size of the model, which every task holds in memory. The logistic calibration is fitted on
    out-of-fold scores.

    Null labels and IDs are ignored, duplicate texts are counted once, and conflicting labels for an ID resolve to 1.
    With only one class, all scores are biased toward that class; with no labelled rows, every text scores 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = _sample_by_class(
            select_id_and_text(docs),
            get_binary_labels(labels, label_column),
            class_rows,
            class_bytes,
        )
        sample = checkpoint_table(sample.repartition("fold"), "toxicity-sample")
        folds = sample.groupBy("fold").cogroup(_count_bigrams(sample).groupBy("fold"))
        fitted = folds.applyInArrow(_fit_fold, "fold bigint, result binary")
        results = {fold: pickle.loads(result) for fold, result in fitted.collect()}
    if not results:
        return ToxicityModel(
            ClassModels.estimate(*np.zeros((2, 0), np.uint64), np.zeros((2, 0))),
            0.0,
            0.0,
        )
    log_ratios, sample_labels, weights = np.hstack(
        [results[fold] for fold in sorted(results) if fold >= 0]
    )
    return ToxicityModel(
        ClassModels(*results[-1]),
        *_fit_logistic_regression(log_ratios, sample_labels, weights / weights.min()),
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return a column with the probability that `text` is toxic. Requires no shuffle and reads no other column.

    Identical texts get identical scores. Null and '' contain only the end symbol, which is neutral between the classes.
    Each text is scored whole in a single task, regardless of length.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    # Mark the UDF nondeterministic so Spark does not inline it into every filter and projection that uses its value.
    return score.asNondeterministic()(valid_utf8_text())
