"""Tests for model quality on held-out rows and fallback behaviour with insufficient training data."""

from statistics import mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from pairsmith.operators import learning
from pairsmith.plans.learning import train_detector, train_error_types, train_ratings
from pairsmith.queries.learning import (
    learn_error_detector,
    learn_error_types,
    learn_ratings,
)
from pairsmith.schemas import JUDGED_COLUMNS, LABELS, PAIR_COLUMNS, RATINGS
from pairsmith.sources.tables import read_table, save_stage, table_path
from tests.helpers import to_multiset, create_df, read_table_rows, write_text_tsv

# Synthetic test data: one correct and one deliberately incorrect translation.
NEW_PAIRS = [
    (
        "Anna Berg will clean 4 tanks.",
        "Anna Berg wird 4 Tanks reinigen.",
        "Anna Berg will clean 4 tanks.",
    ),
    (
        "Anna Berg will clean 4 tanks.",
        "Anna Berg wird 400 Tanks reinigen.",
        "Anna Berg will clean 400 tanks.",
    ),
]


@pytest.fixture
def new_pairs(spark):
    return create_df(spark, "src_en string, mt_de string, bt_en string", NEW_PAIRS)


def get_labelled_input_paths(data_dir):
    return table_path(data_dir, "labelled_pairs"), table_path(data_dir, "eval_id_lines")


def read_evaluation_rows(data_dir):
    eval_ids = {
        line["raw_line"].strip() for line in read_table_rows(data_dir, "eval_id_lines")
    } - {""}
    return [
        row
        for row in read_table_rows(data_dir, "labelled_pairs")
        if row["rid"] in eval_ids and row["target_err"] in LABELS
        if all((row[name] or "").strip() for name in ("src_en", "mt_de"))
    ]


def test_detector_quality(spark, supplied_tables, tmp_path, new_pairs):
    result = train_detector(
        spark, *get_labelled_input_paths(supplied_tables), tmp_path / "model"
    )
    rows = result.rows.collect()
    error_scores, clean_scores = (
        np.array([row.score for row in rows if row.is_error == is_error])
        for is_error in (True, False)
    )
    auc = (np.sign(error_scores[:, None] - clean_scores).mean() + 1) / 2
    assert auc >= 0.8
    assert result.report["area_under_roc"] == pytest.approx(auc, abs=0.01)
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert [
        row.predicted
        for row in learning.detect_errors(loaded_model, new_pairs).collect()
    ] == [False, True]


def test_error_type_quality(spark, supplied_tables, tmp_path, new_pairs):
    result = train_error_types(
        spark, *get_labelled_input_paths(supplied_tables), tmp_path / "model"
    )
    rows = result.rows.collect()
    assert (
        mean(
            mean(row.predicted == label for row in rows if row.target_err == label)
            for label in LABELS
        )
        >= 0.6
    )
    confusion_counts = {
        (entry["target_err"], entry["predicted"]): entry["n_rows"]
        for entry in result.report["confusion"]
    }
    assert confusion_counts == to_multiset(
        (row.target_err, row.predicted) for row in rows
    )
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert [
        row.predicted
        for row in learning.predict_error_types(loaded_model, new_pairs).collect()
    ] == ["NOT", "NUM"]


def test_rating_quality(spark, data_root, tmp_path, new_pairs):
    result = train_ratings(
        spark, table_path(data_root / "sf0.1", "rated_pairs"), tmp_path / "model"
    )
    results_pdf = result.rows.toPandas()
    train, test = (
        results_pdf[results_pdf.row_use == split] for split in ("train", "test")
    )
    assert 0.17 <= len(test) / (len(train) + len(test)) <= 0.23
    mse = ((test.estimate - test.score) ** 2).mean()
    assert (
        mse
        <= 0.8
        * (
            (test.rating.map(train.groupby("rating").score.mean()) - test.score) ** 2
        ).mean()
    )
    assert mean(result.report["mean_squared_test_error"].values()) == pytest.approx(mse)
    predictions_df = learning.predict_ratings(
        PipelineModel.load(str(tmp_path / "model")), new_pairs
    )
    clean_severity, error_severity = (
        row.estimate
        for row in predictions_df.collect()
        if row.rating == "error_severity"
    )
    assert clean_severity < error_severity


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_every_eligible_row_gets_a_valid_prediction(spark, request, kind):
    data_dir = request.getfixturevalue(f"{kind}_tables")
    eval_rows = read_evaluation_rows(data_dir)
    scores = learn_error_detector(spark, data_dir).collect()
    error_types = learn_error_types(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in scores) == to_multiset(
        (row["row_id"], row["target_err"] != "NOT") for row in eval_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert to_multiset(row[:2] for row in error_types) == to_multiset(
        (row["row_id"], row["target_err"]) for row in eval_rows
    )
    assert all(row.predicted in LABELS for row in error_types)

    estimates = learn_ratings(spark, data_dir).collect()
    expected = [
        (
            row["row_id"],
            rating,
            row[rating],
            any(row[name] not in range(1, 6) for name in RATINGS),
        )
        for row in read_table_rows(data_dir, "rated_pairs")
        if row["src_en"] and row["mt_de"] and row["bt_en"]
        for rating in RATINGS
    ]
    assert to_multiset(
        (*row[:3], row.row_use == "unrated") for row in estimates
    ) == to_multiset(expected)
    assert all(1 <= row.estimate <= 5 for row in estimates)


@pytest.mark.parametrize(
    ("trained_on", "score", "label"),
    [
        ([], 0.0, "NOT"),
        (["NOT"], 0.0, "NOT"),
        (["NUM", "NUM"], 1.0, "NUM"),
        (["NUM", "TOX", "TOX"], 1.0, "TOX"),
    ],
)
def test_evaluation_rows_are_excluded_from_training(
    spark, tmp_path, trained_on, score, label
):
    rows = [("train", "a", "b", train_label) for train_label in trained_on] + [
        ("eval", "a", "b", "NAM")
    ] * 9
    dataset = write_text_tsv(
        tmp_path / "rows.tsv", PAIR_COLUMNS, *rows, ("eval", "a", "b", "NOT")
    )
    inputs = dataset, write_text_tsv(tmp_path / "ids.txt", ["eval"])
    assert {
        row.score
        for row in train_detector(spark, *inputs, tmp_path / "a").rows.collect()
    } == {score}
    assert {
        row.predicted
        for row in train_error_types(spark, *inputs, tmp_path / "b").rows.collect()
    } == {label}


def test_estimate_defaults_to_scale_midpoint_without_rated_rows(spark, tmp_path):
    dataset = write_text_tsv(
        tmp_path / "rows.tsv", JUDGED_COLUMNS, ("a", "b", "c", "NOT", "junk")
    )
    assert [
        row.estimate
        for row in train_ratings(spark, dataset, tmp_path / "model").rows.collect()
    ] == [3.0] * 5
    with pytest.raises(FileExistsError):
        train_ratings(spark, dataset, tmp_path / "model")


def test_model_can_be_applied_after_write_collects_row_counts(
    spark, tmp_path, supplied_tables
):
    examples_df = learning.prepare_labelled_examples(
        read_table(spark, supplied_tables, "labelled_pairs")
    )
    counts = save_stage(examples_df, ["rid"], tmp_path / "out", n_rows=True)
    assert (
        len(
            learning.detect_errors(
                learning.fit_detector(examples_df), examples_df
            ).collect()
        )
        == counts["n_rows"]
    )
