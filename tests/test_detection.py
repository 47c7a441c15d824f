"""Tests for scoring custom and trained detectors. All rows and translation errors are synthetic."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairsmith import cli
from pairsmith.operators.detection import compute_detection_metrics
from pairsmith.plans.learning import score_detector, train_detector
from pairsmith.schemas import JUDGED_COLUMNS, RATINGS
from pairsmith.sources.tables import table_path
from tests.helpers import to_multiset, write_text_tsv, read_tsv_output


def test_scores_custom_detector_on_judged_file(spark, tmp_path):
    cases = [
        ("hit", "NUM", "2"),
        ("hit", "NUM", "2.0"),
        ("miss", "SEN", "7"),
        ("unsure", "SEN", ""),
    ]
    cases += [("hit", "NOT", "2"), ("miss", "NOT", "2"), ("miss", "NOT", "2")]
    cases += [("hit", "num", "2"), ("\xa0", "NUM", "2")]
    records = [
        ("en", text, "", label, "1", severity, "1", "1", "1")
        for text, label, severity in cases
    ]

    @F.pandas_udf("boolean")
    def detect_errors(source: pd.Series, translation: pd.Series) -> pd.Series:
        return translation.map({"hit": True, "miss": False}).astype("boolean")

    dataset_path = write_text_tsv(tmp_path / "judged.tsv", JUDGED_COLUMNS, *records)
    result = score_detector(spark, dataset_path, tmp_path / "scores", detect_errors)
    assert result.report == {"rows_scored": 7, "rows_left_out": 2}
    assert to_multiset(
        result.rows.filter("dimension IN ('all', 'label', 'error_severity')")
    ) == to_multiset(
        [
            ("all", "", 2, 2, 1, 2, 1 / 2, 4 / 7, 2 / 12),
            ("label", "NUM", 2, 0, 0, 0, 1.0, 1.0, None),
            ("label", "SEN", 0, 2, 0, 0, 0.0, 0.0, None),
            ("label", "NOT", 0, 0, 1, 2, None, 0.0, None),
            ("error_severity", "2", 2, 0, 1, 2, 1.0, 4 / 5, 4 / 6),
            ("error_severity", "unrated", 0, 2, 0, 0, 0.0, 0.0, None),
        ]
    )
    assert read_tsv_output(tmp_path / "scores")[1].total() == 10
    with pytest.raises(ValueError, match="adequacy_deviation"):
        score_detector(
            spark,
            write_text_tsv(tmp_path / "narrow.tsv", JUDGED_COLUMNS[:-1]),
            tmp_path / "scores",
        )
    with pytest.raises(FileNotFoundError):
        score_detector(spark, tmp_path / "absent", tmp_path / "scores")


def test_trained_detector_outperforms_baseline_via_cli(
    spark, capsys, tmp_path, data_root
):
    tables = data_root / "sf0.1"
    train_detector(
        spark,
        table_path(tables, "labelled_pairs"),
        table_path(tables, "eval_id_lines"),
        tmp_path / "model",
    )
    mcc_scores = []
    for name, options in (
        ("rule", []),
        ("trained", ["--detector", str(tmp_path / "model")]),
    ):
        cli.main(
            [
                "score-detector",
                table_path(tables, "rated_pairs"),
                str(tmp_path / name),
                *options,
            ]
        )
        assert json.loads(capsys.readouterr().out)["rows_scored"] > 0
        mcc_scores += [
            float(record[-1])
            for record in read_tsv_output(tmp_path / name)[1]
            if record[0] == "all"
        ]
    assert 0 < mcc_scores[0] < mcc_scores[1]


def test_large_counts_do_not_overflow(spark):
    columns = [
        "id % 2 = 0 AS is_error",
        "id % 2 = 0 AS flagged",
        "'NUM' AS label",
        *(f"1 AS {r}" for r in RATINGS),
    ]
    assert {
        row.mcc
        for row in compute_detection_metrics(
            spark.range(400_000).selectExpr(columns)
        ).collect()
    } == {1.0}
