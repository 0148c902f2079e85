from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rand

from clickloom.operators import metrics
from tests.helpers import assert_same_rows

SCHEMA = "label bigint, probability double, weight double"


@pytest.fixture
def scores(table):
    return table(
        SCHEMA,
        *zip([0, 0, 1, 1, 0, 1], [0.1, 0.4, 0.35, 0.8, 0.5, 0.5], [1, 2, 1, 3, 1, 2]),
    )


@pytest.mark.parametrize(
    ("metric", "expected"),
    [
        (
            metrics.threshold_rates,
            {"false_positive_rate": 1 / 3, "true_positive_rate": 2 / 3},
        ),
        (metrics.auc_grid, {"auc": 6 / 9}),
        (metrics.auc_roc, {"auc": 6.5 / 9}),
        (metrics.auc_exact, {"auc": 6.5 / 9}),
        (metrics.auc_weighted, {"auc": 20 / 24}),
        (metrics.mean_losses, {"log_loss": 0.545908, "mse": 0.18875}),
        (metrics.ranking_log_loss, {"ranking_loss": 0.569152}),
        (
            metrics.binary_report,
            {"accuracy": 4 / 6, "precision_rate": 1.0, "recall_rate": 1 / 3},
        ),
    ],
)
def test_metrics_match_hand_computed_values(metric, expected, scores):
    row = metric(scores).first()
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_auc_with_constant_scores_or_single_class(table):
    df = table(
        f"run string, {SCHEMA}",
        ("flat", 0, 0.3, 1),
        ("flat", 1, 0.3, 1),
        (None, 1, 0.9, 1),
    )
    assert_same_rows(
        metrics.auc_grid(df, ["run"]).select("run", "auc"),
        [("flat", 0.0), (None, None)],
    )
    assert_same_rows(
        metrics.auc_exact(df, ["run"]).select("run", "auc"),
        [("flat", 0.5), (None, None)],
    )


@pytest.mark.parametrize("one_range", [True, False])
def test_exact_auc_matches_mllib_on_nearly_equal_scores(one_range, spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", one_range)
    label = (rand(1) < 0.3).cast("double")
    df = spark.range(20_000).select(label.alias("label"))
    df = df.withColumn(
        "probability", 0.5 + floor(rand(2) * 5000 + 900 * col("label")) * 1e-12
    )
    expected_auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(df)
    assert metrics.auc_exact(df).first().auc == pytest.approx(expected_auc, abs=1e-12)


def test_binary_report_accepts_extra_aggregates(scores):
    (row,) = metrics.binary_report(
        scores, extra={"top": F.max("probability")}
    ).collect()
    assert (row.top, row.row_count) == (0.8, 6)


def test_best_epoch_simulates_early_stopping(table):
    curves = {
        "stalls": [0.6, 0.7, 0.7, None, 0.65, 0.9],
        "recovers": [0.6, 0.5, 0.7, 0.6],
        "undefined": [None],
    }
    rows = [
        (run, epoch_no, auc)
        for run, curve in curves.items()
        for epoch_no, auc in enumerate(curve, 1)
    ]
    history_df = table("run string, epoch_no int, auc double", *rows)
    expected = [("stalls", 2, 0.7, 5, True), ("recovers", 3, 0.7, 4, False)]
    assert_same_rows(
        metrics.best_epoch(history_df, ["run"], "auc", patience=2), expected
    )
    min_auc_df = metrics.best_epoch(
        history_df, ["run"], "auc", patience=1, maximize=False
    )
    assert_same_rows(
        min_auc_df, [("stalls", 1, 0.6, 2, True), ("recovers", 2, 0.5, 3, True)]
    )
