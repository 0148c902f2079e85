"""Tests that training jobs reach a minimum held-out ROC AUC and that exact solvers match brute-force references."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickloom.models.layers import sigmoid
from clickloom.queries import training
from clickloom.queries.features_sql import WIDE_SLOT_COLUMNS
from clickloom.queries.files_sql import TSV_READ
from clickloom.queries.shared_sql import (
    TRAIN_AND_TEST,
    HISTORIES,
    TRAIN,
    render_each,
    readable,
)
from tests.helpers import assert_same_rows, compute_roc_auc, run_sql

pytestmark = pytest.mark.slow

TEST_LINES_SQL = f"""
SELECT file_path, line_no, trace_id, label FROM ({TSV_READ}) WHERE file_path LIKE 'test/%' AND label IN (0, 1)"""
TEST_SAMPLES_SQL = (
    "SELECT sample_id, label FROM encoded_samples WHERE sample_set = 'test'"
)
TEST_DAYS_SQL = (
    f"SELECT trace_id, label FROM {TRAIN_AND_TEST} WHERE sample_set = 'test'"
)


@pytest.mark.parametrize(
    ("job", "least_area", "scored_rows"),
    [
        (training.train_wide, 0.55, TEST_LINES_SQL),
        (training.train_deep, 0.55, TEST_LINES_SQL),
        (training.train_wide_deep, 0.58, TEST_LINES_SQL),
        (training.train_deepfm, 0.65, None),
        (training.train_wide_din, 0.58, None),
        (training.train_without_attention, 0.56, None),
        (training.train_din, 0.62, TEST_SAMPLES_SQL),
        (training.train_fm, 0.60, TEST_SAMPLES_SQL),
        (training.wide_deep_end_to_end, 0.60, TEST_DAYS_SQL),
        (training.deepfm_end_to_end, 0.66, TEST_DAYS_SQL),
        (
            training.wide_din_end_to_end,
            0.57,
            f"{TEST_DAYS_SQL} AND {render_each(readable, HISTORIES, ' AND ')}",
        ),
        (
            training.din_end_to_end,
            0.62,
            f"{TEST_DAYS_SQL} AND {render_each(readable, HISTORIES[:2], ' AND ')}",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_held_out_auc_meets_threshold(job, least_area, scored_rows, spark, tables):
    scores = job(spark, tables).toArrow()
    probabilities = scores["probability"].to_numpy()
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert compute_roc_auc(scores["label"], probabilities) >= least_area
    if scored_rows:
        assert_same_rows(
            scores.drop_columns("probability"), run_sql(scored_rows, tables)
        )


def test_each_loss_function_meets_auc_threshold(spark, tables):
    scores = training.train_deepfm_losses(spark, tables).toPandas()
    auc_by_loss = {
        name: compute_roc_auc(group.label, group.probability)
        for name, group in scores.groupby("loss_name")
    }
    assert sorted(auc_by_loss) == ["logloss", "mse", "ranking_logloss"]
    assert min(auc_by_loss.values()) >= 0.60


def test_training_stops_two_epochs_after_best_epoch(spark, tables):
    curve = sorted(training.train_early_stopping(spark, tables).collect())
    assert [row.epoch_no for row in curve] == list(range(1, len(curve) + 1))
    assert (
        [row for row in curve if row.is_best]
        == [max(curve, key=lambda row: row.test_auc)]
        == [curve[-3]]
    )
    assert curve[-3].test_auc >= 0.60
    assert all(
        0 < loss < 1 for row in curve for loss in (row.train_loss, row.test_loss)
    )


def test_warm_start_improves_on_stored_model(spark, tables):
    scores = training.warm_start_wide_din(spark, tables).toPandas().dropna()
    before = scores.probability_before
    after = scores.probability_after
    assert compute_roc_auc(scores.label, after) > compute_roc_auc(scores.label, before)
    assert (
        np.log(np.abs(1 - scores.label - after)).mean()
        > np.log(np.abs(1 - scores.label - before)).mean()
    )


def test_regularized_weights_minimize_objective(spark, tiny_tables):
    samples = run_sql(
        f"SELECT label, {WIDE_SLOT_COLUMNS} FROM {TRAIN} WHERE label IN (0, 1)",
        tiny_tables,
    ).to_pandas()
    slots = [(samples.age_index, 7), (samples.day_slot, 7), (samples.cross_slot, 5000)]
    design_matrix = np.hstack(
        [
            np.ones((len(samples), 1)),
            *(indices.to_numpy()[:, None] == range(size) for indices, size in slots),
        ]
    )
    active_mask = design_matrix.any(axis=0)
    labels = samples.label.to_numpy()
    design_matrix, penalty_mask = (
        design_matrix[:, active_mask],
        np.arange(active_mask.sum()) > 0,
    )
    fitted = (
        training.fit_wide_regularized(spark, tiny_tables)
        .toPandas()
        .sort_values("slot_no")
    )

    def compute_objective(weights: np.ndarray, l1: float) -> float:
        logits = design_matrix @ weights
        penalty = (0.0005 * weights**2 + l1 * np.abs(weights))[penalty_mask].sum()
        return np.mean(np.logaddexp(0, logits) - labels * logits) + penalty

    for l1 in (0.0, 0.001):
        optimum = np.zeros(active_mask.sum())
        for _ in range(8000):
            optimum -= 2 * (
                design_matrix.T
                @ (sigmoid(design_matrix @ optimum) - labels)
                / len(labels)
                + 0.001 * optimum * penalty_mask
            )
            optimum -= np.clip(optimum, -2 * l1, 2 * l1) * penalty_mask
        model_rows = fitted[fitted.with_l1 == (l1 > 0)]
        tensors = ("wide_bias", "wide_age", "wide_day", "wide_cross")
        weights = np.concatenate(
            [model_rows[model_rows.tensor == tensor].coefficient for tensor in tensors]
        )
        assert not weights[~active_mask].any()
        assert compute_objective(weights[active_mask], l1) == pytest.approx(
            compute_objective(optimum, l1), abs=1e-6
        )


@pytest.mark.parametrize("by_join", [False, True])
def test_refreshed_fm_weights_match_dense_reference(
    by_join, spark, tiny_tables, large_tables
):
    stored_vectors = pq.read_table(f"{tiny_tables}/feature_vectors.parquet").to_pydict()
    samples = run_sql(
        "FROM encoded_samples WHERE sample_set = 'train' AND label IN (0, 1)",
        tiny_tables,
    ).to_pydict()
    (output_layer,) = run_sql(
        "FROM dense_layers WHERE network = 'mix_fm'", tiny_tables
    ).to_pylist()
    one_hot = np.array(samples["feature_index"])[:, :, None] == np.array(
        stored_vectors["feature_id"]
    )
    inputs = one_hot * np.array(samples["feature_value"])[:, :, None]
    off_diagonal = 1 - np.eye(50)
    weights = np.column_stack(
        [stored_vectors["fm_weight"], stored_vectors["fm_vector"]]
    )
    first_moment = 0.0
    second_moment = 0.0
    for step_no in range(1, 6):
        field_vectors = inputs @ weights
        other_field_sums = off_diagonal @ field_vectors[:, :, 1:]
        first_order = field_vectors[:, :, 0].sum(axis=1)
        second_order = (field_vectors[:, :, 1:] * other_field_sums).sum(axis=(1, 2)) / 2
        errors = (
            sigmoid(
                output_layer["kernel"][0] * first_order
                + output_layer["kernel"][1] * second_order
                + output_layer["bias"][0]
            )
            - samples["label"]
        )
        logit_gradients = np.dstack(
            [
                np.full(inputs.shape[:2], output_layer["kernel"][0]),
                output_layer["kernel"][1] * other_field_sums,
            ]
        )
        gradient = (
            np.einsum("s,sfi,sfk->ik", errors, inputs, logit_gradients) / len(errors)
            + 0.02 * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        learning_rate = 0.01 / (1 + 0.1 * (step_no - 1))
        weights -= (
            learning_rate
            * (first_moment / (1 - 0.9**step_no))
            / (np.sqrt(second_moment / (1 - 0.999**step_no)) + 1e-7)
        )

    if by_join:
        large_tables()
    expected = zip(
        stored_vectors["feature_id"], weights[:, 0].tolist(), weights[:, 1:].tolist()
    )
    assert_same_rows(training.refresh_fm_weights(spark, tiny_tables), expected)
