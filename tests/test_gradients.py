"""Check analytic gradients against finite differences, and optimizer updates against their published formulas."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from clickloom.models.layers import TrainingPass, sigmoid
from clickloom.models.tensors import NO_ID
from clickloom.queries import rides
from clickloom.training.losses import LOSSES, mean_log_loss
from clickloom.training.optimizers import Adam, Ftrl
from clickloom.training.shard import initialize_rows

ROWS, IDS, STEP = 7, 5, 1e-6


def numerical_derivative(function, values: np.ndarray, direction: np.ndarray) -> float:
    values += STEP * direction
    f_plus = function()
    values -= 2 * STEP * direction
    f_minus = function()
    values += STEP * direction
    return (f_plus - f_minus) / (2 * STEP)


def generate_random_inputs(architecture, rng) -> dict[str, np.ndarray]:
    inputs = {"amount": rng.normal(size=ROWS)}
    inputs |= {
        name: rng.normal(size=(ROWS, 3))
        for name in ("feature_value", "continuous_value")
    }
    for name in (name for table in architecture.tables() for name in table.inputs):
        is_list = name == "feature_index" or name in rides.HISTORIES
        inputs[name] = rng.integers(IDS + 1, size=(ROWS, 3) if is_list else ROWS)
        inputs[name][0] = 0 if is_list else NO_ID
    return inputs


def ranking_loss(logits, labels) -> float:
    violations = np.clip(
        logits[labels == 0].max(initial=-np.inf) - logits[labels == 1], 0, 100
    )
    return mean_log_loss(logits, labels) * (
        1 + np.square(violations).sum() / (labels.sum() + len(labels))
    )


@pytest.mark.parametrize("labels", [[0, 1, 1, 0, 1], [1] * 5, [0] * 5])
@pytest.mark.parametrize(
    ("name", "loss"),
    [
        ("logloss", mean_log_loss),
        ("mse", lambda logits, labels: np.square(sigmoid(logits) - labels).mean()),
        ("ranking_logloss", ranking_loss),
    ],
)
def test_loss_gradients(name, loss, labels):
    logits, labels = (
        np.array([[0.7], [-1.2], [2.0], [-0.3], [0.1]]),
        np.array(labels, float)[:, None],
    )
    expected = [
        numerical_derivative(lambda: loss(logits, labels), logits, direction[:, None])
        for direction in np.eye(5)
    ]
    assert LOSSES[name](logits, labels)[:, 0] == pytest.approx(expected, abs=1e-7)


def test_adam_matches_reference_formula():
    weights = np.ones((1, 1))
    moments = np.zeros((1, 2))
    expected = 1.0
    m = 0.0
    v = 0.0
    for step_no, gradient in enumerate([0.5, -0.2, 0.9], 1):
        Adam(rate=0.01, decay=0.1).update(
            weights, moments, np.full((1, 1), gradient), step_no, rows=1
        )
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        learning_rate = 0.01 / (1 + 0.1 * (step_no - 1))
        expected -= (
            learning_rate
            * (m / (1 - 0.9**step_no))
            / ((v / (1 - 0.999**step_no)) ** 0.5 + 1e-7)
        )
    assert weights.item() == pytest.approx(expected)


def test_ftrl_matches_adagrad_when_unregularized_and_zeroes_small_weights_with_l1():
    weights = np.full((1, 1), 0.4)
    l1_weights = np.zeros((1, 1))
    moments = np.zeros((2, 1, 2))
    expected = 0.4
    sum_squares = 0.0
    for gradient in [0.5, -0.2, 0.9]:
        Ftrl(rate=0.1, l1=0.0, l2=0.0).update(
            weights, moments[0], np.full((1, 1), gradient), 1, rows=1
        )
        Ftrl(rate=0.1, l1=2.0).update(
            l1_weights, moments[1], np.full((1, 1), gradient), 1, rows=1
        )
        sum_squares += gradient**2
        expected -= 0.1 * gradient / (1 + sum_squares**0.5)
    assert (weights.item(), l1_weights.item()) == (pytest.approx(expected), 0.0)


def test_dropout_is_configurable_per_term_and_layer():
    training_pass = TrainingPass(
        {},
        {},
        {},
        np.random.default_rng(0),
        dropout=(0.0, 0.5),
        term_dropout=(0.25, 0.0),
    )
    drop_rates = [
        (training_pass.drop(np.ones((4000, 2)), layer_no)[0] == 0).mean(axis=0)
        for layer_no in (1, 2, 3, None)
    ]
    assert np.concatenate(drop_rates) == pytest.approx(
        [0, 0, 0.5, 0.5, 0.5, 0.5, 0.25, 0], abs=0.03
    )


def test_embedding_initialization_is_uniform_and_identical_across_shards():
    table = rides.DIN.item.table(spread=0.05)
    rows = initialize_rows(table, np.arange(-500, 500), seed=1)
    assert (initialize_rows(table, np.array([7]), seed=1) == rows[507]).all()
    assert np.abs(rows).max() <= 0.05 and rows.std() == pytest.approx(
        0.05 / 3**0.5, rel=0.03
    )
