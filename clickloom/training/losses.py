"""Gradients of the training losses with respect to a batch's logits."""

from __future__ import annotations

import numpy as np

from clickloom.models.layers import sigmoid
from clickloom.operators.metrics import MAX_SHORTFALL


def mean_log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def log_loss_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (sigmoid(logits) - labels) / len(labels)


def mse_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    probabilities = sigmoid(logits)
    return (
        2 * (probabilities - labels) * probabilities * (1 - probabilities) / len(labels)
    )


def ranking_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of ``log_loss * (1 + S / (positives + rows))``.

    S is the sum of squared ranking violations: how far each positive logit falls below the highest negative logit,
    clipped to ``MAX_SHORTFALL``.
    """
    is_positive = labels == 1
    if is_positive.all():
        return log_loss_gradient(logits, labels)
    hardest_negative_idx = np.where(is_positive, -np.inf, logits).argmax()
    violations = is_positive * np.clip(
        logits.flat[hardest_negative_idx] - logits, 0, MAX_SHORTFALL
    )
    divisor = int(is_positive.sum()) + len(labels)
    penalty_gradient = -2 * violations * (violations < MAX_SHORTFALL) / divisor
    penalty_gradient.flat[hardest_negative_idx] = -penalty_gradient.sum()
    penalty = np.square(violations).sum() / divisor
    return (1 + penalty) * log_loss_gradient(logits, labels) + mean_log_loss(
        logits, labels
    ) * penalty_gradient


LOSSES = {
    "logloss": log_loss_gradient,
    "mse": mse_gradient,
    "ranking_logloss": ranking_gradient,
}
