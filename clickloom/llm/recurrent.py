"""A bidirectional GRU with attention pooling that maps a window of input vectors to a single logit.

Arrays have shape (step, feature, window), so each gate is contiguous in memory within a time step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np

Parameters = Mapping[str, np.ndarray]
# Maps the output gradient to the input gradient and the parameter gradients.
BackwardFn = Callable[[np.ndarray], tuple[np.ndarray, dict[str, np.ndarray]]]

_DIRECTIONS = {"forward": slice(None), "reverse": slice(None, None, -1)}


def init_parameters(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> dict[str, np.ndarray]:
    shapes = {
        "attention.keys": (hidden_size, 2 * hidden_size),
        "attention.query": (1, hidden_size),
        "output.weights": (1, 2 * hidden_size),
    }
    bias_shapes = {"output.bias": (1, 1)}
    for name in _DIRECTIONS:
        shapes |= {
            f"{name}.input": (3 * hidden_size, input_size),
            f"{name}.state": (3 * hidden_size, hidden_size),
        }
        bias_shapes[f"{name}.bias"] = (3 * hidden_size, 1)
    weights = {
        name: rng.normal(0, shape[1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {
        name: np.zeros(shape, np.float32) for name, shape in bias_shapes.items()
    }


def window_logits(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Return per-window logits and a backward function. Attention skips steps where ``mask[step, window]`` is False."""
    passes = [
        _run_gru(parameters, direction, inputs[order])
        for direction, order in _DIRECTIONS.items()
    ]
    states = np.concatenate(
        [outputs[order] for (outputs, _), order in zip(passes, _DIRECTIONS.values())],
        axis=1,
    )
    keys = np.tanh(parameters["attention.keys"] @ states)
    scores = np.where(mask[:, None], parameters["attention.query"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,tfw->fw", attention[:, 0], states)

    def backward(grad_logits: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        grad_pooled = parameters["output.weights"].T * grad_logits
        grad_scores = attention * ((states - pooled) * grad_pooled).sum(
            axis=1, keepdims=True
        )
        grad_keys = parameters["attention.query"].T * grad_scores * (1 - keys**2)
        grad_states = (
            attention * grad_pooled + parameters["attention.keys"].T @ grad_keys
        )
        gradients = {
            "output.weights": grad_logits[None] @ pooled.T,
            "output.bias": grad_logits.sum().reshape(1, 1),
            "attention.query": _sum_outer_products(grad_scores, keys),
            "attention.keys": _sum_outer_products(grad_keys, states),
        }
        grad_inputs = np.zeros_like(inputs)
        for (_, gru_backward), order, grad_outputs in zip(
            passes, _DIRECTIONS.values(), np.split(grad_states, 2, axis=1)
        ):
            grad_gru_inputs, gru_gradients = gru_backward(grad_outputs[order])
            grad_inputs[order] += grad_gru_inputs
            gradients |= gru_gradients
        return grad_inputs, gradients

    return (parameters["output.weights"] @ pooled + parameters["output.bias"])[
        0
    ], backward


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _run_gru(
    parameters: Parameters, direction: str, inputs: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Return one direction's hidden states and a backward function. Gates are stacked as reset, update, candidate."""
    w_input, w_hidden, bias = (
        parameters[f"{direction}.{suffix}"] for suffix in ("input", "state", "bias")
    )
    hidden_size = w_hidden.shape[1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype)
    cache = []
    for step, step_inputs in enumerate(inputs):
        input_proj, hidden_proj = w_input @ step_inputs + bias, w_hidden @ states[step]
        reset, update = sigmoid(
            input_proj[:-hidden_size] + hidden_proj[:-hidden_size]
        ).reshape(2, hidden_size, -1)
        candidate = np.tanh(
            input_proj[-hidden_size:] + reset * hidden_proj[-hidden_size:]
        )
        states[step + 1] = candidate + update * (states[step] - candidate)
        cache.append((reset, update, candidate, hidden_proj[-hidden_size:]))

    def backward(grad_states: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        grad_input_proj, grad_hidden_proj = np.empty(
            (2, len(inputs), 3 * hidden_size, inputs.shape[2]), inputs.dtype
        )
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(inputs))):
            reset, update, candidate, hidden_proj = cache[step]
            grad_state += grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_update = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            grad_input_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate]
            )
            grad_hidden_proj[step] = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset]
            )
            grad_state = grad_state * update + w_hidden.T @ grad_hidden_proj[step]
        return w_input.T @ grad_input_proj, {
            f"{direction}.input": _sum_outer_products(grad_input_proj, inputs),
            f"{direction}.state": _sum_outer_products(grad_hidden_proj, states[:-1]),
            f"{direction}.bias": grad_input_proj.sum(axis=(0, 2))[:, None],
        }

    return states[1:], backward


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
