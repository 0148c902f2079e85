"""Tests for mini-batch step computations that run without Spark."""

from __future__ import annotations

import numpy as np
from clickloom.models.layers import NORM_EPSILON, Layer, TrainingPass
from clickloom.models.weights import initialize_layers


def test_batch_norm_subtracts_mean_only_once():
    class UfuncSpyArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            ufunc_calls.append(ufunc)
            return getattr(ufunc, method)(*map(np.asarray, inputs), **kwargs)

        def __array_function__(self, func, types, args, kwargs):
            return func(
                *(x if isinstance(arg, UfuncSpyArray) else arg for arg in args),
                **kwargs,
            )

    networks = {"net": (Layer(3, 3, "linear", "before"),)}
    ufunc_calls = []
    x = np.random.default_rng(0).random((64, 3), np.float32)
    training_pass = TrainingPass(
        networks, initialize_layers(networks, 0), {}, norm_momentum=0.5
    )
    standardized, _ = training_pass._standardize("net.1", x.view(UfuncSpyArray))
    assert ufunc_calls.count(np.subtract) == 1
    assert np.array_equal(
        standardized, (x - x.mean(axis=0)) * (1 / np.sqrt(x.var(axis=0) + NORM_EPSILON))
    )
