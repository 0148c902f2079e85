"""Embeddings and dense networks over one batch of samples inside a task.

Every step returns its output and a function that carries a gradient back through it. Scoring ignores that function.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from clickloom.models.tensors import Tensor
from clickloom.settings import storable

NORM_EPSILON = 0.001
NORM_PARTS = ("gamma", "beta", "moving_mean", "moving_variance")

BackwardFn = Callable[[np.ndarray], np.ndarray | None]
ForwardResult = tuple[np.ndarray, BackwardFn]


@storable
@dataclass(frozen=True)
class Layer:
    """A dense layer, with batch normalisation 'before' or 'after' its activation, or 'none'."""

    in_width: int
    out_width: int
    activation: str
    norm_at: str = "none"

    def __post_init__(self) -> None:
        if self.activation not in ("relu", "sigmoid", "linear") or self.norm_at not in (
            "before",
            "after",
            "none",
        ):
            raise ValueError(f"unsupported layer {self}")

    @property
    def parts(self) -> tuple[str, ...]:
        """The layer's tensors. Each is named ``<network>.<layer_no>.<part>``."""
        return ("kernel", "bias", *(NORM_PARTS if self.norm_at != "none" else ()))


Networks = Mapping[str, Sequence[Layer]]


def stack_layers(
    in_width: int, widths: Sequence[int], activation: str, norm_at: str = "none"
) -> tuple[Layer, ...]:
    """Layers of the given widths, each feeding the next."""
    return tuple(
        Layer(*shape, activation, norm_at) for shape in zip([in_width, *widths], widths)
    )


def enumerate_layers(networks: Networks) -> Iterator[tuple[str, int, Layer]]:
    """Every layer with its network's name and its number, from 1."""
    for name, layers in networks.items():
        for layer_no, layer in enumerate(layers, 1):
            yield name, layer_no, layer


def sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def sum_by_group(
    groups: np.ndarray, values: np.ndarray, group_count: int
) -> np.ndarray:
    """The sum of the rows of ``values`` for each of the groups 0..group_count-1."""
    width = values.shape[1]
    cells = (groups[:, None] * width + np.arange(width)).ravel()
    return (
        np.bincount(cells, values.ravel(), group_count * width)
        .reshape(group_count, width)
        .astype(values.dtype)
    )


def factorize_positions(
    positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some positions below ``size``, and the place of each position among them, without a sort."""
    places = np.empty(size, np.intp)
    numbers = np.arange(len(positions))
    places[positions] = numbers
    distinct = positions[places.take(positions) == numbers]
    places[distinct] = numbers[: len(distinct)]
    return distinct, places.take(positions)


class ForwardPass:
    """A scoring pass, in double precision and with stored normalisation, so that no sample affects another."""

    dtype = np.float64

    def __init__(
        self,
        networks: Networks,
        tensors: Mapping[str, Tensor],
        inputs: Mapping[str, np.ndarray],
    ) -> None:
        self._networks = networks
        self._tensors = tensors
        self._inputs = inputs

    def __len__(self) -> int:
        return len(next(iter(self._inputs.values())))

    def ids(self, name: str) -> np.ndarray:
        return self._inputs[name]

    def numbers(self, name: str) -> np.ndarray:
        """An input as a matrix with one row per sample."""
        return self._inputs[name].astype(self.dtype).reshape(len(self), -1)

    def embed(self, name: str, ids: np.ndarray, width: int) -> ForwardResult:
        """The vector of each id; zeros for an id without a row."""
        tensor = self._tensors.get(name)
        if tensor is None or not len(tensor.ids):
            return np.zeros((*ids.shape, width), self.dtype), lambda gradient: None
        positions, found = tensor.find(ids)
        vectors = tensor.weights.take(positions, axis=0).astype(self.dtype, copy=False)
        if found.all():
            return vectors, lambda gradient: self._record(
                name, positions.ravel(), gradient.reshape(-1, width)
            )
        vectors[~found] = 0
        return vectors, lambda gradient: self._record(
            name, positions[found], gradient[found]
        )

    def network(
        self, name: str, x: np.ndarray, dropout: bool = False, as_logit: bool = False
    ) -> ForwardResult:
        """The named network. ``as_logit`` stops short of a final sigmoid; ``dropout`` spares single-unit layers."""
        layers, backwards = self._networks[name], []

        def advance(step: ForwardResult) -> np.ndarray:
            backwards.append(step[1])
            return step[0]

        for layer_no, layer in enumerate(layers, 1):
            prefix = f"{name}.{layer_no}"
            x = advance(self._affine(prefix, x))
            if layer.norm_at == "before":
                x = advance(self._normalize(prefix, x))
            if layer.activation == "relu":
                x = advance(_relu(x))
            elif layer.activation == "sigmoid" and not (
                as_logit and layer_no == len(layers)
            ):
                x = advance(_sigmoid(x))
            if layer.norm_at == "after":
                x = advance(self._normalize(prefix, x))
            if dropout and layer.out_width > 1:
                x = advance(self.drop(x, layer_no))

        def backward(gradient: np.ndarray) -> np.ndarray:
            for step in reversed(backwards):
                gradient = step(gradient)
            return gradient

        return x, backward

    def join(self, steps: Sequence[ForwardResult]) -> ForwardResult:
        """The outputs of several steps side by side."""
        if not steps:
            return np.empty((len(self), 0), self.dtype), lambda gradient: None

        def backward(gradient: np.ndarray) -> None:
            start = 0
            for output, back in steps:
                back(gradient[:, start : start + output.shape[1]])
                start += output.shape[1]

        return np.hstack([output for output, _ in steps]), backward

    def drop(self, x: np.ndarray, layer_no: int | None) -> ForwardResult:
        """Dropout of a layer's units or, without a layer, of a factorization machine's terms. Scoring has none."""
        return x, lambda gradient: gradient

    def _record(
        self, name: str, positions: np.ndarray | None, gradient: np.ndarray
    ) -> None:
        raise NotImplementedError("only a training pass takes gradients")

    def _weights(self, name: str) -> np.ndarray:
        return self._tensors[name].weights.astype(self.dtype, copy=False)

    def _affine(self, prefix: str, x: np.ndarray) -> ForwardResult:
        kernel = self._weights(f"{prefix}.kernel")

        def backward(gradient: np.ndarray) -> np.ndarray:
            self._record(f"{prefix}.kernel", None, x.T @ gradient)
            self._record(f"{prefix}.bias", None, _column_sums(gradient))
            return gradient * kernel.T if kernel.shape[1] == 1 else gradient @ kernel.T

        # BLAS sums a matrix-vector product in an order that varies by row, which would let equal samples differ.
        product = (
            (x * kernel.T).sum(axis=1, keepdims=True)
            if kernel.shape[1] == 1
            else x @ kernel
        )
        product += self._weights(f"{prefix}.bias")
        return product, backward

    def _normalize(self, prefix: str, x: np.ndarray) -> ForwardResult:
        standard, back = self._standardize(prefix, x)
        gamma = self._weights(f"{prefix}.gamma")

        def backward(gradient: np.ndarray) -> np.ndarray:
            self._record(f"{prefix}.gamma", None, _column_sums(gradient * standard))
            self._record(f"{prefix}.beta", None, _column_sums(gradient))
            return back(gradient * gamma)

        return standard * gamma + self._weights(f"{prefix}.beta"), backward

    def _standardize(self, prefix: str, x: np.ndarray) -> ForwardResult:
        scale = 1 / np.sqrt(self._weights(f"{prefix}.moving_variance") + NORM_EPSILON)
        return (
            x - self._weights(f"{prefix}.moving_mean")
        ) * scale, lambda gradient: gradient * scale


class TrainingPass(ForwardPass):
    """A pass with dropout and batch statistics that gathers the gradient of every tensor it touches.

    The moving statistics keep the share ``norm_momentum`` of their value; at 1 they are frozen and used as they are.
    """

    def __init__(
        self,
        networks: Networks,
        tensors: Mapping[str, Tensor],
        inputs: Mapping[str, np.ndarray],
        random: np.random.Generator | None = None,
        dropout: float | Sequence[float] = 0.0,
        norm_momentum: float = 1.0,
        dtype: type = np.float32,
        term_dropout: float | Sequence[float] | None = None,
    ) -> None:
        super().__init__(networks, tensors, inputs)
        self.dtype = dtype
        self._random = random
        self._dropout = np.atleast_1d(dropout)
        self._norm_momentum = norm_momentum
        self._term_dropout = (
            self._dropout[0] if term_dropout is None else np.array(term_dropout)
        )
        self._recorded = defaultdict(list)

    def drop(self, x: np.ndarray, layer_no: int | None) -> ForwardResult:
        share = self._term_dropout if layer_no is None else self._dropout[:layer_no][-1]
        if not share.any():
            return super().drop(x, layer_no)
        kept = (self._random.random(x.shape, np.float32) >= share) / self.dtype(
            1 - share
        )
        return x * kept, lambda gradient: gradient * kept

    def gradients(self) -> Iterator[tuple[str, np.ndarray | slice, np.ndarray]]:
        """Each touched tensor's name, the rows that were touched, and their summed gradient."""
        for name, records in self._recorded.items():
            positions, gradients = zip(*records)
            if positions[0] is None:
                yield name, slice(None), sum(gradients[1:], gradients[0])
            else:
                rows, groups = factorize_positions(
                    np.concatenate(positions), len(self._tensors[name].ids)
                )
                yield name, rows, sum_by_group(
                    groups, np.concatenate(gradients), len(rows)
                )

    def _record(
        self, name: str, positions: np.ndarray | None, gradient: np.ndarray
    ) -> None:
        self._recorded[name].append((positions, gradient))

    def _standardize(self, prefix: str, x: np.ndarray) -> ForwardResult:
        if self._norm_momentum == 1 or len(x) < 2:
            return super()._standardize(prefix, x)
        mean = _column_sums(x) / len(x)
        standard = x - mean
        variance = _column_sums(standard * standard) / len(x)
        for part, current in (("moving_mean", mean), ("moving_variance", variance)):
            moving = self._tensors[f"{prefix}.{part}"].weights
            moving += (1 - self._norm_momentum) * (current - moving)
        scale = 1 / np.sqrt(variance + NORM_EPSILON)
        standard *= scale

        def backward(gradient: np.ndarray) -> np.ndarray:
            result = gradient - _column_sums(gradient) / len(x)
            result -= standard * (_column_sums(gradient * standard) / len(x))
            result *= scale
            return result

        return standard, backward


def _column_sums(x: np.ndarray) -> np.ndarray:
    """As a row. For several columns, ``einsum`` adds in the same order as ``sum``, with less work per row."""
    return (
        np.einsum("ij->j", x)[None] if x.shape[1] > 1 else x.sum(axis=0, keepdims=True)
    )


def _relu(x: np.ndarray) -> ForwardResult:
    return np.maximum(x, 0), lambda gradient: gradient * (x > 0)


def _sigmoid(x: np.ndarray) -> ForwardResult:
    y = sigmoid(x)
    return y, lambda gradient: gradient * y * (1 - y)
