"""Task-level training: run mini-batch steps over one shard, using a local copy of the model parameters it needs."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from clickloom.models.architecture import Architecture, EmbeddingTableSpec
from clickloom.models.layers import Networks, TrainingPass
from clickloom.models.tensors import NO_ID, Tensor
from clickloom.training.losses import LOSSES, mean_log_loss
from clickloom.training.optimizers import Ftrl, Optimizer
from clickloom.training.options import TrainingOptions

# Below this number of ids, binary search is faster than a hash lookup.
_SMALL_ID_COUNT = 1024


@dataclass
class ShardUpdate(Tensor):
    """The embedding table rows updated by a shard that was trained with a batch size of ``batch_rows``.

    For a row updated in exactly one step, ``only_step`` holds the step number and ``gradients`` holds the gradient.
    ``only_step`` is 0 for all other rows.
    """

    only_step: np.ndarray
    gradients: np.ndarray
    batch_rows: int


@dataclass(frozen=True)
class ShardTrainer:
    """Runs one optimizer step per batch, starting from the given weights after ``steps_before`` completed steps.

    Each row's moments hold the optimizer state, followed by the velocity maintained by the merge step.
    """

    architecture: Architecture
    networks: Networks
    dense: Mapping[str, Tensor]
    options: TrainingOptions
    steps_before: int

    def train(
        self,
        shard_no: int,
        inputs: Mapping[str, np.ndarray],
        labels: np.ndarray,
        vectors: Mapping[str, Tensor],
    ) -> tuple[dict[str, Tensor], float]:
        """Train on the samples once, in order, and return the updated tensor rows and the mean log loss.

        The weight delta from the gradient steps is appended to the moments of each returned row.
        """
        options = self.options
        tables = {table.name: table for table in self.architecture.tables()}
        tensors = {
            name: self._copy_dense(tensor) for name, tensor in self.dense.items()
        }
        tensors |= {
            name: self._copy_rows(table, inputs, vectors.get(name))
            for name, table in tables.items()
        }
        updated = {
            name: np.full(len(tensor.ids), name in self.dense)
            for name, tensor in tensors.items()
        }
        penalties = {
            name: np.array(self._penalty(name, tables.get(name)), np.float32)
            for name in tensors
        }
        rng = np.random.default_rng([options.seed, self.steps_before, shard_no])
        start_weights = {
            name: tensor.weights.copy() for name, tensor in tensors.items()
        }
        only_step = {
            name: np.zeros(len(tensors[name].ids), np.int64) for name in tables
        }
        gradients = {name: np.zeros_like(start_weights[name]) for name in tables}
        bounds = [*range(0, len(labels), options.batch_size), len(labels)]
        batch_size = bounds[1]
        loss_sum = 0.0
        params = None

        for step_no, batch in enumerate(
            map(slice, bounds, bounds[1:]), self.steps_before + 1
        ):
            train_pass = self._start_pass(
                tensors,
                {name: array[batch] for name, array in inputs.items()},
                rng,
                step_no,
            )
            targets = labels[batch, None].astype(train_pass.dtype)
            logits, backward = self.architecture.logits(train_pass)
            # Scale the gradient so that samples in a partial final batch are not overweighted.
            backward(
                LOSSES[options.loss](logits, targets) * (len(train_pass) / batch_size)
            )
            loss_sum += mean_log_loss(logits, targets) * len(train_pass)

            dense_grads = {}
            for name, rows, gradient in train_pass.gradients():
                if name not in tables:
                    dense_grads[name] = gradient
                    continue
                tensor = tensors[name]
                weights = tensor.weights.take(rows, axis=0)
                moments = tensor.moments.take(rows, axis=0)
                if penalties[name].any():
                    gradient = gradient + 2 * penalties[name] * weights
                state = moments[:, : -weights.shape[1]]
                self._optimizer(tables[name]).update(
                    weights, state, gradient, step_no, batch_size
                )
                # A higher-precision gradient cannot be stored losslessly.
                if gradient.dtype == weights.dtype:
                    only_step[name][rows], gradients[name][rows] = (
                        step_no * ~updated[name].take(rows),
                        gradient,
                    )
                tensor.weights[rows], tensor.moments[rows], updated[name][rows] = (
                    weights,
                    moments,
                    True,
                )
            if dense_grads:
                params = params or _FlatDenseParams(
                    {name: tensors[name] for name in dense_grads}, penalties, options
                )
                params.update(dense_grads, step_no, batch_size)

        if params:
            params.hand_back_moments()
        results = {}
        for name, mask in updated.items():
            update = results[name] = self._with_change(
                name, tensors[name].take(mask), start_weights[name][mask]
            )
            if name in tables:
                step_info = only_step[name][mask], gradients[name][mask], batch_size
                results[name] = ShardUpdate(
                    update.ids, update.weights, update.moments, *step_info
                )
        return results, loss_sum / len(labels)

    def from_states(self, name: str, states: Tensor, existing: Tensor | None) -> Tensor:
        """Rebuild the rows returned by :meth:`train` from their new weights, optimizer state and pre-update values."""
        initial = self._rows_for(self._table(name), states.ids, existing)
        moments = np.hstack(
            [states.moments, initial.moments[:, -initial.weights.shape[1] :]]
        )
        return self._with_change(
            name, Tensor(states.ids, states.weights, moments), initial.weights
        )

    def from_gradients(
        self,
        name: str,
        gradients: Tensor,
        step_nos: np.ndarray,
        batch_sizes: np.ndarray,
        existing: Tensor | None,
    ) -> Tensor:
        """Like :meth:`from_states`, but rebuild rows updated in exactly one step by replaying that step."""
        table = self._table(name)
        rows = self._rows_for(table, gradients.ids, existing)
        start_weights = rows.weights.copy()
        steps = pd.DataFrame({"no": step_nos, "size": batch_sizes})
        for (step_no, batch_size), indices in steps.groupby(
            ["no", "size"]
        ).indices.items():
            weights = rows.weights[indices]
            state = rows.moments[indices, : -table.width]
            self._optimizer(table).update(
                weights,
                state,
                gradients.weights[indices],
                int(step_no),
                int(batch_size),
            )
            rows.weights[indices], rows.moments[indices, : -table.width] = (
                weights,
                state,
            )
        return self._with_change(name, rows, start_weights)

    def row_bytes(self) -> dict[str, int]:
        """Return the size in bytes of one row's weights and moments for each embedding table."""
        tables = self.architecture.tables()
        return {
            table.name: 4 * table.width + self._no_moments(1, table.width, table).nbytes
            for table in tables
        }

    def _start_pass(
        self,
        tensors: Mapping[str, Tensor],
        batch: Mapping[str, np.ndarray],
        rng: np.random.Generator,
        step_no: int,
    ) -> TrainingPass:
        options = self.options
        # Use a lower momentum in early steps so that the arbitrary initial values do not bias the moving statistics.
        momentum = (
            1
            if options.norm_momentum == 1
            else min(options.norm_momentum, step_no / (step_no + 10))
        )
        return TrainingPass(
            self.networks,
            tensors,
            batch,
            rng,
            options.dropout,
            momentum,
            term_dropout=options.term_dropout,
        )

    def _table(self, name: str) -> EmbeddingTableSpec | None:
        return {table.name: table for table in self.architecture.tables()}.get(name)

    def _with_change(self, name: str, rows: Tensor, initial: np.ndarray) -> Tensor:
        # FTRL derives its weights from its state, and moving statistics are not updated by gradient steps.
        is_derived = (
            isinstance(self._optimizer(self._table(name)), Ftrl) or ".moving_" in name
        )
        return Tensor(
            rows.ids,
            rows.weights,
            np.hstack([rows.moments, (rows.weights - initial) * (not is_derived)]),
        )

    def _optimizer(self, table: EmbeddingTableSpec | None) -> Optimizer:
        return (
            self.options.wide_optimizer
            if table and table.is_wide
            else self.options.optimizer
        )

    def _penalty(
        self, name: str, table: EmbeddingTableSpec | None
    ) -> float | list[float]:
        """Return a tensor's L2 regularization coefficient, either as a scalar or per column."""
        options = self.options
        if table is None:
            return options.kernel_l2 if name.endswith(".kernel") else 0.0
        if table.is_wide:
            return 0.0
        linear_l2 = options.table_l2 if options.linear_l2 is None else options.linear_l2
        return [linear_l2] * table.linear_width + [options.table_l2] * (
            table.width - table.linear_width
        )

    def _no_moments(
        self, rows: int, width: int, table: EmbeddingTableSpec | None
    ) -> np.ndarray:
        return np.zeros(
            (rows, width * (self._optimizer(table).moment_count + 1)), np.float32
        )

    def _copy_dense(self, tensor: Tensor) -> Tensor:
        moments = self._no_moments(*tensor.weights.shape, None)
        if tensor.moments.size:
            moments[:] = tensor.moments
        return Tensor(tensor.ids, tensor.weights.copy(), moments)

    def _copy_rows(
        self,
        table: EmbeddingTableSpec,
        inputs: Mapping[str, np.ndarray],
        existing: Tensor | None,
    ) -> Tensor:
        """Copy the rows for this shard's ids, initializing new rows for unseen ids."""
        input_names = [
            name
            for spec in self.architecture.tables()
            if spec.name == table.name
            for name in spec.inputs
        ]
        ids = np.sort(
            pd.unique(np.concatenate([inputs[name].ravel() for name in input_names]))
        )
        return self._rows_for(table, ids[ids != NO_ID], existing)

    def _rows_for(
        self, table: EmbeddingTableSpec, ids: np.ndarray, existing: Tensor | None
    ) -> Tensor:
        weights = initialize_rows(table, ids, self.options.seed)
        rows = _HashIndexedRows(
            ids, weights, self._no_moments(len(ids), table.width, table)
        )
        if existing is not None:
            positions, found = existing.find(ids)
            rows.weights[found] = existing.weights[positions[found]]
            if existing.moments.size:
                rows.moments[found] = existing.moments[positions[found]]
        return rows


class _HashIndexedRows(Tensor):
    """A shard's embedding table rows, which are looked up often enough to justify a hash index."""

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.ids)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if ids.size < _SMALL_ID_COUNT:
            return super().find(ids)
        positions = self._index.get_indexer(ids.ravel()).reshape(ids.shape)
        return np.maximum(positions, 0), positions >= 0


class _FlatDenseParams:
    """Stores the trainable dense tensors as views of one flat buffer, so each step needs only one optimizer call."""

    def __init__(
        self,
        tensors: Mapping[str, Tensor],
        penalties: Mapping[str, np.ndarray],
        options: TrainingOptions,
    ) -> None:
        self._tensors = tensors
        self._optimizer = options.optimizer
        sizes = [tensor.weights.size for tensor in tensors.values()]
        self._cuts = np.cumsum(sizes)[:-1]
        self._slopes = np.repeat([2 * penalties[name] for name in tensors], sizes)
        self._is_penalized = self._slopes.any()
        self._weights = np.concatenate(
            [tensor.weights for tensor in tensors.values()], axis=None
        )
        self._state = np.empty(
            (self._optimizer.moment_count, len(self._weights)), np.float32
        )
        for tensor, weights in zip(
            tensors.values(), np.split(self._weights, self._cuts)
        ):
            tensor.weights = weights.reshape(tensor.weights.shape)
        for tensor_view, flat_view in self._moment_views():
            flat_view[:] = tensor_view

    def update(
        self, gradients: Mapping[str, np.ndarray], step_no: int, rows: int
    ) -> None:
        gradient = np.concatenate([gradients[name].ravel() for name in self._tensors])
        if self._is_penalized:
            gradient += self._slopes * self._weights
        self._optimizer.update(
            self._weights[None],
            self._state.ravel()[None],
            gradient[None],
            step_no,
            rows,
        )

    def hand_back_moments(self) -> None:
        for tensor_view, flat_view in self._moment_views():
            tensor_view[:] = flat_view

    def _moment_views(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield two views of each moment of each tensor: one into the tensor and one into the flattened state."""
        for tensor, state in zip(
            self._tensors.values(), np.hsplit(self._state, self._cuts)
        ):
            for tensor_view, flat_view in zip(
                np.hsplit(tensor.moments, len(state) + 1), state
            ):
                yield tensor_view, flat_view.reshape(tensor_view.shape)


def initialize_rows(
    table: EmbeddingTableSpec, ids: np.ndarray, seed: int
) -> np.ndarray:
    """Return uniform weights that depend only on seed, table and id, so all shards initialize an id identically."""
    rng = np.random.default_rng([seed, zlib.crc32(table.name.encode())])
    keys = rng.integers(1 << 64, size=table.width, dtype=np.uint64)
    # The increment and the mixing steps of SplitMix64 (Steele et al. 2014).
    mixed = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + keys
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> shift)) * np.uint64(factor)
    return (mixed.view(np.int64) * (table.spread / 2**63)).astype(np.float32)
