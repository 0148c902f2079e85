"""Compact, lossless encoding of the row updates that shards send to the merge.

A full row contains weights, optimizer state, velocity and a weight delta. If a row is new or was broadcast, the merge
already knows its initial value and can derive the rest from the weights and optimizer state. Most such rows are
updated in only one step and can be rebuilt from that step's gradient alone, which with Adam is a fifth of the size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from clickloom.models.tensors import (
    Tensor,
    table_from_tensors,
    tensors_from_table,
    to_numpy,
)
from clickloom.training.shard import ShardTrainer, ShardUpdate

# If positive, ``weights`` holds the gradient from that step, computed with the batch size in ``_BATCH_ROWS``.
_STEP_NO = "step_no"
_BATCH_ROWS = "batch_rows"
_IN_FULL, _WEIGHTS_AND_STATE = -1, 0


@dataclass(frozen=True)
class ReportCodec:
    """Encodes and decodes the shard reports of one round. ``common`` holds the rows broadcast to every task."""

    trainer: ShardTrainer
    common: Broadcast
    form: pa.Schema

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            [*self.form, (_STEP_NO, pa.int64()), (_BATCH_ROWS, pa.int64())]
        )

    def write(
        self, updates: Mapping[str, Tensor], initial_tensors: Mapping[str, Tensor]
    ) -> pa.Table:
        """Encode the updates of a shard that started from ``initial_tensors``."""
        parts = []
        for name, rows in updates.items():
            if not isinstance(rows, ShardUpdate):
                parts.append(self._part(name, rows, _IN_FULL))
                continue
            needs_full_row = _holds(initial_tensors.get(name), rows.ids) & ~_holds(
                self.common.value.get(name), rows.ids
            )
            is_single_step = ~needs_full_row & (rows.only_step > 0)
            is_multi_step = ~needs_full_row & (rows.only_step == 0)
            states = Tensor(
                rows.ids, rows.weights, rows.moments[:, : -2 * rows.weights.shape[1]]
            )
            gradients = Tensor.of(
                rows.gradients[is_single_step], rows.ids[is_single_step]
            )
            parts += [
                self._part(name, rows.take(needs_full_row), _IN_FULL),
                self._part(name, states.take(is_multi_step), _WEIGHTS_AND_STATE),
                self._part(
                    name, gradients, rows.only_step[is_single_step], rows.batch_rows
                ),
            ]
        return pa.concat_tables(parts).combine_chunks()

    def read(self, batch: pa.RecordBatch) -> dict[str, Tensor]:
        """Decode rows from any mix of shard reports into full updates, returning tensors in order of appearance."""
        tensors = {}
        for name in pc.unique(batch["tensor"]).to_pylist():
            rows = batch.filter(pc.equal(batch["tensor"], name)).sort_by("row_id")
            encodings = np.sign(to_numpy(rows[_STEP_NO]))
            parts = [
                self._restore(name, rows.filter(encodings == encoding))
                for encoding in np.unique(encodings)
            ]
            tensors[name] = Tensor.united(parts)
        return tensors

    def _part(
        self, name: str, rows: Tensor, steps: np.ndarray | int, batch_size: int = 0
    ) -> pa.Table:
        metadata_columns = [
            np.full(len(rows.ids), values, np.int64) for values in (steps, batch_size)
        ]
        return pa.table(
            [*table_from_tensors({name: rows}, self.form).columns, *metadata_columns],
            schema=self.schema,
        )

    def _restore(self, name: str, rows: pa.RecordBatch) -> Tensor:
        payload = tensors_from_table(rows)[name]
        steps = to_numpy(rows[_STEP_NO])
        if steps[0] == _IN_FULL:
            return payload
        broadcast_rows = self.common.value.get(name)
        if steps[0] == _WEIGHTS_AND_STATE:
            return self.trainer.from_states(name, payload, broadcast_rows)
        return self.trainer.from_gradients(
            name, payload, steps, to_numpy(rows[_BATCH_ROWS]), broadcast_rows
        )


def _holds(tensor: Tensor | None, ids: np.ndarray) -> np.ndarray:
    return np.zeros(len(ids), bool) if tensor is None else tensor.find(ids)[1]
