"""Check that the merge step exactly reconstructs each shard's updated rows from its compact report."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from clickloom.models.tensors import TABLE_SCHEMA, UNPACKED_SCHEMA, Tensor
from clickloom.models.weights import initialize_layers
from clickloom.queries import rides
from clickloom.training.optimizers import Adam, Ftrl, GradientDescent
from clickloom.training.options import TrainingOptions
from clickloom.training.reports import ReportCodec
from clickloom.training.shard import ShardTrainer

MODEL = replace(rides.WIDE_DEEP, hidden=(8,))


def to_byte_rows(*tensor_maps: dict[str, Tensor]) -> list[tuple]:
    return sorted(
        (name, row_id, weights.tobytes(), moments.tobytes())
        for tensors in tensor_maps
        for name, tensor in tensors.items()
        for row_id, weights, moments in zip(tensor.ids, tensor.weights, tensor.moments)
    )


@pytest.mark.parametrize(
    "form", [TABLE_SCHEMA, UNPACKED_SCHEMA], ids=["bytes", "lists"]
)
@pytest.mark.parametrize("has_state", [True, False])
@pytest.mark.parametrize(
    "optimizer", [Adam(decay=0.1), GradientDescent(0.1, 0.01), Ftrl()]
)
def test_broadcast_joined_and_new_rows_round_trip_bit_for_bit(
    optimizer, has_state, form
):
    rng = np.random.default_rng(0)
    options = TrainingOptions(optimizer, batch_size=64, table_l2=0.01)
    trainer = ShardTrainer(
        MODEL, MODEL.networks(), initialize_layers(MODEL.networks(), 0), options, 17
    )
    widths = 30, has_state * 30 * (optimizer.moment_count + 1)
    initial_tensors = {
        "poi": Tensor(
            np.arange(400), *(rng.random((400, width), np.float32) for width in widths)
        )
    }
    codec = ReportCodec(
        trainer,
        SimpleNamespace(
            value={"poi": initial_tensors["poi"].take(np.arange(0, 400, 2))}
        ),
        form,
    )

    shard_updates = []
    for shard_no, num_rows in enumerate([700, 500, 20]):
        inputs = {
            name: rng.integers(600, size=num_rows)
            for table in MODEL.tables()
            for name in table.inputs
        }
        inputs["amount"] = rng.random(num_rows)
        shard_updates.append(
            trainer.train(
                shard_no, inputs, rng.integers(2, size=num_rows), initial_tensors
            )[0]
        )
    reports = pa.concat_tables(
        codec.write(update, initial_tensors) for update in shard_updates
    )
    (shuffled_batch,) = (
        reports.take(rng.permutation(len(reports))).combine_chunks().to_batches()
    )

    assert set(np.sign(reports["step_no"])) == {-1, 0, 1}
    assert to_byte_rows(codec.read(shuffled_batch)) == to_byte_rows(*shard_updates)
