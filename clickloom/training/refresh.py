"""Fine-tune a factorization machine's embedding table with a few full-batch Adam steps.

Unlike mini-batch training, this uses no randomness and runs in double precision.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from clickloom.functions.quoting import double_literal
from clickloom.models.layers import TrainingPass, sigmoid, sum_by_group
from clickloom.models.model import Model
from clickloom.models.routing import EmbeddingTables, assign_blocks
from clickloom.models.scoring import input_arrays, input_columns, get_lookup_columns
from clickloom.models.tensors import Tensor, to_arrow, to_numpy
from clickloom.runtime import checkpoint, scratch_space
from clickloom.sources.samples import filter_labelled
from clickloom.training.optimizers import Adam

_PASS_ROWS = 1024


def refresh_id_table(
    model: Model, samples: DataFrame, steps: int, optimizer: Adam, l2: float
) -> DataFrame:
    """Return ``row_id`` and updated ``weights`` for every embedding row. Networks are frozen and no rows are added.

    The objective is the mean log loss plus ``l2`` times the sum of squares of the whole table. In each step, tasks
    pre-aggregate gradients by ID, so a hot key is shuffled only once per block of samples.
    """
    architecture = model.architecture
    initial_embeddings = model.weights.vectors
    (table,) = architecture.tables()
    zeros_sql = f"array_repeat(0D, {table.width})"
    state_df = initial_embeddings.table.where(col("tensor") == table.name).selectExpr(
        "row_id",
        "CAST(weights AS array<double>)",
        f"{zeros_sql} AS mean",
        f"{zeros_sql} AS square",
    )
    with scratch_space(samples.sparkSession):
        blocks_df = assign_blocks(
            filter_labelled(samples).select(
                *input_columns(architecture.inputs()), "label"
            )
        )
        gradient_sql = (
            f"total / {max(blocks_df.count(), 1)} + {double_literal(2 * l2)} * weight"
        )
        gradient = expr(
            f"zip_with(coalesce(sums, {zeros_sql}), weights, (total, weight) -> {gradient_sql})"
        )
        sizes = None
        for step in range(1, steps + 1):
            embeddings = EmbeddingTables(
                state_df.select(lit(table.name).alias("tensor"), "row_id", "weights"),
                sizes,
            )
            sums_df = _loss_gradient_sums(model.with_id_tables(embeddings), blocks_df)
            gradient_df = state_df.join(sums_df, "row_id", "left").withColumn(
                "gradient", gradient
            )
            state_df, sizes = (
                checkpoint(_adam_step(gradient_df, optimizer, step)),
                embeddings.sizes,
            )
            embeddings.release()
    return state_df.select("row_id", "weights")


def _loss_gradient_sums(model: Model, blocks_df: DataFrame) -> DataFrame:
    architecture = model.architecture
    networks = model.weights.networks
    dense = model.weights.dense
    (table,) = architecture.tables()

    def sum_block_gradients(
        block: pa.Table, embeddings: Mapping[str, Tensor]
    ) -> pa.Table:
        ids = [np.empty(0, np.int64)]
        gradients = [np.empty((0, table.width))]
        for batch in block.to_batches(_PASS_ROWS):
            training_pass = TrainingPass(
                networks, {**dense, **embeddings}, input_arrays(batch), dtype=np.float64
            )
            logits, backward = architecture.logits(training_pass)
            backward(sigmoid(logits) - to_numpy(batch["label"])[:, None])
            for name, row_indices, gradient in training_pass.gradients():
                if name == table.name:
                    ids.append(embeddings[name].ids[row_indices])
                    gradients.append(gradient)
        unique_ids, group_indices = np.unique(np.concatenate(ids), return_inverse=True)
        sums = sum_by_group(group_indices, np.concatenate(gradients), len(unique_ids))
        return pa.table({"row_id": unique_ids, "sums": to_arrow(sums)})

    schema = "row_id bigint, sums array<double>"
    partial_sums_df = model.weights.vectors.map_samples(
        blocks_df, get_lookup_columns([table]), sum_block_gradients, schema
    )
    totals_sql = ", ".join(f"sum(sums[{i}])" for i in range(table.width))
    return partial_sums_df.groupBy("row_id").agg(expr(f"array({totals_sql}) AS sums"))


def _adam_step(state_df: DataFrame, adam: Adam, step: int) -> DataFrame:
    rate, beta1, beta2, epsilon = map(
        double_literal, (adam.rate_at(step), adam.beta1, adam.beta2, adam.epsilon)
    )
    update_sql = f"{rate} * (m / (1 - pow({beta1}, {step}))) / (sqrt(v / (1 - pow({beta2}, {step}))) + {epsilon})"
    moments_df = state_df.selectExpr(
        "row_id",
        "weights",
        f"zip_with(mean, gradient, (m, g) -> {beta1} * m + (1 - {beta1}) * g) AS mean",
        f"zip_with(square, gradient, (v, g) -> {beta2} * v + (1 - {beta2}) * g * g) AS square",
    )
    update_array_sql = f"zip_with(mean, square, (m, v) -> {update_sql})"
    return moments_df.withColumn(
        "weights",
        expr(f"zip_with(weights, {update_array_sql}, (weight, fall) -> weight - fall)"),
    )
