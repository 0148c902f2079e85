"""Batch inference over a DataFrame of samples, one Arrow batch at a time on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from clickloom.functions.quoting import identifier
from clickloom.models.architecture import Architecture, EmbeddingTableSpec
from clickloom.models.deepfm import DeepFM
from clickloom.models.din import Din, interest_inputs
from clickloom.models.layers import ForwardPass, sigmoid
from clickloom.models.routing import BLOCK_ROWS, LookupColumns
from clickloom.models.tensors import Tensor, to_arrow, to_numpy
from clickloom.models.weights import Weights
from clickloom.models.wide_din import WideDin

# Prevents name collisions between model inputs and passthrough columns.
_INPUT_PREFIX = "_input_"
# Small enough for a forward pass's intermediate matrices to fit in the CPU cache.
_ROWS_PER_PASS = 256
# A task holds a whole block's results in memory, so wider outputs need fewer samples per block.
_VALUES_PER_BLOCK = 1 << 21


def input_columns(inputs: Mapping[str, Column]) -> list[Column]:
    """Alias a model's input columns with the prefix that identifies them within a task."""
    return [column.alias(_INPUT_PREFIX + name) for name, column in inputs.items()]


def get_lookup_columns(tables: Iterable[EmbeddingTableSpec]) -> LookupColumns:
    """Map each embedding table to the :func:`input_columns` whose ids are looked up in it."""
    columns: dict[str, list[str]] = {}
    for table in tables:
        columns[table.name] = sorted(
            {
                *columns.get(table.name, ()),
                *(_INPUT_PREFIX + name for name in table.inputs),
            }
        )
    return columns


def input_arrays(block: pa.Table) -> dict[str, np.ndarray]:
    """Convert a block's :func:`input_columns` to NumPy arrays keyed by unprefixed name. Runs within a task."""
    names = [name for name in block.schema.names if name.startswith(_INPUT_PREFIX)]
    return {name.removeprefix(_INPUT_PREFIX): to_numpy(block[name]) for name in names}


def apply_model_function(
    input_df: DataFrame,
    keep_columns: Sequence[str],
    weights: Weights,
    tables: Iterable[EmbeddingTableSpec],
    output_ddl: str,
    func: Callable[[ForwardPass], Sequence[np.ndarray]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each sample's ``keep_columns`` followed by the outputs of ``func``, whose schema is ``output_ddl``.

    ``input_df`` should contain only ``keep_columns`` and the :func:`input_columns`, since all of it is sent to Python.
    """
    schema = StructType(
        [
            *(input_df.schema[name] for name in keep_columns),
            *StructType.fromDDL(output_ddl).fields,
        ]
    )
    networks, dense = weights.networks, weights.dense

    def process_block(block: pa.Table, embeddings: Mapping[str, Tensor]) -> pa.Table:
        tensors = {**dense, **embeddings}
        arrays = input_arrays(block)
        results = [
            func(
                ForwardPass(
                    networks,
                    tensors,
                    {
                        name: array[start : start + _ROWS_PER_PASS]
                        for name, array in arrays.items()
                    },
                )
            )
            for start in range(0, len(block), _ROWS_PER_PASS)
        ]
        output_arrays = [to_arrow(np.concatenate(chunks)) for chunks in zip(*results)]
        return pa.table(
            [*block.select(list(keep_columns)).columns, *output_arrays],
            names=schema.names,
        )

    return weights.vectors.map_samples(
        input_df, get_lookup_columns(tables), process_block, schema, block_rows
    )


def predict(
    samples: DataFrame,
    keep_columns: Sequence[str],
    weights: Weights,
    models: Mapping[str, Architecture],
) -> DataFrame:
    """Compute one named probability column per architecture in a single pass over the samples."""
    inputs = {
        name: column
        for model in models.values()
        for name, column in model.inputs().items()
    }
    return predict_inputs(
        samples.select(*keep_columns, *input_columns(inputs)),
        keep_columns,
        weights,
        models,
    )


def predict_inputs(
    input_df: DataFrame,
    keep_columns: Sequence[str],
    weights: Weights,
    models: Mapping[str, Architecture],
) -> DataFrame:
    """Like :func:`predict`, for samples whose :func:`input_columns` are already computed."""
    tables = [table for model in models.values() for table in model.tables()]
    output_ddl = ", ".join(f"{identifier(name)} double" for name in models)

    def compute_probabilities(fwd: ForwardPass) -> list[np.ndarray]:
        return [sigmoid(model.logits(fwd)[0][:, 0]) for model in models.values()]

    return apply_model_function(
        input_df, keep_columns, weights, tables, output_ddl, compute_probabilities
    )


def predict_deepfm_forms(
    samples: DataFrame,
    keep_columns: Sequence[str],
    weights: Weights,
    model: DeepFM,
    forms: Mapping[str, str],
) -> DataFrame:
    """Compute one named probability column per DeepFM variant in ``forms``, evaluating shared terms only once."""

    def compute_probabilities(fwd: ForwardPass) -> list[np.ndarray]:
        terms = replace(model, form="both").terms(fwd)[0]
        return [
            sigmoid(replace(model, form=form).mix(fwd, terms)[0][:, 0])
            for form in forms.values()
        ]

    input_df = samples.select(*keep_columns, *input_columns(model.inputs()))
    output_ddl = ", ".join(f"{identifier(name)} double" for name in forms)
    return apply_model_function(
        input_df,
        keep_columns,
        weights,
        model.tables(),
        output_ddl,
        compute_probabilities,
    )


def weighted_embedding(
    samples: DataFrame, keep_columns: Sequence[str], weights: Weights, model: DeepFM
) -> DataFrame:
    """Compute the ``embedded`` column: each field's embedding scaled by its value, concatenated in field order.

    Joins and an aggregation would also work, but would shuffle the result, which is many times larger than the input.
    """

    def compute_embeddings(fwd: ForwardPass) -> list[np.ndarray]:
        return [model.field_vectors(fwd)[0][:, :, 1:].reshape(len(fwd), -1)]

    input_df = samples.select(*keep_columns, *input_columns(model.inputs()))
    block_rows = min(
        BLOCK_ROWS, 1 + _VALUES_PER_BLOCK // (model.field_count * model.width)
    )
    return apply_model_function(
        input_df,
        keep_columns,
        weights,
        model.tables(),
        "embedded array<double>",
        compute_embeddings,
        block_rows,
    )


def softmax_attention(
    samples: DataFrame, keep_columns: Sequence[str], weights: Weights, model: Din
) -> DataFrame:
    """Compute the ``attention`` weight of each history position and the attention-weighted ``pooled`` history."""

    def compute_attention(fwd: ForwardPass) -> list[np.ndarray]:
        attention, (candidate_and_pooled, _) = model.attend(fwd)
        return [attention, np.hsplit(candidate_and_pooled, 2)[1]]

    interests = (model.item, model.category)
    tables = [interest.table(model.spread) for interest in interests]
    input_df = samples.select(*keep_columns, *input_columns(interest_inputs(interests)))
    return apply_model_function(
        input_df,
        keep_columns,
        weights,
        tables,
        "attention array<double>, pooled array<double>",
        compute_attention,
    )


def gated_interests(
    samples: DataFrame,
    keep_columns: Sequence[str],
    weights: Weights,
    model: WideDin,
    with_gates: bool = False,
) -> DataFrame:
    """Compute the ``interests`` column: each history's gated sum and candidate embedding, concatenated in order.

    If ``with_gates`` is set, also return all gate values in a ``gates`` column.
    """

    def compute_interests(fwd: ForwardPass) -> list[np.ndarray]:
        gates, results = zip(
            *(model.attend(fwd, interest) for interest in model.interests)
        )
        return [fwd.join(results)[0], *([np.hstack(gates)] if with_gates else [])]

    tables = [interest.table(model.spread) for interest in model.interests]
    output_ddl = "interests array<double>" + (
        ", gates array<double>" if with_gates else ""
    )
    input_df = samples.select(
        *keep_columns, *input_columns(interest_inputs(model.interests))
    )
    return apply_model_function(
        input_df, keep_columns, weights, tables, output_ddl, compute_interests
    )
