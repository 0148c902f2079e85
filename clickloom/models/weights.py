"""Model weights: fixed-size dense layers and embedding tables that grow with the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from clickloom.models.architecture import Architecture
from clickloom.models.layers import Layer, Networks, enumerate_layers
from clickloom.models.routing import EmbeddingTables
from clickloom.models.tensors import Tensor, table_from_tensors, tensors_from_table
from clickloom.runtime import create_small_dataframe

_WEIGHT_COLUMNS = ["tensor", "row_id", "weights"]


@dataclass(frozen=True)
class Weights:
    """Layer configuration, in-memory dense tensors and DataFrame-backed embedding tables."""

    networks: Networks
    dense: Mapping[str, Tensor]
    vectors: EmbeddingTables

    @classmethod
    def fresh(
        cls,
        spark: SparkSession,
        architecture: Architecture,
        seed: int,
        base_logit: float = 0.0,
    ) -> Weights:
        """Initialize untrained weights. Embedding rows are created lazily, when training first sees an id."""
        networks = architecture.networks()
        tensors = initialize_layers(networks, seed)
        architecture.start(tensors, base_logit)
        dense = {name: tensors.pop(name) for name in _dense_tensor_names(networks)}
        sizes = {name: tensor.weights.nbytes for name, tensor in tensors.items()}
        return cls(
            networks,
            dense,
            EmbeddingTables(spark.createDataFrame(table_from_tensors(tensors)), sizes),
        )

    @classmethod
    def from_table(
        cls, networks: Networks, weights_df: DataFrame, embedding_names: Iterable[str]
    ) -> Weights:
        """Load weights from a DataFrame. Only dense layers are collected to the driver, never the embedding tables."""
        dense = (
            weights_df.where(
                col("tensor").isin(_dense_tensor_names(networks))
            ).toArrow()
            if networks
            else None
        )
        embeddings_df = weights_df.where(col("tensor").isin(list(embedding_names)))
        return cls(
            networks,
            tensors_from_table(dense) if networks else {},
            EmbeddingTables(embeddings_df),
        )

    def to_table(self) -> DataFrame:
        """Return the weights as a DataFrame, without optimizer state. Kernels have one row per input."""
        embeddings_df = self.vectors.newest_weights().select(_WEIGHT_COLUMNS)
        dense_df = embeddings_df.sparkSession.createDataFrame(
            table_from_tensors(self.dense).select(_WEIGHT_COLUMNS)
        )
        return embeddings_df.union(dense_df.coalesce(1))

    def by_layer(self) -> DataFrame:
        """Like :meth:`to_table`, but with one flat row per layer under ``<network>.<part>``, as publishers expect."""
        rows = [
            (
                f"{name}.{part}",
                layer_no,
                self.dense[f"{name}.{layer_no}.{part}"].weights.ravel(),
            )
            for name, layer_no, layer in enumerate_layers(self.networks)
            for part in layer.parts
        ]
        embeddings_df = self.vectors.newest_weights().select(_WEIGHT_COLUMNS)
        return embeddings_df.union(
            create_small_dataframe(
                embeddings_df.sparkSession, rows, embeddings_df.schema.toDDL()
            )
        )


def read_layer_table(
    layers_df: DataFrame, network_names: Iterable[str]
) -> tuple[Networks, dict[str, Tensor]]:
    """Load the configuration and tensors of externally trained networks from a published table.

    ``layers_df`` has one row per ``network`` and ``layer_no`` with the :class:`Layer` configuration, a row-major
    ``kernel``, a ``bias`` and a ``norm`` struct.
    """
    networks: dict[str, tuple[Layer, ...]] = dict.fromkeys(network_names, ())
    rows = layers_df.where(col("network").isin(list(networks))).toArrow().to_pylist()
    dense = {}
    for row in sorted(rows, key=lambda row: row["layer_no"]):
        name, layer = row["network"], Layer(
            row["in_width"], row["out_width"], row["activation"], row["norm_at"]
        )
        networks[name] += (layer,)
        for part in layer.parts:
            values = np.reshape((row | row["norm"])[part], (-1, layer.out_width))
            dense[f"{name}.{len(networks[name])}.{part}"] = Tensor.of(values)
    missing = [name for name, layers in networks.items() if not layers]
    if missing:
        raise ValueError(f"the layer table lacks the networks {missing}")
    return networks, dense


def unpivot_id_vectors(
    df: DataFrame, id_column: str, tensors: Mapping[str, Column]
) -> DataFrame:
    """Unpivot vector expressions into ``(tensor, row_id, weights)`` rows in a single scan."""
    entries = [
        struct(lit(name).alias("tensor"), vector.alias("weights"))
        for name, vector in tensors.items()
    ]
    return df.select(
        col(id_column).cast("bigint").alias("row_id"), inline(array(*entries))
    ).select(_WEIGHT_COLUMNS)


def initialize_layers(networks: Networks, seed: int) -> dict[str, Tensor]:
    """Initialize layers with Glorot-uniform kernels, zero biases and identity normalization."""
    rng, tensors = np.random.default_rng(seed), {}
    for name, layer_no, layer in enumerate_layers(networks):
        limit = np.sqrt(6 / (layer.in_width + layer.out_width))
        for part in layer.parts:
            if part == "kernel":
                values = rng.uniform(-limit, limit, (layer.in_width, layer.out_width))
            else:
                values = np.full(layer.out_width, part in ("gamma", "moving_variance"))
            tensors[f"{name}.{layer_no}.{part}"] = Tensor.of(values)
    return tensors


def _dense_tensor_names(networks: Networks) -> list[str]:
    return [
        f"{name}.{layer_no}.{part}"
        for name, layer_no, layer in enumerate_layers(networks)
        for part in layer.parts
    ]
