"""Load previously trained models from their published weight tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat

from clickloom.functions.missing import fill_missing_numeric, fill_missing_text
from clickloom.models.architecture import Architecture
from clickloom.models.model import Model
from clickloom.models.routing import EmbeddingTables
from clickloom.models.weights import Weights, unpivot_id_vectors, read_layer_table
from clickloom.operators.lookup import LookupTable
from clickloom.operators.statistics import scaled
from clickloom.operators.vocabulary import index_values, deduplicate_vocabulary
from clickloom.queries.rides import WIDE_DEEP
from clickloom.runtime import run_concurrently
from clickloom.sources.tables import read_table


def load_stored_vectors(
    spark: SparkSession, data_dir: str, tensors: Sequence[str]
) -> DataFrame:
    """Load the named embedding tables as ``(tensor, row_id, weights)``, reading only the required tables and columns."""
    remaining, dfs = set(tensors), []
    for (table, id_column), tensor_columns in _tensors_by_table().items():
        requested = {
            name: vector for name, vector in tensor_columns.items() if name in remaining
        }
        if requested:
            dfs.append(
                unpivot_id_vectors(
                    read_table(spark, data_dir, table), id_column, requested
                )
            )
            remaining -= requested.keys()
    if remaining:
        slot_vectors = read_table(spark, data_dir, "slot_vectors").where(
            col("tensor").isin(sorted(remaining))
        )
        dfs.append(
            slot_vectors.selectExpr(
                "tensor", "CAST(slot_no AS BIGINT) AS row_id", "embedding AS weights"
            )
        )
    return reduce(DataFrame.union, dfs)


def load_stored_weights(
    spark: SparkSession, data_dir: str, tensors: Sequence[str], networks: Sequence[str]
) -> Weights:
    """Load weights for only the named embedding tables and networks."""
    (loaded_networks, dense_weights), vectors = run_concurrently(
        spark,
        lambda: read_layer_table(read_table(spark, data_dir, "dense_layers"), networks),
        lambda: load_stored_vectors(spark, data_dir, tensors),
    )
    return Weights(loaded_networks, dense_weights, EmbeddingTables(vectors))


def load_architecture_weights(
    spark: SparkSession, data_dir: str, *architectures: Architecture
) -> Weights:
    """Load all stored weights used by the given architectures."""
    tensors = [
        table.name for architecture in architectures for table in architecture.tables()
    ]
    networks = [
        name for architecture in architectures for name in architecture.networks()
    ]
    return load_stored_weights(spark, data_dir, tensors, networks)


def load_stored_model(
    spark: SparkSession, data_dir: str, architecture: Architecture
) -> Model:
    """Build a model from ``architecture`` and its published weights."""
    return Model(architecture, load_architecture_weights(spark, data_dir, architecture))


def with_wide_defaults(impressions: DataFrame) -> DataFrame:
    """Fill missing categorical values with the wide model's training defaults: -999 for age and '0' for strings."""
    return fill_missing_text(
        fill_missing_numeric(impressions, ["age_level"]), ["day_of_week", "poi"]
    )


@dataclass(frozen=True)
class WideDeepFeatures:
    """The POI vocabulary and ``amount`` standard deviation used to train the stored Wide & Deep model."""

    places: LookupTable
    amount_std: float

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> WideDeepFeatures:
        poi_vocabulary, amount_std_row = run_concurrently(
            spark,
            lambda: deduplicate_vocabulary(
                read_table(spark, data_dir, "poi_vocabulary"), "poi"
            ),
            lambda: load_stored_vectors(spark, data_dir, ["amount_std"]).first(),
        )
        return cls(poi_vocabulary, amount_std_row.weights[0])

    def encode(self, impressions: DataFrame) -> DataFrame:
        """Fill missing categorical values, add ``poi_id`` and scale ``amount``."""
        indexed = index_values(with_wide_defaults(impressions), self.places)
        return indexed.withColumn("amount", scaled("amount", self.amount_std))


def _tensors_by_table() -> dict[tuple[str, str], dict[str, Column]]:
    """Map each ``(table, id_column)`` pair to its tensor columns. All other tensors are in ``slot_vectors``."""
    vector_columns = ("din_vector", "hist_vector", "neg_vector")
    return {
        ("poi_vocabulary", "poi_id"): {WIDE_DEEP.embedded[0].tensor: col("embedding")},
        ("cate_vectors", "cate_id"): {
            f"cate_vectors.{name}": col(name) for name in vector_columns
        },
        ("goods_vectors", "goods_id"): {
            **{f"goods_vectors.{name}": col(name) for name in vector_columns},
            "item_bias": array("bias"),
        },
        ("feature_vectors", "feature_id"): {
            "features": concat(array("fm_weight"), "fm_vector"),
            "side_features": col("side_vector"),
        },
    }
