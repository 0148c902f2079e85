"""A model that pairs an architecture with its weights, and supports scoring, saving and loading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.architecture import Architecture
from clickloom.models.routing import EmbeddingTables
from clickloom.models.scoring import predict
from clickloom.models.weights import Weights
from clickloom.settings import from_jsonable, to_jsonable
from clickloom.sources.bundle import load_bundle, save_bundle


@dataclass(frozen=True)
class Model:
    """A model, persisted as a Parquet table of weights and a JSON file of architecture and layer settings."""

    architecture: Architecture
    weights: Weights

    def transform(
        self,
        samples: DataFrame,
        keep_columns: Sequence[str] | None = None,
        output_column: str = "probability",
    ) -> DataFrame:
        """Return ``keep_columns`` (all by default) and each sample's click probability. No label is required."""
        columns = samples.columns if keep_columns is None else keep_columns
        return predict(
            samples, columns, self.weights, {output_column: self.architecture}
        )

    def with_id_tables(self, embeddings: EmbeddingTables) -> Model:
        return replace(self, weights=replace(self.weights, vectors=embeddings))

    def describe(self) -> dict[str, Any]:
        """Return the architecture and layer settings as a JSON-serializable dict."""
        return to_jsonable(
            {"architecture": self.architecture, "networks": dict(self.weights.networks)}
        )

    def save(self, path: str) -> None:
        """Save the model to ``path`` in the format read by :meth:`load`, overwriting existing contents."""
        save_bundle(path, self.weights.to_table(), self.describe())

    def export(self, model_dir: str, epoch_no: int) -> str:
        """Save the model to a per-epoch subdirectory and return its path. Other epochs are left unchanged."""
        path = get_epoch_path(model_dir, epoch_no)
        self.save(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a saved model. Raises FileNotFoundError if it is missing or only partially written."""
        return cls.from_bundle(*load_bundle(spark, path))

    @classmethod
    def from_bundle(cls, table: DataFrame, settings: dict[str, Any]) -> Model:
        architecture = from_jsonable(settings["architecture"])
        networks = from_jsonable(settings["networks"])
        return cls(
            architecture,
            Weights.from_table(
                networks, table, [spec.name for spec in architecture.tables()]
            ),
        )


def get_epoch_path(model_dir: str, epoch_no: int) -> str:
    """Return the directory that :meth:`Model.export` writes to for the given epoch."""
    return f"{model_dir}/epoch-{epoch_no:04d}"
