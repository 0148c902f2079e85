"""Feature preprocessing state, fitted on the training data and reused for testing and serving."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.operators.buckets import Edges
from clickloom.operators.dictionary import FeatureDictionary
from clickloom.operators.statistics import Statistic
from clickloom.runtime import create_small_dataframe
from clickloom.settings import from_jsonable, to_jsonable
from clickloom.sources.bundle import load_bundle, save_bundle

if TYPE_CHECKING:
    from clickloom.plans.encoders import Encoder

_ARTIFACT_SCHEMA = "artifact string, field string, entry_no bigint, text_value string, number_value double"


@dataclass(frozen=True)
class FeatureState:
    """The feature dictionary (vocabularies and field order) and the fitted statistics of each continuous field.

    ``fitted_by`` is the encoder that produced this state, if any.
    """

    dictionary: FeatureDictionary
    means: Statistic = field(default_factory=dict)
    deviations: Statistic = field(default_factory=dict)
    edges: Edges = field(default_factory=dict)
    fitted_by: Encoder | None = None

    @classmethod
    def of_numbers(
        cls, spark: SparkSession, **statistics: Statistic | Edges
    ) -> FeatureState:
        """Create a state with the given statistics and an empty feature dictionary."""
        return cls(FeatureDictionary.empty(spark), **statistics)

    def save(self, folder: str) -> None:
        """Save the state as a bundle, overwriting ``folder``."""
        settings = dict(
            fields=self.dictionary.fields,
            means=self.means,
            deviations=self.deviations,
            edges=self.edges,
        )
        save_bundle(
            folder,
            self.dictionary.entries,
            to_jsonable(settings | {"fitted_by": self.fitted_by}),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureState:
        """Load saved state without reading any samples. Raise FileNotFoundError if it is missing or incomplete."""
        entries_df, raw_settings = load_bundle(spark, folder)
        settings = from_jsonable(raw_settings)
        return cls(FeatureDictionary(settings.pop("fields"), entries_df), **settings)

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` the same way as the training data, using the encoder that fitted this state."""
        if self.fitted_by is None:
            raise ValueError("this state was not fitted by an encoder")
        return self.fitted_by.encode(df, self)

    def artifacts(self) -> DataFrame:
        """Return all fitted artifacts as one DataFrame, for inspection or export to a serving system."""
        rows = [("mean", name, 0, None, value) for name, value in self.means.items()]
        rows += [
            ("std", name, 0, None, value) for name, value in self.deviations.items()
        ]
        rows += [
            ("edge", name, i, None, edge)
            for name, edges in self.edges.items()
            for i, edge in enumerate(edges)
        ]
        rows += [
            ("field_order", entry.name, i, None, None)
            for i, entry in enumerate(self.dictionary.fields)
        ]
        entries_df = self.dictionary.entries
        vocabulary_df = entries_df.where(col("field_value").isNotNull()).select(
            lit("vocabulary").alias("artifact"),
            "field",
            "entry_no",
            col("field_value").alias("text_value"),
        )
        return create_small_dataframe(
            entries_df.sparkSession, rows, _ARTIFACT_SCHEMA
        ).unionByName(vocabulary_df, allowMissingColumns=True)
