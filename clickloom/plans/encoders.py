"""Encoders transform raw samples into model-specific inputs, using only state fitted on the training data."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, lit, struct

from clickloom.functions.missing import fill_missing_numeric, fill_missing_text
from clickloom.operators.buckets import replace_with_bucket_index, with_fitted_buckets
from clickloom.operators.dictionary import CONTINUOUS, FeatureDictionary
from clickloom.operators.encoding import (
    hash_crosses,
    hash_features,
    pad_and_mark,
    pad_histories,
)
from clickloom.operators.quarantine import PROBLEM_COLUMN, ValidationResult
from clickloom.operators.splits import (
    equal_width_splits,
    exact_quantile_splits,
    inner_edges,
    quantile_splits,
)
from clickloom.operators.statistics import fit_stddevs, scale, scaled
from clickloom.runtime import run_concurrently
from clickloom.settings import storable, to_jsonable
from clickloom.sources.state import FeatureState
from clickloom.spec import FeatureSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Encoder(ABC):
    """Base encoder holding only configuration. Fitted values live in a :class:`FeatureState` saved alongside it."""

    spec: FeatureSpec

    @abstractmethod
    def fit(self, train_df: DataFrame) -> FeatureState:
        """Fit the feature state on the training data."""

    @abstractmethod
    def encode(self, df: DataFrame, state: FeatureState) -> DataFrame:
        """Add or replace the model's input columns, leaving other columns unchanged."""

    def fit_and_save(self, train_df: DataFrame, path: str) -> FeatureState:
        """Fit the state, overwrite ``path`` with it, and return the reloaded state as later runs will see it."""
        replace(self.fit(train_df), fitted_by=self).save(path)
        return FeatureState.load(train_df.sparkSession, path)

    def load_state(self, spark: SparkSession, path: str) -> FeatureState:
        """Load the state saved by :meth:`fit_and_save`. Raise if it is missing or was fitted by another encoder."""
        state = FeatureState.load(spark, path)
        if to_jsonable(state.fitted_by) != to_jsonable(self):
            raise ValueError(
                f"the state in {path} was fitted by {state.fitted_by}, not by {self}"
            )
        return state

    def quarantine(self, df: DataFrame, path: str) -> None:
        """Write the rows that :meth:`encode` rejects to ``path``. A no-op by default, as most encoders reject none."""

    def _fit_ids_and_deviations(
        self,
        train_df: DataFrame,
        sparse_fields: Sequence[str],
        continuous_fields: Sequence[str] = (),
    ) -> FeatureState:
        dictionary, stddevs = run_concurrently(
            train_df.sparkSession,
            lambda: FeatureDictionary.fit(train_df, sparse_fields, continuous_fields),
            lambda: fit_stddevs(train_df, self.spec.continuous),
        )
        return FeatureState(dictionary, deviations=stddevs)


@storable
@dataclass(frozen=True)
class WideDeepEncoder(Encoder):
    """Scale continuous features, fill missing categoricals, and add ``<field>_id`` for each ``embedded`` field."""

    embedded: tuple[str, ...] = ()

    def fit(self, train_df: DataFrame) -> FeatureState:
        return self._fit_ids_and_deviations(
            fill_missing_text(train_df, self.embedded), self.embedded
        )

    def encode(self, df: DataFrame, state: FeatureState) -> DataFrame:
        filled_df = fill_missing_numeric(
            fill_missing_text(df, self.spec.categorical),
            [*self.spec.categorical, *self.spec.continuous],
        )
        return state.dictionary.with_value_ids(scale(filled_df, state.deviations))


@storable
@dataclass(frozen=True)
class ScaledIndexEncoder(Encoder):
    """Encode features as ``feature_index`` and ``feature_value``.

    Each categorical value gets its own id. Each continuous field gets a single id and a scaled value.
    """

    def fit(self, train_df: DataFrame) -> FeatureState:
        return self._fit_ids_and_deviations(
            train_df, self.spec.categorical, self.spec.continuous
        )

    def encode(self, df: DataFrame, state: FeatureState) -> DataFrame:
        values = [
            (
                scaled(field.name, state.deviations[field.name])
                if field.kind == CONTINUOUS
                else lit(1.0)
            )
            for field in state.dictionary.fields
        ]
        return state.dictionary.with_feature_index(df).withColumn(
            "feature_value", array(*values)
        )


@storable
@dataclass(frozen=True)
class BucketedIndexEncoder(Encoder):
    """Encode all fields as sparse features in ``feature_index`` and ``feature_value``.

    Continuous fields are discretized into equal-width buckets.
    """

    def fit(self, train_df: DataFrame) -> FeatureState:
        edges = (
            inner_edges(equal_width_splits(train_df, self.spec.continuous))
            if self.spec.continuous
            else {}
        )
        dropped_fields = [name for name in self.spec.continuous if name not in edges]
        if dropped_fields:
            log.warning(
                "dropped the fields %s, which never vary on the training days",
                dropped_fields,
            )
        # Each field reserves one id per edge, including the two outer edges, i.e. its bucket count plus one.
        bucket_id_counts = {
            f"bucket_{name}": len(edges[name]) + 2
            for name in self.spec.continuous
            if name in edges
        }
        return FeatureState(
            FeatureDictionary.fit(
                train_df, self.spec.categorical, bucketed=bucket_id_counts
            ),
            edges=edges,
        )

    def encode(self, df: DataFrame, state: FeatureState) -> DataFrame:
        bucketed_df = with_fitted_buckets(df, state.edges)
        indexed_df = state.dictionary.with_feature_index(bucketed_df).select(
            *df.columns, "feature_index"
        )
        return indexed_df.withColumn(
            "feature_value", array_repeat(lit(1.0), len(state.dictionary.fields))
        )


@dataclass(frozen=True)
class HistoryEncoder(Encoder):
    """Base encoder that pads histories and rejects rows where any retained token is not a valid id."""

    def encode(self, df: DataFrame, state: FeatureState) -> DataFrame:
        filled_df = fill_missing_numeric(df, self.spec.features)
        return self._encode_padded(
            pad_histories(
                filled_df, self.spec.histories, self.spec.history_length
            ).rows,
            state,
        )

    def quarantine(self, df: DataFrame, path: str) -> None:
        pad_histories(df, self.spec.histories, self.spec.history_length).quarantine(
            path
        )

    def encode_checked(self, df: DataFrame, state: FeatureState) -> ValidationResult:
        """Return the :meth:`encode` output and the :meth:`quarantine` rejects, materialized in a single pass."""
        filled_df = fill_missing_numeric(
            df.withColumn("_raw", struct("*")), self.spec.features
        )
        encoded_df = self._encode_padded(
            pad_and_mark(filled_df, self.spec.histories, self.spec.history_length),
            state,
        )
        result = ValidationResult.split_stored(encoded_df, place=(), evidence="_raw")
        return replace(result, rejects=result.rejects.select("_raw.*", PROBLEM_COLUMN))

    @abstractmethod
    def _encode_padded(self, padded_df: DataFrame, state: FeatureState) -> DataFrame:
        """Finish encoding after missing values have been filled and histories padded."""


@storable
@dataclass(frozen=True)
class InterestEncoder(HistoryEncoder):
    """Encode the wide interest network's all-integer input: quantile buckets, hashed ids and padded histories.

    A ``relative_error`` of 0 computes exact bucket edges. This requires shuffling the distinct values, but makes the
    edges independent of how rows are partitioned across files.
    """

    buckets: int = 20
    relative_error: float = 0.01

    def fit(self, train_df: DataFrame) -> FeatureState:
        fields = self.spec.continuous
        edges = inner_edges(self._splits(train_df)) if fields else {}
        return FeatureState.of_numbers(
            train_df.sparkSession, edges={name: edges.get(name, ()) for name in fields}
        )

    def _splits(self, train_df: DataFrame) -> DataFrame:
        if self.relative_error == 0:
            return exact_quantile_splits(train_df, self.spec.continuous, self.buckets)
        return quantile_splits(
            train_df, self.spec.continuous, self.buckets, self.relative_error
        )

    def _encode_padded(self, padded_df: DataFrame, state: FeatureState) -> DataFrame:
        bucketed_df = replace_with_bucket_index(padded_df, state.edges)
        return hash_crosses(
            hash_features(bucketed_df, self.spec.hashed), self.spec.crosses
        )

    @property
    def output_columns(self) -> list[str]:
        spec = self.spec
        hash_cols = [
            *(f"hash_{name}" for name in spec.hashed),
            *(cross.name for cross in spec.crosses),
        ]
        length_cols = [f"{name}_len" for name in spec.histories]
        return [
            *spec.continuous,
            *hash_cols,
            *spec.categorical,
            *spec.candidates,
            *spec.histories,
            *length_cols,
        ]


@storable
@dataclass(frozen=True)
class SoftmaxInterestEncoder(HistoryEncoder):
    """Encode the softmax interest network's input: indexed categoricals, scaled numerics and padded histories."""

    side_columns: ClassVar[tuple[str, str, str]] = (
        "deep_feat_index",
        "deep_feat_value",
        "continuous_feature_value",
    )

    def fit(self, train_df: DataFrame) -> FeatureState:
        return self._fit_ids_and_deviations(train_df, self.spec.categorical)

    def _encode_padded(self, padded_df: DataFrame, state: FeatureState) -> DataFrame:
        scaled_cols = [
            scaled(name, stddev) for name, stddev in state.deviations.items()
        ]
        return state.dictionary.with_feature_index(
            padded_df, "deep_feat_index"
        ).withColumns(
            {
                "deep_feat_value": array_repeat(lit(1.0), len(state.dictionary.fields)),
                "continuous_feature_value": array(*scaled_cols).cast("array<double>"),
                "hist_len": col(f"{self.spec.histories[0]}_len"),
            }
        )

    @property
    def output_columns(self) -> list[str]:
        return [
            *self.side_columns,
            *self.spec.candidates,
            *self.spec.histories,
            "hist_len",
        ]
