"""Streaming encoding, scoring and monitoring jobs. Each job resumes from the checkpoint in its output folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.missing import fill_missing_numeric
from clickloom.models.model import Model
from clickloom.operators.metrics import summarize_metrics, aggregate_score_bins
from clickloom.operators.statistics import label_counts
from clickloom.plans.predict import Predictor, predict_shards
from clickloom.sources.state import FeatureState
from clickloom.sources.tfrecord import Feature
from clickloom.streaming.sinks import (
    append_batches,
    batch_partition_path,
    write_latest_snapshot,
)


def encode_samples(
    samples: DataFrame,
    state_folder: str,
    columns: Sequence[str],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Encode samples and append ``columns``. The feature state is never refitted, to avoid training-serving skew."""
    state = FeatureState.load(samples.sparkSession, state_folder)

    def encode_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return state.encode(fill_missing_numeric(batch_df)).select(*columns)

    return append_batches(samples, folder, encode_batch, every)


def score_samples(
    samples: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a batch scoring function to each micro-batch and append the result."""
    return append_batches(
        samples, folder, lambda batch_df, batch_id: score_fn(batch_df), every
    )


def predict_rows(
    raw_df: DataFrame,
    predictor_folder: str,
    passthrough_columns: Sequence[str],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of raw rows with a saved predictor. Rows that cannot be encoded go to ``quarantine/``."""
    predictor = Predictor.load(raw_df.sparkSession, predictor_folder)

    def predict_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return predictor.transform(
            batch_df,
            passthrough_columns,
            batch_partition_path(f"{folder}/quarantine", batch_id),
        )

    return append_batches(raw_df, folder, predict_batch, every)


def predict_records(
    shards: DataFrame,
    features: Sequence[Feature],
    model_folder: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each new TFRecord shard once. Corrupt or invalid records go to ``quarantine/`` without failing the query."""
    model = Model.load(shards.sparkSession, model_folder)

    def predict_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return predict_shards(
            batch_df,
            features,
            model,
            batch_partition_path(f"{folder}/quarantine", batch_id),
        )

    return append_batches(shards, folder, predict_batch, every)


def count_labels(
    samples: DataFrame, group_by: Sequence[str], folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a running count per group and label."""
    return write_latest_snapshot(label_counts(samples, group_by), folder, every=every)


def evaluate(
    scores: DataFrame, group_by: Sequence[str], folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain binary classification metrics per group. State is a fixed-size histogram per group, not raw scores."""
    return write_latest_snapshot(
        aggregate_score_bins(scores, group_by),
        folder,
        lambda bins: summarize_metrics(bins, group_by),
        every,
    )
