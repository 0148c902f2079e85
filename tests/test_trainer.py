"""Tests for trainer internals, using samples labeled by a feature interaction that a linear model cannot learn."""

from __future__ import annotations

import logging
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    when,
    xxhash64,
)
from clickloom.operators.metrics import auc_exact, auc_roc, auc_weighted
from clickloom.queries import rides
from clickloom.training import trainer
from clickloom.training.mixing import merge_rows, stage_samples
from clickloom.training.optimizers import Adam
from clickloom.training.options import TrainingOptions, Watch
from clickloom.training.progress import Layout, Progress
from tests.helpers import assert_same_rows

OPTIONS = TrainingOptions(Adam(rate=0.05), epochs=2, dropout=0.1, batch_size=25)
SLICED_OPTIONS = replace(OPTIONS, shard_rows=200, rounds=2, merges_per_snapshot=2)


def generate_samples(spark, start: int, end: int, num_partitions: int = 2):
    feature_a = pmod(F.hash("id"), lit(10))
    feature_b = pmod(xxhash64("id"), lit(10))
    return spark.range(start, end, numPartitions=num_partitions).select(
        "id",
        array(feature_a, feature_b + 10).alias("feature_index"),
        lit([1.0, 1.0]).alias("feature_value"),
        when(col("id") % 50 > 0, (feature_a + feature_b) % 2).alias("label"),
    )


@pytest.fixture(scope="module")
def train(spark):
    return generate_samples(spark, 0, 1200)


@pytest.fixture(scope="module")
def test(spark):
    return generate_samples(spark, 5000, 5400)


def collect_weights(fit_result: trainer.FitResult) -> list:
    return fit_result.model.weights.to_table().collect()


def test_duplicate_samples_get_distinct_random_draws(spark):
    duplicates_df = spark.range(150_000).select(
        lit(1.0).alias("x"), lit(1).alias("label")
    )
    staged_df = stage_samples(duplicates_df, [col("x")], (), OPTIONS).rows
    assert staged_df.agg(count("*"), count_distinct("draw")).first() == (
        150_000,
        150_000,
    )


@pytest.mark.parametrize("batch_rows", [1, 100])
def test_merge_rows_averages_shards_and_applies_momentum(table, setting, batch_rows):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    # The moments column holds the optimizer state, the velocity and the shard's weight delta.
    rows = [
        ("t", 1, [1.0], [4.0, 1.0, 1.0]),
        ("t", 1, [2.0], [6.0, 1.0, 2.0]),
        ("t", 2, [7.0], [3.0, 9.0, 1.0]),
    ]
    rows.append(("u", 2, [7.0], [3.0, 9.0, 1.0]))
    updates_df = table(
        "tensor string, row_id bigint, weights array<float>, moments array<float>",
        *rows,
    )
    expected = [
        ("t", 1, [1.5 + 0.5 * 2.0], [5.0, 2.0]),
        ("t", 2, [7.0], [3.0, 1.0]),
        ("u", 2, [7.0], [3.0, 1.0]),
    ]
    assert_same_rows(merge_rows(updates_df, 0.9), expected)


@pytest.mark.parametrize("sample_count", [1, 10**4, 10**7, 10**11])
def test_layout_bounds_shard_size_and_preserves_step_count_at_any_scale(sample_count):
    options = TrainingOptions()
    layout = Layout.choose(sample_count, options)
    assert sample_count / (layout.slices * layout.shards) <= options.shard_rows
    assert (
        layout.slices * layout.steps
        >= 0.9 * min(sample_count, options.rounds * options.shard_rows) / 1024
    )


@pytest.mark.parametrize("recipe", rides.RECIPES.values(), ids=rides.RECIPES)
def test_ride_jobs_run_thousands_of_sequential_steps_on_large_inputs(recipe):
    layout = Layout.choose(10**9, recipe.options)
    assert layout.slices * layout.steps > 8000 and layout.shards > 1000


@pytest.mark.parametrize(
    "options", [rides.WIDE_DEEP_OPTIONS, rides.WIDE_DIN_OPTIONS, rides.DEEPFM_OPTIONS]
)
def test_jobs_stop_early_when_metric_degrades_but_not_while_it_improves(options):
    def count_epochs(gain: float) -> int:
        early_stopping = options.watch
        progress = Progress(Layout(100, 1, 1, 2))
        while not progress.is_finished(options):
            metric_value = 0.5 + progress.epoch_no * (
                gain if early_stopping.maximize else -gain
            )
            progress = progress.after_slice(1.0).after_epoch(
                {early_stopping.metric: metric_value}, early_stopping
            )
        return len(progress.history)

    assert count_epochs(-0.01) < options.epochs == count_epochs(1e-6)


@pytest.mark.parametrize(
    ("watch", "values", "last", "best"),
    [
        (Watch("m", maximize=True), [0.6, 0.7, 0.7, 0.6, 0.9], 4, 2),
        (Watch("m", maximize=True), [None, 0.5, None, None, 0.9], 4, 2),
        (Watch("m", maximize=True, min_gain=0.01), [0.6, 0.601, 0.602, 0.9, 1.0], 3, 3),
        (Watch("m", patience=None), [0.5, 0.4, 0.6, 0.7, 0.8], 5, 2),
    ],
)
def test_early_stopping_determines_last_and_best_epoch(watch, values, last, best):
    options = TrainingOptions(epochs=5, watch=watch)
    progress = Progress(Layout(100, 1, 2, 32))
    while not progress.is_finished(options):
        progress = progress.after_slice(1.0).after_epoch(
            {"m": values[len(progress.history)]}, watch
        )
    assert (len(progress.history), progress.best_epoch_no) == (last, best)


@pytest.mark.parametrize(
    "wrong", [{"loss": "hinge"}, {"dropout": 1.0}, {"batch_size": 0}]
)
def test_rejects_invalid_options(wrong):
    with pytest.raises(ValueError):
        TrainingOptions(**wrong)
