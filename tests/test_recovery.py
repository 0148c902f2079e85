"""Tests for recovery from executor loss and cleanup of intermediate files at the end of a run."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from clickloom.queries import evaluation, features, files, scoring
from clickloom.runtime import run_concurrently, scratch_space, store, new_work_folder
from tests.helpers import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by discarding its shuffle output and cached blocks."""
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark._jsc.sc().env().executorId()
    )
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def get_input_dir(df: DataFrame) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


@pytest.mark.parametrize(
    "job",
    [
        features.epoch_batches,
        features.quantile_splits_exact,
        features.vocab_table_index,
        files.tfrecord_read_din,
        scoring.score_din,
        evaluation.auc_exact,
    ],
)
def test_result_is_unchanged_after_executor_loss(
    job, spark, awkward_tables, large_tables, setting
):
    large_tables()
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = job(spark, awkward_tables)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)


def test_scratch_space_cleans_up_only_its_own_intermediate_files(spark):
    existing_df = store(spark.range(3), "earlier")
    output_dir = new_work_folder(spark, "output")
    with pytest.raises(KeyError), scratch_space(spark):
        scratch_dfs = [
            store(existing_df, "own"),
            *run_concurrently(spark, lambda: store(existing_df, "from-a-thread")),
        ]
        scratch_dirs = [get_input_dir(df) for df in scratch_dfs]
        assert all(path.exists() for path in scratch_dirs)
        scratch_dfs[0].write.parquet(output_dir)
        raise KeyError("made-up failure")
    assert not any(path.exists() for path in scratch_dirs)
    assert_same_rows(spark.read.parquet(output_dir), existing_df)
