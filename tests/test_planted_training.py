"""Check that every training job learns a known signal in synthetic data and tolerates edge-case rows."""

from __future__ import annotations

from dataclasses import replace

import pytest
from clickloom.queries import training
from clickloom.sources.tables import read_table
from tests.helpers import assert_same_rows, compute_roc_auc
from tests.planted import TEST_COUNT, write_synthetic_tables

pytestmark = pytest.mark.slow


@pytest.mark.parametrize(
    ("job", "odd_rows_scored", "least_area"),
    [
        (training.train_wide, 1, 0.7),
        (training.train_deep, 1, 0.6),
        (training.train_wide_deep, 1, 0.7),
        (training.train_deepfm, 1, 0.75),
        (training.train_wide_din, 1, 0.7),
        (training.train_without_attention, 1, 0.6),
        (training.train_din, 2, 0.7),
        (training.train_fm, 2, 0.75),
        (training.train_deepfm_network, 2, 0.75),
        (training.wide_deep_end_to_end, 6, 0.7),
        (training.deepfm_end_to_end, 6, 0.75),
        (training.deepfm_bucketed_end_to_end, 6, 0.75),
        (training.wide_din_end_to_end, 5, 0.7),
        (training.din_end_to_end, 5, 0.7),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_training_learns_synthetic_signal(
    job, odd_rows_scored, least_area, spark, planted_tables
):
    scores = job(spark, planted_tables).toPandas()
    assert len(scores) == TEST_COUNT + odd_rows_scored
    assert scores.probability.between(0, 1).all()
    assert compute_roc_auc(scores.label, scores.probability) >= least_area


def test_holdout_labels_do_not_leak_into_training(spark, planted_tables, tmp_path):
    flipped_dir = write_synthetic_tables(tmp_path, flip_test_labels=True)
    assert_same_rows(
        *(
            training.train_din(spark, path).drop("label")
            for path in (planted_tables, flipped_dir)
        ),
        1e-6,
    )


def test_scores_are_independent_of_input_file_count(spark, planted_tables, tmp_path):
    impressions_df = read_table(spark, planted_tables, "impressions")
    score_dfs = []
    for num_files in (1, 6):
        impressions_df.repartition(num_files).write.parquet(
            f"{tmp_path}/{num_files}/impressions.parquet"
        )
        score_dfs.append(
            training.wide_deep_end_to_end(spark, f"{tmp_path}/{num_files}")
        )
    assert_same_rows(*score_dfs, tolerance=1e-6)
