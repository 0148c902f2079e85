"""Tests for weight-independent scoring invariants and model persistence."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import concat, lit, reverse

from clickloom.models import Model
from clickloom.operators.lookup import BROADCAST_SETTING
from clickloom.queries import rides
from clickloom.queries.stored import load_stored_model
from clickloom.sources.tables import read_table
from tests.helpers import assert_same_rows, get_executed_plan


@pytest.fixture
def samples(spark, awkward_tables):
    return read_table(spark, awkward_tables, "encoded_samples")


@pytest.mark.parametrize(
    "architecture", [rides.DIN, rides.WIDE_DIN], ids=["softmax", "gated"]
)
def test_scores_are_invariant_to_history_padding_and_order(
    architecture, spark, tiny_tables, samples
):
    model = load_stored_model(spark, tiny_tables, architecture)
    modified_df = samples.withColumns(
        {name: concat(lit([0, 0, 0]), reverse(name)) for name in rides.HISTORIES}
    )
    assert_same_rows(
        model.transform(modified_df, ["sample_id"]),
        model.transform(samples, ["sample_id"]),
    )


def test_scores_are_independent_of_other_samples_in_batch(
    spark, tiny_tables, samples, setting
):
    scores_df = load_stored_model(spark, tiny_tables, rides.WIDE_DIN).transform(
        samples, ["sample_id"]
    )
    batched_scores = scores_df.collect()
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert_same_rows(scores_df.select("*"), batched_scores, tolerance=1e-12)


def test_small_tensors_are_broadcast_while_large_ones_are_joined(
    spark, tiny_tables, samples, setting
):
    broadcast_model = load_stored_model(spark, tiny_tables, rides.WIDE_DIN)
    expected_df = broadcast_model.transform(samples, ["sample_id"])
    sizes = broadcast_model.weights.vectors.sizes
    assert "Join" not in get_executed_plan(expected_df)

    setting(BROADCAST_SETTING, sum(sizes.values()) - 1)
    setting("spark.sql.maxMetadataStringLength", 1000)
    actual_df = load_stored_model(spark, tiny_tables, rides.WIDE_DIN).transform(
        samples, ["sample_id"]
    )
    largest = max(sizes, key=lambda name: (sizes[name], name))
    assert f"= {largest})" in get_executed_plan(
        actual_df
    ) and "BroadcastHashJoin" in get_executed_plan(actual_df)
    assert "SortMergeJoin" not in get_executed_plan(actual_df)
    assert_same_rows(actual_df, expected_df)


def test_epoch_exports_do_not_overwrite_each_other(
    spark, tiny_tables, samples, tmp_path
):
    models = [
        load_stored_model(spark, tiny_tables, architecture)
        for architecture in (rides.WIDE_DIN, rides.WIDE_DIN.without_attention())
    ]
    export_dirs = [
        model.export(str(tmp_path), epoch_no)
        for epoch_no, model in enumerate(models, 1)
    ]
    for model, export_dir in zip(models, export_dirs):
        loaded = Model.load(spark, export_dir)
        assert loaded.architecture == model.architecture
        assert_same_rows(
            loaded.transform(samples, ["sample_id"]),
            model.transform(samples, ["sample_id"]),
            tolerance=0,
        )


def test_loading_partially_written_model_fails(spark, tiny_tables, tmp_path):
    load_stored_model(
        spark, tiny_tables, rides.DEEPFM
    ).weights.to_table().write.parquet(f"{tmp_path}/weights-only")
    with pytest.raises(FileNotFoundError):
        Model.load(spark, f"{tmp_path}/weights-only")
