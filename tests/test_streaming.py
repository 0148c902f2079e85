"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from clickloom.functions.missing import fill_missing_numeric
from clickloom.operators.metrics import binary_report
from clickloom.operators.statistics import label_counts
from clickloom.plans.encoders import ScaledIndexEncoder
from clickloom.queries import rides, scoring
from clickloom.queries.stored import load_stored_model
from clickloom.runtime import get_shared_folder
from clickloom.sources.tables import read_table, stream_parquet, stream_table
from clickloom.spec import FeatureSpec
from clickloom.streaming import jobs
from clickloom.streaming.sinks import (
    append_batches,
    batch_partition_path,
    write_latest_snapshot,
    read_sink_table,
)
from tests.helpers import assert_same_rows


@pytest.fixture
def in_two_runs(spark, tiny_tables, tmp_path):
    """Return a runner that streams a table as three files, oldest rows last, restarting before the third file."""

    def run_with_restart(name: str, start_query):
        arrow_table = pq.read_table(f"{tiny_tables}/{name}.parquet")
        landing_dir = tmp_path / f"{name}.parquet"
        chunk_size = len(arrow_table) // 3 + 1
        landing_dir.mkdir()
        for parts in ([2, 1], [0]):
            for part in parts:
                pq.write_table(
                    arrow_table.slice(part * chunk_size, chunk_size),
                    landing_dir / f"{part}.parquet",
                )
            start_query(
                stream_table(spark, str(tmp_path), name, files_per_batch=1),
                f"{tmp_path}/out",
            ).awaitTermination()
        return read_sink_table(spark, f"{tmp_path}/out")

    return run_with_restart


def test_label_counts_match_batch(spark, tiny_tables, in_two_runs):
    result_df = in_two_runs(
        "impressions",
        lambda stream_df, output_dir: jobs.count_labels(stream_df, ["dt"], output_dir),
    )
    assert_same_rows(
        result_df, label_counts(read_table(spark, tiny_tables, "impressions"), ["dt"])
    )


def test_evaluation_matches_batch(spark, tiny_tables, in_two_runs):
    result_df = in_two_runs(
        "score_log",
        lambda stream_df, output_dir: jobs.evaluate(
            stream_df, ["run_name"], output_dir
        ),
    )
    assert_same_rows(
        result_df,
        binary_report(read_table(spark, tiny_tables, "score_log"), ["run_name"]),
    )


def test_encoding_matches_batch(spark, tiny_tables, tmp_path, in_two_runs):
    encoder = ScaledIndexEncoder(
        FeatureSpec(continuous=("amount",), categorical=("poi",))
    )
    state = encoder.fit_and_save(
        rides.read_training_impressions(spark, tiny_tables), f"{tmp_path}/state"
    )
    columns = ["trace_id", "feature_index", "feature_value", "label"]

    def start_query(stream_df, output_dir):
        return jobs.encode_samples(stream_df, f"{tmp_path}/state", columns, output_dir)

    expected_df = encoder.encode(
        fill_missing_numeric(read_table(spark, tiny_tables, "impressions")), state
    ).select(columns)
    assert_same_rows(in_two_runs("impressions", start_query), expected_df)


def test_prediction_matches_batch(spark, tiny_tables, tmp_path, in_two_runs):
    load_stored_model(spark, tiny_tables, rides.WIDE_DIN).save(f"{tmp_path}/model")

    def start_query(stream_df, output_dir):
        return jobs.predict_records(
            stream_df, rides.WIDE_DIN_SERVING_RECORD, f"{tmp_path}/model", output_dir
        )

    assert_same_rows(
        in_two_runs("record_files", start_query),
        scoring.batch_predict(spark, tiny_tables),
    )
    assert not spark.read.parquet(f"{tmp_path}/out/quarantine").isEmpty()


def test_replaying_uncommitted_batch_does_not_duplicate_rows(
    spark, tiny_tables, tmp_path
):
    def write_then_fail(batch_df, batch_id):
        batch_df.write.parquet(batch_partition_path(f"{tmp_path}/table", batch_id))
        raise OSError("made-up stop before the commit")

    stream_df = stream_table(spark, tiny_tables, "impressions").select("trace_id")
    with pytest.raises(StreamingQueryException):
        append_batches(stream_df, str(tmp_path), write_then_fail).awaitTermination()
    jobs.score_samples(
        stream_df, lambda batch_df: batch_df, str(tmp_path)
    ).awaitTermination()
    expected_df = read_table(spark, tiny_tables, "impressions").select("trace_id")
    assert_same_rows(read_sink_table(spark, str(tmp_path)), expected_df)


def test_failed_batch_leaves_current_snapshot_readable(spark, tmp_path):
    def run_query(transform=None):
        counts_df = stream_parquet(spark, f"{tmp_path}/landing").groupBy("id").count()
        write_latest_snapshot(
            counts_df, f"{tmp_path}/out", transform
        ).awaitTermination()
        return read_sink_table(spark, f"{tmp_path}/out")

    spark.range(2).write.parquet(f"{tmp_path}/landing")
    run_query()
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/landing")
    with pytest.raises(StreamingQueryException):
        run_query(
            lambda counts_df: counts_df.withColumn(
                "count", raise_error("made-up failure").cast("long")
            )
        )
    assert_same_rows(read_sink_table(spark, f"{tmp_path}/out"), [(0, 1), (1, 1)])
    assert_same_rows(run_query(), [(0, 2), (1, 1)])
