"""Tests of TFRecord jobs against a record-by-record reference reader. All corrupt files built here are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, current_date, raise_error, when
from clickloom.queries import files, rides, scoring, streams
from clickloom.queries.stored import load_stored_model
from clickloom.sources import tfrecord
from clickloom.sources.tfrecord import Feature
from tests.helpers import assert_same_rows
from tests.plain_records import frame_records, parse, iter_payloads

ID_FEATURES = [Feature("id", "int")]


@pytest.fixture(scope="module")
def shards(tables) -> dict[str, tuple[bytes, list[bytes]]]:
    rows = pq.read_table(f"{tables}/record_files.parquet").to_pylist()
    data_files = [row for row in rows if "_SUCCESS" not in row["file_path"]]
    return {
        row["file_path"]: (row["file_bytes"], list(iter_payloads(row["file_bytes"])))
        for row in data_files
    }


def parse_valid_records(shards, prefix: str, features) -> list[tuple]:
    return [
        (path, record_no, *row)
        for path, (_, payloads) in shards.items()
        for record_no, payload in enumerate(payloads, 1)
        if path.startswith(prefix) and (row := parse(payload, features))
    ]


def read_stored_ids(directory: Path) -> list[int]:
    return sorted(
        parse(payload, ID_FEATURES)[0]
        for file in directory.glob("[!._]*")
        for payload in iter_payloads(file.read_bytes())
    )


def test_counts_records_and_flags_corrupt_files(spark, tables, shards):
    expected = [
        (path, len(payloads), frame_records(*payloads) == content)
        for path, (content, payloads) in shards.items()
    ]
    assert not all(is_intact for _, _, is_intact in expected)
    assert_same_rows(files.tfrecord_count(spark, tables), expected)


def test_reads_raw_records_and_reports_corruption(spark, tables, shards):
    records_df = files.tfrecord_read_raw(spark, tables)
    expected_valid = [
        (path, i, payload)
        for path, (_, payloads) in shards.items()
        for i, payload in enumerate(payloads, 1)
    ]
    expected_corrupt = [
        (path, len(payloads) + 1, None)
        for path, (content, payloads) in shards.items()
        if frame_records(*payloads) != content
    ]
    assert_same_rows(
        records_df.where("problem IS NULL").drop("problem"), expected_valid
    )
    assert_same_rows(
        records_df.where("problem IS NOT NULL").drop("problem"), expected_corrupt
    )


def test_reads_din_records(spark, tables, shards):
    assert_same_rows(
        files.tfrecord_read_din(spark, tables),
        parse_valid_records(shards, "din/", rides.WIDE_DIN_RECORD),
    )


def test_serialized_example_scores_match_file_scores(spark, tiny_tables):
    assert_same_rows(
        scoring.score_serialized(spark, tiny_tables),
        scoring.batch_predict(spark, tiny_tables),
    )


def test_reads_deepfm_records(spark, tables, shards):
    records_df = files.tfrecord_read_deepfm(spark, tables)
    assert dict(records_df.dtypes)["feature_index"] == "array<bigint>"
    assert_same_rows(
        records_df,
        parse_valid_records(shards, "deepfm/", rides.DEEPFM_RECORD),
        tolerance=0,
    )


@pytest.mark.parametrize("job", [scoring.batch_predict, streams.stream_predict_records])
def test_prediction_scores_all_records_with_required_features(
    job, spark, tables, shards, table
):
    features = rides.WIDE_DIN_SERVING_RECORD
    feature_schema = ", ".join(
        f"{f.name} {'array<bigint>' if f.length else 'bigint'}" for f in features
    )
    samples_df = table(
        f"file_path string, record_no bigint, {feature_schema}",
        *parse_valid_records(shards, "din/", features),
    )
    expected_df = load_stored_model(spark, tables, rides.WIDE_DIN).transform(
        samples_df, ["file_path", "record_no"]
    )
    assert_same_rows(job(spark, tables), expected_df.collect())


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_export_overwrites_previous_output(session_mode, spark, tmp_path, setting):
    setting("spark.sql.sources.partitionOverwriteMode", session_mode)
    tfrecord.write_examples(spark.range(100, 200), str(tmp_path), shards=7)
    tfrecord.write_examples(spark.range(50), str(tmp_path), shards=3)
    visible_files = sorted(file.name for file in tmp_path.glob("[!.]*"))
    assert visible_files == [
        "_SUCCESS",
        "part-00000.tfrecord",
        "part-00001.tfrecord",
        "part-00002.tfrecord",
    ]
    assert read_stored_ids(tmp_path) == list(range(50))


def test_failed_export_leaves_no_success_marker(spark, tmp_path):
    tfrecord.write_examples(spark.range(5), str(tmp_path), shards=1)
    failing_df = spark.range(40, numPartitions=4).select(
        when(col("id") < 39, 1).otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        tfrecord.write_examples(failing_df.toDF("id"), str(tmp_path), shards=None)
    assert not (tmp_path / "_SUCCESS").exists()


def test_retried_task_writes_each_row_exactly_once(spark, tmp_path, setting):
    def fail_during_first_attempt(batches):
        for batch_no, batch in enumerate(batches):
            if batch_no == 5 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    flaky_df = spark.range(200, numPartitions=2).mapInArrow(
        fail_during_first_attempt, "id bigint"
    )
    tfrecord.write_examples(flaky_df, str(tmp_path), shards=None)
    assert read_stored_ids(tmp_path) == list(range(200))
    assert not (tmp_path / "_temporary").exists()


def test_export_rejects_unsupported_column_type(spark, tmp_path):
    with pytest.raises(TypeError, match="cannot hold"):
        tfrecord.write_examples(
            spark.range(1).select(current_date().alias("day")), str(tmp_path)
        )
