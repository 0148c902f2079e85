"""CLI tests, including that each training command can read the output of its preparation command."""

from __future__ import annotations

import json

import pytest

from clickloom.cli import main
from clickloom.streaming.sinks import read_sink_table
from tests.helpers import assert_same_rows, compute_roc_auc

DATE_RANGE_ARGS = {
    "train": "--start 20191004 --end 20191017",
    "test": "--start 20191018 --end 20191024",
}


@pytest.fixture
def run(spark, tables, tmp_path):
    def run_command(command: str) -> None:
        main(
            [
                arg.format(out=tmp_path, impressions=f"{tables}/impressions.parquet")
                for arg in command.split()
            ]
        )

    return run_command


@pytest.fixture
def train(spark, run, tmp_path, capsys):
    """Provide a function that trains for one epoch with otherwise default settings and returns the test scores."""

    def run_training(command: str, extra_args: str = ""):
        with pytest.raises(SystemExit):
            run(f"{command} --show-config")
        config = json.loads(capsys.readouterr().out)
        config["options"]["epochs"] = 1
        (tmp_path / "config.json").write_text(json.dumps(config))
        path_args = "{out}/samples --model-folder {out}/model --config {out}/config.json --output {out}/scores"
        run(f"{command} {path_args} {extra_args}")
        return spark.read.parquet(f"{tmp_path}/scores").toPandas()

    return run_training


@pytest.mark.slow
def test_prepare_and_train_wide_deep(run, train):
    for mode, date_args in DATE_RANGE_ARGS.items():
        run(
            f"prepare-wide-deep {{out}}/samples --parquet {{impressions}} --mode {mode} {date_args}"
        )
    scores = train("train-wide-deep", "--model-type wide_deep")
    assert compute_roc_auc(scores.label, scores.probability) > 0.6


@pytest.mark.slow
def test_prepare_and_train_deepfm(run, train, capsys):
    for mode, date_args in DATE_RANGE_ARGS.items():
        run(
            f"prepare-deepfm {{out}}/samples --parquet {{impressions}} --bucketed --shards 2 --mode {mode} {date_args}"
        )
    scores = train("train-deepfm")
    assert compute_roc_auc(scores.label, scores.probability) > 0.6
    run("count-tfrecords {out}/samples/test")
    assert "part-00001.tfrecord" in capsys.readouterr().out


@pytest.mark.slow
def test_prepare_train_and_predict_wide_din(spark, run, train, tmp_path):
    date_args = "--train-days 20191004 20191017 --test-days 20191018 20191024"
    run("prepare-din {out}/samples --parquet {impressions} " + date_args)
    scores = train("train-wide-din")
    run(
        "predict {out}/samples/test --model {out}/model/epoch-0001 --quarantine {out}/bad --output {out}/served"
    )
    predictions = (
        spark.read.parquet(f"{tmp_path}/served")
        .toPandas()
        .assign(file_path=lambda df: "test/" + df.file_path)
    )
    joined = scores.merge(predictions, on=["file_path", "record_no"])
    assert len(joined) == len(scores) < len(predictions)
    assert joined.probability_x.tolist() == pytest.approx(joined.probability_y.tolist())


@pytest.mark.slow
def test_end_to_end_scores_match_across_training_batch_and_streaming(
    spark, run, planted_tables, tmp_path
):
    raw_path = f"{planted_tables}/impressions.parquet"
    (tmp_path / "config.json").write_text('{"recipe": {"options": {"epochs": 1}}}')
    date_args = "--train-days 20191004 20191017 --test-days 20191018 20191024"
    run(
        f"din-end-to-end {raw_path} {date_args} "
        + "--model-folder {out}/model --config {out}/config.json --output {out}/scores"
    )
    assert [path.name for path in tmp_path.glob("model/training/epoch-*")] == [
        "epoch-0001"
    ]

    spark.read.parquet(raw_path).where("dt > '20191017'").write.parquet(
        f"{tmp_path}/new"
    )
    run(
        "score {out}/new --predictor {out}/model --keep trace_id label --quarantine {out}/bad --output {out}/batch"
    )
    run(
        "stream-score {out}/new --predictor {out}/model --keep trace_id label --into {out}/stream"
    )
    for predictions_df in (
        spark.read.parquet(f"{tmp_path}/batch"),
        read_sink_table(spark, f"{tmp_path}/stream"),
    ):
        assert_same_rows(predictions_df, spark.read.parquet(f"{tmp_path}/scores"))
    for quarantine_dir in ("bad", "stream/quarantine"):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{quarantine_dir}").select("trace_id"),
            [("broken history",)],
        )

    run("evaluate {out}/scores --output {out}/report")
    run("stream-evaluate {out}/scores --into {out}/monitor")
    assert_same_rows(
        read_sink_table(spark, f"{tmp_path}/monitor"),
        spark.read.parquet(f"{tmp_path}/report"),
    )


def test_prepare_from_query_then_stream_encode(spark, run, planted_tables, tmp_path):
    spark.read.parquet(f"{planted_tables}/impressions.parquet").write.partitionBy(
        "dt"
    ).parquet(f"{tmp_path}/log")
    query = f"SELECT * FROM parquet.`{tmp_path}/log` WHERE dt >= :start_date"
    main(
        [
            "prepare-deepfm",
            f"{tmp_path}/samples",
            "--query",
            query,
            *DATE_RANGE_ARGS["train"].split(),
        ]
    )
    run("stream-encode {out}/log --state {out}/samples/state --into {out}/encoded")
    run("stream-labels {out}/log --by --into {out}/labels")
    encoded_df = read_sink_table(spark, f"{tmp_path}/encoded")
    assert encoded_df.count() == spark.read.parquet(f"{tmp_path}/log").count()
    assert_same_rows(
        read_sink_table(spark, f"{tmp_path}/labels"),
        encoded_df.groupBy("label").count(),
    )


def test_exported_shards_are_listed(spark, run, tmp_path):
    run(
        "export-tfrecords {out}/shards --parquet {impressions} --columns trace_id amount --shards 3"
    )
    run("list-files {out}/shards --pattern 0000[12] --output {out}/listed")
    files_df = spark.read.parquet(f"{tmp_path}/listed").select("file_path")
    assert_same_rows(files_df, [("part-00001.tfrecord",), ("part-00002.tfrecord",)])


def test_builtin_jobs_are_listed_and_run(run, tiny_tables, capsys):
    with pytest.raises(SystemExit):
        run("job --list")
    assert "auc_exact\n    ROC area without thresholds" in capsys.readouterr().out
    run(f"job {tiny_tables} label_counts")
    assert "row_count" in capsys.readouterr().out


def test_unknown_config_key_is_rejected(run, tmp_path):
    (tmp_path / "config.json").write_text('{"epochs": 1}')
    with pytest.raises(SystemExit, match="has no settings"):
        run("train-deepfm {out} --model-folder {out} --config {out}/config.json")
