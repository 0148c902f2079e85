"""Streaming commands that process new files in a folder. Each resumes from its checkpoint on restart."""

from __future__ import annotations

from argparse import ArgumentParser
from typing import Any

from pyspark.sql import SparkSession

from clickloom.cli.commands import ParsedArgs, Commands, CommandHandler
from clickloom.queries import rides
from clickloom.sources import tfrecord
from clickloom.sources.tables import stream_parquet
from clickloom.streaming import jobs


def add_commands(commands: Commands) -> None:
    def add(name: str, handler: CommandHandler, **settings: Any) -> ArgumentParser:
        parser = commands.add(
            name,
            handler,
            "the folder in which files land",
            has_result=False,
            **settings,
        )
        parser.add_argument(
            "--into",
            required=True,
            help="the folder for the stream's table/ and checkpoint/",
        )
        parser.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute', once caught up",
        )
        return parser

    encode_parser = add("stream-encode", _encode)
    encode_parser.add_argument(
        "--state", required=True, help="the state/ folder of a preparation run"
    )
    encode_parser.add_argument(
        "--keep",
        nargs="+",
        default=["trace_id", "feature_index", "feature_value", "label"],
    )

    score_parser = add("stream-score", _score)
    score_parser.add_argument(
        "--predictor", required=True, help="the model folder of an end-to-end run"
    )
    score_parser.add_argument(
        "--keep",
        nargs="*",
        default=["trace_id"],
        help="columns to deliver with the scores",
    )

    predict_parser = add(
        "stream-predict", _predict, record=rides.WIDE_DIN_SERVING_RECORD
    )
    predict_parser.add_argument(
        "--model", required=True, help="the folder of a saved model"
    )

    add("stream-labels", _count_labels).add_argument(
        "--by", nargs="*", default=["dt"], help="columns to group by"
    )
    add("stream-evaluate", _evaluate).add_argument(
        "--by", nargs="*", default=[], help="columns to group by"
    )


def _encode(spark: SparkSession, args: ParsedArgs) -> None:
    """Encode a stream of Parquet samples with the feature state fitted during training."""
    stream_df = stream_parquet(spark, args.folder)
    jobs.encode_samples(
        stream_df, args.state, args.keep, args.into, args.every
    ).awaitTermination()


def _score(spark: SparkSession, args: ParsedArgs) -> None:
    """Score a stream of raw Parquet rows with the predictor saved by an end-to-end run."""
    stream_df = stream_parquet(spark, args.folder)
    jobs.predict_rows(
        stream_df, args.predictor, args.keep, args.into, args.every
    ).awaitTermination()


def _predict(spark: SparkSession, args: ParsedArgs) -> None:
    """Score each incoming TFRecord shard exactly once with a saved model."""
    stream_df = tfrecord.stream_shards(spark, args.folder)
    jobs.predict_records(
        stream_df, args.settings["record"], args.model, args.into, args.every
    ).awaitTermination()


def _count_labels(spark: SparkSession, args: ParsedArgs) -> None:
    """Maintain running label counts for a stream of Parquet samples."""
    jobs.count_labels(
        stream_parquet(spark, args.folder), args.by, args.into, args.every
    ).awaitTermination()


def _evaluate(spark: SparkSession, args: ParsedArgs) -> None:
    """Maintain running evaluation metrics for a stream of Parquet scores."""
    jobs.evaluate(
        stream_parquet(spark, args.folder), args.by, args.into, args.every
    ).awaitTermination()
