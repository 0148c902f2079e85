"""Commands for batch scoring with a saved model and for evaluating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.cli.commands import ParsedArgs, Commands
from clickloom.operators.metrics import binary_report
from clickloom.plans.predict import Predictor, predict_folder
from clickloom.queries import rides


def add_commands(commands: Commands) -> None:
    predict_parser = commands.add(
        "predict",
        _predict,
        "the folder of shards",
        record=rides.WIDE_DIN_SERVING_RECORD,
    )
    predict_parser.add_argument(
        "--model", required=True, help="the folder of a saved model"
    )
    predict_parser.add_argument(
        "--quarantine",
        required=True,
        help="the folder for damaged and unusable records",
    )

    score_parser = commands.add("score", _score, "the Parquet table of raw rows")
    score_parser.add_argument(
        "--predictor", required=True, help="the model folder of an end-to-end run"
    )
    score_parser.add_argument(
        "--quarantine", required=True, help="the folder for rows that cannot be encoded"
    )
    score_parser.add_argument(
        "--keep",
        nargs="*",
        default=["trace_id"],
        help="columns to deliver with the scores",
    )

    evaluate_parser = commands.add(
        "evaluate", _evaluate, "the Parquet table of labels and probabilities"
    )
    evaluate_parser.add_argument(
        "--by", nargs="*", default=[], help="columns to group by"
    )


def _predict(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Score a folder's TFRecord shards with a saved model."""
    return predict_folder(
        spark, args.model, args.folder, args.settings["record"], args.quarantine
    )


def _score(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Score raw rows with the feature state and model saved by an end-to-end run."""
    return Predictor.load(spark, args.predictor).transform(
        spark.read.parquet(args.folder), args.keep, args.quarantine
    )


def _evaluate(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Report loss, accuracy, precision, recall, ROC AUC and PR AUC for scored samples."""
    return binary_report(spark.read.parquet(args.folder), args.by)
