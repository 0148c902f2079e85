"""Commands that train a model and score the test set. Each resumes from its checkpoint on restart."""

from __future__ import annotations

from argparse import ArgumentParser
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.cli.commands import (
    ParsedArgs,
    Commands,
    CommandHandler,
    add_date_range_arguments,
)
from clickloom.models import Model
from clickloom.models.wide_deep import MODEL_TYPES
from clickloom.plans import train
from clickloom.queries import rides
from clickloom.sources import tfrecord
from clickloom.sources.bundle import is_complete
from clickloom.sources.lines import read_lines
from clickloom.sources.state import FeatureState
from clickloom.sources.tfrecord import Feature
from clickloom.spec import Days

_PREPARED = "the folder that holds train/ and test/"


def add_commands(commands: Commands) -> None:
    def add(
        name: str,
        handler: CommandHandler,
        folder_help: str = _PREPARED,
        **settings: Any,
    ) -> ArgumentParser:
        parser = commands.add(name, handler, folder_help, **settings)
        parser.add_argument(
            "--model-folder",
            required=True,
            help="for checkpoints and models; a stopped run resumes",
        )
        return parser

    wide_deep_parser = add(
        "train-wide-deep",
        _train_wide_deep,
        architecture=rides.WIDE_DEEP,
        options=rides.WIDE_DEEP_OPTIONS,
        layout=rides.TSV_LAYOUT,
        keep=("trace_id",),
    )
    wide_deep_parser.add_argument(
        "--model-type",
        choices=MODEL_TYPES,
        default="wide_deep",
        help="which parts to train",
    )
    wide_deep_parser.add_argument(
        "--unquoted",
        action="store_true",
        help="files from elsewhere, in which every tab separates",
    )

    deepfm_parser = add(
        "train-deepfm",
        _train_deepfm,
        architecture=rides.DEEPFM,
        options=rides.DEEPFM_OPTIONS,
    )
    deepfm_parser.add_argument(
        "--float-ids", action="store_true", help="feature ids are stored as floats"
    )

    wide_din_parser = add(
        "train-wide-din",
        _train_wide_din,
        architecture=rides.WIDE_DIN,
        options=rides.WIDE_DIN_OPTIONS,
        record=rides.WIDE_DIN_RECORD,
    )
    init_group = wide_din_parser.add_mutually_exclusive_group()
    init_group.add_argument(
        "--without-attention", action="store_true", help="train the history-free form"
    )
    init_group.add_argument(
        "--warm-start", metavar="MODEL", help="continue from this saved model"
    )

    for name, recipe in rides.RECIPES.items():
        add_date_range_arguments(
            add(
                f"{name}-end-to-end",
                _end_to_end,
                "the Parquet table of raw samples",
                recipe=recipe,
            )
        )


def _train_wide_deep(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Train the wide, deep or combined model on a folder's TSV files and score the test set."""
    architecture = args.settings["architecture"].form(args.model_type)
    options = args.settings["options"]
    if args.unquoted:
        lines_df = read_lines(spark, args.folder)
        layout = args.settings["layout"]
        return train.train_from_lines(
            lines_df,
            layout,
            architecture,
            args.model_folder,
            options,
            args.settings["keep"],
        )
    return train.train_from_prepared(
        spark,
        args.folder,
        architecture,
        args.model_folder,
        options,
        args.settings["keep"],
    )


def _train_deepfm(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Train DeepFM on a folder's index/value TFRecord shards and score the test set."""
    architecture = args.settings["architecture"]
    if is_complete(spark, f"{args.folder}/state"):
        architecture = architecture.sized_for(
            FeatureState.load(spark, f"{args.folder}/state").dictionary
        )
    record_schema = [
        Feature(
            "feature_index",
            "float" if args.float_ids else "int",
            architecture.field_count,
        ),
        Feature("feature_value", "float", architecture.field_count),
        Feature("label", "int"),
    ]
    shards = tfrecord.shards_in(spark, args.folder, ["^train/", "^test/"])
    return train.train_from_records(
        shards, record_schema, architecture, args.model_folder, args.settings["options"]
    )


def _train_wide_din(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Train Wide DIN (Deep Interest Network) on a folder's TFRecord shards and score the test set."""
    settings = args.settings
    shards = tfrecord.shards_in(spark, args.folder, ["^train/", "^test/"])
    architecture = (
        settings["architecture"].without_attention()
        if args.without_attention
        else settings["architecture"]
    )
    initial_model = (
        Model.load(spark, args.warm_start) if args.warm_start else architecture
    )
    return train.train_from_records(
        shards,
        settings["record"],
        initial_model,
        args.model_folder,
        settings["options"],
    )


def _end_to_end(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Fit the feature state and model on raw samples, save them together and score the test date range."""
    date_ranges = Days(*args.train_days), Days(*args.test_days)
    return train.train_from_raw(
        spark.read.parquet(args.folder),
        args.settings["recipe"],
        *date_ranges,
        args.model_folder,
    )
