"""Commands that convert a sample table into training input files."""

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
from clickloom.plans import prepare
from clickloom.queries import rides
from clickloom.sources.samples import scan_samples
from clickloom.spec import Days


def add_commands(commands: Commands) -> None:
    def add(name: str, handler: CommandHandler, **settings: Any) -> ArgumentParser:
        parser = commands.add(
            name,
            handler,
            "the folder for state/, train/ and test/",
            has_result=False,
            **settings,
        )
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--parquet", help="the path of the sample table")
        source_group.add_argument(
            "--query",
            help="SQL for the samples, which may use :start_date and :end_date",
        )
        return parser

    _add_dataset_arguments(
        add(
            "prepare-wide-deep",
            _prepare_wide_deep,
            spec=rides.WIDE_DEEP_SPEC,
            vocabularies=("poi",),
        )
    )

    deepfm_parser = add("prepare-deepfm", _prepare_deepfm, spec=rides.DEEPFM_SPEC)
    _add_dataset_arguments(deepfm_parser)
    deepfm_parser.add_argument(
        "--bucketed",
        action="store_true",
        help="cut continuous fields into buckets instead of scaling",
    )
    deepfm_parser.add_argument(
        "--float-ids", action="store_true", help="store feature ids as floats"
    )
    deepfm_parser.add_argument(
        "--shards", type=int, help="the number of files; by default one per partition"
    )

    din_parser = add("prepare-din", _prepare_din, spec=rides.WIDE_DIN_SPEC)
    add_date_range_arguments(din_parser)
    din_parser.add_argument(
        "--shards",
        type=int,
        help="the number of files per set; by default one per partition",
    )


def _add_dataset_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mode",
        choices=prepare.MODES,
        default="train",
        help="whether to fit the state or to load it",
    )
    parser.add_argument(
        "--start", required=True, metavar="yyyyMMdd", help="the first day"
    )
    parser.add_argument("--end", required=True, metavar="yyyyMMdd", help="the last day")


def _prepare_wide_deep(spark: SparkSession, args: ParsedArgs) -> None:
    """Write scaled TSV samples for the Wide & Deep trainer."""
    days = Days(args.start, args.end)
    settings = args.settings
    samples_df = _load_samples(spark, args, days)
    prepare.prepare_wide_deep(
        samples_df,
        settings["spec"],
        args.mode,
        days,
        args.folder,
        settings["vocabularies"],
    )


def _prepare_deepfm(spark: SparkSession, args: ParsedArgs) -> None:
    """Write index/value TFRecord samples for DeepFM."""
    days = Days(args.start, args.end)
    options = {
        "bucketed": args.bucketed,
        "shards": args.shards,
        "float_ids": args.float_ids,
    }
    prepare.prepare_deepfm(
        _load_samples(spark, args, days),
        args.settings["spec"],
        args.mode,
        days,
        args.folder,
        **options,
    )


def _prepare_din(spark: SparkSession, args: ParsedArgs) -> None:
    """Write train and test TFRecord samples for Wide DIN (Deep Interest Network)."""
    date_bounds = [*args.train_days, *args.test_days]
    samples_df = _load_samples(spark, args, Days(min(date_bounds), max(date_bounds)))
    spec = args.settings["spec"]
    prepare.prepare_din(
        samples_df,
        spec,
        Days(*args.train_days),
        Days(*args.test_days),
        args.folder,
        args.shards,
    )


def _load_samples(spark: SparkSession, args: ParsedArgs, days: Days) -> DataFrame:
    if args.parquet:
        return spark.read.parquet(args.parquet)
    return scan_samples(
        spark, args.query, [days.column, *args.settings["spec"].columns], days
    )
