"""Commands that list, validate and export sample files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.cli.commands import ParsedArgs, Commands
from clickloom.sources import libsvm, tfrecord
from clickloom.sources.listing import list_files


def add_commands(commands: Commands) -> None:
    list_parser = commands.add("list-files", _list_files, "the dataset's root folder")
    list_parser.add_argument(
        "--pattern",
        nargs="*",
        default=[],
        help="regular expressions, of which one has to match",
    )

    commands.add("count-tfrecords", _count_tfrecords, "the folder of shards")

    libsvm_parser = commands.add(
        "count-libsvm", _count_libsvm, "the folder of LIBSVM files"
    )
    libsvm_parser.add_argument(
        "--width", type=int, required=True, help="the highest index that is allowed"
    )

    export_parser = commands.add(
        "export-tfrecords",
        _export_tfrecords,
        "the folder to overwrite",
        has_result=False,
    )
    export_parser.add_argument("--parquet", required=True, help="the path of the table")
    export_parser.add_argument(
        "--columns",
        nargs="+",
        default=["*"],
        help="the columns to store; by default all",
    )
    export_parser.add_argument(
        "--shards", type=int, default=100, help="the number of files"
    )


def _list_files(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Recursively list the data files in a folder."""
    return list_files(spark, args.folder, args.pattern)


def _count_tfrecords(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Count the records in each TFRecord shard in a folder and detect corruption."""
    return tfrecord.count_records(tfrecord.shards_in(spark, args.folder))


def _count_libsvm(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Count the samples and malformed lines in each LIBSVM file in a folder."""
    return libsvm.count_samples_in_folder(spark, args.folder, args.width)


def _export_tfrecords(spark: SparkSession, args: ParsedArgs) -> None:
    """Export a Parquet table as TFRecord shards."""
    tfrecord.write_examples(
        spark.read.parquet(args.parquet).select(args.columns), args.folder, args.shards
    )
