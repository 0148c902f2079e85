"""Command-line interface for the preparation, training, prediction, streaming and file jobs.

Each command's columns, model and training options default to those of the ride-offer dataset. ``--show-config`` prints
the defaults as JSON, and ``--config`` takes a JSON file of overrides.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickloom.cli import files, predict, prepare, ready_made, streams, train
from clickloom.cli.commands import Commands, load_settings
from clickloom.runtime import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    commands = Commands(parser)
    for module in (prepare, train, predict, streams, files, ready_made):
        module.add_commands(commands)
    args = parser.parse_args(argv)
    args.settings = load_settings(args)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"clickloom {args.command}").getOrCreate()
    with scratch_space(spark):
        result_df = args.run(spark, args)
        if result_df is not None and args.output:
            result_df.write.mode("overwrite").parquet(args.output)
        elif result_df is not None:
            result_df.show(truncate=False)
