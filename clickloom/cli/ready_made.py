"""Commands that list and run the built-in jobs on the ride-offer tables."""

from __future__ import annotations

import argparse
import inspect
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.cli.commands import ParsedArgs, Commands
from clickloom.queries import (
    embeddings,
    evaluation,
    features,
    files,
    preparation,
    scoring,
    streams,
    training,
)

JOBS = {
    name: job
    for module in (
        features,
        files,
        preparation,
        embeddings,
        scoring,
        evaluation,
        training,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def add_commands(commands: Commands) -> None:
    parser = commands.add(
        "job", _run, "the folder that holds the tables, each as <table>.parquet"
    )
    parser.add_argument("name", choices=JOBS, metavar="name", help="the job to run")
    parser.add_argument(
        "--list", action=_ListJobs, nargs=0, help="say what each job does"
    )


def _run(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Run a built-in job on the ride-offer tables."""
    return JOBS[args.name](spark, args.folder)


class _ListJobs(argparse.Action):
    def __call__(self, parser: argparse.ArgumentParser, *_: Any) -> None:
        for name, job in JOBS.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        parser.exit()
