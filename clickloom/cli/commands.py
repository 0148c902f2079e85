"""Shared CLI helpers for command registration, config overrides and optional DataFrame output."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.settings import from_jsonable, apply_overrides, to_jsonable

ParsedArgs = argparse.Namespace
CommandHandler = Callable[[SparkSession, ParsedArgs], DataFrame | None]


class Commands:
    """The subcommands of an argument parser."""

    def __init__(self, parser: argparse.ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self,
        name: str,
        handler: CommandHandler,
        folder: str,
        has_result: bool = True,
        **settings: Any,
    ) -> argparse.ArgumentParser:
        """Register a subcommand, using the handler's docstring as its description.

        ``folder`` is the help text for the positional argument.
        """
        parser = self._subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler, settings=settings, config=None)
        parser.add_argument("folder", help=folder)
        if settings:
            parser.add_argument("--config", help="a JSON file with settings to replace")
            parser.add_argument(
                "--show-config",
                action=_ShowConfigAction,
                nargs=0,
                help="print the default settings",
            )
        if has_result:
            parser.add_argument(
                "--output",
                help="write the result here as Parquet instead of showing its first rows",
            )
        return parser


def add_date_range_arguments(parser: argparse.ArgumentParser) -> None:
    for flag in ("--train-days", "--test-days"):
        parser.add_argument(
            flag,
            nargs=2,
            required=True,
            metavar=("START", "END"),
            help="as yyyyMMdd, both included",
        )


def load_settings(args: ParsedArgs) -> dict[str, Any]:
    """Return the command's default settings, deep-merged with any overrides from the config file."""
    if not args.config:
        return args.settings
    config = json.loads(Path(args.config).read_text())
    if unknown_keys := config.keys() - args.settings.keys():
        raise SystemExit(
            f"{args.command} has no settings {sorted(unknown_keys)}, only {sorted(args.settings)}"
        )
    merged = {
        name: apply_overrides(to_jsonable(args.settings[name]), overrides)
        for name, overrides in config.items()
    }
    return args.settings | from_jsonable(merged)


class _ShowConfigAction(argparse.Action):
    def __call__(self, parser: argparse.ArgumentParser, *_: Any) -> None:
        print(json.dumps(to_jsonable(parser.get_default("settings")), indent=2))
        parser.exit()
