"""Shared CLI options, command context and command registration."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession

from daybook.days import DayRange, parse_day
from daybook.operators.allowlist import Allowlist
from daybook.operators.funnel import Stages
from daybook.schemas import FEATURE_KEYS
from daybook.session import build_session
from daybook.sources.database import Database
from daybook.sources.warehouse import Warehouse

Option = Callable[[ArgumentParser], object]


def option(*names: str, **kwargs) -> Option:
    """Define a reusable CLI option. Takes the same arguments as ``add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def day_argument(text: str) -> date:
    """Parse a command-line argument as a date."""
    try:
        return parse_day(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


WAREHOUSE_OPTION = option(
    "--warehouse", dest="folder", required=True, help="the folder of the tables"
)
DATABASE_OPTION = option(
    "--database", type=Path, help="a JSON file naming a JDBC database to publish to"
)
RAW_OPTION = option(
    "--raw", help="the raw events' day folders; by default <warehouse>/raw"
)
START = option("start", type=day_argument, help="the first received day, yyyy-MM-dd")
END = option(
    "end", type=day_argument, nargs="?", help="the last one; by default the first"
)
RUN_DATE_OPTION = option(
    "--run-date", type=day_argument, help="the last received day; by default today"
)
FEATURE_KEYS_OPTION = option(
    "--feature-keys",
    required=True,
    help="the allowlist: a Parquet table of feature_key, or a .txt file with a key a line",
)
STAGES_OPTION = option(
    "--stages",
    dest="stage_names",
    nargs=3,
    default=Stages(),
    metavar="NAME",
    help="the event names of the try-out, capture and save stages",
)


class CommandContext(Namespace):
    """Parsed arguments and the resources they configure. Spark starts lazily on first use."""

    raw = database = end = None

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        database = self.database and Database(**json.loads(self.database.read_text()))
        return Warehouse.at(self.spark, self.folder, self.raw, database)

    @cached_property
    def allowlist(self) -> Allowlist:
        file_format = "text" if self.feature_keys.endswith(".txt") else "parquet"
        return Allowlist.from_table(
            self.spark.read.load(self.feature_keys, file_format, FEATURE_KEYS)
        )

    @property
    def stages(self) -> Stages:
        return Stages(*self.stage_names)

    @property
    def received(self) -> DayRange:
        return DayRange.parse(self.start, self.end)


Command = Callable[[CommandContext], None]


class CommandGroup:
    """A group of related subcommands. Each command's docstring is used as its help text."""

    def __init__(self) -> None:
        self._commands: dict[str, tuple[Command, tuple[Option, ...]]] = {}

    def command(self, name: str, *options: Option) -> Callable[[Command], Command]:
        """Return a decorator that registers a command under ``name`` with the given options."""

        def register(command: Command) -> Command:
            self._commands[name] = command, options
            return command

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each registered command."""
        for name, (command, options) in self._commands.items():
            parser = subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            )
            parser.set_defaults(command=command)
            for add_option in options:
                add_option(parser)
