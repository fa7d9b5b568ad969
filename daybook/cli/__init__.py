"""The CLI. Arguments are validated before Spark starts, so invalid ones have no side effects."""

from argparse import ArgumentParser
from collections.abc import Sequence

from daybook.cli import families, streams, tables, upkeep
from daybook.cli.commands import CommandContext


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected command. ``--help`` lists the available commands."""
    parser = ArgumentParser(
        "daybook", description="Analytics for app events that arrive late."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    groups = {
        "feature": (families.feature, "jobs that maintain the funnel"),
        "user": (families.user, "jobs that maintain active and new users"),
        "upkeep": (upkeep.upkeep, "backfills, and jobs that maintain side tables"),
        "stream": (streams.stream, "jobs that follow deliveries as they arrive"),
    }
    for name, (group, help_text) in groups.items():
        group_parser = subparsers.add_parser(name, help=help_text)
        group.add_to(group_parser.add_subparsers(required=True, metavar="JOB"))
    tables.general_commands.add_to(subparsers)

    call = parser.parse_args(argv, CommandContext())
    if call.end and call.start > call.end:
        parser.error(f"the range starts on {call.start}, after its end {call.end}")
    call.command(call)
