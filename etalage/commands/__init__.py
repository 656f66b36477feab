"""CLI subcommands. Each module defines ``add_arguments`` and ``run``, and its docstring is used as the help text."""

import argparse
import logging
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from etalage.session import build_session

SUCCESS, FAILURE = 0, 1

_log = logging.getLogger(__name__)


def run_command(
    commands: Sequence[ModuleType],
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> int:
    """Run the subcommand selected by ``argv`` and return its exit code.

    Invalid arguments return exit code 2 before a session is started or anything is written.
    """
    parser = argparse.ArgumentParser(
        prog="etalage", description="Turn listing pages into tables and reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        name = command.__name__.rpartition(".")[2]
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command.run)
        command.add_arguments(subparser)
    try:
        options = parser.parse_args(argv)
    except SystemExit as exc:
        return exc.code
    try:
        options.run(spark or build_session(), options)
    except Exception:
        _log.exception("the command failed")
        return FAILURE
    return SUCCESS
