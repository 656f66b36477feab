"""Options shared by several commands."""

import argparse

from pyspark.sql import SparkSession

from etalage.operators.frontier import PAGE_COUNT_RANGE
from etalage.plans.fetch import PageFetcher
from etalage.sources.tables import read_table
from etalage.sources.web import FetchPolicy


def page_count(text: str) -> int:
    """Parse and validate the number of pages per target."""
    low, high = PAGE_COUNT_RANGE
    if not (text.isdecimal() and low <= int(text) <= high):
        raise argparse.ArgumentTypeError(f"must be from {low} to {high}")
    return int(text)


def add_site_options(parser: argparse.ArgumentParser) -> None:
    """Add the HTTP fetch options used by ``build_sites``."""
    group = parser.add_argument_group("asking sites")
    group.add_argument("--time-limit", type=_positive_int, help="seconds per page")
    group.add_argument(
        "--connections-per-host",
        type=_positive_int,
        default=FetchPolicy.connections_per_host,
    )
    group.add_argument(
        "--requests-per-task", type=_positive_int, default=FetchPolicy.requests_per_task
    )
    group.add_argument(
        "--recorded",
        action="store_true",
        help="send nothing; replay the data folder's http_answers",
    )


def build_sites(
    spark: SparkSession, options: argparse.Namespace, default_timeout: float
) -> PageFetcher:
    """Build a ``PageFetcher`` from the command-line options."""
    policy = FetchPolicy(
        options.time_limit or default_timeout,
        options.connections_per_host,
        options.requests_per_task,
    )
    return PageFetcher(
        policy,
        read_table(spark, options.data, "http_answers") if options.recorded else None,
    )


def _positive_int(text: str) -> int:
    if not (text.isdecimal() and int(text)):
        raise argparse.ArgumentTypeError("must be a whole number above 0")
    return int(text)
