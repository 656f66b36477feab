"""Command-line interface. Run ``python -m etalage --help`` to list the commands."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from etalage.commands import (
    collect,
    download,
    extract,
    fetch,
    forms,
    query,
    report,
    run_command,
    stream,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Creates a Spark session if none is given."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("etalage").setLevel(logging.INFO)
    return run_command(
        [fetch, collect, extract, download, report, forms, stream, query], argv, spark
    )
