"""Run a named query over a data folder or warehouse, and show its first rows or write all of them."""

import argparse

from pyspark.sql import SparkSession

from etalage.queries import named_queries


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:26}{query.__doc__}" for name, query in named_queries().items()
    )
    parser.add_argument("name", choices=named_queries(), metavar="name")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", help="new folder for the result, as Parquet")


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    result = named_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
