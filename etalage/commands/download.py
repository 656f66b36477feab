"""Save one raw export, readable or not, byte for byte as a new local file."""

import argparse
from pathlib import Path

from pyspark.sql import SparkSession

from etalage.operators.export_records import get_export_bytes, select_raw_exports
from etalage.sources.export_files import read_export_files


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("file_name", help="as listed by the query raw_file_catalog")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, type=Path, help="the file to create")


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    content = get_export_bytes(
        select_raw_exports(read_export_files(spark, options.data, with_empty=True)),
        options.file_name,
    )
    with options.output.open("xb") as output:
        output.write(content)
