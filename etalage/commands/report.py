"""Write a source's report from its stored table, or from clean CSV while that is empty, and print its folder."""

import argparse
import logging

from pyspark.sql import SparkSession

from etalage import schemas
from etalage.plans.reports import REPORTS, write_report, write_report_from_csv
from etalage.sources.export_files import read_csv_files
from etalage.sources.exports import read_csv_export
from etalage.sources.versions import VersionedFolder
from etalage.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", choices=REPORTS)
    parser.add_argument(
        "--select",
        nargs="*",
        default=[],
        help="categories or makes to keep (default all)",
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder with the stored tables and exports"
    )
    parser.add_argument(
        "--csv",
        help="clean CSV file or folder to fall back on (default: the warehouse's export)",
    )
    parser.add_argument("--output", required=True, help="where the report is kept")


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    table = warehouse.tables[options.source].read()
    if options.csv:
        files = read_csv_files(spark, options.csv)
        written = write_report_from_csv(
            options.source, files, options.output, options.select, table
        )
    else:
        schema = schemas.CLEAN_SCHEMAS[options.source]
        export = read_csv_export(
            spark, warehouse.export_location(options.source), schema
        )
        written = write_report(
            spark,
            REPORTS[options.source],
            options.output,
            options.select,
            table,
            export,
        )
    if not written:
        _log.warning("there are no rows of %s yet; collect them first", options.source)
    print(VersionedFolder(spark, options.output).current_folder())
