"""Collect one source from the stored pages or its live sites: replace its table, export it as CSV and log the run."""

import argparse
import logging
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from etalage import schemas
from etalage.commands.options import add_site_options, page_count, build_sites
from etalage.operators.frontier import DEFAULT_PAGE_COUNT
from etalage.plans.collect import collect_books, collect_vehicles
from etalage.plans.live import TIME_LIMITS, collect_live
from etalage.sources.tables import read_table
from etalage.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", choices=schemas.CLEAN_SCHEMAS)
    parser.add_argument(
        "--pages",
        type=page_count,
        default=DEFAULT_PAGE_COUNT,
        help="pages per target (default 2)",
    )
    parser.add_argument(
        "--details",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="read books' own pages",
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder for the stored tables, run log and exports",
    )
    parser.add_argument(
        "--live",
        action="store_true",
        help="fetch the pages now instead of reading stored ones",
    )
    add_site_options(parser)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    targets = read_table(spark, options.data, "crawl_targets").withColumn(
        "avec_fiches", lit(options.details)
    )
    warehouse = Warehouse(spark, options.warehouse)
    if options.live or options.recorded:
        fetcher = build_sites(spark, options, TIME_LIMITS[options.source])
        collect = partial(
            collect_live,
            warehouse,
            options.source,
            targets,
            fetcher,
            with_details=options.details,
        )
    elif options.source == schemas.BOOKS:
        details = (
            read_table(spark, options.data, "detail_pages") if options.details else None
        )
        collect = partial(
            collect_books,
            warehouse,
            targets,
            read_table(spark, options.data, "listing_pages"),
            details,
        )
    else:
        collect = partial(
            collect_vehicles,
            warehouse,
            targets,
            read_table(spark, options.data, "listing_pages"),
        )
    # Defer all writes until every input table has been found.
    warehouse.create_missing_tables(options.data)
    result = collect(options.pages)
    _log.info(
        "collected %d rows of %s in %.1f s", result.rows, result.source, result.seconds
    )
