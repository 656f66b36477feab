"""Fetch the targets' listing pages, or the books' missing detail pages, and add them to the data folder."""

import argparse
import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from etalage import schemas
from etalage.commands.options import add_site_options, page_count, build_sites
from etalage.operators.cards import LAYOUTS
from etalage.operators.frontier import build_page_frontier, with_page_count
from etalage.plans.fetch import get_fetch_log
from etalage.queries.pages import detail_backlog
from etalage.sources.tables import find_table, read_table
from etalage.sources.web import PAGE_TIMEOUT_SECONDS

_log = logging.getLogger(__name__)


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", choices=["listing_pages", "detail_pages"])
    parser.add_argument(
        "--source",
        choices=schemas.CLEAN_SCHEMAS,
        help="fetch only this source's listings",
    )
    parser.add_argument(
        "--pages",
        type=page_count,
        help="listing pages per target (default: the target's own)",
    )
    parser.add_argument(
        "--stop-at-empty",
        action="store_true",
        help="end each target at its first page without cards",
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    add_site_options(parser)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    fetcher = build_sites(spark, options, PAGE_TIMEOUT_SECONDS)
    fetch_log = get_fetch_log(spark, f"{options.data}/{options.table}")
    if not fetch_log.exists():
        fetch_log.start_from(
            find_table(spark, options.data, options.table), id_column="fetch_id"
        )
    if options.table == "detail_pages":
        fetches = [fetcher.fetch_into(fetch_log, detail_backlog(spark, options.data))]
    else:
        targets = read_table(spark, options.data, "crawl_targets")
        targets = (
            targets.filter(col("source") == options.source)
            if options.source
            else targets
        )
        targets = with_page_count(targets, options.pages) if options.pages else targets
        if options.stop_at_empty:
            layouts = [
                layout for layout in LAYOUTS if options.source in (None, layout.source)
            ]
            fetches = [
                fetcher.walk_into(fetch_log, targets, layout) for layout in layouts
            ]
        else:
            fetches = [fetcher.fetch_into(fetch_log, build_page_frontier(targets))]
    _log.info(
        "added %d fetches to %s", sum(df.count() for df in fetches), options.table
    )
