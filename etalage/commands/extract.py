"""Run a sitemap over the stored pages, export its uncleaned records and print the export's folder."""

import argparse
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from etalage.markup.sitemap import Sitemap
from etalage.operators.frontier import build_page_frontier
from etalage.plans.sitemaps import publish_by_target, run_sitemap, expand_start_urls
from etalage.sources.exports import write_csv_export, write_json_export
from etalage.sources.tables import read_table

_WRITERS = {"csv": write_csv_export, "json": write_json_export}


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("sitemap", type=Path, help="JSON file with the selectors")
    parser.add_argument(
        "--source",
        help="start from this source's crawl targets, not from the sitemap's startUrl",
    )
    parser.add_argument("--format", choices=_WRITERS, default="csv")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    destination = parser.add_mutually_exclusive_group(required=True)
    destination.add_argument("--output", help="where the export is kept")
    destination.add_argument(
        "--publish",
        action="store_true",
        help="one file per target of --source among the raw exports",
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    sitemap = Sitemap.from_json(options.sitemap.read_text("utf-8"))
    if options.source:
        targets = read_table(spark, options.data, "crawl_targets").filter(
            col("source") == options.source
        )
        start_urls = build_page_frontier(targets).select("target_id", "page", "url")
    elif options.publish:
        raise ValueError("--publish needs --source")
    else:
        start_urls = expand_start_urls(spark, sitemap)
    listing_pages = read_table(spark, options.data, "listing_pages")
    detail_pages = (
        read_table(spark, options.data, "detail_pages")
        if sitemap.follows_links
        else None
    )
    records = run_sitemap(sitemap, start_urls, listing_pages, detail_pages)
    if options.publish:
        output_dir = f"{options.data}/export_files/raw"
        publish_by_target(records.drop("url"), output_dir, options.format)
    else:
        output_dir = _WRITERS[options.format](records, options.output)
    print(output_dir)
