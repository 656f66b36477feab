"""Run a collection against the live sites, with an audit record for every requested page."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when, zeroifnull

from etalage import schemas
from etalage.markup.fields import Count, extract
from etalage.operators.cards import BOOK_CARDS, VEHICLE_CARDS
from etalage.operators.cleaning import clean_books, clean_vehicles
from etalage.operators.details import SPEC_TABLE_COUNT
from etalage.operators.fetches import FETCH_ORDER, best_fetches
from etalage.operators.frontier import build_page_frontier, with_page_count
from etalage.plans.collect import CollectionRun, store_collection
from etalage.plans.fetch import PageFetcher, get_fetch_log
from etalage.plans.scrape import (
    COLLECTION_ORDER,
    get_listed_book_urls,
    scrape_books,
    scrape_vehicles,
)
from etalage.sources.store import Table
from etalage.sources.warehouse import Warehouse
from etalage.workspace import materialize

# Per-page timeout in seconds for each source, including the wait for content to load.
TIME_LIMITS = {schemas.BOOKS: 60.0, schemas.VEHICLES: 65.0}


def page_accounts(warehouse: Warehouse, source: str) -> Table:
    """Return the audit table of the source's latest live collection: error and row counts per requested URL.

    ``n_found`` is the card count for a listing page, or 1 for a usable detail page. ``n_stored`` counts the stored
    rows whose card or details came from the page.
    """
    return Table(
        warehouse.spark, f"{warehouse.root}/page_accounts/{source}", schemas.PAGE_AUDIT
    )


def collect_live(
    warehouse: Warehouse,
    source: str,
    targets: DataFrame,
    sites: PageFetcher,
    page_count: int,
    with_details: bool = True,
) -> CollectionRun:
    """Crawl the source's sites, optionally fetch book detail pages, and store the cleaned rows as one batch.

    All fetches are kept in the warehouse's ``listing_pages`` and ``detail_pages``, but only this run's are read.
    """
    started, spark = time.monotonic(), warehouse.spark
    targets = with_page_count(targets, page_count).withColumn(
        "avec_fiches", lit(with_details)
    )
    layout = BOOK_CARDS if source == schemas.BOOKS else VEHICLE_CARDS
    listings = sites.walk_into(
        get_fetch_log(spark, f"{warehouse.root}/listing_pages"), targets, layout
    )
    details = None
    if source == schemas.VEHICLES:
        cleaned_df = materialize(
            clean_vehicles(scrape_vehicles(targets, listings), COLLECTION_ORDER)
        )
    else:
        if with_details:
            details = sites.fetch_into(
                get_fetch_log(spark, f"{warehouse.root}/detail_pages"),
                get_listed_book_urls(listings),
            )
        cleaned_df = materialize(
            clean_books(scrape_books(targets, listings, details), COLLECTION_ORDER)
        )

    pages = _count_found_per_page("listing", listings, layout.count())
    lineage = _get_listing_urls(cleaned_df, targets).select(
        lit("listing").alias("kind"), "url"
    )
    if details is not None:
        detail_counts = _count_found_per_page("detail", details, SPEC_TABLE_COUNT)
        pages = pages.union(
            detail_counts.withColumn("n_found", least("n_found", lit(1)))
        )
        lineage = lineage.union(cleaned_df.select(lit("detail"), "url"))
    extra_tables = {
        page_accounts(warehouse, source): _with_stored_counts(
            pages, lineage
        ).withColumn("source", lit(source))
    }
    return store_collection(
        warehouse, source, cleaned_df, page_count, started, extra_tables
    )


def _get_listing_urls(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Look up each row's listing page ``url``. Pages past a target's last row are filtered out before the shuffle."""
    cards = df.select("target_id", "page")
    last_pages = cards.groupBy("target_id").agg(F.max("page").alias("last_page"))
    pages = build_page_frontier(
        targets.join(last_pages.hint("merge"), "target_id")
    ).filter(col("page") <= col("last_page"))
    return cards.join(pages.hint("merge"), ["target_id", "page"])


def _count_found_per_page(
    kind: str, fetches: DataFrame, count_field: Count
) -> DataFrame:
    """Return one row per fetched URL, with the ``error`` and match count (``n_found``) of its best fetch."""
    counts = extract(fetches, ["url", "error", *FETCH_ORDER], n_found=count_field)
    # Choosing a URL's best fetch only requires knowing which had HTML, so use a placeholder to avoid shuffling it.
    best = best_fetches(counts.withColumn("html", when(col("n_found").isNotNull(), "")))
    return best.select(
        lit(kind).alias("kind"), "url", "error", zeroifnull("n_found").alias("n_found")
    )


def _with_stored_counts(pages: DataFrame, lineage: DataFrame) -> DataFrame:
    """Add ``n_stored`` to ``pages``. ``lineage`` has the ``kind`` and ``url`` of each stored row's source pages."""
    stored_counts = lineage.groupBy("kind", "url").count()
    n_stored = zeroifnull(when(col("n_found") > 0, col("count")))
    return pages.join(stored_counts, ["kind", "url"], "left").select(
        *pages.columns, n_stored.alias("n_stored")
    )
