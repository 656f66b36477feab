"""End-to-end collection job: scrape, clean, replace the source's table, export it and log the run."""

import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from etalage import schemas
from etalage.operators.cleaning import clean_books, clean_vehicles
from etalage.operators.frontier import pages_requested, with_page_count
from etalage.plans.scrape import COLLECTION_ORDER, scrape_books, scrape_vehicles
from etalage.sources.exports import write_csv_files
from etalage.sources.store import Table
from etalage.sources.versions import VersionedFolder, changing_together
from etalage.sources.warehouse import Warehouse


class CollectionRun(NamedTuple):
    """The run log entry for a collection."""

    source: str
    pages: int
    rows: int
    seconds: float


def collect_books(
    warehouse: Warehouse,
    targets: DataFrame,
    listing_fetches: DataFrame,
    detail_fetches: DataFrame | None,
    page_count: int | None = None,
) -> CollectionRun:
    """Collect all book targets as one batch. ``page_count`` overrides each target's page count."""

    def scrape_and_clean(crawl_targets: DataFrame) -> DataFrame:
        return clean_books(
            scrape_books(crawl_targets, listing_fetches, detail_fetches),
            COLLECTION_ORDER,
        )

    return _collect(warehouse, schemas.BOOKS, targets, scrape_and_clean, page_count)


def collect_vehicles(
    warehouse: Warehouse,
    targets: DataFrame,
    listing_fetches: DataFrame,
    page_count: int | None = None,
) -> CollectionRun:
    """Collect all vehicle targets as one batch. ``page_count`` overrides each target's page count."""

    def scrape_and_clean(crawl_targets: DataFrame) -> DataFrame:
        return clean_vehicles(
            scrape_vehicles(crawl_targets, listing_fetches), COLLECTION_ORDER
        )

    return _collect(warehouse, schemas.VEHICLES, targets, scrape_and_clean, page_count)


def store_collection(
    warehouse: Warehouse,
    source: str,
    cleaned_df: DataFrame,
    pages: int,
    started: float,
    extra_tables: Mapping[Table, DataFrame] | None = None,
) -> CollectionRun:
    """Replace the source's table with ``cleaned_df``, export it and log the run in one all-or-nothing transaction.

    An empty run is still logged, but leaves the table and its export unchanged. ``started`` is a
    ``time.monotonic()`` value. Any ``extra_tables`` are overwritten in the same transaction.
    """
    table, extra_tables = warehouse.tables[source], extra_tables or {}
    export = VersionedFolder(warehouse.spark, warehouse.export_location(source))
    with changing_together(
        *[t.versions for t in extra_tables],
        export,
        table.versions,
        warehouse.run_log.versions
    ):
        load_result = table.replace(cleaned_df, COLLECTION_ORDER)
        if load_result.n_rows:
            with export.replacing() as folder:
                write_csv_files(
                    load_result.rows.select(*schemas.CLEAN_SCHEMAS[source].names),
                    folder,
                )
        for extra_table, extra_df in extra_tables.items():
            extra_table.overwrite(extra_df)
        run = CollectionRun(
            source, pages, load_result.n_rows, time.monotonic() - started
        )
        warehouse.log_run(*run)
    return run


def _collect(
    warehouse: Warehouse,
    source: str,
    targets: DataFrame,
    scrape_and_clean: Callable[[DataFrame], DataFrame],
    page_count: int | None,
) -> CollectionRun:
    started = time.monotonic()
    if page_count is None:
        page_count = (
            targets.filter(col("source") == source)
            .agg(F.sum(pages_requested()))
            .first()[0]
            or 0
        )
    else:
        targets = with_page_count(targets, page_count)
    return store_collection(
        warehouse, source, scrape_and_clean(targets), page_count, started
    )
