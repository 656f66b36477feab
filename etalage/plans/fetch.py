"""Fetch pages into a table for downstream jobs to read."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from etalage import schemas
from etalage.markup.css import Selector
from etalage.operators.cards import CardLayout
from etalage.operators.columns import fit_to_schema
from etalage.operators.frontier import build_page_frontier
from etalage.operators.ordering import number_rows
from etalage.sources.store import Table, last_id
from etalage.sources.web import FetchPolicy, fetch_pages

# Limits the cost of a retry, since a failed task must refetch all of its pages.
_PAGES_PER_TASK = 5000


def get_fetch_log(spark: SparkSession, location: str) -> Table:
    """Return the fetch log table, which has the ``listing_pages`` schema plus ``error`` for failed fetches."""
    return Table(spark, location, schemas.FETCH_LOG)


@dataclass(frozen=True)
class PageFetcher:
    """Fetches pages from the live sites, or replays ``recorded`` responses if provided.

    Both public methods append each page or its error to a fetch log and return the new rows. Fetch IDs are
    assigned before fetching, so pages are written straight from the network to the table.
    """

    manners: FetchPolicy = FetchPolicy()
    recorded: DataFrame | None = None

    def fetch_into(self, fetch_log: Table, urls: DataFrame) -> DataFrame:
        """Fetch each distinct ``url`` in a frontier or backlog."""
        return self._fetch(fetch_log, urls.select("url").distinct(), ["url"], None)

    def walk_into(
        self, fetch_log: Table, targets: DataFrame, layout: CardLayout
    ) -> DataFrame:
        """Paginate each target of the layout's source, stopping at the first page without cards."""
        frontier = build_page_frontier(targets.filter(col("source") == layout.source))
        page_urls = frontier.select(col("target_id").alias("walk"), "page", "url")
        return self._fetch(
            fetch_log,
            page_urls,
            ["walk", "page"],
            Selector(layout.selector).is_found_in,
        )

    def _fetch(
        self,
        fetch_log: Table,
        urls: DataFrame,
        order_by: list[str],
        should_continue: Callable[[str], bool] | None,
    ) -> DataFrame:
        base_version = fetch_log.versions.latest()
        requests = number_rows(
            urls, order_by, "fetch_id", start=last_id(base_version) + 1
        )
        n_tasks = max(
            fetch_log.spark.sparkContext.defaultParallelism,
            requests.n_rows // _PAGES_PER_TASK,
        )
        fetched = fit_to_schema(
            fetch_pages(
                requests.rows, n_tasks, self.manners, self.recorded, should_continue
            ),
            fetch_log.schema,
        )
        return fetch_log.write(
            base_version,
            fetched,
            base_version.folders,
            last_id=last_id(base_version) + requests.n_rows,
        )
