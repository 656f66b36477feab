"""The page store: the latest successful fetch of each URL, updated incrementally from batches of fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, octet_length

from etalage import schemas
from etalage.operators.fetches import current_pages
from etalage.sources.store import UpsertTable

_PAGE_KEYS = ["kind", "url"]


class PageStore:
    """Stores each URL's current HTML in ``pages`` and the IDs of all its fetches in ``attempts``.

    Merges are idempotent, so an interrupted merge can safely be retried.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.pages = UpsertTable(
            spark,
            f"{location}/pages",
            schemas.STORED_PAGES,
            lambda pages: current_pages(pages, _PAGE_KEYS),
        )
        self.attempts = UpsertTable(
            spark, f"{location}/attempts", schemas.FETCH_ATTEMPTS, DataFrame.distinct
        )

    def merge(self, fetches: DataFrame, kind: str) -> None:
        """Upsert fetches for one ``kind`` of page. Fetches may arrive in any order."""
        labelled = fetches.withColumn("kind", lit(kind))
        self.attempts.upsert(labelled.select(*schemas.FETCH_ATTEMPTS.names).distinct())
        self.pages.upsert(
            current_pages(labelled, _PAGE_KEYS).withColumn(
                "html_bytes", octet_length("html")
            )
        )

    def summary(self) -> DataFrame:
        """Return the current pages without their HTML, with each URL's attempt count in ``fetches``."""
        counts = (
            self.attempts.read().groupBy(*_PAGE_KEYS).agg(count("*").alias("fetches"))
        )
        return self.pages.read().drop("html").join(counts, _PAGE_KEYS)
