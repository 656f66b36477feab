"""Extract raw rows from crawl targets and stored fetches, in collection order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from etalage import schemas
from etalage.operators.cards import BOOK_CARDS, VEHICLE_CARDS, read_cards
from etalage.operators.columns import conform_columns
from etalage.operators.details import add_details, related_links
from etalage.operators.fetches import current_pages
from etalage.operators.graphs import breadth_first_search
from etalage.operators.walk import get_crawled_pages
from etalage.workspace import materialize

COLLECTION_ORDER = ("target_id", "page", "pos")
RAW_BOOK_COLUMNS = schemas.drop_fields(schemas.CLEAN_BOOKS, "en_stock").names


def scrape_vehicles(targets: DataFrame, listing_fetches: DataFrame) -> DataFrame:
    """Return one raw row per ad on each vehicle target's crawled pages."""
    ads = VEHICLE_CARDS.rows(
        get_crawled_pages(targets, listing_fetches, [VEHICLE_CARDS])
    )
    return ads.select(*COLLECTION_ORDER, *VEHICLE_CARDS.text_fields)


def scrape_books(
    targets: DataFrame, listing_fetches: DataFrame, detail_fetches: DataFrame | None
) -> DataFrame:
    """Return one raw row per book on each book target's crawled pages.

    Detail fields are added unless the target's ``avec_fiches`` is false or there are no ``detail_fetches``.
    """
    books = BOOK_CARDS.rows(get_crawled_pages(targets, listing_fetches, [BOOK_CARDS]))
    if detail_fetches is not None:
        needs_details = coalesce("avec_fiches", lit(True))
        books = add_details(materialize(books), detail_fetches, needs_details)
    return conform_columns(books, [*COLLECTION_ORDER, *RAW_BOOK_COLUMNS])


def get_listed_book_urls(listing_fetches: DataFrame) -> DataFrame:
    """Return the non-empty ``url`` values of the book cards on the current listing pages."""
    cards = read_cards(current_pages(listing_fetches), BOOK_CARDS.reading("link"))
    return cards.select("url").filter(col("url") != "")


def compute_linked_page_depth(
    listing_fetches: DataFrame, detail_fetches: DataFrame
) -> DataFrame:
    """Find the shortest path to every book URL reachable from the catalogues through related-book links.

    Listed books have depth 0; books at a greater depth do not appear on any catalogue page.
    """
    graph = related_links(current_pages(detail_fetches)).withColumnRenamed(
        "url", "node"
    )
    reachable = breadth_first_search(
        get_listed_book_urls(listing_fetches).toDF("node"), graph
    )
    return reachable.select("node", "depth", "in_graph", "via").toDF(
        "url", "depth", "has_page", "via_url"
    )
