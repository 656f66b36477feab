"""Queries over crawl targets and fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, octet_length, sequence

from etalage import schemas
from etalage.markup.fields import extract
from etalage.markup.sitemap import Sitemap
from etalage.operators import (
    columns,
    details,
    export_records,
    fetches,
    frontier,
    monitoring,
)
from etalage.operators.cards import BOOK_CARDS, LAYOUTS, VEHICLE_CARDS, read_cards
from etalage.operators.page_columns import (
    extract_attribute_columns,
    extract_text_columns,
)
from etalage.operators.walk import get_crawled_pages
from etalage.plans import scrape
from etalage.plans.fetch import PageFetcher, get_fetch_log
from etalage.plans.page_store import PageStore
from etalage.plans.sitemaps import publish_by_target, run_sitemap
from etalage.sources.export_files import read_folder
from etalage.sources.exports import write_csv_export, write_json_export
from etalage.sources.tables import find_table, read_table, ensure_min_partitions
from etalage.workspace import materialize, working_folder


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_targets")


def _read_listing_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def _read_detail_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_pages")


def _read_current_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.current_pages(_read_listing_fetches(spark, data_dir))


def _read_current_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.current_pages(_read_detail_fetches(spark, data_dir))


def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paginated URLs to crawl for each target."""
    return frontier.build_page_frontier(_targets(spark, data_dir)).select(
        "target_id", "page", "source", "url"
    )


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each target's pages, replaying recorded HTTP responses if available, and log each page or error."""
    responses_df = (
        read_table(spark, data_dir, "http_answers")
        if find_table(spark, data_dir, "http_answers")
        else None
    )
    fetch_log = get_fetch_log(spark, working_folder(spark, "fetches"))
    fetched_df = PageFetcher(recorded=responses_df).fetch_into(
        fetch_log, page_frontier(spark, data_dir)
    )
    return fetched_df.select(
        "fetch_id",
        "url",
        octet_length("html").cast("long").alias("html_bytes"),
        "error",
    )


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the listing fetches, then the detail fetches, into a page store, and list its current pages."""
    store = PageStore(spark, working_folder(spark, "page-store"))
    store.merge(_read_listing_fetches(spark, data_dir), "listing")
    store.merge(_read_detail_fetches(spark, data_dir), "detail")
    return store.summary()


def page_prefix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's pages, stopping at the first page that is missing or has no cards."""
    crawled_df = get_crawled_pages(
        _targets(spark, data_dir),
        _read_listing_fetches(spark, data_dir),
        LAYOUTS,
        read_cards=False,
    )
    return crawled_df.select("target_id", "page", "source", "url", "cards")


def html_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract visible text for six CSS selectors from each generic web page, using 'n/a' if there is no match."""
    selectors = {
        "heading": "article h1",
        "first_paragraph": "h1 + p",
        "advert": "div.ad",
        "third_link": "nav li:nth-child(3) a",
        "footer": "footer",
        "price": "p.price_color",
    }
    return extract_text_columns(
        ensure_min_partitions(
            read_table(spark, data_dir, "pages").select("page_id", "html")
        ),
        selectors,
        "n/a",
    )


def html_attr_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the language, charset, first navigation link and first script from each generic web page."""
    attributes = {
        "lang": ("html", "lang"),
        "charset": ("meta", "charset"),
        "first_link": ("nav a", "href"),
        "link_title": ("nav a", "title"),
        "script_text": ("script", "textContent"),
    }
    return extract_attribute_columns(
        ensure_min_partitions(read_table(spark, data_dir, "pages")), attributes
    ).select("page_id", *attributes)


def book_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per book card on the current listing pages."""
    cards_df = read_cards(_read_current_listing_pages(spark, data_dir), BOOK_CARDS)
    return cards_df.select(
        "page_url",
        "pos",
        "titre",
        "prix",
        "disponibilite",
        "nb_produits_page",
        "note",
        "url",
    )


def vehicle_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per vehicle ad on the current listing pages."""
    cards_df = read_cards(_read_current_listing_pages(spark, data_dir), VEHICLE_CARDS)
    return cards_df.select("page_url", "pos", *VEHICLE_CARDS.text_fields)


def cards_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book card's position and the card count of its page, including duplicates."""
    counts_df = extract(
        _read_current_listing_pages(spark, data_dir), ["url"], cards=BOOK_CARDS.count()
    ).filter(col("cards") > 0)
    positions = explode(sequence(lit(1), col("cards")))
    return counts_df.select("url", positions, "cards").toDF(
        "page_url", "pos", "nb_produits_page"
    )


def rating_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rating token from each book card's CSS classes."""
    cards_df = read_cards(
        _read_current_listing_pages(spark, data_dir),
        BOOK_CARDS.reading("rating_classes"),
    )
    return cards_df.select("page_url", "pos", "note")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform book cards to the raw book schema, filling the missing detail columns with ''."""
    return columns.conform_columns(
        book_cards(spark, data_dir), ["page_url", "pos", *scrape.RAW_BOOK_COLUMNS]
    )


def spec_table_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the specification table of each current detail page as key-value pairs."""
    return details.extract_spec_rows(_read_current_detail_pages(spark, data_dir))


def book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the review count, tax, category and description from each valid detail page."""
    return details.book_details(_read_current_detail_pages(spark, data_dir))


def detail_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each book card to its detail fields, using '' if the detail page is missing or invalid."""
    cards_df = materialize(book_cards(spark, data_dir))
    return details.add_details(cards_df, _read_detail_fetches(spark, data_dir))


def scrape_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape each catalogue into the raw book table, adding detail fields for targets that enable them."""
    return scrape.scrape_books(
        _targets(spark, data_dir),
        _read_listing_fetches(spark, data_dir),
        _read_detail_fetches(spark, data_dir),
    )


def scrape_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape each seller's pages into the raw vehicle table, stopping at the first page without ads."""
    return scrape.scrape_vehicles(
        _targets(spark, data_dir), _read_listing_fetches(spark, data_dir)
    )


def _scrape_sitemap_records(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    start_urls_df = (
        page_frontier(spark, data_dir).filter(col("source") == source).drop("source")
    )
    listing_df = _read_listing_fetches(spark, data_dir)
    detail_df = _read_detail_fetches(spark, data_dir)
    return materialize(
        run_sitemap(Sitemap.bundled(source), start_urls_df, listing_df, detail_df).drop(
            "url"
        )
    )


def sitemap_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vehicle sitemap over the vehicle targets' pages and export the raw records as CSV."""
    records_df = _scrape_sitemap_records(spark, data_dir, schemas.VEHICLES)
    write_csv_export(records_df, working_folder(spark, "raw-export"))
    return records_df


def sitemap_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the book sitemap, which follows each book's link, and export the raw records as JSON."""
    records_df = _scrape_sitemap_records(spark, data_dir, schemas.BOOKS)
    write_json_export(records_df, working_folder(spark, "raw-export"))
    return records_df


def publish_sitemap_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both sitemaps' records as one raw export per target, then read them back as one row per cell."""
    export_dir = working_folder(spark, "export-files")
    publish_by_target(
        _scrape_sitemap_records(spark, data_dir, schemas.VEHICLES),
        f"{export_dir}/raw",
        "csv",
    )
    publish_by_target(
        _scrape_sitemap_records(spark, data_dir, schemas.BOOKS),
        f"{export_dir}/raw",
        "json",
    )
    exports_df = export_records.select_raw_exports(read_folder(spark, export_dir))
    numbered_df = exports_df.join(
        export_records.build_export_catalog(exports_df).select("file_name", "file_no"),
        "file_name",
    )
    cells_df = export_records.extract_cells(numbered_df, keep=["file_name", "file_no"])
    return cells_df.select(
        "file_name", "file_no", "n_rows", "row_no", "col_no", "column_name", "cell"
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's crawl progress, stop reason and count of stored pages not reached."""
    return monitoring.compute_crawl_coverage(
        _targets(spark, data_dir), _read_listing_fetches(spark, data_dir)
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empty rate of each card field per target, to detect changes in site markup."""
    return monitoring.compute_selector_health(
        _targets(spark, data_dir), _read_listing_fetches(spark, data_dir)
    )


def detail_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book URLs to fetch next because their detail page is missing or invalid."""
    return monitoring.find_detail_backlog(
        book_cards(spark, data_dir), _read_detail_fetches(spark, data_dir)
    )


def linked_page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum link depth of each book reachable from the catalogues via related-book links."""
    return scrape.compute_linked_page_depth(
        _read_listing_fetches(spark, data_dir), _read_detail_fetches(spark, data_dir)
    )
