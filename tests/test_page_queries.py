"""Tests that compare the page queries with pure-Python reference implementations on sample and synthetic data."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from etalage import schemas
from etalage.queries import cleaning_sql, loads, pages
from etalage.sources.http import HttpResponse
from tests import plain
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    load,
    collect_rows,
    run_sql,
)
from tests.plain import Crawl, attribute, find_descendants, link, text

pytestmark = pytest.mark.parametrize(
    "data_dir", ["sf0.01", "odd", "awkward"], indirect=True
)

SOURCES = ("livres", "vehicules")


def clean_with_sql(work_dir, source, scraped, per="true"):
    """Clean scraped rows with the reference SQL, using ``target_id`` as ``run_id``. Rows must be in scrape order."""
    table_name, schema, build_cleaning_sql = {
        "livres": ("raw_books", schemas.RAW_BOOKS, cleaning_sql.kept_books),
        "vehicules": ("raw_vehicles", schemas.RAW_VEHICLES, cleaning_sql.kept_ads),
    }[source]
    raw_rows = [
        row | {"row_id": row_id, "run_id": row["target_id"]}
        for row_id, row in enumerate(scraped)
    ]
    pq.write_table(
        pa.Table.from_pylist(raw_rows, to_arrow_schema(schema)),
        work_dir / f"{table_name}.parquet",
    )
    return run_sql(
        work_dir, f"FROM ({build_cleaning_sql(per)}) ORDER BY row_id"
    ).to_pylist()


def last_id(data_dir, table):
    return max(row["id"] for row in load(data_dir, table))


def test_text_columns(spark, data_dir):
    def build_expected_row(row):
        page = plain.Document(row["html"] or "").root
        after_heading = [
            node
            for h1 in page.find_all("h1")
            for node in h1.later_siblings()[:1]
            if node.name == "p"
        ]
        third_items = [
            item
            for item in find_descendants(page.find_all("nav"), "li")
            if item.parent.elements()[2:3] == [item]
        ]
        selector_matches = [
            find_descendants(page.find_all("article"), "h1"),
            after_heading,
            page.find_all("div", "ad"),
            find_descendants(third_items, "a"),
            page.find_all("footer"),
            page.find_all("p", "price_color"),
        ]
        return row["page_id"], *[text(nodes, "n/a") for nodes in selector_matches]

    assert_same_rows(
        pages.html_text_column(spark, data_dir),
        [build_expected_row(row) for row in load(data_dir, "pages")],
    )


def test_attribute_columns(spark, data_dir):
    def build_expected_row(row):
        page = plain.Document(row["html"] or "").root
        anchors = find_descendants(page.find_all("nav"), "a")
        script = "".join(
            node.content(visible=False).strip() for node in page.find_all("script")[:1]
        )
        language = attribute(page.find_all("html"), "lang")
        charset = attribute(page.find_all("meta"), "charset")
        return (
            row["page_id"],
            language,
            charset,
            link(anchors, row["url"]),
            attribute(anchors, "title"),
            script,
        )

    assert_same_rows(
        pages.html_attr_column(spark, data_dir),
        [build_expected_row(row) for row in load(data_dir, "pages")],
    )


def test_cards(spark, data_dir):
    crawl = Crawl(data_dir)
    books = crawl.all_cards("livres")
    assert_same_table(
        pages.vehicle_cards(spark, data_dir), crawl.all_cards("vehicules")
    )
    assert_same_table(pages.book_cards(spark, data_dir), books)
    assert_same_table(
        pages.conform_columns(spark, data_dir),
        [card | plain.EMPTY_DETAILS for card in books],
    )
    for query, column in (
        (pages.cards_per_page, "nb_produits_page"),
        (pages.rating_token, "note"),
    ):
        assert_same_rows(
            query(spark, data_dir),
            [(card["page_url"], card["pos"], card[column]) for card in books],
        )


def test_detail_pages(spark, data_dir):
    crawl = Crawl(data_dir)
    specs = [
        (url, *spec)
        for url, page in crawl.detail_pages.items()
        for spec in plain.facts(page).items()
    ]
    assert_same_rows(pages.spec_table_map(spark, data_dir), specs)
    assert_same_table(
        pages.book_details(spark, data_dir),
        [{"url": url} | row for url, row in crawl.details.items()],
    )
    joined = [card | crawl.details_of(card) for card in crawl.all_cards("livres")]
    assert_same_table(pages.detail_lookup_join(spark, data_dir), joined)


def test_paginated_crawls(spark, data_dir):
    crawl = Crawl(data_dir)
    crawled_pages = [
        (target["target_id"], page, target["source"], url, len(cards))
        for target in crawl.of(*SOURCES)
        for page, url, cards in crawl.walk(target)
    ]
    assert_same_rows(pages.page_prefix_scan(spark, data_dir), crawled_pages)
    assert_same_table(pages.scrape_books(spark, data_dir), crawl.scrape("livres"))
    assert_same_table(pages.scrape_vehicles(spark, data_dir), crawl.scrape("vehicules"))


def test_crawl_coverage(spark, data_dir):
    crawl = Crawl(data_dir)
    fetches_by_url = plain.group_by_url(crawl.listing_fetches)

    def build_expected_row(target):
        visits = crawl.visits(target)
        crawled = crawl.walk(target)
        stop_page = None
        outcome = "complete" if visits else "invalid"
        if len(crawled) < len(visits):
            stop_page, url, _ = visits[len(crawled)]
            outcome = (
                "no_cards"
                if url in crawl.listings
                else "fetch_failed" if url in fetches_by_url else "never_fetched"
            )
        n_cards = sum(len(visit[2]) for visit in crawled)
        n_missed = sum(bool(visit[2]) for visit in visits[len(crawled) :])
        return (
            target["target_id"],
            len(visits),
            len(crawled),
            n_cards,
            stop_page,
            outcome,
            n_missed,
        )

    assert_same_rows(
        pages.crawl_coverage(spark, data_dir),
        [build_expected_row(target) for target in crawl.of(*SOURCES)],
    )


def test_selector_health(spark, data_dir):
    crawl = Crawl(data_dir)
    fields = {
        "livres": ["titre", "prix", "disponibilite", "note", "url"],
        "vehicules": plain.AD_FIELDS,
    }
    expected = []
    for target in filter(crawl.walk, crawl.of(*SOURCES)):
        for name in fields[target["source"]]:
            values = {
                page: [card[name] for card in cards]
                for page, _, cards in crawl.walk(target)
            }
            n_cards = sum(map(len, values.values()))
            n_empty = sum(texts.count("") for texts in values.values())
            blank_pages = [page for page, texts in values.items() if not any(texts)]
            expected.append(
                (
                    target["target_id"],
                    name,
                    n_cards,
                    n_empty,
                    n_empty / n_cards,
                    len(blank_pages),
                    min(blank_pages, default=None),
                )
            )
    assert_same_rows(pages.selector_health(spark, data_dir), expected)


def test_detail_backlog(spark, data_dir):
    crawl = Crawl(data_dir)
    fetches_by_url = plain.group_by_url(crawl.detail_fetches)
    expected = [
        (
            url,
            n_cards,
            (
                "no_table"
                if url in crawl.detail_pages
                else "fetch_failed" if fetches_by_url[url] else "never_fetched"
            ),
            len({fetch["fetch_id"] for fetch in fetches_by_url[url]}),
            max((fetch["fetched_at"] for fetch in fetches_by_url[url]), default=None),
        )
        for url, n_cards in plain.count_listed_urls(crawl).items()
        if url not in crawl.details
    ]
    assert_same_rows(pages.detail_backlog(spark, data_dir), expected)


def test_linked_page_depth(spark, data_dir):
    crawl = Crawl(data_dir)
    visited = frontier = dict.fromkeys(plain.count_listed_urls(crawl), (0, None))
    while frontier:
        next_frontier = {}
        for url in sorted(frontier.keys() & crawl.detail_pages.keys()):
            for anchor in find_descendants(
                crawl.detail_pages[url].find_all("div", "related"), "a"
            ):
                if (target := link([anchor], url)) and target not in visited:
                    next_frontier.setdefault(target, (frontier[url][0] + 1, url))
        visited, frontier = visited | next_frontier, next_frontier
    expected = [
        (url, depth, url in crawl.detail_pages, parent_url)
        for url, (depth, parent_url) in visited.items()
    ]
    assert max(depth for depth, _ in visited.values()) > 2
    assert_same_rows(pages.linked_page_depth(spark, data_dir), expected)


def iter_sitemap_cards(crawl, source, *selector):
    for target in crawl.of(source):
        for page, url in plain.build_frontier(target):
            cards = (
                crawl.listings[url].find_all(*selector) if url in crawl.listings else []
            )
            for position, card in enumerate(cards, 1):
                yield (target["target_id"], page, position), url, card


def test_flat_sitemap(spark, data_dir):
    expected = [
        (*key, *[text(nodes, None) for nodes in plain.find_ad_elements(card).values()])
        for key, _, card in iter_sitemap_cards(
            Crawl(data_dir), "vehicules", "div", "ad-specification"
        )
    ]
    assert_same_rows(pages.sitemap_flat(spark, data_dir), expected)


def test_linked_sitemap(spark, data_dir):
    crawl = Crawl(data_dir)
    expected = []
    for key, url, card in iter_sitemap_cards(crawl, "livres", "article", "product_pod"):
        anchors = find_descendants(card.find_all("h3"), "a")
        detail_url = link(anchors, url, None)
        page = crawl.detail_pages.get(detail_url, plain.Document("").root)
        cells = find_descendants(page.find_all("table", "table-striped"), "td")
        values = [
            text(anchors, None),
            text(card.find_all("p", "price_color"), None),
            text(card.find_all("p", "instock", "availability"), None),
            attribute(card.find_all("p", "star-rating"), "class", None),
            detail_url,
            text(
                [
                    node
                    for node in plain.find_description_siblings(page)[:1]
                    if node.name == "p"
                ],
                None,
            ),
            text(
                find_descendants(
                    find_descendants(page.find_all("ul", "breadcrumb"), "li")[2:3], "a"
                ),
                None,
            ),
            "\n".join(text([cell]) for cell in cells) if cells else None,
        ]
        expected.append((*key, *values))
    assert_same_rows(pages.sitemap_linked(spark, data_dir), expected)


def test_ingestion(spark, data_dir, tmp_path):
    for source, query in (
        ("livres", loads.ingest_books),
        ("vehicules", loads.ingest_vehicles),
    ):
        cleaned_rows = clean_with_sql(tmp_path, source, Crawl(data_dir).scrape(source))
        result = query(spark, data_dir)
        expected = [
            row | {"id": new_id}
            for new_id, row in enumerate(cleaned_rows, last_id(data_dir, source) + 1)
        ]
        assert_same_rows(
            result, [tuple(row[name] for name in result.columns) for row in expected]
        )


def test_run_log_append(spark, data_dir, tmp_path):
    crawl = Crawl(data_dir)
    existing_entries = [
        (row["id"], row["source"], row["nb_pages"], row["nb_lignes"])
        for row in load(data_dir, "journal_scraping")
    ]
    pages_requested = sum(
        len(plain.build_frontier(target)) for target in crawl.of("vehicules")
    )
    rows_written = len(clean_with_sql(tmp_path, "vehicules", crawl.scrape("vehicules")))
    new_entry = (
        last_id(data_dir, "journal_scraping") + 1,
        "vehicules",
        pages_requested,
        rows_written,
    )
    assert_same_rows(
        loads.run_log_append(spark, data_dir), [*existing_entries, new_entry]
    )


def test_collect_command(spark, data_dir, tmp_path):
    expected = []
    for run_no, (source, page_count) in enumerate(
        [("livres", 2), ("vehicules", 100)], 1
    ):
        rows_written = len(
            clean_with_sql(
                tmp_path,
                source,
                Crawl(data_dir).scrape(source, nb_pages=page_count, avec_fiches=False),
            )
        )
        log_id = last_id(data_dir, "journal_scraping") + run_no
        expected.append(
            (
                log_id,
                source,
                page_count,
                rows_written,
                last_id(data_dir, source) + rows_written,
            )
        )
    assert_same_rows(loads.collect_command(spark, data_dir), expected)


def test_ingest_restart(spark, data_dir, tmp_path):
    crawl = Crawl(data_dir)
    cleaned_rows = clean_with_sql(
        tmp_path, "vehicules", crawl.scrape("vehicules"), per="run_id"
    )
    expected = []
    for target in crawl.of("vehicules"):
        ids = [
            new_id
            for new_id, row in enumerate(cleaned_rows, 1)
            if row["run_id"] == target["target_id"]
        ]
        bounds = min(ids, default=None), max(ids, default=None)
        expected.append(
            (
                target["target_id"],
                len(plain.build_frontier(target)),
                len(ids),
                len(ids),
                *bounds,
            )
        )
    assert_same_rows(loads.ingest_restart(spark, data_dir), expected)


def test_live_collect(spark, data_dir, tmp_path):
    recordings = sorted(
        load(data_dir, "http_answers"), key=lambda row: row["answer_id"]
    )
    responses = {
        row["url"]: HttpResponse(*[row[name] for name in HttpResponse._fields])
        for row in recordings
    }
    visits, stored_counts = {}, Counter()

    def find_spec_table(_url, page):
        return page.find_all("table", "table-striped")[:1]

    def scrape_page(source, page_type, url, parse):
        response = responses.get(url, HttpResponse())
        error = response.error(60 if source == "livres" else 65)
        items = [] if error else list(parse(url, plain.Document(response.text()).root))
        visits[source, page_type, url] = error, len(items)
        return items

    for source, parse in (
        ("livres", plain.book_cards),
        ("vehicules", plain.vehicle_cards),
    ):
        scraped = []
        for target in Crawl(data_dir).of(source):
            for _, url in plain.build_frontier(target | {"nb_pages": 100}):
                if not (cards := scrape_page(source, "listing", url, parse)):
                    break
                scraped += [
                    card | {"target_id": target["target_id"], "page_url": url}
                    for card in cards
                ]
        detail_urls = {card.get("url") for card in scraped} - {None, ""}
        valid_urls = {
            url
            for url in detail_urls
            if scrape_page(source, "detail", url, find_spec_table)
        }
        for row in clean_with_sql(tmp_path, source, scraped):
            card = scraped[row["row_id"]]
            stored_counts[source, "listing", card["page_url"]] += 1
            stored_counts[source, "detail", card.get("url")] += (
                card.get("url") in valid_urls
            )
    assert_same_rows(
        loads.live_collect(spark, data_dir),
        [(*key, *visits[key], stored_counts[key]) for key in visits],
    )


def test_publish_sitemap_exports(spark, data_dir):
    files = {}
    for query, suffix, null_value in (
        (pages.sitemap_flat, "csv", ""),
        (pages.sitemap_linked, "json", None),
    ):
        records = query(spark, data_dir)
        for target_id, *values in sorted(
            collect_rows(records), key=lambda row: row[:3]
        ):
            texts = [null_value if value is None else str(value) for value in values]
            files.setdefault(f"sitemap_{target_id}.{suffix}", []).append(
                zip(records.columns[1:], texts)
            )
    expected = [
        (name, file_no, len(files[name]), row_no, col_no, *cell)
        for file_no, name in enumerate(sorted(files), 1)
        for row_no, record in enumerate(files[name], 1)
        for col_no, cell in enumerate(
            sorted(record) if name.endswith("json") else record, 1
        )
    ]
    assert_same_rows(pages.publish_sitemap_exports(spark, data_dir), expected)
