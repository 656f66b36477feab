"""What a Python worker holds at once doesn't grow with its task. All pages and texts are made up for the tests."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from etalage import schemas
from etalage.markup.fields import First, extract
from etalage.plans.collect import collect_books, collect_vehicles
from etalage.plans.scrape import compute_linked_page_depth
from etalage.plans.sitemaps import publish_by_target
from etalage.session import limit_arrow_batch_size, overriding
from etalage.sources.warehouse import Warehouse
from etalage.sources.web import fetch_pages
from tests.helpers import at, create_df, collect_rows

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 6 << 20
PADDING = f"<!--{'x' * (1 << 20)}-->"
URL_TEMPLATE = "http://shop.example/{}"
URLS = {page: URL_TEMPLATE.format(page) for page in range(1, 11)}


@pytest.fixture(autouse=True)
def refusing_large_batches(spark):
    """Unset the Arrow batch size limit, use one shuffle partition, and fail if a worker gets an oversized batch."""
    original_map_in_arrow = ClassicDataFrame.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > MAX_BATCH_BYTES:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    with overriding(spark, {BATCH_BYTES_KEY: 1, "spark.sql.shuffle.partitions": 1}):
        spark.conf.unset(BATCH_BYTES_KEY)
        with patch.object(ClassicDataFrame, "mapInArrow", checked_map_in_arrow):
            yield


def create_large_pages_df(spark, html_template):
    rows = [
        {
            "fetch_id": page,
            "url": url,
            "fetched_at": at(1),
            "html": html_template.format(page) + PADDING,
        }
        for page, url in URLS.items()
    ]
    return create_df(spark, schemas.FETCHES, rows).coalesce(1)


def test_preserves_configured_batch_size_limit(spark):
    spark.conf.set(BATCH_BYTES_KEY, "1234")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_KEY) == "1234"


def test_recorded_responses_are_replayed_in_small_batches(spark):
    responses = [
        {"answer_id": page, "url": url, "status": 200, "body": PADDING.encode()}
        for page, url in URLS.items()
    ]
    requests_df = create_df(spark, "fetch_id long, url string", list(URLS.items()))
    fetched_df = fetch_pages(
        requests_df, 1, recorded=create_df(spark, schemas.HTTP_RESPONSES, responses)
    )
    assert dict(collect_rows(fetched_df, "fetch_id", "html")) == dict.fromkeys(
        URLS, PADDING
    )


def test_pages_are_parsed_in_small_batches(spark):
    headings_df = extract(
        create_large_pages_df(spark, "<h1>{}</h1>"), ["fetch_id"], heading=First("h1")
    )
    assert sorted(collect_rows(headings_df)) == [(page, str(page)) for page in URLS]


def test_logged_collection_reads_pages_in_small_batches(spark, tmp_path):
    targets_df = create_df(
        spark,
        schemas.CRAWL_TARGETS,
        [(1, schemas.VEHICLES, URL_TEMPLATE, len(URLS), None)],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    collect_vehicles(
        warehouse,
        targets_df,
        create_large_pages_df(
            spark, "<div class=ad-specification><h4>Car {}</h4></div>"
        ),
    )
    assert collect_rows(warehouse.run_log.read(), "nb_pages", "nb_lignes") == [
        (len(URLS), len(URLS))
    ]


def test_page_count_override_keeps_batches_small(spark, tmp_path):
    targets_df = create_df(
        spark, schemas.CRAWL_TARGETS, [(1, schemas.BOOKS, URL_TEMPLATE, 1, None)]
    )
    listings_df = create_large_pages_df(
        spark,
        "<article class=product_pod><h3><a href=book{} title=T></a></h3></article>",
    )
    assert collect_books(
        Warehouse(spark, str(tmp_path)), targets_df, listings_df, None, len(URLS)
    ).rows == len(URLS)


def test_links_are_extracted_in_small_batches(spark):
    listings_df = create_large_pages_df(
        spark, "<article class=product_pod><h3><a href={}></a></h3></article>"
    )
    depths_df = compute_linked_page_depth(
        listings_df,
        create_large_pages_df(spark, "<div class=related><a href=unlisted></a></div>"),
    )
    expected = [(url, 0, True, None) for url in URLS.values()] + [
        (URL_TEMPLATE.format("unlisted"), 1, False, URLS[1])
    ]
    assert sorted(collect_rows(depths_df)) == sorted(expected)


def test_complete_export_is_written_from_small_batches(spark, tmp_path):
    records_df = create_df(
        spark,
        "target_id long, page long, text string",
        [(7, page, PADDING) for page in URLS],
    )
    publish_by_target(records_df, str(tmp_path), "json")
    assert json.loads((tmp_path / "sitemap_7.json").read_text()) == [
        {"page": page, "text": PADDING} for page in URLS
    ]
