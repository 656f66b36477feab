"""Tests for page fetching with a mocked network. All sites and pages are synthetic."""

import io
import time
import urllib.request
from email.message import Message
from urllib.error import HTTPError

import pytest

from etalage import schemas
from etalage.operators.cards import BOOK_CARDS
from etalage.operators.fetches import current_pages
from etalage.plans.fetch import PageFetcher, get_fetch_log
from etalage.plans.live import collect_live, page_accounts
from etalage.session import overriding
from etalage.sources.http import HttpResponse, request
from etalage.sources.warehouse import Warehouse
from etalage.sources.web import FetchPolicy, fetch_pages
from tests.helpers import create_df, collect_rows


def create_requests_df(spark, urls):
    return create_df(spark, "fetch_id long, url string", enumerate(urls))


@pytest.fixture
def requested(monkeypatch):
    """Mock ``urlopen`` to return a Latin-1 page or raise HTTP 410, and record the requested URLs."""
    urls = []

    def fake_urlopen(http_request, timeout):
        urls.append(http_request.full_url)
        if http_request.full_url.endswith("gone"):
            raise HTTPError(http_request.full_url, 410, "Gone", Message(), None)
        response = io.BytesIO("<p>café".encode("latin-1"))
        response.status, response.headers = 200, Message()
        response.headers["Content-Type"] = "text/html; charset=iso-8859-1"
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return urls


def test_request_encodes_url_and_decodes_body(requested):
    response = request("https://shop.example/é b%20?page=1", time_limit=5)
    assert (response.error(5), response.text()) == (None, "<p>café")
    assert requested == ["https://shop.example/%C3%A9%20b%20?page=1"]


def test_request_reports_timeouts_http_errors_and_oversized_bodies(
    requested, monkeypatch
):
    assert request("https://shop.example/", time_limit=0).error(0) == "timeout"
    assert request("https://shop.example/gone", time_limit=5).error(5) == "http 410"
    monkeypatch.setattr("etalage.sources.http.MAX_BODY_BYTES", 3)
    assert request("https://shop.example/", time_limit=5).error(5) == "too large"


def test_request_rejects_file_urls(requested):
    assert request("file:///notes.txt", time_limit=5).error(5) == "no connection"
    assert requested == []


@pytest.mark.parametrize(
    ("declared", "actual"),
    [
        ("ISO-8859-15", "iso-8859-15"),
        ("iso-8859-1", "cp1252"),
        ("iso-8859-1", "utf-8-sig"),
        (None, "utf-16"),
    ]
    + [
        (unknown, actual)
        for unknown in (None, "", "x-maison", "base64")
        for actual in ("utf-8", "cp1252")
    ],
)
def test_body_decoding_matches_browser_behavior(declared, actual):
    assert HttpResponse(200, 0, declared, "é 5 €".encode(actual)).text() == "é 5 €"


def test_fetch_log_stores_successes_and_failures(spark, tmp_path):
    def send(url, time_limit):
        return HttpResponse(
            200, 1000 * time_limit + ("slow" in url), None, f"<p>{url}".encode()
        )

    log = get_fetch_log(spark, str(tmp_path))
    fetcher = PageFetcher(FetchPolicy(time_limit=3, send=send))
    requests_df = create_requests_df(
        spark, ["http://up.example/", "http://slow.example/", "http://up.example/"]
    )
    assert [fetcher.fetch_into(log, requests_df).count() for _ in range(2)] == [2, 2]
    expected = [(None, "timeout"), ("<p>http://up.example/", None)] * 2
    assert sorted(collect_rows(log.read(), "fetch_id", "html", "error")) == [
        (i, *row) for i, row in enumerate(expected, 1)
    ]
    assert collect_rows(current_pages(log.read()), "fetch_id") == [(4,)]


@pytest.mark.parametrize("goes_on", [None, bool])
def test_replay_uses_latest_response_for_null_empty_and_duplicate_urls(
    spark, many_partitions, goes_on
):
    responses = [
        (1, "a", b"old"),
        (2, "a", b"new"),
        (2, "a", b"new"),
        (3, None, b"null"),
        (4, "", b"empty"),
    ]
    responses = [
        {"answer_id": row_id, "url": url, "status": 200, "body": body}
        for row_id, url, body in responses
    ]
    responses += [
        {"answer_id": 5, "url": "b", "status": 200},
        {"answer_id": 6, "url": "b", "status": 404},
    ]
    requests_df = create_requests_df(spark, ["a", "a", None, "", "b", "c"]).selectExpr(
        "*", "fetch_id AS walk"
    )

    def replay(rows):
        fetched_df = fetch_pages(
            requests_df,
            2,
            recorded=create_df(spark, schemas.HTTP_RESPONSES, rows),
            goes_on=goes_on,
        )
        return [
            html or error
            for _, html, error in sorted(
                collect_rows(fetched_df, "fetch_id", "html", "error")
            )
        ]

    assert replay(responses) == [
        "new",
        "new",
        "null",
        "empty",
        "http 404",
        "no connection",
    ]
    assert replay([]) == ["no connection"] * 6


def test_backs_off_after_timeouts_then_fetches_remaining_pages(spark):
    def send(url, time_limit):
        return (
            HttpResponse(None, 1e9)
            if int(url.rpartition("/")[2]) < 3
            else HttpResponse(200, 0, None, b"page")
        )

    policy = FetchPolicy(connections_per_host=1, pause=0.1, send=send)
    fetched_df = fetch_pages(
        create_requests_df(
            spark, [f"http://stalling.example/{page}" for page in range(100)]
        ),
        2,
        policy,
    )
    _, errors, timestamps = zip(
        *sorted(collect_rows(fetched_df, "fetch_id", "error", "fetched_at"))
    )
    assert errors == ("timeout",) * 3 + (None,) * 97
    assert all(
        (timestamps[i + 1] - timestamps[i]).total_seconds() >= 0.1 * 2**i
        for i in range(3)
    )


def test_task_fetches_hosts_concurrently_within_per_host_limit(spark):
    in_flight = []

    def send(url, time_limit):
        in_flight.append(host := url.split("/")[2])
        time.sleep(0.1)
        counts = f"{in_flight.count(host)} {len(in_flight)}"
        in_flight.remove(host)
        return HttpResponse(200, 0, None, counts.encode())

    requests_df = create_requests_df(
        spark, [f"http://{host}.example/{page}" for host in "abc" for page in range(12)]
    )
    fetched_df = fetch_pages(
        requests_df,
        1,
        FetchPolicy(connections_per_host=2, requests_per_task=5, send=send),
    )
    host_concurrency, task_concurrency = zip(
        *[map(int, html.split()) for (html,) in collect_rows(fetched_df, "html")]
    )
    assert (max(host_concurrency), max(task_concurrency)) == (2, 5)


@pytest.mark.parametrize("with_details", [True, False])
def test_live_collection_stops_paginating_at_empty_or_failed_page(
    spark, tmp_path, with_details
):
    card = "<article class=product_pod><h3><a href=book title=T></a></h3></article>"
    bodies = {"a1": card * 2, "a2": card, "a3": "<p>the end", "a4": card, "b2": card}
    bodies["book"] = "<table class=table-striped>"
    marker_dir = tmp_path / "sent"
    marker_dir.mkdir()

    def send(url, time_limit):
        name = url.rpartition("/")[2]
        (marker_dir / name).touch(exist_ok=False)
        return (
            HttpResponse(200, 0, None, bodies[name].encode())
            if name in bodies
            else HttpResponse(404)
        )

    targets = [
        (i, "livres", f"http://shop.example/{prefix}{{}}", 1, None)
        for i, prefix in enumerate("ab")
    ]
    targets_df = create_df(spark, schemas.CRAWL_TARGETS, targets)
    warehouse = Warehouse(spark, str(tmp_path))
    fetcher = PageFetcher(FetchPolicy(connections_per_host=1, send=send))
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        assert (
            collect_live(
                warehouse, BOOK_CARDS.source, targets_df, fetcher, 9, with_details
            ).rows
            == 1
        )
    expected = [
        ("a1", None, 2, 1),
        ("a2", None, 1, 0),
        ("a3", None, 0, 0),
        ("b1", "http 404", 0, 0),
    ]
    expected += [("book", None, 1, 1)] * with_details
    page_stats = collect_rows(
        page_accounts(warehouse, BOOK_CARDS.source).read(),
        "url",
        "error",
        "n_found",
        "n_stored",
    )
    assert (
        sorted((url.rpartition("/")[2], *rest) for url, *rest in page_stats) == expected
    )
    assert sorted(path.name for path in marker_dir.iterdir()) == [
        name for name, *_ in expected
    ]


def test_page_stats_use_best_fetch_for_url_shared_by_targets(
    spark, tmp_path, many_partitions
):
    card = "<div class=ad-specification><h4>{}</h4></div>"
    bodies = {
        "a1": card.format("Kia") + card.format("Fiat"),
        "a2": "",
        "b7": card.format("Kia"),
    }
    bodies["b8"] = card.format("Opel")

    def send(url, time_limit):
        name = url.rpartition("/")[2]
        if (tmp_path / name).exists() or name not in bodies:
            return HttpResponse(404)
        (tmp_path / name).touch()
        return HttpResponse(200, 0, None, bodies[name].encode())

    paths = [
        (1, "a{}"),
        (2, "a[1-1]"),
        (3, "b[7-20]"),
        (4, "b[8-8]"),
        (5, "c{}"),
        (5, "c{}"),
        (6, None),
    ]
    targets = [
        (target_id, "vehicules", path and f"http://cars.example/{path}", 1, None)
        for target_id, path in paths
    ]
    targets_df = create_df(spark, schemas.CRAWL_TARGETS, targets)
    warehouse = Warehouse(spark, str(tmp_path))
    collect_live(
        warehouse,
        schemas.VEHICLES,
        targets_df,
        PageFetcher(FetchPolicy(connections_per_host=1, send=send)),
        9,
    )
    page_stats = collect_rows(
        page_accounts(warehouse, schemas.VEHICLES).read(),
        "url",
        "error",
        "n_found",
        "n_stored",
    )
    assert sorted((url.rpartition("/")[2], *rest) for url, *rest in page_stats) == [
        ("a1", None, 2, 2),
        ("a2", None, 0, 0),
        ("b7", None, 1, 0),
        ("b8", None, 1, 1),
        ("b9", "http 404", 0, 0),
        ("c1", "http 404", 0, 0),
    ]
