"""Fetch tables of URLs from live sites, or replay them from recorded responses.

Each host's URLs are hashed into a fixed number of request queues, identified by the ``lane`` column. A queue sends
one request at a time, and a task processes many queues concurrently. This spreads a large site across tasks while
limiting the number of concurrent connections to it.
"""

import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from etalage import schemas
from etalage.operators.keys import last_per_key
from etalage.session import limit_arrow_batch_size, register_pickle_by_value
from etalage.sources.http import TIMEOUT, HttpResponse, request

register_pickle_by_value(__name__)

# Timeout for fetching a single page.
PAGE_TIMEOUT_SECONDS = 45.0

_BACKOFF_ERRORS = (TIMEOUT, "http 429", "http 503")
_MAX_BACKOFF_EXPONENT = 5
_PAGES_PER_BATCH = 16


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, concurrency and backoff settings for HTTP requests.

    After a timeout or an HTTP 429 or 503 response, a queue waits ``pause`` seconds before its next request. The delay
    grows exponentially, up to a cap, while these errors continue. Backoff never causes a URL to be skipped.
    """

    time_limit: float = PAGE_TIMEOUT_SECONDS
    connections_per_host: int = 8
    requests_per_task: int = 16
    pause: float = 1.0
    send: Callable[[str, float], HttpResponse] = request


def fetch_pages(
    requests: DataFrame,
    num_partitions: int,
    policy: FetchPolicy = FetchPolicy(),
    recorded: DataFrame | None = None,
    goes_on: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Fetch each request and return its ``fetch_id``, ``url``, ``fetched_at`` and either ``html`` or ``error``.

    If ``recorded`` is given, no requests are sent: each URL gets its latest recorded response, or a connection error
    if it has none. If the ``goes_on`` predicate is given, requests with the same ``walk`` value form a crawl that runs
    in ``fetch_id`` order, up to and including the first request that fails or whose HTML fails the predicate. The
    remaining requests are neither sent nor returned.

    Requests are repartitioned into ``num_partitions`` partitions, except when replaying without ``goes_on``, which
    needs neither per-host connection limits nor ordering.
    """
    limit_arrow_batch_size(requests.sparkSession)
    host = lower(regexp_extract("url", "//([^/?#]*)", 1))
    requests = requests.select(
        "fetch_id", "url", col("walk" if goes_on else "fetch_id").alias("walk")
    )
    if recorded is None:
        queue_key = xxhash64(
            host, pmod(xxhash64("walk"), lit(policy.connections_per_host))
        )
    else:
        queue_key = (
            col("walk") if goes_on else pmod("walk", lit(policy.requests_per_task))
        )
        requests = _join_latest_responses(requests, recorded)
    arrow_schema = to_arrow_schema(schemas.FETCH_LOG)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queues = defaultdict(lambda: _RequestQueue(policy, goes_on))
        log_rows = []
        for batch in batches:
            for row in batch.to_pylist():
                queues[row["lane"]].add(row)
            for log_row in _process_queues(
                deque(queue for queue in queues.values() if queue.waiting),
                policy.requests_per_task,
            ):
                log_rows.append(log_row)
                if len(log_rows) == _PAGES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(log_rows, arrow_schema)
                    log_rows = []
        yield pa.RecordBatch.from_pylist(log_rows, arrow_schema)

    queued_df = requests.withColumn("lane", queue_key)
    if recorded is None or goes_on:
        queued_df = queued_df.repartition(num_partitions, "lane").sortWithinPartitions(
            "fetch_id"
        )
    return queued_df.mapInArrow(fetch_batches, schemas.FETCH_LOG)


def _join_latest_responses(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Left join each URL's latest recorded response. Deduplication and the join share one shuffle of the responses."""
    # A null-safe join would reshuffle the response bodies. A struct join key lets null URLs match in a plain equi-join.
    join_key = struct("url")
    responses = recorded.select(
        join_key.alias("address"), "answer_id", *HttpResponse._fields
    )
    latest = last_per_key(responses, ["address"], ["answer_id"])
    return requests.join(latest.hint("merge"), join_key == col("address"), "left").drop(
        "address", "answer_id"
    )


class _RequestQueue:
    """A queue of requests that are sent sequentially."""

    def __init__(self, policy: FetchPolicy, goes_on: Callable[[str], bool] | None):
        self.waiting: deque[dict] = deque()
        self._manners, self._goes_on = policy, goes_on
        self._ended_walk = None
        self._n_strained = 0

    def add(self, row: dict) -> None:
        """Enqueue a request unless its crawl has already stopped."""
        if row["walk"] != self._ended_walk:
            self.waiting.append(row)

    def fetch_next(self) -> dict:
        """Send or replay the next queued request and return its fetch log row."""
        row = self.waiting.popleft()
        response = (
            HttpResponse(*[row[name] for name in HttpResponse._fields])
            if "status" in row
            else self._send(row["url"])
        )
        error = response.error(self._manners.time_limit)
        html = None if error else response.text()
        self._n_strained = self._n_strained + 1 if error in _BACKOFF_ERRORS else 0
        if self._goes_on and (error or not self._goes_on(html)):
            self._ended_walk = row["walk"]
            while self.waiting and self.waiting[0]["walk"] == self._ended_walk:
                self.waiting.popleft()
        result = {"fetched_at": datetime.now(UTC), "html": html, "error": error}
        return {"fetch_id": row["fetch_id"], "url": row["url"], **result}

    def _send(self, url: str) -> HttpResponse:
        if self._n_strained:
            time.sleep(
                self._manners.pause
                * 2 ** min(self._n_strained - 1, _MAX_BACKOFF_EXPONENT)
            )
        return self._manners.send(url, self._manners.time_limit)


def _process_queues(
    ready_queues: deque[_RequestQueue], max_concurrency: int
) -> Iterator[dict]:
    """Drain the queues round-robin, with at most one in-flight request per queue."""
    with ThreadPoolExecutor(max_concurrency) as pool:
        in_flight = {}
        while ready_queues or in_flight:
            while ready_queues and len(in_flight) < max_concurrency:
                queue = ready_queues.popleft()
                in_flight[pool.submit(queue.fetch_next)] = queue
            for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                if (queue := in_flight.pop(future)).waiting:
                    ready_queues.append(queue)
                yield future.result()
