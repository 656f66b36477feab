"""Selecting each URL's current page from its fetch history, and joining parsed page content by URL."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from etalage.operators.keys import SaltedJoin, is_small, last_per_key
from etalage.workspace import materialize

FETCH_ORDER = ("fetched_at", "fetch_id")


def current_pages(fetches: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Return the latest successful fetch for each URL, ignoring any later failures."""
    return last_per_key(fetches.filter(col("html").isNotNull()), keys, FETCH_ORDER)


def best_fetches(fetches: DataFrame) -> DataFrame:
    """Return ``current_pages`` plus a row with ``succeeded`` false for each URL with no successful fetch."""
    flagged = fetches.withColumn("succeeded", col("html").isNotNull())
    return last_per_key(flagged, ["url"], ["succeeded", *FETCH_ORDER])


def join_parsed_pages(
    df: DataFrame,
    fetches: DataFrame,
    parse: Callable[[DataFrame, list[str]], DataFrame],
    url_column: str = "url",
    how: str = "left",
    pick: Callable[[DataFrame], DataFrame] = current_pages,
) -> DataFrame:
    """Join ``df`` to the output of ``parse(pages, keep)`` on ``url_column``, using ``pick`` to select each URL's page.

    Only referenced pages are parsed, once each, however many rows share them. HTML is shuffled once, to select among
    a URL's fetches. If the URL set is small enough to broadcast, unreferenced pages are dropped before that shuffle.
    """
    salted_join = SaltedJoin(df, [url_column], by=df.columns)
    requested_urls = materialize(
        salted_join.per_key().withColumnRenamed(url_column, "url")
    )
    if is_small(requested_urls):
        pages = pick(fetches.join(broadcast(requested_urls), "url"))
    else:
        pages = pick(fetches).join(requested_urls.hint("merge"), "url")
    return salted_join.join(
        parse(pages, ["url", SaltedJoin.SALTS]).withColumnRenamed("url", url_column),
        how,
    )
