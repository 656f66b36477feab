"""Expansion of crawl targets into page URLs.

A ``url_template`` containing '{}' expands to pages 1 to ``nb_pages``. Otherwise its first '[a-b]' expands to pages
a to b. Any other template, a reversed range or an out-of-bounds page count yields no pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    regexp_extract,
    sequence,
    split,
    when,
)

# The default page count for targets that don't specify one, and the allowed range (inclusive).
DEFAULT_PAGE_COUNT = 2
PAGE_COUNT_RANGE = (1, 100)

_PAGE_RANGE_PATTERN = r"\[([0-9]{1,6})-([0-9]{1,6})\]"


def _has_page_placeholder() -> Column:
    return col("url_template").contains("{}")


def _page_bounds() -> tuple[Column, Column]:
    count = coalesce("nb_pages", lit(DEFAULT_PAGE_COUNT))
    low, high = (
        regexp_extract("url_template", _PAGE_RANGE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    first = when(_has_page_placeholder(), 1).otherwise(low)
    last = when(
        _has_page_placeholder(), when(count.between(*PAGE_COUNT_RANGE), count)
    ).otherwise(high)
    return first, last


def with_page_count(targets: DataFrame, page_count: int) -> DataFrame:
    """Set ``nb_pages`` to ``page_count`` on all targets. Templates with an explicit range still use that range."""
    if not PAGE_COUNT_RANGE[0] <= page_count <= PAGE_COUNT_RANGE[1]:
        raise ValueError(
            "the page count must be from {} to {}".format(*PAGE_COUNT_RANGE)
        )
    return targets.withColumn("nb_pages", lit(page_count))


def pages_requested() -> Column:
    """Compute the number of pages a target requests without expanding its template."""
    first, last = _page_bounds()
    return greatest(last - first + 1, lit(0))


def build_page_frontier(targets: DataFrame) -> DataFrame:
    """Return one row per target and page, replacing the template and page count with ``page`` and ``url``."""
    first, last = _page_bounds()
    template = col("url_template")
    parts = when(_has_page_placeholder(), split(template, r"\{\}")).otherwise(
        split(template, _PAGE_RANGE_PATTERN, 2)
    )
    return (
        targets.select("*", parts.alias("_pieces"))
        .withColumn("page", explode(when(first <= last, sequence(first, last))))
        .withColumn(
            "url",
            call_function("array_join", col("_pieces"), col("page").cast("string")),
        )
        .drop("url_template", "nb_pages", "_pieces")
    )
