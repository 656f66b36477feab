"""Paginate each crawl target, stopping at the first page that is missing or has no cards.

All requested pages are read in parallel. An aggregation then finds each target's stop page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from etalage.markup.fields import extract
from etalage.operators.cards import CardLayout
from etalage.operators.fetches import best_fetches, join_parsed_pages
from etalage.operators.frontier import build_page_frontier
from etalage.operators.keys import broadcast_if_small, join_on
from etalage.workspace import materialize


def scan_frontier_pages(
    targets: DataFrame,
    fetches: DataFrame,
    layouts: Sequence[CardLayout],
    read_cards: bool = True,
) -> DataFrame:
    """Return every frontier page with its parse results, for the targets whose source has a layout.

    ``cards`` is the page's card count, ``succeeded`` is false if all its fetches failed and null if it was never
    fetched, and ``stop_page`` is the target's first page without cards. If ``read_cards`` is true, a column named
    after each source holds the parsed cards in the format ``CardLayout.rows`` expects.
    """
    frontier = build_page_frontier(
        targets.filter(col("source").isin([layout.source for layout in layouts]))
    )
    fields = {
        layout.source: layout.each() if read_cards else layout.count()
        for layout in layouts
    }
    scanned = join_parsed_pages(
        frontier,
        fetches,
        lambda pages, keep_cols: extract(pages, [*keep_cols, "succeeded"], **fields),
        pick=best_fetches,
    )
    count_cards = array_size if read_cards else col
    card_counts = [
        when(col("source") == source, count_cards(source)) for source in fields
    ]
    scanned = materialize(
        scanned.withColumn("cards", coalesce(*card_counts, lit(0)).cast("long"))
    )

    stop_pages = (
        scanned.filter(col("cards") == 0)
        .groupBy("target_id")
        .agg(F.min("page").alias("stop_page"))
    )
    return join_on(scanned, broadcast_if_small(stop_pages), ["target_id"], "left")


def is_before_stop() -> Column:
    """Return a predicate for the ``scan_frontier_pages`` rows that precede their target's stop page, if any."""
    return col("stop_page").isNull() | (col("page") < col("stop_page"))


def get_crawled_pages(
    targets: DataFrame,
    fetches: DataFrame,
    layouts: Sequence[CardLayout],
    read_cards: bool = True,
) -> DataFrame:
    """Return the scanned pages before each target's stop page. Later pages are dropped even if they have cards."""
    scanned = scan_frontier_pages(targets, fetches, layouts, read_cards)
    return scanned.filter(is_before_stop()).drop("succeeded", "stop_page")
