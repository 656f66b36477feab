"""Selectors for the cards on listing pages, and extraction of one raw row per card."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, size, when

from etalage import schemas
from etalage.functions.books import rating_token
from etalage.functions.text import null_to_empty
from etalage.functions.urls import resolve_url
from etalage.markup.fields import Attribute, Count, Each, First, Record, extract
from etalage.operators.columns import with_columns_computed_once


@dataclass(frozen=True)
class CardLayout:
    """Extraction rules for one source's listing cards.

    ``selector`` matches the cards and ``record`` extracts their values. ``finish`` derives the raw ``text_fields``
    from those values and the columns ``page_url`` and ``cards`` (the page's card count).
    """

    source: str
    selector: str
    record: Record
    finish: Callable[[], dict[str, Column]]
    text_fields: tuple[str, ...]
    unread: tuple[str, ...] = ()

    def reading(self, *names: str) -> "CardLayout":
        """Return a layout that extracts only the named fields, since Spark can't prune fields inside the parser."""
        fields = self.record.fields
        skipped_fields = tuple(name for name in fields if name not in names)
        return replace(
            self,
            record=Record(**{name: fields[name] for name in names}),
            unread=skipped_fields,
        )

    def count(self) -> Count:
        """Return a field that counts the cards on a page."""
        return Count(self.selector)

    def each(self) -> Each:
        """Return a field that extracts every card on a page."""
        return Each(self.selector, self.record)

    def rows(self, pages: DataFrame) -> DataFrame:
        """Explode the column named after the source into one row per card. ``pos`` is 1-based; missing text is ''."""
        cards = col(self.source)
        other_cols = pages.drop(self.source, "url", "cards").columns
        # Count in a separate step to avoid copying the whole array to every exploded row.
        counted = pages.withColumns(
            {"page_url": col("url"), "cards": size(cards).cast("long")}
        )
        exploded = counted.select(
            *other_cols, "page_url", "cards", posexplode(cards).alias("pos", "_card")
        )
        values = {
            name: null_to_empty(col("_card")[name]) for name in self.record.fields
        }
        values |= dict.fromkeys(self.unread, lit(""))
        flattened = exploded.withColumns({"pos": col("pos").cast("long") + 1, **values})
        temp_cols = [name for name in values if name not in self.text_fields]
        return with_columns_computed_once(flattened, **self.finish()).drop(
            "_card", *temp_cols
        )


def _derive_book_columns() -> dict[str, Column]:
    return {
        "nb_produits_page": col("cards"),
        "note": rating_token(col("rating_classes")),
        "url": resolve_url(col("page_url"), col("link")),
    }


def _derive_vehicle_columns() -> dict[str, Column]:
    # Prefer the title attribute, because long headings are truncated on the page.
    return {
        "titre_annonce": when(col("title") != "", col("title")).otherwise(
            col("heading")
        )
    }


# Selectors for book catalogue pages.
BOOK_CARDS = CardLayout(
    schemas.BOOKS,
    "article.product_pod",
    Record(
        titre=First("h3 a", Attribute("title")),
        link=First("h3 a", Attribute("href")),
        prix=First("p.price_color"),
        disponibilite=First("p.instock.availability"),
        rating_classes=First("p.star-rating", Attribute("class")),
    ),
    _derive_book_columns,
    ("titre", "prix", "disponibilite", "note", "url"),
)

# Selectors for car seller pages. The engine line is often hidden, so it is read from textContent.
VEHICLE_CARDS = CardLayout(
    schemas.VEHICLES,
    "div.ad-specification",
    Record(
        title=First("h4", Attribute("title")),
        heading=First("h4"),
        region=First("div.location"),
        prix=First(".ad-vehicle-price .price"),
        kilometrage=First(".ad-vehicle-mileage .value"),
        boite_vitesses=First(".transmission span"),
        carburant=First(".engine-capacity", Attribute("textContent")),
        date_publication=First(".ad-post-date span"),
    ),
    _derive_vehicle_columns,
    tuple(schemas.VEHICLE_CARD.names),
)

LAYOUTS = (BOOK_CARDS, VEHICLE_CARDS)


def read_cards(pages: DataFrame, layout: CardLayout) -> DataFrame:
    """Extract one raw row per card from ``pages`` (``url``, ``html``)."""
    return layout.rows(extract(pages, ["url"], **{layout.source: layout.each()}))
