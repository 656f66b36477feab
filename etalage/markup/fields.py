"""Declarative field extraction from a DataFrame of HTML pages.

    extract(pages, ["url"], cards=Each("li.card", Record(name=First("h3"), link=First("a", Attribute("href")))))

Each page is parsed once, regardless of the number of fields. Python only extracts the values; defaults, links,
exploding and all downstream processing are handled by Spark.
"""

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from etalage.markup.css import Selector
from etalage.markup.tree import Element, Page, read_tag
from etalage.session import limit_arrow_batch_size, register_pickle_by_value

register_pickle_by_value(__name__, Selector.__module__, Page.__module__)

# Pages from the same site repeat a small set of tags, so parsed tags are kept in an LRU cache. A tag can contain
# an entire script, so the cache is cleared after each batch.
_TAG_CACHE_SIZE = 1024


class _ElementFinder:
    """Finds elements in a single page, caching the matches for each selector."""

    def __init__(self, page: Page):
        self.page = page
        self._matches: dict[str, list[int]] = {}

    def within(self, scope: Element, selector: Selector) -> list[int]:
        matches = self._matches.get(selector.css)
        if matches is None:
            matches = self._matches[selector.css] = selector.matches(self.page)
        return matches[
            bisect_left(matches, scope.index + 1) : bisect_left(matches, scope.end)
        ]


class Field(ABC):
    """A value extracted from an element, or from the whole page for a top-level field."""

    data_type: DataType = StringType()

    @abstractmethod
    def read(self, finder: _ElementFinder, element: Element) -> object:
        """Return the value for ``element`` in a form that Arrow accepts for ``data_type``."""

    def could_find(self, html: str) -> bool:
        """Return False if ``html`` is known, without parsing, to produce the same result as an empty page."""
        return True


class Text(Field):
    """Extracts visible text with whitespace collapsed. Scripts, styles and hidden elements are excluded."""

    def read(self, finder: _ElementFinder, element: Element) -> str:
        return " ".join(finder.page.text_of(element).split())


class Attribute(Field):
    """Extracts a stripped attribute value, or '' if missing. 'textContent' returns all text, including hidden text."""

    def __init__(self, name: str):
        self.name = name

    def read(self, finder: _ElementFinder, element: Element) -> str:
        if self.name == "textContent":
            return finder.page.text_of(element, visible_only=False).strip()
        return element.tag.attributes.get(self.name.lower(), "").strip()


class Record(Field):
    """Extracts several fields from the same element as a struct."""

    def __init__(self, /, **fields: Field):
        self.fields = fields
        self.data_type = StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        )

    def read(self, finder: _ElementFinder, element: Element) -> tuple:
        return tuple([field.read(finder, element) for field in self.fields.values()])

    def could_find(self, html: str) -> bool:
        return any(field.could_find(html) for field in self.fields.values())


class _Selection(Field):
    def __init__(self, selector: str, item: Field | None = None):
        self.selector = Selector(selector)
        self.item = item or Text()

    def could_find(self, html: str) -> bool:
        return self.selector.could_match(html)


class First(_Selection):
    """Extracts ``item`` (text by default) from the first descendant matching ``selector``, or null if none does."""

    @property
    def data_type(self) -> DataType:
        return self.item.data_type

    def read(self, finder: _ElementFinder, element: Element) -> object:
        matches = finder.within(element, self.selector)
        return (
            self.item.read(finder, finder.page.elements[matches[0]])
            if matches
            else None
        )


class Each(_Selection):
    """Extracts ``item`` (text by default) from every descendant matching ``selector``, in document order."""

    @property
    def data_type(self) -> DataType:
        return ArrayType(self.item.data_type)

    def read(self, finder: _ElementFinder, element: Element) -> list:
        elements = finder.page.elements
        return [
            self.item.read(finder, elements[index])
            for index in finder.within(element, self.selector)
        ]


class Count(_Selection):
    """Counts the descendants matching ``selector``."""

    data_type = LongType()

    def read(self, finder: _ElementFinder, element: Element) -> int:
        return len(finder.within(element, self.selector))


def extract(pages: DataFrame, keep: Sequence[str], /, **fields: Field) -> DataFrame:
    """Return one row per page with the ``keep`` columns and the ``fields`` extracted from ``html``.

    All extracted fields are null when ``html`` is null.
    """
    limit_arrow_batch_size(pages.sparkSession)
    record = Record(**fields)
    arrow_type = to_arrow_type(record.data_type)
    keep = list(keep)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_read_tag = lru_cache(_TAG_CACHE_SIZE)(read_tag)

        def extract_page(content: bytes | None) -> tuple | None:
            if content is None:
                return None
            html = content.decode(errors="replace")
            page = Page(html if record.could_find(html) else "", cached_read_tag)
            return record.read(_ElementFinder(page), page.root)

        for batch in batches:
            values = pa.array(
                [extract_page(content.as_py()) for content in batch["html"]], arrow_type
            )
            cached_read_tag.cache_clear()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *values.flatten()], [*keep, *fields]
            )

    schema = StructType([*[pages.schema[name] for name in keep], *record.data_type])
    return pages.select(*keep, col("html").cast("binary")).mapInArrow(
        extract_batches, schema
    )
