"""Parsing of book detail pages: spec table, category, description and related links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from etalage.functions.text import null_to_empty
from etalage.functions.urls import resolve_url
from etalage.markup.fields import Attribute, Count, Each, First, Record, extract
from etalage.operators.fetches import join_parsed_pages

# Selectors for detail pages, and the names of the two specs that are stored.
SPEC_TABLE_COUNT = Count("table.table-striped")
_SPEC_ROWS = Each("table.table-striped tr", Record(name=First("th"), value=First("td")))
_CATEGORY = First("ul.breadcrumb li:nth-child(3) a")
_DESCRIPTION = First("div#product_description ~ p")
_RELATED_LINKS = Each("div.related a", Attribute("href"))
_SPEC_NAMES_BY_COLUMN = {"nb_reviews": "Number of reviews", "tax": "Tax"}

DETAIL_FIELDS = ("nb_reviews", "tax", "type_produit", "description")


def extract_spec_rows(pages: DataFrame) -> DataFrame:
    """Return one row per page and spec name, with ``url``, ``spec_name`` and the last ``spec_value``."""

    def to_sortable_struct(spec: Column, index: Column) -> Column:
        return struct(
            spec["name"].alias("name"),
            index.alias("place"),
            spec["value"].alias("value"),
        )

    def is_last_occurrence(spec: Column, index: Column) -> Column:
        return (spec["name"] != "") & ~spec["name"].eqNullSafe(
            get("facts", index + 1)["name"]
        )

    # Deduplicate spec names within each page's array to avoid a shuffle.
    return (
        extract(pages, ["url"], facts=_SPEC_ROWS)
        .withColumn("facts", sort_array(transform("facts", to_sortable_struct)))
        .select("url", inline(F.filter("facts", is_last_occurrence)))
        .select(
            "url",
            col("name").alias("spec_name"),
            null_to_empty(col("value")).alias("spec_value"),
        )
    )


def book_details(pages: DataFrame, keep: Sequence[str] = ("url",)) -> DataFrame:
    """Return the ``keep`` columns and four detail fields for each page with a spec table. Missing text is ''."""

    def get_last_value(name: str) -> Column:
        return try_element_at(
            F.filter("facts", lambda spec: spec["name"] == name), lit(-1)
        )["value"]

    parsed = extract(
        pages,
        keep,
        tables=SPEC_TABLE_COUNT,
        facts=_SPEC_ROWS,
        type_produit=_CATEGORY,
        description=_DESCRIPTION,
    )
    return (
        parsed.filter(col("tables") > 0)
        .withColumns(
            {
                column: get_last_value(name)
                for column, name in _SPEC_NAMES_BY_COLUMN.items()
            }
        )
        .select(
            *keep, *[null_to_empty(col(name)).alias(name) for name in DETAIL_FIELDS]
        )
    )


def add_details(
    books: DataFrame, fetches: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Enrich books matching ``condition`` (all by default) with details from the current page at their ``url``.

    All books are retained; those without a usable page get '' in their detail fields.
    """
    eligible = col("url") != "" if condition is None else condition & (col("url") != "")
    joined = join_parsed_pages(
        books.withColumn("_page", when(eligible, col("url"))),
        fetches,
        book_details,
        "_page",
    )
    return joined.drop("_page").fillna("", DETAIL_FIELDS)


def related_links(pages: DataFrame) -> DataFrame:
    """Return each page's ``url`` and ``links``, the distinct absolute URLs of its related books."""
    non_empty_links = F.filter("links", lambda link: link != "")
    resolved = transform(non_empty_links, lambda link: resolve_url(col("url"), link))
    return extract(pages, ["url"], links=_RELATED_LINKS).withColumn(
        "links", array_distinct(resolved)
    )
