"""Column extraction from full HTML pages using CSS selectors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from etalage.functions.text import empty_to_null
from etalage.functions.urls import resolve_url
from etalage.markup.fields import Attribute, First, extract


def extract_text_columns(
    pages: DataFrame, selectors: Mapping[str, str], default: str = ""
) -> DataFrame:
    """Replace ``html`` with one column per named selector: its first match's visible text, or ``default`` if none."""
    extracted = extract(
        pages,
        _non_html_columns(pages),
        **{name: First(css) for name, css in selectors.items()}
    )
    return extracted.withColumns(
        {name: coalesce(name, lit(default)) for name in selectors}
    )


def extract_attribute_columns(
    pages: DataFrame, attributes: Mapping[str, tuple[str, str]], default: str = ""
) -> DataFrame:
    """Replace ``html`` with one column per named (selector, attribute) pair, read from the selector's first match.

    Missing or blank attributes fall back to ``default``. An 'href' is resolved against the page's ``url``.
    """

    def normalize_attribute(name: str) -> Column:
        is_link = attributes[name][1].lower() == "href"
        value = resolve_url(col("url"), col(name)) if is_link else col(name)
        return coalesce(empty_to_null(value), lit(default))

    fields = {
        name: First(css, Attribute(attribute))
        for name, (css, attribute) in attributes.items()
    }
    return extract(pages, _non_html_columns(pages), **fields).withColumns(
        {name: normalize_attribute(name) for name in fields}
    )


def _non_html_columns(pages: DataFrame) -> list[str]:
    return [name for name in pages.columns if name != "html"]
