"""Resolve relative URLs per RFC 3986, section 5.2, without percent-encoding or case normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_AUTHORITY = r"(?://[^/?#]*+)?"
_ORIGIN_PATH_REST = rf"(?s)\A({_SCHEME}{_AUTHORITY})([^?#]*+)(.*)"
_DOT_SEGMENT = r"[/:]\.\.?(?:[/?#]|\z)"


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the ``base`` URL.

    The link is returned unchanged if it is null or empty, or if ``base`` is not an absolute URL.
    """
    joined = array(concat(_base_url_prefix(base, link), link))
    resolved = transform(joined, _remove_dot_segments)[0]
    return when((link != "") & base.rlike(rf"\A{_SCHEME}"), resolved).otherwise(link)


def _base_url_prefix(base: Column, link: Column) -> Column:
    """Return the prefix of ``base`` needed to make ``link`` absolute."""

    def extract_prefix(pattern: str) -> Column:
        return regexp_extract(base, rf"\A{pattern}", 0)

    origin = extract_prefix(_SCHEME + _AUTHORITY)
    return (
        when(link.rlike(rf"\A{_SCHEME}"), "")
        .when(link.startswith("//"), extract_prefix(_SCHEME))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), extract_prefix("[^?#]*"))
        .when(link.startswith("#"), extract_prefix("[^#]*"))
        .when(base.rlike(rf"\A{_SCHEME}//[^/?#]*+(?!/)"), concat(origin, lit("/")))
        .otherwise(extract_prefix(f"{_SCHEME}(?:[^?#]*/)?"))
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        regexp_extract(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    path = regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*|[^/]+"), 0
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_extract(acc, r"(?s)\A(.*)/", 1))
            .otherwise(concat(acc, segment))
        )

    normalized = concat(origin, aggregate(segments, lit(""), apply_segment), suffix)
    return when(url.rlike(_DOT_SEGMENT), normalized).otherwise(url)
