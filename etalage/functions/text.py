"""Normalize whitespace and missing values in scraped text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)

# Unicode whitespace, plus the four separator control characters U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Placeholders that legacy tools wrote for missing strings.
MISSING_VALUE_TOKENS = ("", "nan")


def strip_text(text: Column) -> Column:
    """Strip leading and trailing whitespace, including the non-breaking spaces that ``trim`` ignores."""
    return btrim(text, lit(WHITESPACE))


def collapse_whitespace(text: Column) -> Column:
    """Strip ``text`` and collapse each run of whitespace into a single space."""
    return trim(regexp_replace(text, f"{SPACE_PATTERN}+", " "))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return null_to_empty(text).rlike(rf"\A{SPACE_PATTERN}*+\z")


def blank_to_null(text: Column) -> Column:
    """Replace the exact values '' and 'nan' with null."""
    for token in MISSING_VALUE_TOKENS:
        text = nullif(text, lit(token))
    return text


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column) -> Column:
    """Replace nulls with empty strings."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Tokenize ``text`` into case-folded runs of letters and digits (so 'ß' becomes 'ss')."""
    return regexp_extract_all(lower(upper(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
