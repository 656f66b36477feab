"""Parse ratings and stock availability from book listings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    lit,
    nullifzero,
    regexp_extract,
    when,
)

from etalage.functions.text import SPACE_PATTERN

# Words that shops use for ratings of one to five stars.
RATING_WORDS = ["One", "Two", "Three", "Four", "Five"]

# The phrase that marks a book as available, and the two labels stored for availability.
IN_STOCK_PHRASE = "in stock"
IN_STOCK_LABEL = "En stock"
OUT_OF_STOCK_LABEL = "Rupture de stock"


def rating_token(css_classes: Column) -> Column:
    """The first class that is a rating word ('star-rating Three' gives 'Three'), else ''."""
    rating_pattern = "|".join(RATING_WORDS)
    return regexp_extract(
        css_classes,
        rf"(?:\A|{SPACE_PATTERN})({rating_pattern})(?:\z|{SPACE_PATTERN})",
        1,
    )


def rating_value(word: Column) -> Column:
    """Map the exact words 'One' through 'Five' to 1 through 5, and anything else to null."""
    return nullifzero(array_position(lit(RATING_WORDS), word))


def is_in_stock(availability: Column) -> Column:
    """Check whether ``availability`` contains 'in stock', ignoring case. Returns false for null.

    This is a substring match, so 'Not in stock' also matches, consistent with historical data in the stored tables.
    """
    return coalesce(availability.rlike(f"(?i){IN_STOCK_PHRASE}"), lit(False))


def stock_label(in_stock: Column) -> Column:
    """Map an availability flag to its stored label."""
    return when(in_stock, IN_STOCK_LABEL).otherwise(OUT_OF_STOCK_LABEL)
