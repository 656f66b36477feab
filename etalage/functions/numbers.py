"""Parse numbers from text. Unparseable values become null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    rtrim,
    substring_index,
    trim,
    when,
)

from etalage.functions.text import empty_to_null, strip_text

_UNSIGNED = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_DECIMAL = rf"\A[+-]?{_UNSIGNED}(?:[eE][+-]?[0-9]++)?\z"
_DECIMAL_PARTS = r"\A([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)\z"
_LONG_DIGITS = 19


def parse_amount(text: Column) -> Column:
    """Parse the digits and dots in ``text`` as a double: '£51.77' -> 51.77, '51,77' -> 5177, '1.2.3' -> null."""
    cleaned = regexp_replace(text, "[^0-9.]+", "")
    return regexp_substr(cleaned, lit(rf"\A{_UNSIGNED}\z")).cast("double")


def parse_digits(text: Column) -> Column:
    """Strip non-digits from ``text`` and parse it as a long: '136 000 km' -> 136000. Returns null on overflow."""
    return empty_to_null(regexp_replace(text, "[^0-9]+", "")).try_cast("long")


def coerce_numeric(value: Column) -> Column:
    """Convert ``value`` to a double if it is a number or a plain numeric string.

    Unlike a cast, this returns null for 'NaN', 'Infinity' and Java's suffixed literals such as '7f'.
    """
    return regexp_substr(strip_text(value.cast("string")), lit(_DECIMAL)).cast("double")


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal string such as '2011.0' or '2.5e6' as a long, if it is an integer that fits in 64 bits.

    The decimal point is shifted with string operations, because a cast to double or decimal would lose precision.
    """
    text = trim(text)
    sign, int_part, frac_part, exponent = (
        regexp_extract(text, _DECIMAL_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = rtrim(concat(int_part, frac_part), lit("0"))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    n_zeros = power + length(int_part) - length(digits)
    return (
        when(text.rlike(r"\A[0-9]++(?:\.0*+)?\z"), substring_index(text, ".", 1))
        .when(~text.rlike(_DECIMAL), None)
        .when(digits == "", "0")
        .when(
            n_zeros.between(0, _LONG_DIGITS),
            concat(sign, digits, repeat(lit("0"), n_zeros.cast("int"))),
        )
        .try_cast("long")
    )


def is_finite(number: Column) -> Column:
    """Check whether ``number`` is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number.cast("double")) < float("inf")
