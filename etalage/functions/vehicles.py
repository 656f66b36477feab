"""Parse and validate fields from used-car listings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    nullifzero,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    trim,
    when,
)

from etalage.functions.numbers import parse_digits
from etalage.functions.text import (
    SPACE_PATTERN,
    collapse_whitespace,
    empty_to_null,
    null_to_empty,
    strip_text,
)

# Canonical spellings of two-word makes.
TWO_WORD_MAKES = [
    "Land Rover",
    "Alfa Romeo",
    "Aston Martin",
    "Great Wall",
    "Mercedes Benz",
    "Mercedes-Benz",
    "Range Rover",
    "Rolls Royce",
]

# Canonical gearbox labels.
GEARBOXES = ["Manuelle", "Automatique", "Semi-automatique"]
UNKNOWN_GEARBOX = "Non renseignée"

# Inclusive bounds for plausible model years and odometer readings.
PLAUSIBLE_YEARS = (1950, 2030)
PLAUSIBLE_MILEAGE = (0, 600_000)

_LEADING_YEAR = rf"\A{SPACE_PATTERN}*+((?:19|20)[0-9]{{2}})(?![\p{{L}}\p{{N}}_])"


def _match_known_value(text: Column, values: list[str], pattern: str) -> Column:
    """Return the first of ``values`` matching ``text`` at the '%s' in ``pattern`` (case-insensitive), or null."""

    def matches_any(*candidates: str) -> Column:
        return text.rlike(pattern % f"(?i:{'|'.join(map(re.escape, candidates))})")

    return when(
        matches_any(*values),
        coalesce(*[when(matches_any(value), value) for value in values]),
    )


def extract_year(title: Column) -> Column:
    """Extract a standalone 19xx or 20xx year from the start of a listing title, or null if there is none."""
    return empty_to_null(regexp_extract(title, _LEADING_YEAR, 1)).cast("long")


def extract_car_name(title: Column) -> Column:
    """Normalize whitespace and remove the leading year. Returns '' for a year-only title and null for a blank one."""
    return trim(
        regexp_replace(empty_to_null(collapse_whitespace(title)), _LEADING_YEAR, "")
    )


def extract_make(name: Column) -> Column:
    """Extract the make from ``extract_car_name`` output: a known two-word make (ignoring case) or the first word."""
    return coalesce(
        _match_known_value(name, TWO_WORD_MAKES, r"\A%s"), substring_index(name, " ", 1)
    )


def extract_model(name: Column, make: Column) -> Column:
    """Extract the text after ``make`` from ``extract_car_name`` output, or null if there is none."""
    return empty_to_null(trim(substr(name, length(make) + 1)))


def asking_price(text: Column) -> Column:
    """Parse the price as an integer in FCFA. Sellers enter 0 for 'price on request', so 0 becomes null."""
    return nullifzero(parse_digits(text))


def fuel_type(engine: Column) -> Column:
    """Extract the fuel type from the first non-empty parentheses: '1.6 L (Diesel)' -> 'Diesel'."""
    return strip_text(empty_to_null(regexp_extract(engine, r"\(([^)]++)\)", 1)))


def gearbox_label(text: Column) -> Column:
    """The stored label for a gearbox written in any case, else 'Non renseignée'."""
    pattern = rf"\A{SPACE_PATTERN}*+%s{SPACE_PATTERN}*+\z"
    return coalesce(_match_known_value(text, GEARBOXES, pattern), lit(UNKNOWN_GEARBOX))


def has_plausible_year(title: Column) -> Column:
    """Check whether a listing title's leading year is plausible or absent."""
    low, high = PLAUSIBLE_YEARS
    # Use a single isin check, because a filter would re-evaluate the regex for each comparison.
    return regexp_extract(null_to_empty(title), _LEADING_YEAR, 1).isin(
        "", *map(str, range(low, high + 1))
    )


def is_plausible_mileage(mileage: Column) -> Column:
    """Check whether ``mileage`` is within the plausible range for charts. Returns null for null input."""
    return mileage.between(*PLAUSIBLE_MILEAGE)
