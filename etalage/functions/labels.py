"""Display formatting for summary metrics, using half-even rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit, translate

MISSING_VALUE_LABEL = "—"


def format_decimal(value: Column, prefix: str = "") -> Column:
    """Format with two decimal places and no thousands separator, e.g. '£35.07'."""
    formatted = translate(format_number(value, 2), ",", "")
    return coalesce(concat(lit(prefix), formatted), lit(MISSING_VALUE_LABEL))


def format_integer(value: Column, unit: str) -> Column:
    """Format as an integer with spaces as thousands separators, e.g. '3 450 000 FCFA'."""
    formatted = translate(format_number(value, 0), ",", " ")
    return coalesce(concat(formatted, lit(f" {unit}")), lit(MISSING_VALUE_LABEL))
