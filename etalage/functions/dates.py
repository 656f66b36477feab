"""UTC date expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")
