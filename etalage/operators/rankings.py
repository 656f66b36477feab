"""Value counts, top-N rankings, percentages and filter facets. Ties are broken by value in code-point order."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, desc, lit, row_number

from etalage.operators.ordering import with_window_measures, exclusive_running_sum


def get_top_rows(rows: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` with a 1-based ``place``. Each task emits only its local top ``n``."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return rows.orderBy(*order_by).limit(n).withColumn("place", rank)


def count_per_value(rows: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count the rows for each non-null value of ``column``."""
    return (
        rows.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_column))
    )


def get_top_values(
    rows: DataFrame, column: str, n: int, count_column: str
) -> DataFrame:
    """Return the ``n`` most frequent non-null values of ``column``, with their count and rank (``place``)."""
    return get_top_rows(
        count_per_value(rows, column, count_column), n, desc(count_column), asc(column)
    )


def filter_to_top_values(rows: DataFrame, column: str, n: int) -> DataFrame:
    """Filter to rows with one of the ``n`` most frequent values. Only those ``n`` values are broadcast."""
    top_values = get_top_values(rows, column, n, "n_rows").select(column)
    return rows.join(broadcast(top_values), column, "left_semi")


def with_percentages(counts: DataFrame, count_column: str) -> DataFrame:
    """Add ``share_percent``, each count's percentage of the total, rounded half up to one decimal place."""
    total = counts.agg(F.sum(count_column)).scalar()
    percentage = col(count_column).cast("decimal(19,0)") * 100 / total
    return counts.withColumn("share_percent", F.round(percentage, 1).cast("double"))


def select_values(
    rows: DataFrame, column: str, selection: Collection[str]
) -> DataFrame:
    """Filter to rows whose ``column`` is in ``selection``. An empty selection keeps every row."""
    return rows.filter(col(column).isin(list(selection))) if selection else rows


def facet_values(rows: DataFrame, column: str, per: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null, non-empty ``facet_value`` of ``column``, with its sort position (``place``)."""
    distinct_values = (
        rows.filter(col(column) != "")
        .select(*per, col(column).alias("facet_value"))
        .distinct()
    )
    ranked = with_window_measures(
        distinct_values, per, ["facet_value"], place=exclusive_running_sum(lit(1))
    )
    return ranked.withColumn("place", col("place") + 1)
