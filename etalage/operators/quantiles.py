"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory. This module counts
the values first, then locates the target ranks using distributed running totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from etalage.operators.ordering import (
    group_sum,
    with_window_measures,
    exclusive_running_sum,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the frequency (``weight``) of each non-null ``value`` of ``column`` per group."""
    non_null = df.filter(col(column).isNotNull())
    return non_null.groupBy(*keys, col(column).alias("value")).agg(
        count("*").alias("weight")
    )


def rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add per-group counts of smaller values (``n_below``) and all values (``n_values``) to ``value_counts`` output."""
    weight = col("weight")
    return with_window_measures(
        counts,
        keys,
        ["value"],
        n_below=exclusive_running_sum(weight),
        n_values=group_sum(weight),
    )


def quantile(probability: float, among: Column | None = None) -> Column:
    """Aggregate ``rank_values`` output to the linearly interpolated value at sorted position (n - 1) * p.

    ``among`` filters to the rows of one ranked group when several are aggregated together.
    """
    position = (col("n_values") - 1) * probability
    if among is not None:
        position = when(among, position)

    def value_at(rank: Column) -> Column:
        return F.max(when(col("n_below") <= rank, col("value"))).cast("double")

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def compute_quantiles(
    ranked: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Aggregate ``rank_values`` output to one row per group, with ``n_values`` and a column per named quantile."""
    quantile_columns = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.max("n_values").alias("n_values"), *quantile_columns
    )
