"""Statistics for histograms, density curves and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from etalage.functions.numbers import is_finite
from etalage.operators.keys import broadcast_if_small, join_on
from etalage.operators.quantiles import (
    QUARTILES,
    compute_quantiles,
    rank_values,
    value_counts,
)

HISTOGRAM_BINS = 30
CURVE_POINTS = 200

# Box-plot fences lie this many interquartile ranges outside the box (Tukey, 1977).
IQR_MULTIPLIER = 1.5

# Curve heights and distances from a fence below this tolerance are treated as rounding error.
_EPSILON = 1e-9

# Beyond this many bandwidths, the Gaussian kernel is below 1e-31 and changes a height by less than _EPSILON.
_KERNEL_CUTOFF = 12

# At this grid resolution, replacing a cell's values with their mean changes a curve by well under 1% of its peak.
_CELLS_PER_BANDWIDTH = 32


def _finite_values(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    return df.filter(is_finite(col(column))).select(
        *keys, col(column).cast("double").alias("value")
    )


def histogram(
    df: DataFrame, column: str, count_name: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count finite values in equal-width bins between their minimum and maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. If all values are equal, the
    bins span a range of width 1 centred on that value. Returns no rows if there are no finite values.
    """
    values = _finite_values(df, column)
    low, high = values.agg(F.min("value"), F.max("value")).first()
    all_bins = df.sparkSession.range(
        1, 1 if low is None else bins + 1, numPartitions=1
    ).toDF("bin")
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    width = (high - low) / bins
    bin_no = (
        least(
            floor(try_divide((col("value") - low) * bins, lit(high - low))),
            lit(bins - 1),
        )
        + 1
    )
    return (
        values.withColumn("bin", bin_no)
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("bin")
        .agg(count("value").alias(count_name))
        .select(
            "bin",
            (low + (col("bin") - 1) * width).alias("bin_low"),
            (low + col("bin") * width).alias("bin_high"),
            count_name,
        )
    )


def density_curve(
    df: DataFrame, column: str, points: int = CURVE_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Evaluate a Gaussian KDE at ``points`` evenly spaced positions from the minimum to the maximum finite value.

    The bandwidth follows Scott's rule, and ``height`` is scaled to the counts of a histogram with ``bins``
    bins. Returns no rows if there are fewer than two distinct values.
    """
    values = _finite_values(df, column)
    stats = values.agg(*_kde_aggregates()).first().asDict()
    counts = value_counts(values, [], "value")
    weighted = counts.withColumns(
        {name: lit(stat).cast("double") for name, stat in stats.items()}
    )
    return _sum_kernels(
        weighted.filter(col("high") > col("low")), [], points, bins
    ).drop("n_values")


def approx_density_curves(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    points: int = CURVE_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Approximate each group's ``density_curve`` to within 1% of its peak, with an exact ``n_values``.

    Values are first binned on a fine grid, so kernel evaluation cost doesn't grow with the number of distinct values.
    """
    values = _finite_values(df, column, keys)
    stats = broadcast_if_small(
        values.groupBy(*keys).agg(*_kde_aggregates()).filter(col("high") > col("low"))
    )
    # Round up so that cell 0 contains only the minimum value, which _sum_kernels relies on.
    cell = ceil((col("value") - col("low")) / col("bandwidth") * _CELLS_PER_BANDWIDTH)
    binned = (
        join_on(values, stats, keys)
        .groupBy(*stats.columns, cell)
        .agg(
            (col("low") + avg(col("value") - col("low"))).alias("value"),
            count("*").alias("weight"),
        )
    )
    return _sum_kernels(binned, keys, points, bins)


def _kde_aggregates() -> list[Column]:
    return [
        count("*").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (stddev_samp("value") * F.pow(count("*"), -1 / 5)).alias("bandwidth"),
    ]


def _sum_kernels(
    weighted: DataFrame, keys: Sequence[str], points: int, bins: int
) -> DataFrame:
    """Sum the weighted kernel contributions at each curve point from values within the kernel cutoff.

    The minimum value contributes to all points, so a point far from every value still gets a row.
    """
    value, low, high, bandwidth = (
        col(name) for name in ("value", "low", "high", "bandwidth")
    )
    step = (high - low) / (points - 1)
    first = (
        greatest(floor((value - low - _KERNEL_CUTOFF * bandwidth) / step), lit(0)) + 1
    )
    last = (
        least(ceil((value - low + _KERNEL_CUTOFF * bandwidth) / step), lit(points - 1))
        + 1
    )
    x = low + (col("point_no") - 1) * (high - low) / (points - 1)
    distance = (x - value) / bandwidth
    height = col("total") * ((high - low) / bins) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        weighted.withColumn(
            "point_no",
            explode(sequence(first, when(value == low, points).otherwise(last))),
        )
        .groupBy(*keys, "point_no")
        .agg(
            F.sum(col("weight") * exp(-distance * distance / 2)).alias("total"),
            *[
                any_value(name).alias(name)
                for name in ("n_values", "low", "high", "bandwidth")
            ],
        )
        .select(
            *keys,
            "point_no",
            "n_values",
            x.alias("x"),
            when(height < _EPSILON, 0.0).otherwise(height).alias("height"),
        )
    )


def tukey_fences() -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, computed from the ``q1`` and ``q3`` columns."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def _outlier_side(value: Column) -> Column:
    lower, upper = tukey_fences()
    return when(value < lower - _EPSILON, "low").when(value > upper + _EPSILON, "high")


def _drop_incomplete_rows(df: DataFrame, key: str, column: str) -> DataFrame:
    return df.filter(col(key).isNotNull() & is_finite(col(column)))


def compute_box_statistics(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute ``n_values``, exact quartiles, whiskers and ``n_outliers`` over finite values per non-null ``key``.

    A whisker ends at the most extreme value within its fence, but never inside the box.
    """
    ranked = rank_values(
        value_counts(_drop_incomplete_rows(df, key, column), [key], column), [key]
    )
    box_stats = compute_quantiles(ranked, [key], QUARTILES)
    is_inlier = _outlier_side(col("value")).isNull()
    return (
        join_on(ranked.select(key, "value", "weight"), box_stats, [key])
        .groupBy(*box_stats.columns)
        .agg(
            least(F.min(when(is_inlier, col("value"))), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, col("value"))), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("n_outliers"),
        )
    )


def find_box_outliers(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the outlier rows counted by ``compute_box_statistics``, with the ``side`` and ``fence`` they cross."""
    valid_rows = _drop_incomplete_rows(df, key, column)
    box_stats = compute_quantiles(
        rank_values(value_counts(valid_rows, [key], column), [key]), [key], QUARTILES
    )
    lower, upper = tukey_fences()
    return (
        join_on(valid_rows, broadcast_if_small(box_stats), [key])
        .withColumn("side", _outlier_side(col(column)))
        .filter(col("side").isNotNull())
        .select(
            *df.columns,
            "side",
            when(col("side") == "low", lower).otherwise(upper).alias("fence"),
        )
    )


def compute_approx_box_statistics(
    df: DataFrame, key: str, column: str, accuracy: int = 2000
) -> DataFrame:
    """Approximate quartiles per non-null ``key`` in bounded memory, with relative rank error at most 1 / ``accuracy``.

    ``n_values``, ``least`` and ``greatest`` are exact. ``n_outliers`` is exact relative to the returned quartiles.
    """
    values = _drop_incomplete_rows(df, key, column).select(
        key, col(column).alias("value")
    )
    quartiles = percentile_approx("value", list(QUARTILES.values()), accuracy)
    box_stats = broadcast_if_small(
        values.groupBy(key).agg(
            count("*").alias("n_values"),
            F.min("value").alias("least"),
            *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max("value").alias("greatest"),
        )
    )
    outlier_count = count(_outlier_side(col("value"))).alias("n_outliers")
    return (
        join_on(values, box_stats, [key]).groupBy(*box_stats.columns).agg(outlier_count)
    )
