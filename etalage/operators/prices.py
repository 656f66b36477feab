"""Asking price benchmarks and outlier trimming across comparable ads."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit

from etalage.operators.distributions import IQR_MULTIPLIER, tukey_fences
from etalage.operators.keys import SaltedJoin, broadcast_if_small, join_on
from etalage.operators.quantiles import (
    QUARTILES,
    compute_quantiles,
    rank_values,
    value_counts,
)
from etalage.session import register_pickle_by_value
from etalage.workspace import materialize

register_pickle_by_value(__name__)

MAX_PRICES_PER_TASK = 1_000_000

_COMPARABLE_KEYS = ["marque", "modele", "annee"]
_PRICE_RANGE_SCHEMA = "marque string, n_ads long, n_kept long, rounds long, min_price long, median_price double, max_price long"


def rank_price_among_comparables(ads: DataFrame, min_comparables: int = 5) -> DataFrame:
    """For each priced ad, return the median price and the number of cheaper ads for the same make, model and year."""
    salted_ads = SaltedJoin(
        ads.filter(col("prix") > 0).dropna(subset=_COMPARABLE_KEYS),
        [*_COMPARABLE_KEYS, "prix"],
        by=["id"],
    )
    ranked = rank_values(
        salted_ads.per_key(weight=count("*")).withColumnRenamed("prix", "value"),
        _COMPARABLE_KEYS,
    )
    ranked = materialize(ranked.filter(col("n_values") >= min_comparables))
    medians = compute_quantiles(ranked, _COMPARABLE_KEYS, {"median_price": 0.5}).drop(
        "n_values"
    )
    price_stats = join_on(
        ranked, broadcast_if_small(medians), _COMPARABLE_KEYS
    ).withColumnRenamed("value", "prix")
    return salted_ads.join(price_stats).select(
        "id",
        "prix",
        col("n_values").alias("n_comparables"),
        "median_price",
        (col("prix") / col("median_price")).alias("price_ratio"),
        col("n_below").alias("n_cheaper"),
    )


def compute_trimmed_price_ranges(
    ads: DataFrame, max_task_prices: int = MAX_PRICES_PER_TASK
) -> DataFrame:
    """Compute each make's price range after iteratively removing IQR outliers until none remain.

    ``rounds`` counts the iterations that removed outliers. The ads are scanned once to count each make and price.
    Makes with at most ``max_task_prices`` distinct prices are trimmed within a task; larger ones use joins.
    """
    counts = materialize(
        value_counts(ads.filter(col("marque").isNotNull()), ["marque"], "prix")
    )
    large_makes = (
        counts.groupBy("marque")
        .count()
        .filter(col("count") > max_task_prices)
        .select("marque")
    )
    if large_makes.isEmpty():
        return counts.groupBy("marque").applyInArrow(_trim_in_task, _PRICE_RANGE_SCHEMA)
    large_makes = broadcast_if_small(large_makes)
    small_make_counts = join_on(counts, large_makes, ["marque"], "left_anti")
    large_make_ranges = _trim_by_joins(
        join_on(counts, large_makes, ["marque"], "left_semi")
    )
    return (
        small_make_counts.groupBy("marque")
        .applyInArrow(_trim_in_task, _PRICE_RANGE_SCHEMA)
        .unionByName(large_make_ranges)
    )


def _trim_in_task(counts: pa.Table) -> pa.Table:
    """Trim outliers from one make's value counts in memory and return its price range."""
    counts = counts.sort_by("value")
    prices = counts["value"].to_numpy()
    weights = counts["weight"].to_numpy()
    n_ads, n_iterations = int(weights.sum()), 0
    while True:
        q1, median, q3 = _weighted_quartiles(prices, weights)
        iqr_margin = IQR_MULTIPLIER * (q3 - q1)
        is_inlier = (prices >= q1 - iqr_margin) & (prices <= q3 + iqr_margin)
        if is_inlier.all():
            break
        prices = prices[is_inlier]
        weights = weights[is_inlier]
        n_iterations = n_iterations + 1
    trim_stats = {"n_ads": n_ads, "n_kept": weights.sum(), "rounds": n_iterations}
    price_range = {
        "min_price": prices[0],
        "median_price": median,
        "max_price": prices[-1],
    }
    return pa.Table.from_pylist(
        [{"marque": counts["marque"][0].as_py(), **trim_stats, **price_range}]
    )


def _weighted_quartiles(sorted_values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    cumulative_weights = weights.cumsum()
    positions = (cumulative_weights[-1] - 1) * np.array(list(QUARTILES.values()))
    lower = sorted_values[
        cumulative_weights.searchsorted(np.floor(positions), side="right")
    ].astype(float)
    upper = sorted_values[
        cumulative_weights.searchsorted(np.ceil(positions), side="right")
    ].astype(float)
    return lower + (upper - lower) * (positions % 1)


def _trim_by_joins(counts: DataFrame) -> DataFrame:
    """Iteratively trim outliers for all makes in ``counts`` using joins. A make converges once it has no outliers."""
    ad_counts = counts.groupBy("marque").agg(F.sum("weight").alias("n_ads"))
    is_inlier = col("value").between(*tukey_fences())
    converged: list[DataFrame] = []
    while True:
        ranked = rank_values(counts, ["marque"])
        with_quartiles = join_on(
            ranked.select(*counts.columns),
            compute_quantiles(ranked, ["marque"], QUARTILES),
            ["marque"],
        )
        ranges = materialize(
            with_quartiles.groupBy("marque", "q1", "q3").agg(
                F.max("n_values").alias("n_kept"),
                lit(len(converged)).cast("long").alias("rounds"),
                F.min("value").alias("min_price"),
                F.max("median").alias("median_price"),
                F.max("value").alias("max_price"),
                every(is_inlier).alias("settled"),
            )
        )
        converged.append(ranges.filter("settled").drop("q1", "q3", "settled"))
        unconverged = ranges.filter(~col("settled"))
        if unconverged.isEmpty():
            return reduce(DataFrame.union, converged).join(ad_counts, "marque")
        counts = (
            join_on(ranked, unconverged, ["marque"])
            .filter(is_inlier)
            .select(*counts.columns)
        )
