"""Vehicle report panels. Each function takes cleaned ads and returns the data for a KPI or chart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from etalage.functions.labels import format_integer
from etalage.functions.vehicles import UNKNOWN_GEARBOX, is_plausible_mileage
from etalage.operators import distributions, rankings
from etalage.operators.keys import join_on
from etalage.operators.quantiles import (
    quantile,
    compute_quantiles,
    rank_values,
    value_counts,
)
from etalage.operators.sampling import stratified_sample

_MEDIAN_COLUMNS = {"median_price": "prix", "median_mileage": "kilometrage"}
_FACETS = ("marque", "region")
_GRAINS = {
    "make_region": ("marque", "region"),
    "make": ("marque",),
    "region": ("region",),
    "all": (),
}

# Sketch parameters: 0.1% rank error for percentiles and 0.8% standard error for distinct counts.
_RANK_ACCURACY = 1000
_HLL_PRECISION = 14


def _count_measure_values(ads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot price and mileage and count their values, so both medians can share one ranking pass."""
    unpivoted = ads.unpivot(
        list(keys), list(_MEDIAN_COLUMNS.values()), "measure", "value"
    )
    return value_counts(unpivoted, [*keys, "measure"], "value")


def _compute_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    medians = [
        quantile(0.5, among=col("measure") == column).alias(name)
        for name, column in _MEDIAN_COLUMNS.items()
    ]
    return rank_values(counts, [*keys, "measure"]).groupBy(*keys).agg(*medians)


def vehicle_kpis(ads: DataFrame) -> DataFrame:
    """Return one row with the ad and make counts, the exact median price and mileage, and their display labels."""
    per_make = ads.groupBy("marque").count()
    totals = per_make.agg(
        zeroifnull(F.sum("count")).alias("n_ads"), count("marque").alias("n_makes")
    )
    kpis = totals.unionByName(
        _compute_medians(_count_measure_values(ads, []), []), allowMissingColumns=True
    )
    return kpis.agg(
        *[F.max(name).alias(name) for name in ("n_ads", *_MEDIAN_COLUMNS, "n_makes")]
    ).withColumns(
        {
            "price_label": format_integer(col("median_price"), "FCFA"),
            "mileage_label": format_integer(col("median_mileage"), "km"),
        }
    )


def compute_vehicle_kpis_by_facet(ads: DataFrame) -> DataFrame:
    """Compute the KPIs per (make, region) pair, per make, per region and overall.

    ``grain`` identifies the aggregation level. Ads are counted once per pair, then rolled up to the other grains.
    """
    keys = ["grain", *_FACETS]

    def explode_grains(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        grouping_sets = [
            struct(
                lit(grain).alias("grain"),
                *[when(lit(c in cols), col(c)).alias(c) for c in _FACETS]
            )
            for grain, cols in _GRAINS.items()
        ]
        return df.select(inline(array(*grouping_sets)), *extra_cols)

    totals = (
        explode_grains(
            ads.groupBy(*_FACETS).count(), "count", col("marque").alias("own_make")
        )
        .groupBy(*keys)
        .agg(F.sum("count").alias("n_ads"), count_distinct("own_make").alias("n_makes"))
    )
    counts = (
        explode_grains(
            _count_measure_values(ads, _FACETS), "measure", "value", "weight"
        )
        .groupBy(*keys, "measure", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    return join_on(totals, _compute_medians(counts, keys), keys, "left").select(
        *keys, "n_ads", *_MEDIAN_COLUMNS, "n_makes"
    )


def approx_vehicle_kpis(ads: DataFrame) -> DataFrame:
    """Estimate medians and distinct model counts, per make and overall, using bounded-memory sketches."""
    model_hash = when(col("modele").isNotNull(), xxhash64("modele"))
    agg_exprs = [
        count("*").alias("n_ads"),
        *[
            percentile_approx(c, 0.5, _RANK_ACCURACY).cast("double").alias(name)
            for name, c in _MEDIAN_COLUMNS.items()
        ],
        hll_sketch_estimate(hll_sketch_agg(model_hash, _HLL_PRECISION)).alias(
            "n_models"
        ),
    ]
    per_make = ads.filter(col("marque").isNotNull()).groupBy("marque").agg(*agg_exprs)
    overall = ads.agg(lit("all").alias("grain"), *agg_exprs)
    return per_make.select(lit("make").alias("grain"), "*").unionByName(
        overall, allowMissingColumns=True
    )


def top_makes(ads: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` makes by ad count, including unpriced ads. The empty string counts as a make."""
    return rankings.get_top_values(ads, "marque", n, "n_ads")


def top_regions(ads: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` regions by ad count."""
    return rankings.get_top_values(ads, "region", n, "n_ads")


def filter_priced_ads_of_top_makes(ads: DataFrame, n: int = 10) -> DataFrame:
    """Keep the priced ads of the ``n`` makes with the most priced ads."""
    return rankings.filter_to_top_values(
        ads.filter(col("prix").isNotNull()), "marque", n
    )


def median_price_top_makes(ads: DataFrame, n: int = 10) -> DataFrame:
    """Rank the ``n`` makes with the most priced ads by exact median price (in millions), highest first."""
    counts = value_counts(filter_priced_ads_of_top_makes(ads, n), ["marque"], "prix")
    medians = compute_quantiles(
        rank_values(counts, ["marque"]), ["marque"], {"median": 0.5}
    ).select(
        "marque",
        col("n_values").alias("n_ads"),
        (col("median") / 1e6).alias("median_price_millions"),
    )
    return rankings.get_top_rows(
        medians, n, desc("median_price_millions"), asc("marque")
    )


def price_year_points(ads: DataFrame) -> DataFrame:
    """Return the points of the price vs. year scatter plot, with the gearbox type used to colour them."""
    complete_ads = ads.filter(col("annee").isNotNull() & col("prix").isNotNull())
    return complete_ads.select("id", "annee", "prix", "boite_vitesses")


def sample_price_year_points(ads: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Return a weighted sample of the scatter points, stratified so every year and gearbox type is represented."""
    points = price_year_points(ads).fillna(UNKNOWN_GEARBOX, "boite_vitesses")
    sample = stratified_sample(points, ["annee", "boite_vitesses"], "id", per_stratum)
    return sample.select(
        "annee", "boite_vitesses", "draw_no", "id", "prix", "stratum_rows", "weight"
    )


def gearbox_share(ads: DataFrame) -> DataFrame:
    """Return the count and percentage of ads per gearbox type, treating null as unknown."""
    counts = (
        ads.fillna(UNKNOWN_GEARBOX, "boite_vitesses")
        .groupBy("boite_vitesses")
        .agg(count("*").alias("n_ads"))
    )
    return rankings.with_percentages(counts, "n_ads")


def filter_plausible_mileage(ads: DataFrame) -> DataFrame:
    """Keep the ads with a plausible mileage, for use in the mileage charts."""
    return ads.filter(is_plausible_mileage(col("kilometrage")))


def mileage_histogram(ads: DataFrame) -> DataFrame:
    """Count the ads with a plausible mileage in 30 equal-width bins."""
    return distributions.histogram(
        filter_plausible_mileage(ads), "kilometrage", "n_ads"
    )


def mileage_density(ads: DataFrame) -> DataFrame:
    """Compute the density curve overlaid on the mileage histogram."""
    return distributions.density_curve(filter_plausible_mileage(ads), "kilometrage")


def estimate_mileage_density(ads: DataFrame) -> DataFrame:
    """Approximate a mileage density curve per make, accurate enough for plotting."""
    ads_with_make = filter_plausible_mileage(ads).filter(col("marque").isNotNull())
    return distributions.approx_density_curves(ads_with_make, ["marque"], "kilometrage")
