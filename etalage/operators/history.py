"""Change tracking and historical metrics across scrape runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    lower,
    min_by,
    month,
    product,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from etalage.functions.dates import utc_day, utc_month
from etalage.functions.text import collapse_whitespace, is_blank
from etalage.operators.cleaning import (
    AD_KEY,
    clean_vehicles,
    parse_ad_key,
    parse_book_details,
    split_titles,
)
from etalage.operators.clusters import cluster_rows
from etalage.operators.keys import broadcast_if_small, join_on
from etalage.operators.ordering import (
    lead_value,
    group_sum,
    with_window_measures,
    previous,
    exclusive_running_sum,
)
from etalage.operators.quantiles import compute_quantiles, rank_values, value_counts
from etalage.workspace import materialize

# 2^16 registers: at most 64 KB per sketch, for a standard error of 0.4%.
_SKETCH_PRECISION = 16


def build_book_price_history(raw_books: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per book URL and period of unchanged price and stock.

    ``valid_to`` is the start of the next period, and null for the current one.
    """
    state = struct("prix", "en_stock")
    one = lit(1)
    observations = (
        parse_book_details(raw_books.filter(col("url") != ""))
        .select("url", "scraped_at", "row_id", "prix", "en_stock")
        .distinct()
    )
    changes = with_window_measures(
        observations,
        ["url"],
        ["scraped_at", "row_id"],
        was=previous(state),
        seen=exclusive_running_sum(one),
        total=group_sum(one),
    ).filter(~state.eqNullSafe(col("was")))
    periods = with_window_measures(
        changes,
        ["url"],
        ["seen"],
        earlier=exclusive_running_sum(one),
        successor=lead_value(struct("scraped_at", "seen")),
    )
    return periods.select(
        "url",
        (col("earlier") + 1).alias("version_no"),
        "prix",
        "en_stock",
        col("scraped_at").alias("valid_from"),
        col("successor.scraped_at").alias("valid_to"),
        (coalesce("successor.seen", "total") - col("seen")).alias("sightings"),
    )


def compare_seller_runs(raw_ads: DataFrame) -> DataFrame:
    """Count each run's added, removed, repriced and unchanged ads relative to the seller's previous run.

    Prices can change, so a seller's ads are keyed by title and mileage. Each ad is compared with its own previous
    observation, which avoids materializing or joining the ads: comparing runs only requires the aggregated counts.
    """
    ad_keys = ["vendeur", "titre_annonce", "kilometrage"]
    run_keys = ["vendeur", "run_id"]
    ads = (
        parse_ad_key(raw_ads)
        .groupBy(*ad_keys, "run_id")
        .agg(min_by("prix", "row_id").alias("prix"))
    )
    # Each window partition has one row per run containing the ad, regardless of seller size or duplicates. A leading
    # hash key avoids most string comparisons in the sort. Hashes don't compress, so it is added after the shuffle.
    ad_window = Window.partitionBy(xxhash64(*ad_keys), *ad_keys).orderBy("run_id")
    counts_by_last_seen = (
        ads.repartition(*ad_keys)
        .withColumns(
            {
                "seen_in": lag(struct("run_id")).over(ad_window),
                "was": lag("prix").over(ad_window),
            }
        )
        .groupBy(*run_keys, "seen_in")
        .agg(
            count("*").alias("n_ads"),
            count_if(col("prix") < col("was")).alias("cheaper"),
            count_if(col("prix") > col("was")).alias("dearer"),
        )
    )
    # Only the ads seen most recently can have been in the previous run. All others are new or reappeared after a gap.
    run_totals = counts_by_last_seen.groupBy(*run_keys).agg(
        F.sum("n_ads").alias("n_ads"),
        F.max(struct("seen_in", "n_ads", "cheaper", "dearer")).alias("recent"),
    )
    runs = with_window_measures(
        run_totals, ["vendeur"], ["run_id"], last=previous(struct("run_id", "n_ads"))
    )

    in_previous_run = col("recent.seen_in") == struct("last.run_id")
    n_retained, n_price_decreases, n_price_increases = (
        when(in_previous_run, col("recent")[name]).otherwise(0)
        for name in ("n_ads", "cheaper", "dearer")
    )
    return runs.select(
        *run_keys,
        col("last.run_id").alias("previous_run_id"),
        "n_ads",
        (col("n_ads") - n_retained).alias("added"),
        (zeroifnull("last.n_ads") - n_retained).alias("removed"),
        n_price_decreases.alias("cheaper"),
        n_price_increases.alias("dearer"),
        (n_retained - n_price_decreases - n_price_increases).alias("unchanged"),
    )


def compute_monthly_make_prices(raw_ads: DataFrame) -> DataFrame:
    """Compute the priced ad count, exact median price and month-over-month price ratio per make and UTC month.

    Each month is cleaned independently, so an unchanged ad counts once in every month it was scraped.
    """
    keys = ["marque", "month_start"]
    ads = clean_vehicles(
        raw_ads.withColumn("month_start", utc_month(col("scraped_at"))),
        per=["month_start"],
    )
    ranked = rank_values(value_counts(ads, keys, "prix"), keys).filter(
        col("marque").isNotNull()
    )
    # Each window partition has one row per month, regardless of how many ads the make has.
    month_number = year("month_start") * 12 + month("month_start")
    previous_month_window = (
        Window.partitionBy("marque").orderBy(month_number).rangeBetween(-1, -1)
    )
    return compute_quantiles(ranked, keys, {"median_price": 0.5}).select(
        *keys,
        col("n_values").alias("n_ads"),
        "median_price",
        (col("median_price") / F.max("median_price").over(previous_month_window)).alias(
            "price_ratio"
        ),
    )


def build_monthly_ad_sketches(raw_ads: DataFrame) -> DataFrame:
    """Return the raw row count and a mergeable HyperLogLog ``sketch`` of distinct ads for each UTC month."""
    ad_key_json = to_json(struct(*AD_KEY))
    return (
        parse_ad_key(raw_ads)
        .groupBy(utc_month(col("scraped_at")).alias("month_start"))
        .agg(
            count("*").alias("n_delivered"),
            hll_sketch_agg(ad_key_json, _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_ads(sketches: DataFrame) -> DataFrame:
    """Return one row with the approximate distinct ad count for any subset of ``build_monthly_ad_sketches`` rows."""
    return sketches.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_ads"))


def estimate_distinct_ads_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct ad counts from the output of ``build_monthly_ad_sketches``."""
    # The unpartitioned window only holds one row per month.
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "month_start",
        "n_delivered",
        hll_sketch_estimate("sketch").alias("ads_in_month"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "ads_so_far"
        ),
    )


def find_relisting_clusters(raw_ads: DataFrame) -> DataFrame:
    """Cluster each seller's offers that refer to the same car over time.

    Offers with the same title, ignoring case and whitespace, are linked when they share a price or a mileage, so
    a chain of price cuts and mileage updates forms one cluster. An offer is identified by its lowest ``row_id``.
    """
    return _cluster_offers(raw_ads).select(
        "offer_id",
        "vendeur",
        "prix",
        "kilometrage",
        "cluster_id",
        col("cluster_size").alias("cluster_offers"),
    )


def estimate_time_on_market(raw_ads: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier survival curve per make: the share of cars listed longer than a given number of days.

    Each cluster from ``find_relisting_clusters`` is one car, listed from the UTC day it was first seen to the day it
    was last seen. It counts as delisted if its seller was scraped again afterwards; otherwise it is right-censored.
    """
    day = unix_date(utc_day(col("scraped_at")))
    observation_aggs = {
        "first_day": F.min(day),
        "last_day": F.max(day),
        "run_id": F.max("run_id"),
    }
    offers = _cluster_offers(
        raw_ads, **observation_aggs, titre_annonce=min_by("titre_annonce", "row_id")
    )
    cars = offers.groupBy("vendeur", "cluster_id").agg(
        (F.max("last_day") - F.min("first_day")).cast("long").alias("days_listed"),
        F.max("run_id").alias("run_id"),
        min_by("titre_annonce", "offer_id").alias("titre_annonce"),
    )
    latest_runs = broadcast_if_small(
        raw_ads.groupBy("vendeur").agg(F.max("run_id").alias("last_visit"))
    )
    is_delisted = col("run_id") < col("last_visit")
    counts = (
        join_on(split_titles(cars), latest_runs, ["vendeur"])
        .groupBy(lower("marque").alias("make_name"), "days_listed")
        .agg(
            count_if(is_delisted).alias("n_gone"),
            count_if(~is_delisted).alias("n_open"),
        )
    )
    # Each make has at most one row per day of the scraped date range, regardless of how many cars it has.
    days_asc_window = Window.partitionBy("make_name").orderBy("days_listed")
    days_desc_window = Window.partitionBy("make_name").orderBy(desc("days_listed"))
    at_risk = counts.withColumn(
        "n_at_risk", F.sum(col("n_gone") + col("n_open")).over(days_desc_window)
    )
    survival_rate = (
        product(1 - col("n_gone") / col("n_at_risk"))
        .over(days_asc_window)
        .alias("still_listed")
    )
    return at_risk.select(
        "make_name", "days_listed", "n_at_risk", "n_gone", "n_open", survival_rate
    )


def _cluster_offers(raw_ads: DataFrame, **aggregations: Column) -> DataFrame:
    """Return one row per offer with its cluster and ``aggregations`` computed over the offer's raw rows."""
    offers = (
        parse_ad_key(raw_ads.filter(~is_blank(col("titre_annonce"))))
        .withColumn("title", lower(collapse_whitespace(col("titre_annonce"))))
        .groupBy("vendeur", "title", "prix", "kilometrage")
        .agg(
            F.min("row_id").alias("offer_id"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
    )
    return cluster_rows(
        offers, "offer_id", within=["vendeur", "title"], sharing=["prix", "kilometrage"]
    )
