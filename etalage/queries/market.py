"""Queries about prices and how listings change over time."""

from pyspark.sql import DataFrame, SparkSession

from etalage import schemas
from etalage.operators import history, prices
from etalage.sources.store import publish
from etalage.sources.tables import read_table
from etalage.workspace import working_folder


def book_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history table: one row per book and period of unchanged price and stock status."""
    price_history = history.build_book_price_history(
        read_table(spark, data_dir, "raw_books")
    )
    return publish(price_history, working_folder(spark, "price-history"))


def seller_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads added, removed, repriced and unchanged between each seller's consecutive runs."""
    return history.compare_seller_runs(read_table(spark, data_dir, "raw_vehicles"))


def monthly_make_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ad count and median asking price per make and month."""
    return history.compute_monthly_make_prices(
        read_table(spark, data_dir, "raw_vehicles")
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly cardinality sketches, and use them to estimate monthly and cumulative distinct ad counts."""
    sketches = history.build_monthly_ad_sketches(
        read_table(spark, data_dir, "raw_vehicles")
    )
    return history.estimate_distinct_ads_by_month(
        publish(sketches, working_folder(spark, "ad-sketches"))
    )


def relisting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each seller's offers for the same vehicle, linking them transitively across price and mileage changes."""
    return history.find_relisting_clusters(read_table(spark, data_dir, "raw_vehicles"))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time on market per make from repeated scrapes, treating active listings as right-censored."""
    return history.estimate_time_on_market(read_table(spark, data_dir, "raw_vehicles"))


def price_vs_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ad's price among ads of the same make, model and year, to find bargains and data entry errors."""
    return prices.rank_price_among_comparables(
        read_table(spark, data_dir, schemas.VEHICLES)
    )


def trimmed_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each make's price range after iteratively removing outliers until none remain."""
    return prices.compute_trimmed_price_ranges(
        read_table(spark, data_dir, schemas.VEHICLES)
    )
