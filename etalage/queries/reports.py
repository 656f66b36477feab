"""Queries over the stored tables: the book and vehicle reports, their panels, and the database overview."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from etalage import schemas
from etalage.operators import book_panels, overview, rankings, vehicle_panels
from etalage.plans.reports import REPORTS, collect_report_metrics, write_report
from etalage.sources.tables import find_table, read_table
from etalage.workspace import working_folder

# Default filter values for the reports.
FEATURED_CATEGORIES = ("Harbour Tales", "Café Tales", "Lantern Lore")
FEATURED_MAKES = ("Varello", "Émeraut", "Land Rover", "Mercedes-Benz")


def _read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.BOOKS)


def _ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.VEHICLES)


def _union_with_source(books_df: DataFrame, vehicles_df: DataFrame) -> DataFrame:
    return books_df.select(lit(schemas.BOOKS).alias("source"), "*").union(
        vehicles_df.select(lit(schemas.VEHICLES), "*")
    )


def _run_report(
    spark: SparkSession, data_dir: str, source: str, filter_values: Collection[str]
) -> DataFrame:
    stored_df = (
        read_table(spark, data_dir, source)
        if find_table(spark, data_dir, source)
        else None
    )
    tables = write_report(
        spark,
        REPORTS[source],
        working_folder(spark, "report"),
        filter_values,
        stored_df,
    )
    return collect_report_metrics(spark, REPORTS[source], tables)


def book_report(
    spark: SparkSession,
    data_dir: str,
    categories: Collection[str] = FEATURED_CATEGORIES,
) -> DataFrame:
    """Write the book report for the given categories and return its metrics."""
    return _run_report(spark, data_dir, schemas.BOOKS, categories)


def vehicle_report(
    spark: SparkSession, data_dir: str, makes: Collection[str] = FEATURED_MAKES
) -> DataFrame:
    """Write the vehicle report for the given makes and return its metrics."""
    return _run_report(spark, data_dir, schemas.VEHICLES, makes)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and makes available as report filters, with their sort order."""
    values_df = _union_with_source(
        _read_books(spark, data_dir).select("type_produit"),
        _ads(spark, data_dir).select("marque"),
    )
    return rankings.facet_values(values_df, "type_produit", per=["source"])


def facet_filter(
    spark: SparkSession, data_dir: str, makes: Collection[str] = FEATURED_MAKES
) -> DataFrame:
    """Filter the stored ads by make, returning all ads if ``makes`` is empty."""
    return rankings.select_values(_ads(spark, data_dir), "marque", makes)


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI display labels for both reports."""
    book_labels_df = book_kpis(spark, data_dir).unpivot(
        [], ["price_label", "rating_label"], "kpi", "label"
    )
    vehicle_labels_df = vehicle_kpis(spark, data_dir).unpivot(
        [], ["price_label", "mileage_label"], "kpi", "label"
    )
    return _union_with_source(book_labels_df, vehicle_labels_df)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density curves for book prices and vehicle mileage."""
    return _union_with_source(
        price_density(spark, data_dir), mileage_density(spark, data_dir)
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union a full scan of the stored books (``row_limit`` 0) with their first 100 rows."""
    full_df, limited_df = (
        overview.get_first_rows(_read_books(spark, data_dir), limit).select(
            lit(limit).cast("long").alias("row_limit"), "*"
        )
        for limit in (0, 100)
    )
    return full_df.union(limited_df)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the three stored tables."""
    table_names = (schemas.BOOKS, schemas.VEHICLES, schemas.RUN_LOG)
    return overview.get_table_shapes(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent run log entries."""
    return overview.get_recent_runs(read_table(spark, data_dir, schemas.RUN_LOG))


def run_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rows written, throughput and empty runs by source and day."""
    return overview.aggregate_daily_runs(read_table(spark, data_dir, schemas.RUN_LOG))


def book_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book report's KPIs and their display labels."""
    return book_panels.book_kpis(_read_books(spark, data_dir))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per star rating."""
    return book_panels.rating_counts(_read_books(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by book count."""
    return book_panels.top_categories(_read_books(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books in each of 30 equal-width price bins."""
    return book_panels.price_histogram(_read_books(spark, data_dir))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate overlaid on the book price histogram."""
    return book_panels.price_density(_read_books(spark, data_dir))


def price_box_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of book prices per rating."""
    return book_panels.price_box_by_rating(_read_books(spark, data_dir))


def price_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that are outliers in the price box plot."""
    return book_panels.price_box_outliers(_read_books(spark, data_dir))


def approx_price_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of book prices per rating, using approximate quartiles."""
    return book_panels.approx_price_box(_read_books(spark, data_dir))


def vehicle_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle report's KPIs and their display labels."""
    return vehicle_panels.vehicle_kpis(_ads(spark, data_dir))


def vehicle_kpis_by_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle KPIs over a cube of make and region, including subtotals and the grand total."""
    return vehicle_panels.compute_vehicle_kpis_by_facet(_ads(spark, data_dir))


def approx_vehicle_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians and model counts per make and overall."""
    return vehicle_panels.approx_vehicle_kpis(_ads(spark, data_dir))


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten makes by ad count."""
    return vehicle_panels.top_makes(_ads(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by ad count."""
    return vehicle_panels.top_regions(_ads(spark, data_dir))


def median_price_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price, in millions, for each of the top ten makes by priced ad count."""
    return vehicle_panels.median_price_top_makes(_ads(spark, data_dir))


def price_year_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the price vs. year scatter plot."""
    return vehicle_panels.price_year_points(_ads(spark, data_dir))


def price_year_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted stratified sample of the price vs. year points, with up to 25 ads per year and gearbox."""
    return vehicle_panels.sample_price_year_points(_ads(spark, data_dir))


def gearbox_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of ads per gearbox type."""
    return vehicle_panels.gearbox_share(_ads(spark, data_dir))


def mileage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads in each of 30 equal-width mileage bins, excluding implausible values."""
    return vehicle_panels.mileage_histogram(_ads(spark, data_dir))


def mileage_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate overlaid on the mileage histogram."""
    return vehicle_panels.mileage_density(_ads(spark, data_dir))


def approx_mileage_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate mileage density curve per make, accurate enough for plotting."""
    return vehicle_panels.estimate_mileage_density(_ads(spark, data_dir))


def top_group_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced ads of the top ten makes by priced ad count."""
    return vehicle_panels.filter_priced_ads_of_top_makes(_ads(spark, data_dir)).select(
        "id", "marque", "prix"
    )


def mileage_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ads whose mileage is within the plausible range used for charts."""
    return vehicle_panels.filter_plausible_mileage(_ads(spark, data_dir)).select(
        "id", "kilometrage"
    )
