"""Panels for the book report. Each takes cleaned books and returns the data to display or plot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from etalage.functions.labels import format_decimal
from etalage.functions.numbers import is_finite
from etalage.operators import distributions, rankings

_BOX_COLUMN_ALIASES = {
    "n_values": "n_books",
    "median": "median_price",
    "least": "min_price",
    "greatest": "max_price",
}


def book_kpis(books: DataFrame) -> DataFrame:
    """Return one row with the book count, in-stock count, and mean price and rating with formatted labels."""
    return books.agg(
        count("*").alias("n_books"),
        avg(when(is_finite(col("prix")), col("prix"))).alias("mean_price"),
        avg("note").alias("mean_rating"),
        count_if("en_stock").alias("n_in_stock"),
    ).withColumns(
        {
            "price_label": format_decimal(col("mean_price"), "£"),
            "rating_label": format_decimal(col("mean_rating")),
        }
    )


def rating_counts(books: DataFrame) -> DataFrame:
    """Count the books for each rating present in the data."""
    return rankings.count_per_value(books, "note", "n_books")


def top_categories(books: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by book count, excluding empty category names."""
    return rankings.get_top_values(
        books.filter(col("type_produit") != ""), "type_produit", n, "n_books"
    )


def price_histogram(books: DataFrame) -> DataFrame:
    """Count the books in each of 30 equal-width price bins."""
    return distributions.histogram(books, "prix", "n_books")


def price_density(books: DataFrame) -> DataFrame:
    """Compute the kernel density curve overlaid on the price histogram."""
    return distributions.density_curve(books, "prix")


def price_box_by_rating(books: DataFrame) -> DataFrame:
    """Compute box plot statistics of price for each rating."""
    return distributions.compute_box_statistics(
        books, "note", "prix"
    ).withColumnsRenamed(_BOX_COLUMN_ALIASES)


def price_box_outliers(books: DataFrame) -> DataFrame:
    """Return the books priced outside the box plot whiskers for their rating."""
    return distributions.find_box_outliers(
        books.select("id", "titre", "note", "prix"), "note", "prix"
    )


def approx_price_box(books: DataFrame) -> DataFrame:
    """Compute box plot statistics of price for each rating, using approximate quartiles."""
    return distributions.compute_approx_box_statistics(
        books, "note", "prix"
    ).withColumnsRenamed(_BOX_COLUMN_ALIASES)
