"""Queries that clean the raw tables, either end to end or one step at a time to inspect its effect on each row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, ltrim

from etalage import schemas
from etalage.functions import books, numbers, text, vehicles
from etalage.operators import cleaning, monitoring
from etalage.operators.keys import first_per_key
from etalage.sources.tables import read_table


def _read_raw_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_books")


def _read_raw_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_vehicles")


def _select_per_row_id(raw_df: DataFrame, **values: Column) -> DataFrame:
    """Select ``values`` for each ``row_id``, deduplicating redelivered rows."""
    return raw_df.select(
        "row_id", *[value.alias(name) for name, value in values.items()]
    ).distinct()


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, normalise and deduplicate the raw books, keeping the first row collected."""
    return cleaning.clean_books(_read_raw_books(spark, data_dir)).select(
        "row_id", *schemas.CLEAN_BOOKS.names
    )


def clean_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and normalise the raw ads, filter by year and deduplicate, keeping the first row collected."""
    return cleaning.clean_vehicles(_read_raw_ads(spark, data_dir)).select(
        "row_id", *schemas.CLEAN_VEHICLES.names
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each seller's dropped ads by reason, and the missing values in the retained ads."""
    return monitoring.audit_cleaning(_read_raw_ads(spark, data_dir))


def split_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ad's title into year, make and model."""
    titles = _read_raw_ads(spark, data_dir).select("row_id", "titre_annonce").distinct()
    return cleaning.split_titles(titles).drop("titre_annonce")


def dedupe_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate books by title and URL, returning the retained row and input row count per key."""
    keyed = cleaning.parse_book_key(_read_raw_books(spark, data_dir)).select(
        "row_id", *cleaning.BOOK_KEY
    )
    return first_per_key(
        keyed, cleaning.BOOK_KEY, cleaning.ROW_ORDER, n_delivered=count("*")
    )


def dedupe_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ads by title, price and mileage, returning the retained row and input row count per key."""
    valid_ads = cleaning.filter_plausible_years(_read_raw_ads(spark, data_dir))
    keyed = cleaning.parse_ad_key(valid_ads).select("row_id", *cleaning.AD_KEY)
    return first_per_key(
        keyed, cleaning.AD_KEY, cleaning.ROW_ORDER, n_delivered=count("*")
    )


def valid_year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row id and year of each raw ad whose year is plausible or unknown."""
    valid_ads = cleaning.filter_plausible_years(_read_raw_ads(spark, data_dir))
    return _select_per_row_id(
        valid_ads, annee=vehicles.extract_year(col("titre_annonce"))
    )


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw book's price and tax as numbers."""
    amounts = {name: numbers.parse_amount(col(name)) for name in ("prix", "tax")}
    return _select_per_row_id(_read_raw_books(spark, data_dir), **amounts)


def parse_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw ad's price and mileage as integers, preserving zero prices."""
    numeric_columns = {
        name: numbers.parse_digits(col(name)) for name in ("prix", "kilometrage")
    }
    return _select_per_row_id(_read_raw_ads(spark, data_dir), **numeric_columns)


def zero_price_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw ad's asking price, replacing 0 with null."""
    return _select_per_row_id(
        _read_raw_ads(spark, data_dir), prix=vehicles.asking_price(col("prix"))
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw book's price (without its pound sign) and review count to numbers, or null if non-numeric."""
    price = ltrim(text.strip_text(col("prix")), lit("£"))
    reviews = col("nb_reviews")
    numeric_columns = {
        "prix": numbers.coerce_numeric(price),
        "nb_reviews": numbers.coerce_numeric(reviews),
    }
    return _select_per_row_id(_read_raw_books(spark, data_dir), **numeric_columns)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from each raw book's title and category."""
    stripped = {name: text.strip_text(col(name)) for name in ("titre", "type_produit")}
    return _select_per_row_id(_read_raw_books(spark, data_dir), **stripped)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace in each raw book's description to single spaces."""
    return _select_per_row_id(
        _read_raw_books(spark, data_dir),
        description=text.collapse_whitespace(col("description")),
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ad's region, replacing blank and 'nan' values with null."""
    return _select_per_row_id(
        _read_raw_ads(spark, data_dir),
        region=text.blank_to_null(text.strip_text(col("region"))),
    )


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw book's availability as a boolean flag and a normalised label."""
    in_stock = books.is_in_stock(col("disponibilite"))
    return _select_per_row_id(
        _read_raw_books(spark, data_dir),
        en_stock=in_stock,
        disponibilite=books.stock_label(in_stock),
    )


def rating_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw book's rating as a number of stars."""
    return _select_per_row_id(
        _read_raw_books(spark, data_dir), note=books.rating_value(col("note"))
    )


def fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fuel type from each raw ad's engine description."""
    return _select_per_row_id(
        _read_raw_ads(spark, data_dir), carburant=vehicles.fuel_type(col("carburant"))
    )


def gearbox_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each raw ad's gearbox label."""
    return _select_per_row_id(
        _read_raw_ads(spark, data_dir),
        boite_vitesses=vehicles.gearbox_label(col("boite_vitesses")),
    )
