"""Type conversion, normalisation and deduplication of raw rows.

Deduplication keeps the earliest collected row, so the cleaning functions take the columns that define collection
order. Only the deduplication key is parsed before the shuffle; the other fields are parsed after it,
once per retained row. Unrecognised columns pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from etalage.functions.books import is_in_stock, rating_value, stock_label
from etalage.functions.numbers import parse_amount, parse_digits
from etalage.functions.text import blank_to_null, collapse_whitespace, strip_text
from etalage.functions.vehicles import (
    asking_price,
    extract_car_name,
    fuel_type,
    gearbox_label,
    has_plausible_year,
    extract_make,
    extract_model,
    extract_year,
)
from etalage.operators.keys import first_per_key

BOOK_KEY = ("titre", "url")
AD_KEY = ("titre_annonce", "prix", "kilometrage")
ROW_ORDER = ("row_id",)


def parse_book_key(raw: DataFrame) -> DataFrame:
    """Trim the title, which together with the URL forms a book's deduplication key."""
    return raw.withColumn("titre", strip_text(col("titre")))


def parse_book_details(raw: DataFrame) -> DataFrame:
    """Parse and normalise the non-key fields of raw books, and add ``en_stock``."""
    return raw.withColumns(
        {
            "prix": parse_amount(col("prix")),
            "tax": parse_amount(col("tax")),
            "note": rating_value(col("note")),
            "nb_reviews": parse_digits(col("nb_reviews")),
            "description": blank_to_null(collapse_whitespace(col("description"))),
            "type_produit": strip_text(col("type_produit")),
            "en_stock": is_in_stock(col("disponibilite")),
        }
    ).withColumn("disponibilite", stock_label(col("en_stock")))


def clean_books(
    raw: DataFrame, order_by: Sequence[str] = ROW_ORDER, per: Sequence[str] = ()
) -> DataFrame:
    """Clean and deduplicate books, keeping the first row for each title and URL within each ``per`` group."""
    return parse_book_details(
        first_per_key(parse_book_key(raw), [*per, *BOOK_KEY], order_by)
    )


def parse_ad_key(raw: DataFrame) -> DataFrame:
    """Parse price and mileage, which together with the raw title form an ad's deduplication key."""
    return raw.withColumns(
        {
            "prix": asking_price(col("prix")),
            "kilometrage": parse_digits(col("kilometrage")),
        }
    )


def split_titles(ads: DataFrame) -> DataFrame:
    """Add ``annee``, ``marque`` and ``modele``, parsed from ``titre_annonce``."""
    title = col("titre_annonce")
    name = col("_name")
    return (
        ads.withColumns(
            {"annee": extract_year(title), "_name": extract_car_name(title)}
        )
        .withColumn("marque", extract_make(name))
        .withColumn("modele", extract_model(name, col("marque")))
        .drop("_name")
    )


def parse_ad_details(raw: DataFrame) -> DataFrame:
    """Split the title of a raw ad and normalise its gearbox, fuel and region."""
    return split_titles(raw).withColumns(
        {
            "boite_vitesses": gearbox_label(col("boite_vitesses")),
            "carburant": fuel_type(col("carburant")),
            "region": blank_to_null(strip_text(col("region"))),
        }
    )


def filter_plausible_years(raw: DataFrame) -> DataFrame:
    """Keep the raw ads whose title has either a plausible year or no year."""
    return raw.filter(has_plausible_year(col("titre_annonce")))


def clean_vehicles(
    raw: DataFrame,
    order_by: Sequence[str] = ROW_ORDER,
    per: Sequence[str] = (),
    **totals: Column
) -> DataFrame:
    """Clean ads, dropping those with implausible years and keeping the first row per title, price and mileage.

    Deduplication applies within each ``per`` group. ``totals`` are aggregates over an ad's raw rows.
    """
    keyed = parse_ad_key(filter_plausible_years(raw))
    return parse_ad_details(first_per_key(keyed, [*per, *AD_KEY], order_by, **totals))
