"""Data quality metrics that track and explain data loss during scraping and cleaning."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, zeroifnull

from etalage.functions.vehicles import UNKNOWN_GEARBOX, has_plausible_year
from etalage.markup.fields import extract
from etalage.operators.cards import LAYOUTS, CardLayout
from etalage.operators.cleaning import clean_vehicles
from etalage.operators.details import SPEC_TABLE_COUNT
from etalage.operators.fetches import current_pages
from etalage.operators.walk import (
    is_before_stop,
    scan_frontier_pages,
    get_crawled_pages,
)


def compute_crawl_coverage(targets: DataFrame, fetches: DataFrame) -> DataFrame:
    """Report each target's crawl progress, stop reason and number of pages with cards after the stop page."""
    page = col("page")
    stop_page = col("stop_page")
    card_count = col("cards")
    stop_page_succeeded = F.max(when(page == stop_page, col("succeeded")))
    outcome = (
        when(F.max(stop_page).isNull(), "complete")
        .when(stop_page_succeeded.isNull(), "never_fetched")
        .when(stop_page_succeeded, "no_cards")
        .otherwise("fetch_failed")
    )
    crawl_stats = (
        scan_frontier_pages(targets, fetches, LAYOUTS, read_cards=False)
        .groupBy("target_id")
        .agg(
            count("*").alias("pages_requested"),
            count_if(is_before_stop()).alias("pages_kept"),
            F.sum(when(is_before_stop(), card_count)).alias("cards"),
            F.max(stop_page).alias("stop_page"),
            outcome.alias("outcome"),
            count_if((page > stop_page) & (card_count > 0)).alias("pages_missed"),
        )
    )
    return (
        targets.filter(col("source").isin([layout.source for layout in LAYOUTS]))
        .select("target_id")
        .join(crawl_stats, "target_id", "left")
        .fillna(
            {
                "pages_requested": 0,
                "pages_kept": 0,
                "cards": 0,
                "outcome": "invalid",
                "pages_missed": 0,
            }
        )
    )


def compute_selector_health(targets: DataFrame, fetches: DataFrame) -> DataFrame:
    """Report empty values per target and card field. A field empty across a whole page suggests a markup change."""
    pages = get_crawled_pages(targets, fetches, LAYOUTS)

    def count_empty_values_per_page(layout: CardLayout) -> DataFrame:
        cards = layout.rows(pages.filter(col("source") == layout.source))
        empty_counts = [
            count_if(col(name) == "").alias(name) for name in layout.text_fields
        ]
        per_page = cards.groupBy("target_id", "page", "cards").agg(*empty_counts)
        return per_page.unpivot(
            ["target_id", "page", "cards"],
            list(layout.text_fields),
            "field_name",
            "gaps",
        )

    is_blank_page = col("gaps") == col("cards")
    return (
        reduce(DataFrame.unionByName, map(count_empty_values_per_page, LAYOUTS))
        .groupBy("target_id", "field_name")
        .agg(
            F.sum("cards").alias("n_cards"),
            F.sum("gaps").alias("n_empty"),
            (F.sum("gaps") / F.sum("cards")).alias("empty_share"),
            count_if(is_blank_page).alias("blank_pages"),
            F.min(when(is_blank_page, col("page"))).alias("first_blank_page"),
        )
    )


def find_detail_backlog(book_cards: DataFrame, detail_fetches: DataFrame) -> DataFrame:
    """Return listed book URLs that have no usable detail page, with the reason and the number of fetch attempts."""
    listed_urls = (
        book_cards.groupBy("url")
        .agg(count("*").alias("n_cards"))
        .filter(col("url") != "")
    )
    pages = extract(current_pages(detail_fetches), ["url"], tables=SPEC_TABLE_COUNT)
    attempts = detail_fetches.groupBy("url").agg(
        count_distinct("fetch_id").alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
    )
    reason = (
        when(col("attempts").isNull(), "never_fetched")
        .when(col("tables").isNull(), "fetch_failed")
        .otherwise("no_table")
    )
    return (
        listed_urls.join(pages, "url", "left")
        .filter(zeroifnull("tables") == 0)
        .join(attempts, "url", "left")
        .select(
            "url",
            "n_cards",
            reason.alias("reason"),
            zeroifnull("attempts").alias("attempts"),
            "last_attempt",
        )
    )


def audit_cleaning(raw_ads: DataFrame) -> DataFrame:
    """Reconcile raw and cleaned row counts per seller, and count missing values in the cleaned ads."""
    raw_counts = (
        raw_ads.groupBy(
            "vendeur",
            "row_id",
            has_plausible_year(col("titre_annonce")).alias("plausible"),
        )
        .count()
        .groupBy("vendeur")
        .agg(
            F.sum("count").alias("n_delivered"),
            F.sum(col("count") - 1).alias("n_repeated"),
            count_if(~col("plausible")).alias("n_bad_year"),
            count_if("plausible").alias("n_plausible"),
        )
    )
    missing_checks = {
        "no_price": col("prix").isNull(),
        "no_mileage": col("kilometrage").isNull(),
        "no_year": col("annee").isNull(),
        "no_region": col("region").isNull(),
        "no_gearbox": col("boite_vitesses") == UNKNOWN_GEARBOX,
    }
    cleaned_counts = (
        clean_vehicles(raw_ads)
        .groupBy("vendeur")
        .agg(
            count("*").alias("n_kept"),
            *[count_if(check).alias(name) for name, check in missing_checks.items()]
        )
    )
    duplicate_count = (col("n_plausible") - col("n_kept")).alias("n_duplicate")
    return (
        raw_counts.join(cleaned_counts, "vendeur", "left")
        .fillna(0)
        .select(
            "vendeur",
            "n_delivered",
            "n_repeated",
            "n_bad_year",
            duplicate_count,
            "n_kept",
            *missing_checks
        )
    )
