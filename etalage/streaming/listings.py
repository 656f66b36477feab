"""Streaming jobs for fetched pages and raw listing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size
from pyspark.sql.streaming import DataStreamWriter

from etalage import schemas
from etalage.markup.fields import extract
from etalage.operators.cards import VEHICLE_CARDS
from etalage.operators.cleaning import (
    AD_KEY,
    ROW_ORDER,
    clean_vehicles,
    parse_ad_key,
    parse_book_details,
    parse_book_key,
)
from etalage.operators.keys import first_per_key, last_per_key
from etalage.sources.store import UpsertTable
from etalage.streaming.job import AppendOnlyJob, StreamJob


class VehicleExtractionJob(AppendOnlyJob):
    """Extracts and appends the raw ads from every fetch, preserving all versions of a page."""

    input_schema = schemas.FETCHES

    def transform(self, df: DataFrame) -> DataFrame:
        cards_column = VEHICLE_CARDS.source
        # Deduplicate after parsing, so that only cards are shuffled and pages without cards add no state.
        pages = extract(
            df,
            ["fetch_id", "url", "fetched_at"],
            **{cards_column: VEHICLE_CARDS.each()}
        )
        ads = VEHICLE_CARDS.rows(
            pages.filter(size(cards_column) > 0).dropDuplicates(["fetch_id"])
        )
        return ads.select(
            "fetch_id", "pos", "page_url", "fetched_at", *VEHICLE_CARDS.text_fields
        )


class VehicleCleaningJob(StreamJob):
    """Maintains the earliest cleaned record for each ad, with its occurrence count and first and last seen times."""

    input_schema = schemas.RAW_VEHICLES

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = UpsertTable(
            spark, self._output, schemas.TRACKED_VEHICLES, self._merge
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        # Spark can't prune columns through foreachBatch, so drop unused ones here, before the first shuffle.
        # Price and mileage are shuffled as numbers, which the cleaning step leaves unchanged.
        ads = parse_ad_key(df.drop("run_id", "vendeur"))
        return ads.dropDuplicates(["row_id"]).writeStream.foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        aggs = {
            "sightings": count("*"),
            "first_seen": F.min("scraped_at"),
            "last_seen": F.max("scraped_at"),
        }
        self._table.upsert(clean_vehicles(batch_df, **aggs), batch_id)

    @staticmethod
    def _merge(ads: DataFrame) -> DataFrame:
        aggs = {
            "sightings": F.sum("sightings"),
            "first_seen": F.min("first_seen"),
            "last_seen": F.max("last_seen"),
        }
        return first_per_key(ads, AD_KEY, ROW_ORDER, **aggs)


class LatestBooksJob(StreamJob):
    """Maintains the latest title, price and stock per book URL, plus its all-time lowest price. Uses no state store."""

    input_schema = schemas.RAW_BOOKS

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = UpsertTable(
            spark, self._output, schemas.LATEST_BOOKS, self._merge
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        books = parse_book_details(parse_book_key(df.filter(col("url") != "")))
        updates = books.withColumn("lowest_price", col("prix")).select(
            *schemas.LATEST_BOOKS.names
        )
        return updates.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._table.upsert(
                self._merge(batch_df), batch_id
            )
        )

    @staticmethod
    def _merge(books: DataFrame) -> DataFrame:
        return last_per_key(
            books, ["url"], ["scraped_at", "row_id"], lowest_price=F.min("lowest_price")
        )
