"""Strategies for loading raw rows into a stored table, beyond plain replace and append."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from etalage import schemas
from etalage.operators.cleaning import (
    AD_KEY,
    BOOK_KEY,
    ROW_ORDER,
    clean_books,
    clean_vehicles,
    parse_ad_key,
    parse_book_details,
    parse_book_key,
    filter_plausible_years,
)
from etalage.operators.columns import fit_to_schema
from etalage.operators.keys import (
    SaltedJoin,
    broadcast_if_small,
    first_per_key,
    join_on,
    last_per_key,
)
from etalage.sources.store import (
    LoadResult,
    UpsertTable,
    StoredTable,
    Table,
    get_id_ranges,
    last_id,
)
from etalage.workspace import materialize

_RUN_ORDER = ("run_id", "row_id")

# Smaller range partitions don't justify the overhead of a task and a file each.
_MIN_ROWS_PER_RANGE = 50_000
# Runs larger than this fraction of a range partition may be split across partitions.
_MAX_RUN_SHARE = 1 / 8


def append_vehicle_runs(table: StoredTable, raw_ads: DataFrame) -> LoadResult:
    """Clean each run's ads independently and append them in run order. Ads are not deduplicated across runs.

    Range partitioning by run lets cleaning and ID assignment share one shuffle. Only oversized runs are
    shuffled twice: they are deduplicated first, and can then be split across partitions at any row.
    """
    n_partitions, large_run_ids = _plan_range_partitions(raw_ads)
    ads = parse_ad_key(raw_ads)
    range_cols = ["run_id"]
    if large_run_ids:
        is_large = col("run_id").isin(large_run_ids - {None})
        is_large = (
            is_large | isnull("run_id")
            if None in large_run_ids
            else is_large & isnotnull("run_id")
        )
        deduplicated = first_per_key(
            ads.filter(is_large), ["run_id", *AD_KEY], ROW_ORDER
        )
        ads = (
            ads.filter(~is_large)
            .unionByName(deduplicated)
            .withColumn("_part", when(is_large, col("row_id")))
        )
        range_cols.append("_part")
    return table.append(
        clean_vehicles(
            ads.repartitionByRange(n_partitions, *range_cols), per=range_cols
        ),
        [*range_cols, *ROW_ORDER],
    )


def _plan_range_partitions(raw_df: DataFrame) -> tuple[int, set[int | None]]:
    """Return the number of range partitions and the IDs of oversized runs (at most a few per partition)."""
    run_sizes = materialize(raw_df.groupBy("run_id").count())
    n_rows = run_sizes.agg(F.sum("count")).first()[0] or 0
    # Each task sorts twice, by ad key and by row order, so target well under half the usual partition size.
    max_partitions = 3 * int(
        raw_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_partition = max(math.ceil(n_rows / max_partitions), _MIN_ROWS_PER_RANGE)
    large_runs = run_sizes.filter(
        col("count") > _MAX_RUN_SHARE * rows_per_partition
    ).collect()
    return max(math.ceil(n_rows / rows_per_partition), 1), {
        run["run_id"] for run in large_runs
    }


def insert_new_vehicles(table: StoredTable, raw_ads: DataFrame) -> LoadResult:
    """Append only the ads whose key (title, price, mileage) is not already in the table. The load is idempotent."""
    base_version = table.versions.latest()
    existing_keys = table.read(base_version).select(*AD_KEY).distinct()
    return table.append(
        join_on(clean_vehicles(raw_ads), existing_keys, AD_KEY, "left_anti"),
        ROW_ORDER,
        base_version,
    )


def load_book_runs(table: StoredTable, raw_books: DataFrame) -> DataFrame:
    """Clean each run's books independently and append them. A null title rejects its whole run, but not the others.

    Returns one row per run: ``clean_rows``, ``null_titles``, ``accepted``, the rejection reason in ``problem``,
    and ``rows_written``, ``first_id`` and ``last_id`` computed from the written rows.
    """
    books = materialize(clean_books(raw_books, per=["run_id"]))
    rejection_reason = format_string(
        "titre must not be null, but is in %d rows", "null_titles"
    )
    validation_results = (
        books.groupBy("run_id")
        .agg(
            count("*").alias("clean_rows"),
            count_if(col("titre").isNull()).alias("null_titles"),
        )
        .withColumn("accepted", col("null_titles") == 0)
        .withColumn("problem", when(~col("accepted"), rejection_reason))
    )
    rejected_runs = broadcast_if_small(
        validation_results.filter(~col("accepted")).select("run_id")
    )
    load_result = table.append(
        join_on(books, rejected_runs, ["run_id"], "left_anti"),
        _RUN_ORDER,
        traced=["run_id"],
    )
    id_ranges = get_id_ranges(load_result.rows, "run_id", "rows_written")
    return validation_results.join(id_ranges, "run_id", "left").fillna(
        {"rows_written": 0}
    )


def upsert_books(
    table: StoredTable, raw_books: DataFrame, quarantine: Table
) -> DataFrame:
    """Upsert the latest record for each book, keyed on title and URL.

    Matched rows keep their IDs and have all other values updated; new books are inserted. Rows without a title
    can't be stored and are appended to ``quarantine`` without duplicates. Returns the new table with each row's
    ``outcome``: 'updated', 'inserted' or 'kept'.
    """
    quarantine_version = quarantine.versions.latest()
    untitled = fit_to_schema(raw_books.filter(col("titre").isNull()), quarantine.schema)
    quarantine.write(
        quarantine_version,
        untitled.subtract(quarantine.read(quarantine_version)),
        keep=quarantine_version.folders,
    )
    titled = parse_book_key(raw_books.filter(col("titre").isNotNull()))
    latest_books = parse_book_details(last_per_key(titled, BOOK_KEY, ROW_ORDER))

    base_version = table.versions.latest()
    salted_join = SaltedJoin(table.read(base_version), BOOK_KEY, by=["id"])
    incoming = materialize(
        join_on(latest_books, salted_join.per_key(), BOOK_KEY, "left")
    )
    new_books = table.with_new_ids(
        base_version, incoming.filter(col(SaltedJoin.SALTS).isNull()), ROW_ORDER
    )
    inserts = table.stamped(new_books.rows).select(*table.schema.names, lit("inserted"))

    value_cols = schemas.drop_fields(table.schema, "id", *BOOK_KEY).names
    updates = table.stamped(incoming).select(
        *BOOK_KEY, SaltedJoin.SALTS, struct(*value_cols).alias("news")
    )
    is_matched = col("news").isNotNull()
    existing = (
        salted_join.join(updates, "left")
        .withColumns(
            {
                name: when(is_matched, col("news")[name]).otherwise(col(name))
                for name in value_cols
            }
        )
        .select(
            *table.schema.names,
            when(is_matched, "updated").otherwise("kept").alias("outcome"),
        )
    )
    return table.write(
        base_version,
        existing.union(inserts),
        keep=(),
        last_id=last_id(base_version) + new_books.n_rows,
    )


def seller_stock(spark: SparkSession, location: str) -> UpsertTable:
    """Return the current stock table, which holds the ads from each seller's latest non-empty run."""
    return UpsertTable(
        spark,
        location,
        schemas.SELLER_STOCK,
        lambda ads: _filter_to_runs(ads, _get_latest_runs(ads)),
    )


def refresh_seller_stock(stock: UpsertTable, raw_ads: DataFrame) -> None:
    """Upsert complete runs into the stock table. The load is idempotent and runs may arrive in any order.

    A run replaces only its own seller's ads, and only if it is newer and non-empty after cleaning.
    """
    valid_ads = filter_plausible_years(raw_ads)
    stored_runs = _get_latest_runs(stock.read()).withColumnRenamed(
        "run_id", "held_run_id"
    )
    newer_runs = (
        _get_latest_runs(valid_ads)
        .join(stored_runs, "vendeur", "left")
        .filter("held_run_id IS NULL OR run_id > held_run_id")
    )
    stock.upsert(
        clean_vehicles(_filter_to_runs(raw_ads, newer_runs), per=["vendeur", "run_id"])
    )


def _get_latest_runs(ads: DataFrame) -> DataFrame:
    return ads.groupBy("vendeur").agg(F.max("run_id").alias("run_id"))


def _filter_to_runs(ads: DataFrame, runs: DataFrame) -> DataFrame:
    return join_on(ads, broadcast_if_small(runs), ["vendeur", "run_id"], "left_semi")
