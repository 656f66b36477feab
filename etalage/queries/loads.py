"""Queries that load tables. Each writes to its own copy of the stored tables and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from etalage import schemas
from etalage.commands import FAILURE, SUCCESS, collect, run_command
from etalage.operators.cleaning import ROW_ORDER, clean_books, clean_vehicles
from etalage.operators.columns import fit_to_schema
from etalage.plans import loads
from etalage.plans.collect import collect_books, collect_vehicles
from etalage.plans.live import page_accounts
from etalage.plans.seller_runs import SellerRunLoader
from etalage.sources.store import StoredTable, Table, last_id, publish
from etalage.sources.tables import find_table, read_table
from etalage.sources.warehouse import Warehouse
from etalage.workspace import working_folder


def _create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    warehouse = Warehouse(spark, working_folder(spark, "warehouse"))
    for name in table_names:
        warehouse.tables[name].start_from(find_table(spark, data_dir, name))
    return warehouse


def _read_without_load_timestamp(table: StoredTable) -> DataFrame:
    return table.read().drop(table.stamp)


def _collect_vehicles(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> None:
    targets, fetches = (
        read_table(spark, data_dir, name) for name in ("crawl_targets", "listing_pages")
    )
    collect_vehicles(warehouse, targets, fetches)


def ingest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest books end to end: parse the pages, then write the table, a CSV export and a run log entry."""
    warehouse = _create_scratch_warehouse(
        spark, data_dir, schemas.BOOKS, schemas.RUN_LOG
    )
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("crawl_targets", "listing_pages", "detail_pages")
    ]
    collect_books(warehouse, *inputs)
    return _read_without_load_timestamp(warehouse.books)


def ingest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vehicle ads end to end: parse the pages, then write the table, a CSV export and a run log entry."""
    warehouse = _create_scratch_warehouse(
        spark, data_dir, schemas.VEHICLES, schemas.RUN_LOG
    )
    _collect_vehicles(spark, data_dir, warehouse)
    return _read_without_load_timestamp(warehouse.vehicles)


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vehicle ads and return the updated run log, excluding durations and timestamps."""
    warehouse = _create_scratch_warehouse(spark, data_dir, schemas.RUN_LOG)
    _collect_vehicles(spark, data_dir, warehouse)
    return _read_without_load_timestamp(warehouse.run_log).drop("duree_s")


def collect_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three ``collect`` commands and return the new log rows. The second exceeds the page limit and is rejected."""
    warehouse = _create_scratch_warehouse(
        spark, data_dir, schemas.BOOKS, schemas.VEHICLES, schemas.RUN_LOG
    )
    previous_max_id = last_id(warehouse.run_log.versions.latest())
    path_args = ["--data", data_dir, "--warehouse", warehouse.root]
    exit_codes = [
        run_command([collect], ["collect", *args.split(), *path_args], spark)
        for args in (
            "livres --no-details",
            "vehicules --pages 101",
            "vehicules --pages 100",
        )
    ]
    if FAILURE in exit_codes:
        raise RuntimeError(f"a collection failed: exit statuses {exit_codes}")
    max_book_id, max_ad_id = (
        table.read().agg(F.max("id")).scalar()
        for table in (warehouse.books, warehouse.vehicles)
    )
    last_stored_id = (
        when(col("source") == schemas.BOOKS, max_book_id)
        .otherwise(max_ad_id)
        .alias("last_stored_id")
    )
    new_log_rows = warehouse.run_log.read().filter(col("id") > previous_max_id)
    return new_log_rows.select("id", "source", "nb_pages", "nb_lignes", last_stored_id)


def live_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl both sources, replaying recorded HTTP responses if available, and report on each requested page."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    warehouse.create_missing_tables()
    mode_flag = (
        "--recorded" if find_table(spark, data_dir, "http_answers") else "--live"
    )
    for source in (schemas.BOOKS, schemas.VEHICLES):
        args = [
            "collect",
            source,
            mode_flag,
            "--pages",
            "100",
            "--data",
            data_dir,
            "--warehouse",
            warehouse.root,
        ]
        if run_command([collect], args, spark) != SUCCESS:
            raise RuntimeError(f"the collection of {source} failed")
    return (
        page_accounts(warehouse, schemas.BOOKS)
        .read()
        .union(page_accounts(warehouse, schemas.VEHICLES).read())
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one run per seller, simulate a crash between writing and logging the first half, and resume."""
    output_dir = working_folder(spark, "seller-runs")
    inputs = [
        read_table(spark, data_dir, name) for name in ("crawl_targets", "listing_pages")
    ]
    interrupted_loader = SellerRunLoader(output_dir, *inputs)
    for last_target in interrupted_loader.wave_ends(2)[:1]:
        interrupted_loader.store(last_target)
    resumed_loader = SellerRunLoader(output_dir, *inputs)
    resumed_loader.run()
    return resumed_loader.reconcile()


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle table after three overwrite loads: manual cars, all other cars, and an empty batch."""
    table = _create_scratch_warehouse(spark, data_dir, schemas.VEHICLES).vehicles
    ads = clean_vehicles(read_table(spark, data_dir, "raw_vehicles"))
    is_manual = col("boite_vitesses") == "Manuelle"
    for batch in (ads.filter(is_manual), ads.filter(~is_manual), ads.limit(0)):
        table.replace(batch, ROW_ORDER)
    return _read_without_load_timestamp(table)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle table after appending each run's cleaned ads, with no deduplication across runs."""
    table = _create_scratch_warehouse(spark, data_dir, schemas.VEHICLES).vehicles
    loads.append_vehicle_runs(table, read_table(spark, data_dir, "raw_vehicles"))
    return _read_without_load_timestamp(table)


def insert_new_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert ads that are not already in the vehicle table, and return the inserted rows."""
    table = _create_scratch_warehouse(spark, data_dir, schemas.VEHICLES).vehicles
    previous_max_id = last_id(table.versions.latest())
    loads.insert_new_vehicles(table, read_table(spark, data_dir, "raw_vehicles"))
    return _read_without_load_timestamp(table).filter(col("id") > previous_max_id)


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill books with a non-null title as of the latest scrape, returning id, title and load timestamp."""
    raw_books = read_table(spark, data_dir, "raw_books").filter(
        col("titre").isNotNull()
    )
    last_scraped_at = raw_books.agg(F.max("scraped_at")).scalar()
    table = StoredTable(
        spark,
        working_folder(spark, "backfill"),
        schemas.STORED_BOOKS,
        clock=last_scraped_at,
    )
    return table.append(clean_books(raw_books), ROW_ORDER).rows.select(
        "id", "titre", table.stamp
    )


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequential surrogate key each cleaned ad would get in the vehicle table, in collection order."""
    table = _create_scratch_warehouse(spark, data_dir, schemas.VEHICLES).vehicles
    row_ids = clean_vehicles(read_table(spark, data_dir, "raw_vehicles")).select(
        "row_id"
    )
    return table.with_new_ids(table.versions.latest(), row_ids, ROW_ORDER).rows


def project_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project cleaned books with a non-null title onto the table schema, leaving id and load timestamp null."""
    raw_books = read_table(spark, data_dir, "raw_books").filter(
        col("titre").isNotNull()
    )
    return fit_to_schema(clean_books(raw_books), schemas.STORED_BOOKS)


def validated_book_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the book runs into an empty table, rejecting runs with a null title, and write a per-run report."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    load_report = loads.load_book_runs(
        warehouse.books, read_table(spark, data_dir, "raw_books")
    )
    return publish(load_report, f"{warehouse.root}/load_report").drop("problem")


def upsert_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each book, and return the table with each row's merge outcome."""
    warehouse = _create_scratch_warehouse(spark, data_dir, schemas.BOOKS)
    quarantine_table = Table(
        spark, f"{warehouse.root}/untitled_books", schemas.RAW_BOOKS
    )
    merged = loads.upsert_books(
        warehouse.books, read_table(spark, data_dir, "raw_books"), quarantine_table
    )
    return merged.select(
        "id",
        "outcome",
        *schemas.drop_fields(schemas.STORED_BOOKS, "id", "collecte_le").names,
    )


def replace_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's current stock after loading the earlier runs and refreshing with the later ones."""
    stock_table = loads.seller_stock(spark, working_folder(spark, "seller-stock"))
    raw_ads = read_table(spark, data_dir, "raw_vehicles")
    is_earlier = col("run_id") <= raw_ads.agg(avg("run_id").cast("long")).first()[0]
    for batch in (raw_ads.filter(is_earlier), raw_ads.filter(~is_earlier)):
        loads.refresh_seller_stock(stock_table, batch)
    return stock_table.read()
