"""Check that loads are atomic, never reuse IDs, and can be rerun or resumed."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod

from etalage import schemas
from etalage.plans import loads
from etalage.plans.collect import store_collection
from etalage.plans.page_store import PageStore
from etalage.plans.seller_runs import SellerRunLoader
from etalage.queries import loads_sql, pages_sql
from etalage.sources.exports import read_csv_export
from etalage.sources.fallback import resolve_source
from etalage.sources.store import UpsertTable, Table
from etalage.sources.tables import find_table, read_table
from etalage.sources.versions import VersionedFolder
from etalage.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, at, create_df, collect_rows, run_sql


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house é"))


def books(spark, *titles):
    return create_df(spark, "place long, titre string", list(enumerate(titles)))


def test_ids_increase_monotonically_and_empty_load_is_noop(spark, warehouse):
    table = warehouse.books
    assert (
        not table.exists()
        and table.read().columns == schemas.STORED_BOOKS.names
        and table.read().isEmpty()
    )
    assert table.replace(books(spark), ["place"]).n_rows == 0 and table.exists()
    assert table.replace(books(spark, "c", "b", ""), ["place"]).n_rows == 3
    assert table.replace(books(spark), ["place"]).n_rows == 0
    assert sorted(collect_rows(table.read(), "id", "titre")) == [
        (1, "c"),
        (2, "b"),
        (3, ""),
    ]
    table.replace(books(spark, "d"), ["place"])
    table.append(books(spark, "d"), ["place"])
    assert sorted(collect_rows(table.read(), "id", "titre", "prix")) == [
        (4, "d", None),
        (5, "d", None),
    ]


def test_load_timestamp_has_second_precision(spark, warehouse):
    warehouse.books.append(books(spark, "a", "b"), ["place"])
    ((timestamp,),) = set(collect_rows(warehouse.books.read(), "collecte_le"))
    assert timestamp.microsecond == 0 and timedelta(0) <= datetime.now(
        UTC
    ) - timestamp < timedelta(minutes=1)


def test_failed_load_preserves_existing_rows_and_consumes_no_ids(spark, warehouse):
    table = warehouse.books
    table.replace(books(spark, "old"), ["place"])
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="titre must not be null"):
        table.replace(books(spark, "new", None), ["place"])
    assert collect_rows(table.read(), "id", "titre") == [(1, "old")]
    assert table.versions.unused_folders() == []
    table.replace(books(spark, "new"), ["place"])
    assert collect_rows(table.read(), "id", "titre") == [(2, "new")]
    assert collect_rows(snapshot_df, "titre") == [("old",)]
    assert len(table.versions.unused_folders()) == 2


def test_write_from_stale_version_fails(spark, warehouse):
    stale_version = warehouse.books.versions.latest()
    warehouse.books.append(books(spark, "first"), ["place"])
    with pytest.raises(FileExistsError):
        warehouse.books.append(books(spark, "second"), ["place"], stale_version)
    assert collect_rows(warehouse.books.read(), "titre") == [("first",)]


def test_upsert_table_auto_compacts_and_ignores_replayed_batches(spark, tmp_path):
    batch_df = create_df(spark, "key string, n long", [("a", 1), (None, 10)])
    table = UpsertTable(
        spark,
        str(tmp_path),
        batch_df.schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )
    folder_counts = []
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(batch_df, batch_id)
        folder_counts.append(len(table.versions.latest().folders))
    assert folder_counts == [1, 1, 1, 2, 2, 1]
    assert_same_rows(table.read(), [("a", 4), (None, 40)])


def test_insert_new_vehicles_is_incremental_and_idempotent(spark, small_dir, warehouse):
    table = warehouse.vehicles
    raw_df = read_table(spark, small_dir, "raw_vehicles")
    table.start_from(find_table(spark, small_dir, "vehicules"))
    existing_df = table.read()
    in_first_batch = (
        col("row_id") <= raw_df.agg(percentile_approx("row_id", 0.5)).first()[0]
    )
    insert_counts = [
        loads.insert_new_vehicles(table, df).n_rows
        for df in (
            raw_df.filter(in_first_batch),
            raw_df.filter(~in_first_batch),
            raw_df,
        )
    ]
    assert insert_counts[0] and insert_counts[1] and not insert_counts[2]
    assert_same_rows(
        table.read().exceptAll(existing_df).drop("collecte_le"),
        run_sql(small_dir, loads_sql.INSERT_NEW_VEHICLES),
    )


def test_upsert(spark, warehouse, tmp_path):
    stored = [(7, "a", None), (8, "a", None), (9, "a", "u")]
    stored = [
        {"id": id_, "titre": title, "url": url, "prix": 1.0, "collecte_le": at(1)}
        for id_, title, url in stored
    ]
    create_df(spark, schemas.STORED_BOOKS, stored).write.parquet(
        str(tmp_path / "livres.parquet")
    )
    warehouse.books.start_from(find_table(spark, str(tmp_path), "livres"))
    raw = [
        (1, " a", "£2"),
        (2, "a ", None),
        (4, "c", "£4"),
        (3, "b", "£3"),
        (5, None, "£5"),
    ]
    raw = create_df(
        spark,
        schemas.RAW_BOOKS,
        [
            {"row_id": row_id, "titre": title, "prix": price}
            for row_id, title, price in raw
        ],
    )
    quarantine_table = Table(spark, str(tmp_path / "untitled"), schemas.RAW_BOOKS)

    merged_df = loads.upsert_books(warehouse.books, raw, quarantine_table)
    assert sorted(
        collect_rows(
            merged_df.select("id", "outcome", "prix", col("collecte_le") > at(1))
        )
    ) == [
        (7, "updated", None, True),
        (8, "updated", None, True),
        (9, "kept", 1.0, False),
        (10, "inserted", 3.0, True),
        (11, "inserted", 4.0, True),
    ]
    loads.upsert_books(warehouse.books, raw, quarantine_table)
    assert_same_rows(
        warehouse.books.read().drop("collecte_le"),
        merged_df.drop("collecte_le", "outcome"),
    )
    assert collect_rows(quarantine_table.read(), "row_id") == [(5,)]
    loads.upsert_books(
        warehouse.books,
        create_df(spark, schemas.RAW_BOOKS, [{"row_id": 99}]),
        quarantine_table,
    )
    assert sorted(collect_rows(quarantine_table.read(), "row_id")) == [(5,), (99,)]


@pytest.mark.parametrize(
    "failing",
    ["export data", "log data", "exports/vehicules", "é/vehicules", "journal_scraping"],
)
def test_failed_collection_leaves_table_export_and_log_unchanged(
    spark, warehouse, monkeypatch, failing
):
    def run_collection(vehicle_make):
        df = create_df(
            spark,
            "target_id long, page long, pos long, marque string",
            [(1, 1, 1, vehicle_make)],
        )
        store_collection(warehouse, schemas.VEHICLES, df, pages=1, started=0)

    def read_state():
        reopened = Warehouse(spark, warehouse.root)
        export_df = read_csv_export(
            spark, reopened.export_location(schemas.VEHICLES), schemas.CLEAN_VEHICLES
        )
        return (
            collect_rows(reopened.vehicles.read(), "marque"),
            collect_rows(export_df, "marque"),
            reopened.run_log.read().count(),
        )

    def fail(*_):
        raise OSError("made up for the test")

    def publish_or_fail(output, version, publish=VersionedFolder.publish):
        (fail if output.location.endswith(failing) else publish)(output, version)

    run_collection("old")
    with monkeypatch.context() as patches, pytest.raises(OSError, match="made up"):
        patches.setattr(VersionedFolder, "publish", publish_or_fail)
        if failing == "export data":
            patches.setattr("etalage.plans.collect.write_csv_files", fail)
        elif failing == "log data":
            patches.setattr(warehouse, "log_run", fail)
        run_collection("lost")
    assert read_state() == ([("old",)], [("old",)], 1)
    run_collection("new")
    assert read_state() == ([("new",)], [("new",)], 2)


def test_rejected_run_reports_reason(spark, warehouse):
    raw_rows = [
        {"run_id": run_id, "row_id": row_id, "titre": title}
        for row_id, (run_id, title) in enumerate([(1, "a"), (1, None), (2, "")])
    ]
    assert sorted(
        collect_rows(
            loads.load_book_runs(
                warehouse.books, create_df(spark, schemas.RAW_BOOKS, raw_rows)
            )
        )
    ) == [
        (1, 2, 1, False, "titre must not be null, but is in 1 rows", 0, None, None),
        (2, 1, 0, True, None, 1, 1, 1),
    ]
    assert warehouse.books.read().columns == schemas.STORED_BOOKS.names


def test_seller_stock_is_independent_of_run_order(spark, small_dir, tmp_path):
    raw_df = read_table(spark, small_dir, "raw_vehicles")
    stock_table = loads.seller_stock(spark, str(tmp_path))
    for bucket in (2, 0, 2, 1, 0):
        loads.refresh_seller_stock(
            stock_table, raw_df.filter(pmod(F.hash("run_id"), lit(3)) == bucket)
        )
    invalid_year_df = raw_df.withColumns(
        {"run_id": lit(2**60), "titre_annonce": lit("1900 Kia")}
    )
    loads.refresh_seller_stock(stock_table, invalid_year_df)
    assert_same_rows(
        stock_table.read(), run_sql(small_dir, loads_sql.REPLACE_BY_SELLER)
    )


def test_page_store_deduplicates_overlapping_batches(spark, small_dir, tmp_path):
    store = PageStore(spark, str(tmp_path))
    for page_type in ("listing", "detail"):
        fetches_df = read_table(spark, small_dir, f"{page_type}_pages")
        for excluded_bucket in (0, 1):
            store.merge(
                fetches_df.filter(pmod(F.hash("fetch_id"), lit(3)) != excluded_bucket),
                page_type,
            )
    assert_same_rows(store.summary(), run_sql(small_dir, pages_sql.CURRENT_PAGES))
    assert store.pages.read().filter("NOT octet_length(html) <=> html_bytes").isEmpty()


def test_seller_runs_resume_after_interruption(spark, data_root, tmp_path):
    input_dfs = [
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("crawl_targets", "listing_pages")
    ]
    baseline_loader = SellerRunLoader(str(tmp_path / "unbroken"), *input_dfs)
    batch_ends = baseline_loader.wave_ends(4)
    baseline_loader.run()

    def create_loader():
        return SellerRunLoader(str(tmp_path / "broken"), *input_dfs)

    create_loader().store(batch_ends[0])
    create_loader().store(batch_ends[2])
    create_loader().record(batch_ends[1], seconds=1)
    create_loader().run(waves=3)
    versions = (
        create_loader().ads.versions.latest(),
        create_loader().log.versions.latest(),
    )
    create_loader().run()
    assert versions == (
        create_loader().ads.versions.latest(),
        create_loader().log.versions.latest(),
    )
    assert_same_rows(create_loader().reconcile(), baseline_loader.reconcile())
    assert_same_rows(
        create_loader().ads.read().drop("collecte_le"),
        baseline_loader.ads.read().drop("collecte_le"),
    )


def test_resolves_first_available_source(spark):
    books_df = books(spark, "a")
    empty_df = books(spark)
    cases = [
        (books_df, books_df, books_df),
        (empty_df, empty_df, books_df),
        (None, None, empty_df),
        (empty_df, None, None),
    ]
    resolved = [
        resolve_source(spark, schemas.CLEAN_BOOKS, *sources) for sources in cases
    ]
    assert [(source_name, df.count()) for source_name, df in resolved] == [
        ("table", 1),
        ("export", 0),
        ("session", 0),
        ("none", 0),
    ]
    assert all(
        df.schema.simpleString() == schemas.CLEAN_BOOKS.simpleString()
        for _, df in resolved
    )
