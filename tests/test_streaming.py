"""Check that streaming output stays consistent with late and duplicate rows, restarts and replayed batches."""

from datetime import date
from unittest.mock import patch

from etalage.operators.cleaning import clean_vehicles
from etalage.operators.questionnaire import BAND_COLUMN, with_satisfaction_band
from etalage.session import overriding
from etalage.streaming.listings import (
    LatestBooksJob,
    VehicleCleaningJob,
    VehicleExtractionJob,
)
from etalage.streaming.responses import DailySatisfactionJob, SatisfactionBandsJob
from tests.helpers import assert_same_rows, at, create_df, collect_rows


def stream(spark, base_dir, job_cls, *batches):
    """Restart the job for each batch, simulating a crash just before the previous batch's checkpoint commit."""
    for batch_id, rows in enumerate(batches):
        create_df(spark, job_cls.input_schema, rows).write.parquet(
            str(base_dir / "landing" / str(batch_id))
        )
        for commit_file in (base_dir / "job" / "checkpoint" / "commits").glob(
            f"*{batch_id - 1}*"
        ):
            commit_file.unlink()
        job = job_cls(spark, str(base_dir / "job"))
        job.start(job.read(str(base_dir / "landing"))).awaitTermination()
    return job.result()


def make_response(response_id, day, rating):
    return {
        "response_id": response_id,
        "submitted_at": at(day, hour=23),
        "rating": rating,
        "types_problemes": ["Autre", None],
    }


RESPONSES = (
    [make_response(1, 30, 9), make_response(1, 30, 9)],
    [make_response(2, 1, None), make_response(1, 30, 9)],
    [make_response(3, 30, 12)],
)


def test_assigns_satisfaction_bands(spark, tmp_path):
    result_df = stream(spark, tmp_path, SatisfactionBandsJob, *RESPONSES)
    assert result_df.columns == [*SatisfactionBandsJob.input_schema.names, BAND_COLUMN]
    assert sorted(collect_rows(result_df, "response_id", BAND_COLUMN)) == [
        (1, "Excellent"),
        (2, "Médiocre"),
        (3, "Excellent"),
    ]
    assert collect_rows(result_df, "types_problemes") == [(["Autre", None],)] * 3


def test_state_store_uses_rocksdb_and_session_shuffle_partitions(spark, tmp_path):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    create_df(spark, SatisfactionBandsJob.input_schema, RESPONSES[0]).write.parquet(
        str(tmp_path / "landing")
    )
    job = SatisfactionBandsJob(spark, str(tmp_path / "job"))
    with overriding(spark, {"spark.sql.shuffle.partitions": 11}):
        query = job.start(job.read(str(tmp_path / "landing")))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 11 and any(
        name.startswith("rocksdb") for name in state.customMetrics
    )
    assert spark.conf.get(provider_key, None) is None


def test_band_is_overwritten_only_if_rating_column_exists(spark):
    banded_df = create_df(spark, f"rating long, {BAND_COLUMN} string", [(7, "old")])
    assert collect_rows(with_satisfaction_band(banded_df)) == [(7, "Très bon")]
    assert collect_rows(with_satisfaction_band(banded_df.drop("rating"))) == [("old",)]


def test_daily_counts(spark, tmp_path):
    expected = [
        (date(2025, 1, 1), "Médiocre", 1, None),
        (date(2025, 1, 30), "Excellent", 2, 10.5),
    ]
    assert_same_rows(
        stream(spark, tmp_path, DailySatisfactionJob, *RESPONSES), expected
    )


def test_extracts_each_page_version_once(spark, tmp_path):
    def make_fetch(fetch_id, *titles):
        cards_html = "".join(
            f"<div class=ad-specification><h4>{title}</h4></div>" for title in titles
        )
        return fetch_id, "http://cars.example/1", at(fetch_id), cards_html or None

    result_df = stream(
        spark,
        tmp_path,
        VehicleExtractionJob,
        [make_fetch(9, "a", "b"), make_fetch(3)],
        [make_fetch(1, "old"), make_fetch(9, "a", "b")],
    )
    assert sorted(
        collect_rows(result_df, "fetch_id", "pos", "titre_annonce", "prix")
    ) == [
        (1, 1, "old", ""),
        (9, 1, "a", ""),
        (9, 2, "b", ""),
    ]


def test_deduplication_keeps_earliest_ad_even_if_it_arrives_last(spark, tmp_path):
    def make_ad(row_id, title, price):
        return {
            "row_id": row_id,
            "scraped_at": at(row_id),
            "titre_annonce": title,
            "prix": price,
            "region": f"r{row_id}",
        }

    batches = (
        [
            make_ad(5, "Kia", "0"),
            make_ad(6, "1900 Kia", "1"),
        ],
        [make_ad(5, "Kia", "0"), make_ad(9, "Kia", None)],
        [make_ad(2, "Kia", ""), make_ad(3, None, "7")],
    )
    result_df = stream(spark, tmp_path, VehicleCleaningJob, *batches)
    assert sorted(
        collect_rows(
            result_df,
            "row_id",
            "region",
            "prix",
            "sightings",
            "first_seen",
            "last_seen",
        )
    ) == [
        (2, "r2", None, 3, at(2), at(9)),
        (3, "r3", 7, 1, at(3), at(3)),
    ]


def test_ad_columns_are_pruned_and_cast_before_deduplication(spark, tmp_path):
    with patch(
        "etalage.streaming.listings.clean_vehicles", wraps=clean_vehicles
    ) as clean_vehicles_spy:
        stream(spark, tmp_path, VehicleCleaningJob, [{"row_id": 1}])
    shuffled_dtypes = dict(clean_vehicles_spy.call_args.args[0].dtypes)
    assert not {"run_id", "vendeur"} & set(shuffled_dtypes)
    assert shuffled_dtypes["prix"] == shuffled_dtypes["kilometrage"] == "bigint"


def test_handles_numeric_edge_cases_null_ids_and_reused_ids(spark, tmp_path):
    def make_ad(row_id, title, price, mileage):
        return {
            "row_id": row_id,
            "titre_annonce": title,
            "prix": price,
            "kilometrage": mileage,
        }

    # Synthetic ads. The second batch reuses two IDs for different ads, so those ads are treated as duplicates.
    first_batch = [
        make_ad(1, "Kia", str(2**63 - 1), "-0 km"),
        make_ad(2, "", "9" * 20, "007"),
        make_ad(None, None, None, None),
    ]
    second_batch = [
        make_ad(1, "Fiat", "5", "5"),
        make_ad(None, "Opel", "1", "1"),
        make_ad(3, "", "0 F", "7,"),
        make_ad(4, None, "nan", ""),
    ]
    result_df = stream(spark, tmp_path, VehicleCleaningJob, first_batch, second_batch)
    assert_same_rows(
        result_df.select("row_id", "titre_annonce", "prix", "kilometrage", "sightings"),
        [(1, "Kia", 2**63 - 1, 0, 1), (2, "", None, 7, 2), (None, None, None, None, 2)],
    )


def test_late_row_only_updates_min_price(spark, tmp_path):
    def make_book(row_id, day, price, url="u"):
        return {
            "row_id": row_id,
            "scraped_at": at(day),
            "prix": price,
            "url": url,
            "titre": " t ",
        }

    batches = (
        [make_book(1, 5, "£8"), make_book(7, 9, "£1", url="")],
        [make_book(2, 5, None)],
        [make_book(3, 1, "£4"), make_book(1, 5, "£8")],
    )
    assert collect_rows(stream(spark, tmp_path, LatestBooksJob, *batches)) == [
        ("u", 2, at(5), "t", None, False, 4.0)
    ]
