"""Appending runs of ads requires a single shuffle, and large runs are split across tasks. All ads are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name

from etalage import schemas
from etalage.plans.loads import append_vehicle_runs
from etalage.session import overriding
from etalage.sources.store import StoredTable
from tests.helpers import create_df, noting_checkpoints, collect_rows

MIN_ROWS_PATCH_TARGET = "etalage.plans.loads._MIN_ROWS_PER_RANGE"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), schemas.STORED_VEHICLES)


def generate_ads(run_id, count):
    """Generate a run whose ads repeat every 400 rows, with the last row duplicated. ``page`` equals the row ID."""
    titles = [None, "", "1900 Kia", *[f"2020 Kia {i}" for i in range(197)]]
    prices = [None, "5 000 F"]
    ads = [
        (run_id, row_id, row_id, titles[row_id % 200], prices[row_id // 200 % 2])
        for row_id in range(count)
    ]
    return [*ads, ads[-1], (run_id, None, None, "", None)]


def assert_appended_in_order(table, ads):
    columns = ("run_id", "row_id", "page", "titre_annonce", "prix")
    raw_df = create_df(
        table.spark,
        schemas.RAW_VEHICLES,
        [dict(zip(columns, ad)) for ad in reversed(ads)],
    )
    first_by_key = {}
    for run_id, _, page, title, price in sorted(
        ads, key=lambda ad: [-1 if x is None else x for x in ad[:2]]
    ):
        if title != "1900 Kia":
            first_by_key.setdefault(
                (run_id, title, price), (page, title, price and 5000)
            )
    assert append_vehicle_runs(table, raw_df).n_rows == len(first_by_key)
    stored_rows = sorted(
        collect_rows(table.read(), "id", "page", "titre_annonce", "prix")
    )
    assert stored_rows == [
        (ad_id, *ad) for ad_id, ad in enumerate(first_by_key.values(), 1)
    ]


def test_cleaning_and_id_assignment_share_one_shuffle(table):
    with noting_checkpoints() as plans:
        assert_appended_in_order(
            table,
            [ad for run_id in [None, *range(120)] for ad in generate_ads(run_id, 450)],
        )
    assert (
        plans[-1].count("Exchange")
        == plans[-1].count("Exchange rangepartitioning")
        == 1
    )


@pytest.mark.parametrize("large_runs", [[7], [None], [None, 7, 8]])
def test_large_runs_are_split_across_tasks(table, monkeypatch, large_runs):
    monkeypatch.setattr(MIN_ROWS_PATCH_TARGET, 100)
    run_sizes = dict.fromkeys([None, *range(40)], 6) | dict.fromkeys(large_runs, 900)
    assert_appended_in_order(
        table,
        [
            ad
            for run_id, count in run_sizes.items()
            for ad in generate_ads(run_id, count)
        ],
    )
    assert (
        max(Counter(collect_rows(table.read().select(input_file_name()))).values())
        < 200
    )


def test_id_order_is_preserved_when_config_forces_extra_shuffle(
    spark, table, monkeypatch, many_partitions
):
    monkeypatch.setattr(MIN_ROWS_PATCH_TARGET, 100)
    with overriding(spark, {"spark.sql.requireAllClusterKeysForDistribution": "true"}):
        assert_appended_in_order(
            table, [ad for run_id in range(40) for ad in generate_ads(run_id, 6)]
        )


@pytest.mark.parametrize("ads", [[], [(1, 1, 1, "1900 Kia", None)]])
def test_append_without_valid_ads_creates_empty_table(table, ads):
    assert_appended_in_order(table, ads)
    assert table.exists()
