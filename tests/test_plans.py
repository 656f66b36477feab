"""Tests for physical plan properties that affect performance on large, skewed data."""

import re
from collections import Counter
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from etalage import schemas
from etalage.operators.details import add_details
from etalage.operators.graphs import breadth_first_search
from etalage.operators.history import compare_seller_runs
from etalage.operators.keys import SaltedJoin, broadcast_if_small, join_on
from etalage.operators.ordering import (
    number_rows,
    with_window_measures,
    exclusive_running_sum,
)
from etalage.plans.fetch import PageFetcher
from etalage.plans.live import collect_live
from etalage.queries import cleaning, files, pages, reports, responses
from etalage.session import overriding
from etalage.sources.tables import read_table
from etalage.sources.warehouse import Warehouse
from etalage.sources.web import fetch_pages
from etalage.workspace import get_checkpoint_dir
from tests.helpers import (
    assert_same_rows,
    create_df,
    noting_checkpoints,
    collect_rows,
    collect_shuffle_metrics,
)


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    partition_sizes = Counter(
        collect_rows(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "PushedFilters: [In(marque" in get_final_plan(
            reports.facet_filter(spark, small_dir)
        )
        plan = get_final_plan(reports.mileage_histogram(spark, small_dir))
    assert (
        "LessThanOrEqual(kilometrage,600000)" in plan
        and "ReadSchema: struct<kilometrage:bigint>" in plan
    )


def test_partial_deduplication_runs_before_the_only_shuffle(spark, small_dir):
    post_shuffle, pre_shuffle = get_final_plan(
        cleaning.clean_vehicles(spark, small_dir)
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle)
    assert "Land" in post_shuffle and "Land" not in pre_shuffle


@pytest.mark.parametrize(
    "query",
    [pages.book_cards, pages.vehicle_cards, pages.book_details, pages.spec_table_map],
)
def test_pages_are_shuffled_once_and_parsed_once(spark, small_dir, query):
    plan = get_final_plan(query(spark, small_dir))
    assert (plan.count("Exchange"), plan.count("MapInArrow")) == (1, 1)


@pytest.mark.parametrize(
    "query", [cleaning.clean_books, files.clean_raw_exports, responses.response_checks]
)
def test_text_processing_uses_no_python_udfs(spark, small_dir, query):
    assert not re.search("Python|Arrow|Pandas", get_final_plan(query(spark, small_dir)))


def test_skewed_window_group_is_spread_across_partitions(hot, many_partitions):
    assert (
        largest_task_share(
            with_window_measures(
                hot, ["key"], ["id"], rank=exclusive_running_sum(lit(1))
            )
        )
        < 0.2
    )


def test_salted_join_spreads_skewed_key_and_matches_unsalted_join(hot, many_partitions):
    salted = SaltedJoin(hot, ["key"], by=["id"])
    joined = salted.join(salted.per_key(count=F.count("*")))
    assert largest_task_share(joined) < 0.2
    assert_same_rows(joined, join_on(hot, hot.groupBy("key").count(), ["key"]))


@pytest.mark.parametrize("few_addresses", [True, False])
def test_detail_lookup_shuffles_html_only_once(spark, small_dir, few_addresses):
    fetches = read_table(spark, small_dir, "detail_pages")
    with patch("etalage.operators.fetches.is_small", return_value=few_addresses):
        plan = get_final_plan(add_details(fetches.select("url"), fetches))
    parse_plan = plan[plan.index("MapInArrow") : plan.index("Partial")]
    assert (plan.count("MapInArrow"), parse_plan.count("Exchange")) == (1, 1)
    assert ("Broadcast" in plan) == few_addresses


def test_crawl_does_not_shuffle_unrequested_pages_or_reshuffle_cards(spark, small_dir):
    with noting_checkpoints() as plans:
        ads = pages.scrape_vehicles(spark, small_dir)
    (parse_plan,) = [plan for plan in plans if "MapInArrow" in plan]
    pre_shuffle = parse_plan[parse_plan.index("Partial") :].split("Exchange")[0]
    assert "BroadcastHashJoin" in pre_shuffle and "html" in pre_shuffle
    assert "Exchange hashpartitioning" not in get_final_plan(ads)


@pytest.mark.parametrize(("goes_on", "n_lane_shuffles"), [(None, 0), (bool, 1)])
def test_recorded_responses_are_reshuffled_only_for_pagination(
    spark, small_dir, goes_on, n_lane_shuffles
):
    requests = create_df(
        spark, "fetch_id long, walk long, url string", [(1, 1, "a"), (2, 1, "b")]
    )
    plan = get_final_plan(
        fetch_pages(
            requests,
            2,
            recorded=read_table(spark, small_dir, "http_answers"),
            goes_on=goes_on,
        )
    )
    post_join, pre_join = plan.split("SortMergeJoin")
    assert (post_join.count("Exchange"), pre_join.count("Exchange")) == (
        n_lane_shuffles,
        2,
    )
    assert "Partial" in pre_join and "Broadcast" not in plan


def test_collection_report_shuffles_neither_html_nor_unused_pages(spark, tmp_path):
    # Synthetic site with a single ad on page 1, crawled with a limit of 100 pages.
    targets = create_df(
        spark,
        schemas.CRAWL_TARGETS,
        [(1, schemas.VEHICLES, "http://cars.example/{}", 1, None)],
    )
    response = (
        1,
        "http://cars.example/1",
        200,
        0,
        None,
        b"<div class=ad-specification><h4>Kia</h4></div>",
    )
    fetcher = PageFetcher(recorded=create_df(spark, schemas.HTTP_RESPONSES, [response]))
    with patch("etalage.plans.live.store_collection") as mock_store:
        collect_live(
            Warehouse(spark, str(tmp_path)), schemas.VEHICLES, targets, fetcher, 100
        )
    (report,) = mock_store.call_args.args[-1].values()
    shuffles = collect_shuffle_metrics(report)
    assert max(shuffle.n_rows for shuffle in shuffles) == 2
    assert not any("html" in shuffle.columns for shuffle in shuffles)


@pytest.mark.parametrize("count", [10, 60_000])
def test_rows_are_numbered_with_one_shuffle_and_one_checkpoint(spark, count):
    with noting_checkpoints() as plans:
        assert (
            number_rows(
                spark.range(count).select(F.hash("id").alias("key")), ["key"], "n"
            ).n_rows
            == count
        )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_bfs_iteration_shuffles_only_the_frontier(spark):
    graph = create_df(
        spark, "node long, links array<long>", [(node, [node + 1]) for node in range(8)]
    )
    with noting_checkpoints() as plans:
        breadth_first_search(create_df(spark, "node long", [(0,)]), graph)
    edge_shuffles = [
        plan
        for plan in plans
        if re.search(r"Exchange.*\n(.*(Filter|Project).*\n)*.*Scan.*links", plan)
    ]
    assert len(plans) > 8 and edge_shuffles == [plans[1]]


def test_runs_are_compared_without_checkpointing_or_joining_ads(spark, many_partitions):
    # Synthetic ads: 'A' is absent from run 4 and reappears, 'B' is listed twice in run 4, and one ad has a null title.
    runs = {
        1: [("A", "9000000"), ("B", "5000000"), (None, None)],
        4: [("B", "4000000"), ("B", "6000000"), (None, "3000000")],
        5: [("A", "8000000"), ("B", "4500000")],
        9: [(None, "2000000")],
    }
    ads = [
        ("seller", run_id, title, None, price)
        for run_id, run_ads in runs.items()
        for title, price in run_ads
    ]
    schema = "row_id long, vendeur string, run_id long, titre_annonce string, kilometrage string, prix string"
    with noting_checkpoints() as plans:
        changes = compare_seller_runs(
            create_df(
                spark, schema, [(row_id, *ad) for row_id, ad in enumerate(ads)] * 2
            )
        )
    assert sorted(collect_rows(changes.drop("vendeur"))) == [
        (1, None, 3, 3, 0, 0, 0, 0),
        (4, 1, 2, 0, 1, 1, 0, 1),
        (5, 4, 2, 1, 1, 0, 1, 0),
        (9, 5, 1, 1, 2, 0, 0, 0),
    ]
    (aggregation_plan,) = plans
    assert "Join" not in aggregation_plan and "titre_annonce" not in get_final_plan(
        changes
    )


def test_overlapping_overrides_restore_config_once(spark):
    conf_key = "spark.sql.maxMetadataStringLength"
    first, second = (overriding(spark, {conf_key: 1000}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "1000"
    assert spark.conf.get(conf_key, None) is None


def test_aqe_splits_skewed_join_partition(spark, hot):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overriding(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            join_on(hot, hot.groupBy("key").count(), ["key"], "left")
        )


def test_table_is_broadcast_only_within_the_size_limit(hot):
    key_counts = hot.groupBy("key").count()
    assert "BroadcastHashJoin" in get_final_plan(
        join_on(hot, broadcast_if_small(key_counts), ["key"])
    )
    assert "Broadcast" not in get_final_plan(
        join_on(hot, broadcast_if_small(key_counts, max_bytes=1000), ["key"])
    )


def test_cluster_requires_a_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
    assert (
        [
            get_checkpoint_dir(
                make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
            )
        ]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )
