"""Tests for row numbering, windows, quantiles and graph traversal on multi-partition data with a hot key."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, zeroifnull

from etalage.operators.clusters import cluster_rows
from etalage.operators.graphs import breadth_first_search, connected_components
from etalage.operators.keys import first_per_key, join_on, last_per_key
from etalage.operators.ordering import (
    lead_value,
    group_sum,
    number_rows,
    with_window_measures,
    previous,
    exclusive_running_sum,
)
from etalage.operators.prices import compute_trimmed_price_ranges
from etalage.operators.quantiles import compute_quantiles, rank_values, value_counts
from tests.helpers import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_rows(count=3000):
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{i}" for i in range(10)]
    values = [None, *[7] * 200, *range(-200, 200)]
    return [(rng.choice(keys), i * 3, rng.choice(values)) for i in range(count)] + [
        ("alone", -1, 5)
    ]


@pytest.fixture
def skewed(spark):
    return create_df(
        spark, "key string, place long, value long", generate_skewed_rows()
    )


def test_deduplicates_to_first_or_last_row_per_key(skewed):
    last_by_key = {
        row[0]: row for row in sorted(generate_skewed_rows(), key=lambda row: row[1])
    }
    first_by_key = {
        row[0]: row for row in sorted(generate_skewed_rows(), key=lambda row: -row[1])
    }
    key_counts = Counter(row[0] for row in generate_skewed_rows())
    assert_same_rows(
        last_per_key(skewed, ["key"], ["place"]), list(last_by_key.values())
    )
    deduplicated_df = first_per_key(skewed, ["key"], ["place"], n=F.count("*"))
    assert_same_rows(
        deduplicated_df, [(*row, key_counts[key]) for key, row in first_by_key.items()]
    )


def test_join_is_null_safe(spark):
    left_df = create_df(spark, "key string", [("a",), ("",), (None,)])
    right_df = create_df(spark, "key string, n long", [("", 1), (None, 2)])
    assert_same_rows(
        join_on(left_df, right_df, ["key"], "left"), [("a", None), ("", 1), (None, 2)]
    )


def test_rows_are_numbered_without_gaps(skewed):
    numbered = number_rows(skewed, ["key", "place"], "n", start=2**40)
    sorted_rows = sorted(generate_skewed_rows(), key=lambda row: (row[0] or "", row[1]))
    assert numbered.n_rows == len(sorted_rows)
    assert_same_rows(
        numbered.rows,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 2**40)],
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_numbering_fewer_rows_than_partitions(spark, count):
    numbered = number_rows(spark.range(count), ["id"], "n")
    assert numbered.n_rows == count
    assert_same_rows(numbered.rows, [(i, i + 1) for i in range(count)])


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_native_window_functions(skewed, keys):
    value_or_zero = zeroifnull("value")
    value_struct = struct("value")
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("place")
    expected_df = skewed.withColumns(
        {
            "before": F.sum(value_or_zero).over(ordered_window) - value_or_zero,
            "total": F.sum("value").over(partition_window),
            "last": lag(value_struct).over(ordered_window),
            "next": lead(value_struct).over(ordered_window),
        }
    )
    measures = {
        "before": exclusive_running_sum(value_or_zero),
        "total": group_sum(col("value")),
        "last": previous(value_struct),
        "next": lead_value(value_struct),
    }
    assert_same_rows(
        with_window_measures(skewed, keys, ["place"], **measures), expected_df
    )


def test_quantiles_match_numpy(skewed):
    probabilities = {
        "least": 0.0,
        "low": 0.1,
        "median": 0.5,
        "high": 0.75,
        "greatest": 1.0,
    }
    values_by_key = defaultdict(list)
    for key, _, value in generate_skewed_rows():
        values_by_key[key] += [] if value is None else [value]
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in values_by_key.items()
    ]
    ranked_df = rank_values(value_counts(skewed, ["key"], "value"), ["key"])
    assert_same_rows(compute_quantiles(ranked_df, ["key"], probabilities), expected)


def test_long_chain_is_one_connected_component(spark):
    nodes = random.Random(4).sample(range(10, 1000), 300)
    edges_df = create_df(
        spark, "a long, b long", [*zip(nodes, nodes[1:]), (1, 2), (2, 1), (3, 3)]
    )
    expected = [(node, min(nodes)) for node in sorted(nodes)[1:]] + [(2, 1)]
    assert_same_rows(connected_components(edges_df), expected)


def test_bfs_finds_shortest_paths(spark):
    links = {
        "a": "c",
        "b": "cc",
        "c": "de",
        "d": "ef",
        "e": "aeg",
        "f": "",
        "x": "y",
        "y": "c",
    }
    graph_df = create_df(
        spark,
        "node string, links array<string>",
        [(node, list(links[node])) for node in links],
    )
    assert sorted(
        collect_rows(
            breadth_first_search(create_df(spark, "node string", "abbz"), graph_df)
        )
    ) == [
        ("a", 0, None, True),
        ("b", 0, None, True),
        ("c", 1, "a", True),
        ("d", 2, "c", True),
        ("e", 2, "c", True),
        ("f", 3, "d", True),
        ("g", 3, "e", False),
        ("z", 0, None, False),
    ]


def test_bfs_fully_traverses_long_chain(spark):
    graph_df = create_df(
        spark,
        "node long, links array<long>",
        [(node, [0, node + 1]) for node in range(40)],
    )
    visited_df = breadth_first_search(create_df(spark, "node long", [(0,)]), graph_df)
    assert sorted(collect_rows(visited_df, "node", "depth")) == [
        (node, node) for node in range(41)
    ]


@pytest.mark.parametrize("max_task_rows", [1_000_000, 150])
def test_clusters_match_brute_force_pairwise_comparison(spark, max_task_rows):
    rng = random.Random(5)
    values = [None] * 40 + [2**62 + offset for offset in range(200)]
    owners = ["hot"] * 6 + [None, "", "a", "b"]
    rows = [
        (row_id, rng.choice(owners), rng.choice(values), rng.choice(values))
        for row_id in rng.sample(range(10**6), 500)
    ]

    clusters = {row: {row} for row in rows}
    for left in rows:
        for right in rows:
            if left[1] == right[1] and any(
                left[i] is not None and left[i] == right[i] for i in (2, 3)
            ):
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (*row, min(member[0] for member in clusters[row]), len(clusters[row]))
        for row in rows
    ]

    df = create_df(spark, "id long, owner string, x long, y long", rows)
    assert_same_rows(
        cluster_rows(df, "id", ["owner"], ["x", "y"], max_task_rows), expected
    )


@pytest.mark.parametrize("max_task_prices", [1_000_000, 3])
def test_outlier_trimming_matches_numpy(spark, max_task_prices):
    rng = random.Random(6)
    prices = {
        "long tail": [int(rng.lognormvariate(10, 1)) for _ in range(300)],
        "mostly equal": [5] * 20 + [1, 2, 9],
        "on the fence": [2, 4, 4, 6, 9],
        "": [1, 2],
        "single": [2**62],
    }
    expected = []
    for make, trimmed in prices.items():
        for n_passes in range(len(trimmed)):
            q1, median, q3 = np.quantile(
                np.array(trimmed, float), [0.25, 0.5, 0.75]
            ).tolist()
            inliers = [
                price
                for price in trimmed
                if q1 - 1.5 * (q3 - q1) <= price <= q3 + 1.5 * (q3 - q1)
            ]
            if inliers == trimmed:
                expected.append(
                    (
                        make,
                        len(prices[make]),
                        len(trimmed),
                        n_passes,
                        min(trimmed),
                        median,
                        max(trimmed),
                    )
                )
                break
            trimmed = inliers
    ads = [(make, price) for make in prices for price in prices[make]] + [
        (None, 1),
        ("unpriced", None),
    ]
    actual_df = compute_trimmed_price_ranges(
        create_df(spark, "marque string, prix long", ads), max_task_prices
    )
    assert max(row[3] for row in expected) > 2
    assert_same_rows(actual_df, expected)


def test_aggregates_shuffle_on_grouping_keys_only_and_treat_nulls_as_equal(
    spark, many_partitions
):
    rows = [
        (3, "a", 1),
        (1, "a", 1),
        (1, "a", 1),
        (5, None, 1),
        (4, None, 1),
        (6, "", 1),
        (7, "a", None),
    ]
    rows += [(8, None, None), (None, None, None)]
    ads_df = create_df(spark, "place long, title string, price long", rows)
    deduplicated_df = first_per_key(
        ads_df, ["title", "price"], ["place"], n=F.count("*")
    )
    expected = [
        (1, "a", 1, 3),
        (4, None, 1, 2),
        (6, "", 1, 1),
        (7, "a", None, 1),
        (None, None, None, 2),
    ]
    assert_same_rows(deduplicated_df, expected)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "hashpartitioning(title" in plan
        and "partial_count" in plan
        and "xxhash64" not in plan
    )
