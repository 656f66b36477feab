"""Tests for source mixing: budget allocation, min-cost flow against brute force, and document sampling."""

import random
from collections import Counter
from itertools import product
from unittest.mock import patch

import pytest

from etalage.llm.mixing import (
    cycling_weights,
    plan_mix,
    prepare_mix_input,
    apply_mix_plan,
)
from etalage.llm.quotas import solve_min_cost_flow, allocate_budget
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    disable_partition_coalescing,
)
from tests.llm.corpora import with_conflicting_columns

SIZED_DOCS_SCHEMA = "doc_id long, size long, sources array<string>"


def test_excess_budget_from_capped_sources_is_redistributed_iteratively(spark):
    def collect_targets(*sources):
        allocation_df = allocate_budget(
            create_df(spark, "source string, weight double, limit long", sources), 100
        )
        return dict(collect_rows(allocation_df, "source", "target"))

    targets = collect_targets(
        ("a", 6, 10), ("b", 3, 50), ("c", 1, 90), ("d", 0, 90), (None, None, 5)
    )
    assert targets == {"a": 10, "b": 50, "c": 40, "d": 0, None: 0}
    assert collect_targets(("a", 1, 30)) == {"a": 30}


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 4
    )
    sizes = {pattern: rng.randint(1, 2) for pattern in patterns}
    quotas = {name: rng.randint(0, 4) for name in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        within_capacity = inflow <= Counter(quotas) and all(
            outflow[pattern] <= 2 * sizes[pattern] for pattern in patterns
        )
        cost = sum(
            (token // sizes[pattern] + 1) ** 2
            for pattern in patterns
            for token in range(outflow[pattern])
        )
        return within_capacity and min(amounts) >= 0, sum(amounts), -cost

    flows = solve_min_cost_flow(sizes, quotas, max_repeats=2)
    candidate_flows = product(
        *[
            range(min(quotas[source], 2 * sizes[pattern]) + 1)
            for pattern, source in arcs
        ]
    )
    assert score_flow([flows[pattern][source] for pattern, source in arcs]) == max(
        map(score_flow, candidate_flows)
    )


def test_shared_documents_are_assigned_to_minimise_repeats(spark):
    patterns = [["web"]] * 600 + [["web", "code"]] * 300 + [["code"]] * 100
    docs_df = create_df(
        spark,
        SIZED_DOCS_SCHEMA,
        [(doc_id, 10, sources) for doc_id, sources in enumerate(patterns)],
    )
    plan_rows = collect_rows(
        plan_mix(docs_df, {"web": 1, "code": 1}, share=0.8), "n_copies", "shares"
    )
    sampled_counts = Counter(
        (len(shares), share["source"])
        for _, shares in plan_rows
        for share in shares
        if share["n_copies"]
    )
    assert sampled_counts == {(1, "web"): 400, (2, "code"): 300, (1, "code"): 100}
    assert max(n_copies for n_copies, _ in plan_rows) == 1


def test_sampled_sizes_are_within_half_a_document_of_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(1)
    sources = rng.choices(["a", "b", "c", "Z", None], [60, 15, 20, 1, 2], k=3000)
    docs_df = create_df(
        spark,
        SIZED_DOCS_SCHEMA,
        [
            (doc_id, rng.randint(0, 200), [source])
            for doc_id, source in enumerate(sources)
        ],
    )
    plan_rows = collect_rows(plan_mix(docs_df, cycling_weights(1, 2, 3)))
    sampled_sizes = Counter()
    copy_counts = {}
    share_by_source = {}
    for _, size, n_copies, (share,) in plan_rows:
        sampled_sizes[share["source"]] += size * n_copies
        copy_counts.setdefault(share["source"], set()).update(
            [n_copies] if size else []
        )
        share_by_source[share["source"]] = share
    assert all(
        abs(sampled_sizes[source] - share["target"]) <= 101
        for source, share in share_by_source.items()
    )
    assert copy_counts == {"Z": {3}, "a": {0, 1}, "b": {3}, "c": {0, 1}, None: {3}}
    assert share_by_source["a"]["target"] == pytest.approx(
        2 * share_by_source["c"]["target"]
    )
    with disable_partition_coalescing(spark):
        assert_same_rows(
            plan_mix(docs_df.repartition(5), cycling_weights(1, 2, 3)), plan_rows
        )
    reseeded_rows = collect_rows(
        plan_mix(docs_df, cycling_weights(1, 2, 3), seed=1), "doc_id", "n_copies"
    )
    assert set(reseeded_rows) != {
        (doc_id, n_copies) for doc_id, _, n_copies, _ in plan_rows
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "x y", None),
        (3, "x y", None),
        (None, "x " * 200_000, "c"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    )
    plan_df = plan_mix(prepare_mix_input(docs_df), cycling_weights(1))
    expected = [(1, 0, 0), (2, 0, 0), (3, 2, 3), (3, 2, 3), (None, 200_000, 1)]
    assert_same_rows(plan_df.select("doc_id", "size", "n_copies"), expected)
    mix_df = apply_mix_plan(docs_df, plan_df)
    assert mix_df.columns == docs_df.columns
    assert_same_rows(
        mix_df.select("doc_id", "copy"),
        [(None, 1), *[(3, copy) for copy in range(1, 7)]],
    )

    irregular_sources_df = with_conflicting_columns(
        create_df(
            spark, SIZED_DOCS_SCHEMA, [(1, 5, None), (2, None, []), (3, 5, ["a", "a"])]
        )
    )
    assert_same_rows(
        plan_mix(irregular_sources_df, {"a": 1}).select("doc_id", "n_copies"),
        [(1, 0), (2, 0), (3, 2)],
    )
    assert plan_mix(create_df(spark, SIZED_DOCS_SCHEMA, []), {"a": 1}).count() == 0


def test_only_overlapping_sources_count_towards_max_patterns(spark):
    host_rows = [(doc_id, 10, [f"host {doc_id // 2:03d}"]) for doc_id in range(600)]
    with patch("etalage.llm.mixing.is_small", return_value=False):
        plan_df = plan_mix(
            create_df(spark, SIZED_DOCS_SCHEMA, host_rows),
            cycling_weights(1, 2, 3),
            max_patterns=2,
        )
    copies_by_host = Counter()
    for doc_id, n_copies in collect_rows(plan_df, "doc_id", "n_copies"):
        copies_by_host[doc_id // 2] += n_copies
    assert copies_by_host == {host: host % 3 + 1 for host in range(300)}

    overlapping_df = create_df(
        spark,
        SIZED_DOCS_SCHEMA,
        [(1, 5, ["a", "b"]), (2, 5, ["b", "c"]), (3, 5, ["c", None])],
    )
    with pytest.raises(ValueError, match="combinations"):
        plan_mix(overlapping_df, {"a": 1}, max_patterns=2)
