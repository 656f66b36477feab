"""Plan a mix from aggregate sizes: compute each source's quota and the membership patterns that supply it.

Sources that share documents, directly or transitively, form a *network*. There is no flow between networks, so
each is solved independently in a single task. This scales to as many sources as there are hosts on the web.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from etalage.operators.graphs import connected_components
from etalage.operators.keys import join_on
from etalage.session import register_pickle_by_value
from etalage.workspace import materialize

register_pickle_by_value(__name__)

Source = str | None
Pattern = tuple[Source, ...]


def allocate_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column to ``sources`` (``weight``, ``limit``) by splitting ``budget`` by weight.

    Each target is capped at its limit, and the excess is redistributed until no source exceeds its cap. Null and
    negative weights are treated as 0. Each iteration collects three aggregates to the driver.
    """
    sources = materialize(sources)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    limit = col("limit")
    budget_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = limit <= weight * budget_per_weight
        # Sum as decimals so the result does not depend on row order.
        uncapped_weight = F.sum(when(~is_capped, weight.cast("decimal(38, 18)")))
        capped_total = zeroifnull(F.sum(when(is_capped, limit)))
        n_capped, allocated, remaining_weight = sources.agg(
            count_if(is_capped), capped_total, uncapped_weight
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            return sources.withColumn(
                "target", least(weight * budget_per_weight, limit)
            )
        budget_per_weight = max(
            budget_per_weight, (budget - allocated) / float(remaining_weight)
        )
        prev_n_capped = n_capped


def route_targets(
    arcs: DataFrame, targets: DataFrame, max_repeats: int, max_patterns: int
) -> DataFrame:
    """Join ``arcs`` to ``targets`` on source and add the ``start`` and ``end`` of each arc's assigned interval.

    An arc connects a pattern (``sources``, ``pattern_size``) to the ``source`` at index ``place`` in it. Raises
    ``ValueError`` if a network has more than ``max_patterns`` patterns, since it must fit in a single task.
    """
    node = xxhash64("source")
    roots = connected_components(arcs.select(node, xxhash64(col("sources")[0])))
    targets = targets.withColumn("node", node).join(roots, "node", "left")
    arcs = join_on(
        arcs,
        targets.withColumn("network", coalesce("root", "node")).drop("node", "root"),
        ["source"],
    )
    arcs = materialize(arcs)
    if (
        not arcs.filter(col("place") == 0)
        .groupBy("network")
        .count()
        .filter(col("count") > max_patterns)
        .isEmpty()
    ):
        raise ValueError(
            f"sources that overlap occur in more than {max_patterns} combinations"
        )

    def route_network(network: pa.Table) -> pa.Table:
        patterns = [tuple(sources) for sources in network["sources"].to_pylist()]
        # Several flows may have equal cost, so sort the patterns to make the result independent of shuffle order.
        sizes = dict(
            sorted(zip(patterns, network["pattern_size"].to_pylist()), key=repr)
        )
        quotas = dict(
            zip(
                network["source"].to_pylist(), map(round, network["target"].to_pylist())
            )
        )
        flows = solve_min_cost_flow(sizes, quotas, max_repeats)
        boundaries = {
            pattern: list(accumulate(flow.values(), initial=0))
            for pattern, flow in flows.items()
        }
        intervals = [
            boundaries[pattern][idx : idx + 2]
            for pattern, idx in zip(patterns, network["place"].to_pylist())
        ]
        starts, ends = (pa.array(offsets, pa.int64()) for offsets in zip(*intervals))
        return network.append_column("start", starts).append_column("end", ends)

    output_schema = StructType(
        [*arcs.schema, *StructType.fromDDL("start long, end long")]
    )
    return arcs.groupBy("network").applyInArrow(route_network, output_schema)


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate as many tokens from patterns to their sources as the quotas allow, with minimal repetition.

    Each pattern has one incoming arc per pass over its documents, with capacity equal to its size and a higher cost
    than the previous pass. Zero-cost arcs connect it to its sources, whose outflow is capped by their quotas. Only
    the first arc of a path has a cost, so the shortest augmenting paths start at the earliest pass with residual
    capacity. Augmenting along these first yields a min-cost max flow for any convex repetition cost.
    """
    network = _FlowNetwork(sizes, quotas)
    # Process patterns with the fewest sources first to avoid most rerouting.
    patterns = sorted(sizes, key=len)
    for _ in range(max_repeats):
        for pattern in patterns:
            residual_capacity = sizes[pattern]
            while residual_capacity and (
                pushed := network.augment(pattern, residual_capacity)
            ):
                residual_capacity -= pushed
    return network.flows


class _FlowNetwork:
    """Tracks the flow from patterns to sources and each source's unmet demand."""

    def __init__(self, sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flows = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self._lacking = dict(quotas)
        self._suppliers = defaultdict(list)
        # Sources with no path to a source with unmet demand. Once closed, a source stays closed.
        self._closed: set[Source] = set()
        for pattern in sizes:
            for source in pattern:
                self._suppliers[source].append(pattern)

    def augment(self, pattern: Pattern, capacity: int) -> int:
        """Push flow from ``pattern``, rerouting other patterns if needed, and return the amount pushed."""
        paths = {source: () for source in pattern if source not in self._closed}
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self._lacking[source]:
                return self._send(pattern, paths[source], source, capacity)
            for supplier in self._suppliers[source]:
                for neighbor in supplier if self.flows[supplier][source] else ():
                    if neighbor not in paths and neighbor not in self._closed:
                        paths[neighbor] = (*paths[source], (supplier, source, neighbor))
                        queue.append(neighbor)
        self._closed.update(paths)
        return 0

    def _send(
        self, pattern: Pattern, path: tuple, end_source: Source, capacity: int
    ) -> int:
        amount = min(
            capacity,
            self._lacking[end_source],
            *[self.flows[supplier][old] for supplier, old, _ in path],
        )
        self.flows[pattern][path[0][1] if path else end_source] += amount
        for supplier, old, new in path:
            self.flows[supplier][old] -= amount
            self.flows[supplier][new] += amount
        self._lacking[end_source] -= amount
        return amount
