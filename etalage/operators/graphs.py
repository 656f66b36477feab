"""Graph algorithms that iterate to convergence, checkpointing to truncate lineage and tolerate executor loss."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from etalage.operators.keys import join_on
from etalage.workspace import materialize, materialize_preserving_partitioning

# Number of BFS levels between rewrites of the graph that prune visited nodes.
_LEVELS_PER_REWRITE = 4


def breadth_first_search(start_nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes`` (``node``) in ``graph`` (``node``, ``links``).

    ``depth`` is the shortest path length, ``via`` is the smallest predecessor at the previous depth, and
    ``in_graph`` is whether the node has its own row in ``graph``. The graph is partitioned once and never reshuffled.
    Each level shuffles only its frontier, in which even a node with high in-degree appears once per task.
    """
    graph = materialize(graph)
    graph = graph.repartition(
        max(graph.rdd.getNumPartitions(), 2), "node"
    ).sortWithinPartitions("node")
    unvisited = graph = materialize_preserving_partitioning(graph)
    null_node = when(lit(False), col("node"))
    frontiers = [
        materialize(start_nodes.select("node", null_node.alias("via")).distinct())
    ]
    while not frontiers[-1].isEmpty():
        frontier = frontiers[-1].select("node").hint("merge")
        neighbours = unvisited.join(frontier, "node").select(
            explode("links").alias("node"), col("node").alias("via")
        )
        frontiers.append(
            materialize(neighbours.groupBy("node").agg(F.min("via").alias("via")))
        )
        unvisited = unvisited.join(frontier, "node", "left_anti")
        # The first rewrite follows the first level, because the start nodes often make up most of the graph.
        if len(frontiers) % _LEVELS_PER_REWRITE == 2:
            unvisited = materialize_preserving_partitioning(unvisited)

    levels = [
        frontier.withColumn("depth", lit(depth).cast("long"))
        for depth, frontier in enumerate(frontiers)
    ]
    paths = (
        reduce(DataFrame.union, levels)
        .groupBy("node")
        .agg(F.min(struct("depth", "via")).alias("way"))
    )
    nodes = graph.select("node", lit(True).alias("in_graph")).distinct().hint("merge")
    return paths.join(nodes, "node", "left").select(
        "node", "way.*", col("in_graph").isNotNull().alias("in_graph")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` has two columns of node ids. This alternates the large-star and small-star steps of Kiveris et
    al. (2014), which converge quickly even on long chains and never collect a node's neighbours in one task.
    """
    edges = materialize(_orient_edges(edges.toDF("node", "root")))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
            col("root") > col("node")
        )
        edges = materialize(
            _orient_edges(
                larger_neighbours.select(
                    col("root").alias("node"), col("least").alias("root")
                )
            )
        )
        endpoints = explode(array("node", "root")).alias("node")
        edges = materialize(
            _orient_edges(
                _with_min_neighbour(edges).select(endpoints, col("least").alias("root"))
            )
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("node") != col("root"))
    return non_loop_edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_on(
        edges,
        edges.groupBy("node").agg(least("node", F.min("root")).alias("least")),
        ["node"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
