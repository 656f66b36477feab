"""Clustering of rows that are transitively linked by shared values."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from etalage.operators.graphs import connected_components
from etalage.operators.keys import broadcast_if_small, join_on
from etalage.session import register_pickle_by_value
from etalage.workspace import materialize

register_pickle_by_value(__name__)

MAX_TASK_ROWS = 1_000_000


def cluster_rows(
    df: DataFrame,
    id_column: str,
    within: Sequence[str],
    sharing: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add ``cluster_id`` (the minimum id in the row's cluster) and ``cluster_size``.

    Rows are linked if they match on all ``within`` columns and on a non-null value of any ``sharing`` column.
    Links never cross groups, so groups are hashed into buckets and each bucket is clustered in a single task.
    Buckets with more than ``max_task_rows`` rows fall back to a join-based algorithm with the same result.
    """
    df = materialize(df)
    n_buckets = max(
        df.sparkSession.sparkContext.defaultParallelism * 4,
        df.count() * 4 // max_task_rows,
    )
    bucketed = df.withColumn("_bucket", pmod(xxhash64(*within), lit(n_buckets)))
    oversized = (
        bucketed.groupBy("_bucket")
        .count()
        .where(col("count") > max_task_rows)
        .select("_bucket")
    )
    if oversized.isEmpty():
        return _cluster_by_bucket(bucketed, id_column, within, sharing)
    oversized = broadcast_if_small(oversized)
    small_bucket_rows = join_on(bucketed, oversized, ["_bucket"], "left_anti")
    large_bucket_rows = materialize(
        join_on(bucketed, oversized, ["_bucket"], "left_semi").drop("_bucket")
    )
    return _cluster_by_bucket(
        small_bucket_rows, id_column, within, sharing
    ).unionByName(_cluster_by_joins(large_bucket_rows, id_column, within, sharing))


def _cluster_by_bucket(
    df: DataFrame, id_column: str, within: Sequence[str], sharing: Sequence[str]
) -> DataFrame:
    def assign_clusters(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(id_column).drop_columns("_bucket")
        keys = bucket.select([*within, *sharing]).to_pandas(integer_object_nulls=True)
        indices = keys.index.to_series()
        anchors = [
            indices.groupby(
                [keys[name] for name in (*within, match_column)],
                dropna=False,
                sort=False,
            )
            .transform("min")
            .where(keys[match_column].notna(), indices)
            for match_column in sharing
        ]
        roots = _connected_component_labels(
            len(keys), np.tile(indices, len(sharing)), np.concatenate(anchors)
        )
        labelled = bucket.append_column("cluster_id", bucket[id_column].take(roots))
        return labelled.append_column(
            "cluster_size", pa.array(np.bincount(roots)[roots])
        )

    new_fields = [
        StructField("cluster_id", df.schema[id_column].dataType),
        StructField("cluster_size", LongType()),
    ]
    return df.groupBy("_bucket").applyInArrow(
        assign_clusters, StructType([*df.drop("_bucket").schema, *new_fields])
    )


def _connected_component_labels(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node in its connected component, given the edges (``left``, ``right``)."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _cluster_by_joins(
    df: DataFrame, id_column: str, within: Sequence[str], sharing: Sequence[str]
) -> DataFrame:
    def build_edges(match_column: str) -> DataFrame:
        """Link each row to the minimum id sharing its value, which gives the same components as linking all pairs."""
        non_null_rows = df.where(col(match_column).isNotNull())
        anchors = non_null_rows.groupBy(*within, match_column).agg(
            F.min(id_column).alias("anchor")
        )
        return join_on(non_null_rows, anchors, [*within, match_column]).select(
            id_column, "anchor"
        )

    roots = connected_components(
        reduce(DataFrame.union, map(build_edges, sharing))
    ).toDF(id_column, "root")
    labelled = materialize(
        df.join(roots, id_column, "left").select(
            *df.columns, coalesce("root", id_column).alias("cluster_id")
        )
    )
    sizes = labelled.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return join_on(labelled, broadcast_if_small(sizes), ["cluster_id"])
