"""Exact top-k inner product search using branch and bound over vectors in a columnar layout.

Queries and candidates are each hash-partitioned into blocks, and every block pair is a bounded unit of work; nothing
is broadcast. Within a block, candidates are stored by dimension. Each query accumulates scores one batch of
dimensions at a time and prunes candidates that cannot reach the top k, since the remaining dimensions contribute at
most the product of the two vectors' remaining norms (de Vries et al., 2002).
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from etalage.llm.frames import materialize_table, with_struct_fields
from etalage.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DIMENSIONS_PER_STEP = 16
_LARGEST_EXACT_DOUBLE = 2.0**52
_LARGEST_SQUARED_LENGTH = 9.2e18
# Bounds are computed in floating point, so widen them by this fraction of the maximum possible score.
_ROUNDING_MARGIN = 1e-9


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Map each component x to floor(``scale`` * x), or to null if x is null, non-finite or would overflow a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _LARGEST_SQUARED_LENGTH, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_cells: int = 1 << 21
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector`` (see ``quantize``). A query never matches the candidate
    with the same id, and ties go to the smaller id. Each block holds about ``block_cells`` vector components.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm overflows a long.
    Shorter or empty vectors are zero-padded. Rows with the same id are deduplicated to the vector that sorts first.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    (n_queries, n_query_dims), (n_candidates, n_dims) = (
        df.agg(count("*"), zeroifnull(F.max(size("vector")))).first()
        for df in (queries, candidates)
    )
    n_dims = max(n_dims, n_query_dims, 1)
    n_query_blocks = max(ceil(n_queries * n_dims / block_cells), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        ceil(n_candidates * n_dims / block_cells), ceil(parallelism / n_query_blocks)
    )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        block = VerticalBlock(
            candidate_table["vec_id"].to_numpy(), _to_matrix(candidate_table, n_dims)
        )
        query_ids = query_table["vec_id"].to_numpy()
        results = [
            block.best(vector, k, query_id)
            for query_id, vector in zip(query_ids, _to_matrix(query_table, n_dims))
        ]
        vec_ids, scores = np.hstack([np.zeros((2, 0), np.int64), *results])
        query_ids = query_ids.repeat([hits.shape[1] for hits in results])
        return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})

    query_groups = _replicate_to_block_pairs(
        queries, "query_block", n_query_blocks, "block", n_blocks
    ).groupBy("query_block", "block")
    candidate_groups = _replicate_to_block_pairs(
        candidates, "block", n_blocks, "query_block", n_query_blocks
    ).groupBy("query_block", "block")
    block_results = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class VerticalBlock:
    """Candidate vectors in a columnar layout, with dimensions sorted by descending sum of squares."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._steps = range(0, len(self._order), _DIMENSIONS_PER_STEP)
        self._remaining = self._remaining_lengths(self._columns)
        self._longest = self._remaining[0].max(initial=0)
        self._as_doubles = self._columns.astype(float)

    def best(self, query: np.ndarray, k: int, query_id: int) -> np.ndarray:
        """Return the ids (row 0) and scores (row 1) of the top ``k`` candidates, excluding ``query_id``."""
        active_indices, scores = self.survivors(query, k, query_id)
        ids = self._ids[active_indices]
        top_k = np.lexsort((ids, -scores))[:k]
        return np.stack([ids[top_k], scores[top_k].astype(np.int64)])

    def survivors(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the candidates that remain after pruning."""
        query = query[self._order]
        remaining_norms = self._remaining_lengths(query)
        max_score = remaining_norms[0] * self._longest
        # Multiplying doubles is faster, and is exact as long as every sum is small enough.
        columns = (
            self._as_doubles if max_score < _LARGEST_EXACT_DOUBLE else self._columns
        )
        query = query.astype(columns.dtype)
        active_indices = np.flatnonzero(self._ids != query_id)
        scores = (query[:_DIMENSIONS_PER_STEP] @ columns[:_DIMENSIONS_PER_STEP])[
            active_indices
        ]
        prune_threshold = -np.inf
        for step, start_dim in enumerate(self._steps[1:], 1):
            if len(active_indices) > k:
                top_k = active_indices[np.argpartition(scores, -k)[-k:]]
                prune_threshold = max(
                    prune_threshold, (query @ columns[:, top_k]).min()
                )
                upper_bounds = (
                    scores
                    + remaining_norms[step] * self._remaining[step, active_indices]
                )
                keep_mask = (
                    upper_bounds >= prune_threshold - max_score * _ROUNDING_MARGIN
                )
                active_indices = active_indices[keep_mask]
                scores = scores[keep_mask]
            dimensions = slice(start_dim, start_dim + _DIMENSIONS_PER_STEP)
            scores += query[dimensions] @ columns[dimensions].take(
                active_indices, axis=1
            )
        return active_indices, scores

    def _remaining_lengths(self, columns: np.ndarray) -> np.ndarray:
        """Compute each vector's L2 norm over the dimensions remaining at the start of each step."""
        squared_sums = np.add.reduceat(
            np.square(columns, dtype=float), self._steps, axis=0
        )
        return np.sqrt(squared_sums[::-1].cumsum(axis=0)[::-1])


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_fields = struct(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    df = with_struct_fields(df, typed_fields).filter(
        col("vec_id").isNotNull() & (squared_norm < _LARGEST_SQUARED_LENGTH)
    )
    return materialize_table(
        df.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _replicate_to_block_pairs(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Assign each row to a block by hash and replicate it once per block of the other table."""
    block = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    return df.select(
        "*",
        block.alias(block_col),
        explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(other_block_col),
    )


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(table), n_dims), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
