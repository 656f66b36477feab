"""Distributed row numbering and window functions that avoid moving a whole table or large group to one task.

Rows are range-partitioned into blocks of roughly equal size and checkpointed so that a retried task reads
the same blocks. Each block is processed independently, then adjusted using summaries of the other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from etalage.operators.keys import join_on
from etalage.workspace import materialize

_BLOCK_COLUMN = "_block"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    n_rows: int


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def number_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> NumberedRows:
    """Add consecutive row numbers as column ``name``, beginning at ``start`` and ordered by ``order_by``.

    The rows are checkpointed once, and shuffled once unless already range-partitioned by the leading ``order_by``
    columns. Only one count per partition is collected to the driver.
    """
    ordered = rows.orderBy(*order_by)
    blocks = materialize(
        ordered.withColumns(
            {_BLOCK_COLUMN: spark_partition_id(), name: row_index_in_partition()}
        )
    )
    sizes = dict(blocks.groupBy(_BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(block_id, 0) for block_id in range(max(sizes, default=0))),
        initial=start,
    )
    block_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_BLOCK_COLUMN)
    ]
    return NumberedRows(
        blocks.withColumn(name, block_offset + F.col(name)).drop(_BLOCK_COLUMN),
        sum(sizes.values()),
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed block by block.

    ``over`` is applied twice: to ``value`` within a block, and to the blocks' ``summary`` within a group.
    ``combine`` merges both results; the second is null when no other block contributes.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def exclusive_running_sum(value: Column) -> WindowMeasure:
    """Return a measure that sums a non-null ``value`` over the group's preceding rows, giving 0 for the first row."""
    return WindowMeasure(
        value,
        over=lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - col,
        summary=lambda _: F.sum(value),
        combine=lambda local_sum, carryover: local_sum + coalesce(carryover, lit(0)),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure that sums ``value`` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda col, window: F.sum(col).over(window.rowsBetween(*unbounded_frame)),
        summary=lambda _: F.sum(value),
        combine=lambda local_sum, carryover: coalesce(carryover, local_sum),
    )


def previous(value: Column) -> WindowMeasure:
    """Return a lag measure: ``value`` from the group's previous row. Wrap nullable values in a struct."""
    return WindowMeasure(
        value,
        over=lambda col, window: lag(col).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        combine=coalesce,
    )


def lead_value(value: Column) -> WindowMeasure:
    """Return a lead measure: ``value`` from the group's next row. Wrap nullable values in a struct."""
    return WindowMeasure(
        value,
        over=lambda col, window: lead(col).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        combine=coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` as if computed over a window partitioned by ``keys``, spreading large groups across tasks.

    ``order_by`` must be unique within each group. If ``keys`` is empty, the whole table is one group.
    """
    blocks = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
    )
    window = Window.partitionBy(_BLOCK_COLUMN, *keys).orderBy(*order_by)
    results = {
        name: measure.over(measure.value, window) for name, measure in measures.items()
    }
    n_blocks = blocks.rdd.getNumPartitions()
    if n_blocks > 1:
        carryover = broadcast(
            _compute_block_carryover(blocks, keys, order_by, measures)
        )
        blocks = join_on(
            blocks.repartitionById(n_blocks, _BLOCK_COLUMN),
            carryover,
            [_BLOCK_COLUMN, *keys],
            "left",
        )
        results = {
            name: measures[name].combine(results[name], F.col("_carried")[name])
            for name in measures
        }
    else:
        # Spark can't infer that the checkpoint has a single partition. Making it explicit avoids the window's shuffle.
        blocks = blocks.coalesce(1)
    return blocks.withColumns(results).drop(_BLOCK_COLUMN, "_carried")


def _compute_block_carryover(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute each block's carryover values for groups that span multiple blocks.

    Only a block's first and last group can cross its boundaries, so there are at most two rows per block.
    """
    sort_key = struct(*order_by)
    summaries = blocks.groupBy(_BLOCK_COLUMN, *keys).agg(
        *[measure.summary(sort_key).alias(name) for name, measure in measures.items()]
    )
    group_window = Window.partitionBy(*keys)
    carryover = [
        measures[name]
        .over(F.col(name), group_window.orderBy(_BLOCK_COLUMN))
        .alias(name)
        for name in measures
    ]
    return (
        summaries.withColumns(
            {"_carried": struct(*carryover), "_n_blocks": count("*").over(group_window)}
        )
        .filter(F.col("_n_blocks") > 1)
        .select(_BLOCK_COLUMN, *keys, "_carried")
    )
