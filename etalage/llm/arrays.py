"""Column expressions over large arrays, using only Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

_SCAN_BLOCK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func`` to it. Inside a lambda, Spark would re-evaluate it per reference."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of ``merge`` over the integer array ``values``.

    Appending copies the array, so the scan runs in blocks to avoid a cost that is quadratic in the array length.
    """

    def get_last(array: Column) -> Column:
        return element_at(array, -1)

    def scan_value(acc: Column, value: Column) -> Column:
        return array_append(acc, merge(get_last(acc), value))

    def scan_block(acc: Column, block: Column) -> Column:
        return array_append(
            acc,
            F.slice(
                aggregate(block, F.array(get_last(get_last(acc))), scan_value),
                2,
                _SCAN_BLOCK_SIZE,
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        block_starts = sequence(lit(1), size(array) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE)
        )

    initial_state = F.array(F.array(lit(0))).cast("array<array<int>>")
    return flatten(
        aggregate(bind_once(values, split_into_blocks), initial_state, scan_block)
    )


def prefix_sums(values: Column) -> Column:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    return prefix_scan(values, lambda acc, x: acc + x)


def max_subarray_sum(values: Column, min_length: int) -> Column:
    """Return the maximum sum of at least ``min_length`` consecutive ``values``, or null if the array is too short.

    Single-pass Kadane's algorithm: the best subarray ending at an index has minimum length or extends the previous one.
    """

    def update_state(acc: Column, index: Column) -> Column:
        window_sum = (
            acc["shortest"]
            + values[index]
            - zeroifnull(get(values, index - min_length))
        )
        max_ending_here = greatest(window_sum, acc["ending"] + values[index])
        max_sum = when(index >= min_length - 1, greatest(acc["best"], max_ending_here))
        return struct(
            window_sum.alias("shortest"),
            max_ending_here.alias("ending"),
            max_sum.alias("best"),
        )

    initial_state = expr(
        "named_struct('shortest', 0D, 'ending', 0D, 'best', double(null))"
    )
    return aggregate(
        transform(values, lambda _, index: index), initial_state, update_state
    )["best"]
