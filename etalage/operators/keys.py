"""Deduplication and joins that handle skewed keys. Null keys compare as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    col,
    desc,
    explode,
    getbit,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from etalage.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20

# One bucket per bit of a long. If a salted key is still too large, adaptive query execution splits it further.
_NUM_SALT_BUCKETS = 64


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Each task shuffles only one row per key.

    ``aggregations`` are computed over all rows of a key; they add columns or replace existing ones.
    """
    return _deduplicate_by_key(rows, keys, order_by, aggregations, last=False)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Deduplicate like ``first_per_key``, but keep the last row."""
    return _deduplicate_by_key(rows, keys, order_by, aggregations, last=True)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: dict[str, Column],
    last: bool,
) -> DataFrame:
    columns = list(dict.fromkeys([*rows.columns, *aggregations]))
    if aggregations:
        # Partial aggregates are shuffled in key order, so similar rows are adjacent and compress well.
        payload = struct(
            *[name for name in columns if name not in (*keys, *aggregations)]
        )
        selected_row = (max_by if last else min_by)(payload, struct(*order_by)).alias(
            "_picked"
        )
        aggregated = rows.groupBy(*keys).agg(
            selected_row, *[expr.alias(name) for name, expr in aggregations.items()]
        )
        return aggregated.select("*", "_picked.*").select(*columns)
    if len(keys) > 1:
        # Sorting by key is about twice as fast when a leading hash resolves nearly every comparison.
        rows, keys = rows.withColumn("_hash", xxhash64(*keys)), ["_hash", *keys]
    # Spark also applies the row number limit before the shuffle, so this window never buffers all rows of a key.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc if last else asc, order_by))
    )
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).select(*columns)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys``, keeping the left side's key columns.

    Adaptive query execution only splits a skewed partition when both sides come directly from a shuffle. A
    regular join to an aggregate on the same keys reuses that aggregate's partitioning, which prevents the split;
    this null-safe join doesn't.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


class SaltedJoin:
    """Join rows to a per-key aggregate of any size, using salting to spread hot keys across tasks.

    Each row gets a salt from the ``by`` columns. During aggregation, ``SALTS`` records each key's salts as a
    bitmask, and the aggregate row is then replicated for those salts only. This avoids unnecessary replication of
    rare keys and requires no hot key detection.
    """

    SALTS = "_salts"

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], by: Sequence[Column | str]
    ):
        self._rows = rows.withColumn("_salt", pmod(F.hash(*by), lit(_NUM_SALT_BUCKETS)))
        self._keys = keys

    def per_key(self, **aggregations: Column) -> DataFrame:
        """Return one row per key with ``aggregations`` and the ``SALTS`` bitmask column."""
        aggregations[self.SALTS] = bit_or(F.expr("shiftleft(1L, _salt)"))
        return self._rows.groupBy(*self._keys).agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the salted rows to a ``table`` derived from ``per_key``. The replicated side is never broadcast."""
        salts = F.filter(
            sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)),
            lambda salt: getbit(self.SALTS, salt) == 1,
        )
        replicated = table.withColumn("_salt", explode(salts)).drop(self.SALTS)
        return join_on(
            self._rows, replicated.hint("merge"), ["_salt", *self._keys], how
        ).drop("_salt")


def is_small(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the estimated size of a flat, materialized table is within the broadcast threshold."""
    string_sizes = [
        zeroifnull(octet_length(name))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    return (
        table.agg(F.sum(sum(string_sizes, lit(16 * len(table.columns))))).first()[0]
        or 0
    ) <= max_bytes


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a flat lookup table and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Spark can't predict the size of an aggregate, and would shuffle the large side before that size is known.
    """
    table = materialize(table)
    return table.hint("broadcast" if is_small(table, max_bytes) else "merge")
