"""Versioned Parquet tables with atomic loads."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, date_trunc, lit
from pyspark.sql.types import StructType

from etalage.operators.columns import fit_to_schema, empty_dataframe
from etalage.operators.ordering import NumberedRows, number_rows
from etalage.sources.versions import Version, VersionedFolder

_log = logging.getLogger(__name__)


class Table:
    """A fixed-schema table stored in a versioned folder. A missing table reads as empty."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.versions = VersionedFolder(spark, location)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.latest().number > 0

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self.versions.commit(Version(), [])

    def start_from(self, source: Version | None, id_column: str = "id") -> None:
        """Create the table as a shallow clone of ``source`` (empty if None). No files are copied or modified."""
        source = source or Version()
        max_id = (
            last_id(source) or self.read(source).agg(F.max(id_column)).first()[0] or 0
        )
        self.versions.commit(Version(), source.folders, last_id=max_id)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (the latest by default). Later loads don't affect the result."""
        folders = (version or self.versions.latest()).folders
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else empty_dataframe(self.spark, self.schema)
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.write(self.versions.latest(), fit_to_schema(rows, self.schema), keep=())

    def write(
        self, base: Version, rows: DataFrame, keep: Sequence[str], **counters: int
    ) -> DataFrame:
        """Write ``rows`` to a new folder and commit it, with the folders in ``keep``, as the version after ``base``.

        Returns ``rows`` read back from storage, including any extra columns, which table readers don't see.
        """
        folder = self.versions.new_folder(base)
        rows.write.parquet(folder)
        self.versions.commit(base, [*keep, folder], **counters)
        return self.spark.read.schema(rows.schema).parquet(folder)


def publish(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with ``rows`` and return them read back from storage."""
    table = Table(rows.sparkSession, location, rows.schema)
    return table.write(table.versions.latest(), rows, keep=())


class LoadResult(NamedTuple):
    """The rows written by a load, read back from storage, and their count."""

    rows: DataFrame
    n_rows: int


class StoredTable(Table):
    """A table that assigns each row a load timestamp and a surrogate ``id`` that is never reused.

    Loads are conformed to the table schema: extra columns are dropped and missing ones are null. ``stamp`` names
    the timestamp column; backfills can pass ``clock`` to override the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        stamp: str = "collecte_le",
        clock: Column | None = None,
    ):
        super().__init__(spark, location, schema)
        self.stamp = stamp
        self._clock = current_timestamp() if clock is None else clock

    def replace(self, rows: DataFrame, order_by: Sequence[str]) -> LoadResult:
        """Replace all existing rows with ``rows``. If ``rows`` is empty, the existing rows are kept."""
        base = self.versions.latest()
        return self._load(base, self.with_new_ids(base, rows, order_by), keep=())

    def append(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        base: Version | None = None,
        traced: Sequence[str] = (),
    ) -> LoadResult:
        """Append ``rows``. If they were derived from this table, pass the version that was read as ``base``.

        ``traced`` lists the ``order_by`` columns to retain in the result for row lineage.
        """
        base = base or self.versions.latest()
        return self._load(
            base, self.with_new_ids(base, rows, order_by), base.folders, traced
        )

    def insert(self, **values: object) -> None:
        """Insert a single row."""
        base = self.versions.latest()
        id_row = self.spark.range(last_id(base) + 1, last_id(base) + 2, numPartitions=1)
        new_row = id_row.withColumns(
            {name: lit(value) for name, value in values.items()}
        )
        self._load(base, NumberedRows(new_row, 1), base.folders)

    def with_new_ids(
        self, base: Version, rows: DataFrame, order_by: Sequence[str]
    ) -> NumberedRows:
        """Assign consecutive IDs to ``rows`` in ``order_by`` order, starting after the last ID of ``base``."""
        required_columns = [
            name
            for name in rows.columns
            if name in self.schema.names or name in order_by
        ]
        return number_rows(
            rows.select(*required_columns), order_by, "id", start=last_id(base) + 1
        )

    def stamped(self, rows: DataFrame) -> DataFrame:
        """Add the load timestamp, truncated to seconds. All rows in a write get the same value."""
        return rows.withColumn(self.stamp, date_trunc("second", self._clock))

    def _load(
        self,
        base: Version,
        batch: NumberedRows,
        keep: Sequence[str],
        traced: Sequence[str] = (),
    ) -> LoadResult:
        output_schema = StructType(
            [*self.schema, *[batch.rows.schema[name] for name in traced]]
        )
        rows = fit_to_schema(self.stamped(batch.rows), output_schema)
        if batch.n_rows:
            rows = self.write(base, rows, keep, last_id=last_id(base) + batch.n_rows)
        else:
            self.create()
        _log.info("wrote %d rows to %s", batch.n_rows, self.versions.location)
        return LoadResult(rows, batch.n_rows)


def last_id(version: Version) -> int:
    """Return the highest ID ever used in a stored table as of ``version``, or 0 if none."""
    return version.counters.get("last_id", 0)


def get_id_ranges(stored_rows: DataFrame, key: str, count_column: str) -> DataFrame:
    """Return the row count, ``first_id`` and ``last_id`` for each value of ``key``."""
    return stored_rows.groupBy(key).agg(
        count("*").alias(count_column),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


class UpsertTable(Table):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Each batch is written alongside the existing rows, and ``merge`` combines them at read time. It must accept
    its own output and be independent of batch boundaries. Tiered compaction keeps reads cheap: every ``fan_in``
    batches are compacted into one, every ``fan_in`` of those are compacted again, and so on.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
    ):
        super().__init__(spark, location, schema)
        self._merge = merge
        self._fan_in = fan_in

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.versions.latest()
        rows = super().read(version)
        return self._merged(rows) if len(version.folders) > 1 else rows

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows``, which must already be merged within the batch.

        Streaming queries pass ``batch_id`` so that replaying a batch after a failure is idempotent.
        """
        base = self.versions.latest()
        if batch_id is not None and batch_id <= base.counters.get("batch_id", -1):
            # Force evaluation: a streaming query only updates its state when the batch is computed.
            rows.write.format("noop").mode("append").save()
            return
        n_retained = len(base.folders)
        tier_count = base.number + 1
        while n_retained and tier_count % self._fan_in == 0:
            n_retained = max(n_retained - (self._fan_in - 1), 0)
            tier_count = tier_count // self._fan_in
        rows = fit_to_schema(rows, self.schema)
        if folders_to_compact := base.folders[n_retained:]:
            rows = self._merged(
                rows.unionByName(super().read(Version(folders=folders_to_compact)))
            )
        counters = {} if batch_id is None else {"batch_id": batch_id}
        self.write(base, rows, base.folders[:n_retained], **counters)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._merge(rows).select(*self.schema.names)
