"""Resolve a report's data source from a chain of fallbacks."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from etalage.operators.columns import fit_to_schema, empty_dataframe


class ResolvedSource(NamedTuple):
    """The selected rows and their origin: 'table', 'export', 'session' or 'none'."""

    origin: str
    rows: DataFrame


def resolve_source(
    spark: SparkSession,
    schema: StructType,
    table: DataFrame | None = None,
    export: DataFrame | None = None,
    session: DataFrame | None = None,
) -> ResolvedSource:
    """Return the first available source: a non-empty table, an export (even if empty), session data, or no rows.

    Pass None for a source that doesn't exist. Sources are never merged. The result conforms to ``schema``, but any
    column may contain nulls because exports convert '' to null.
    """
    if table is not None and table.isEmpty():
        table = None
    for origin, rows in (("table", table), ("export", export), ("session", session)):
        if rows is not None:
            return ResolvedSource(origin, fit_to_schema(rows, schema.toNullable()))
    return ResolvedSource("none", empty_dataframe(spark, schema))
