"""Helpers for creating DataFrames, adding columns and conforming to schemas."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, raise_error, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def conform_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the raw columns ``names`` in order, filling missing columns with ''."""
    existing_cols = set(rows.columns)
    return rows.select(
        *[name if name in existing_cols else lit("").alias(name) for name in names]
    )


def fit_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null.

    Parquet doesn't enforce non-nullable columns, so a null in one of them fails the query here.
    """
    existing_cols = set(rows.columns)

    def conform_field(field: StructField) -> Column:
        value = (col(field.name) if field.name in existing_cols else lit(None)).cast(
            field.dataType
        )
        if not field.nullable:
            value = coalesce(value, raise_error(f"{field.name} must not be null"))
        return value.alias(field.name)

    return rows.select(*[conform_field(field) for field in schema])


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Spark pushes a filter below a projection by inlining the expressions, once per reference.
    Wrapping them in a single-row generator blocks this predicate pushdown.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns], inline(array(values))
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    return fit_to_schema(spark.range(0).select(), schema).limit(0)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the plan and need no Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema_ddl)))
    )
