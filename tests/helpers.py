"""Helpers for building test DataFrames and comparing results."""

import math
from collections import namedtuple
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from etalage.session import overriding

Shuffle = namedtuple("Shuffle", "columns n_rows n_bytes")


def at(day, hour=0, month=1):
    """Return a UTC timestamp in 2025."""
    return datetime(2025, month, day, hour, tzinfo=UTC)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def collect_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_df(spark, f"place long, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(
            collect_rows(df.select("place", function(col("value")).alias("out")))
        )
    ]


def load(data_dir, table_name):
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order. Floats are compared with a tolerance, but types must match."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_table(df, expected):
    """Assert that a DataFrame has the same columns and rows as an Arrow table or a list of dicts."""
    if isinstance(expected, list):
        assert not expected or sorted(df.columns) == sorted(expected[0])
        assert_same_rows(
            df, [tuple(row[name] for name in df.columns) for row in expected]
        )
    else:
        assert df.columns == expected.column_names
        assert_same_rows(df, expected)


def _sort_key(row):
    return [str(value) for value in row if not isinstance(value, float)], [
        str(value) for value in row
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted and type(found) is type(wanted)


def disable_partition_coalescing(spark):
    """Return a context manager that disables AQE coalescing, so small inputs stay spread across shuffle partitions."""
    return overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def collect_shuffle_metrics(df):
    """Execute a DataFrame and return the column names, records written and bytes written for each shuffle."""

    def find_shuffles(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_shuffles(node.plan())
        shuffles = [
            shuffle
            for i in range(node.children().size())
            for shuffle in find_shuffles(node.children().apply(i))
        ]
        if node.nodeName() == "Exchange":
            write_metrics = [
                node.metrics().apply(f"shuffle{unit}Written").value()
                for unit in ("Records", "Bytes")
            ]
            shuffles.append(Shuffle(list(node.schema().fieldNames()), *write_metrics))
        return shuffles

    df.collect()
    return find_shuffles(df._jdf.queryExecution().executedPlan())


@contextmanager
def noting_checkpoints():
    """Yield a list that captures the physical plan of every DataFrame checkpointed within the block."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_and_record_plan(df):
        result = original_checkpoint(df)
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        return result

    with patch.object(ClassicDataFrame, "checkpoint", checkpoint_and_record_plan):
        yield plans
