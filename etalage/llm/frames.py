"""DataFrame helpers for computing columns over long texts and materializing large intermediate results."""

import math
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from etalage.session import limit_arrow_batch_size, overriding, register_pickle_by_value
from etalage.workspace import working_folder

register_pickle_by_value(__name__)

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def readable(col_name: str) -> Column:
    """Make a text column safe to decode in Python: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any existing column of the same name.

    The struct goes through ``explode`` so that it is evaluated only once, regardless of how downstream steps select
    or filter its fields.
    """
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, explode(array(struct)))
    return df.withColumns(
        {name: df[temp_col][name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[Column | str],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` and add the results as the columns defined by ``schema_ddl``.

    Rows are transferred in Arrow batches and decoded one at a time. Array values are passed to ``func`` as NumPy
    arrays and may be returned the same way.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*map(_decode_arrow_scalar, row)) for row in zip(*columns)], arrow_type
        )

    return with_struct_fields(df, compute(*input_cols))


def _decode_arrow_scalar(value: pa.Scalar) -> object:
    return (
        value.values.to_numpy()
        if isinstance(value, pa.ListScalar) and value.is_valid
        else value.as_py()
    )


def sample_by_id(docs: DataFrame, n_rows: int) -> DataFrame:
    """Sample approximately ``n_rows`` documents (never more), taking those with the lowest ``doc_id`` hashes.

    With a plain limit, every task would send ``n_rows`` rows to a single task, so the input is first filtered by
    hash to about twice the requested size.
    """
    fraction = min((2 * n_rows + 100) / max(docs.count(), 1), 1)
    id_hash = xxhash64("doc_id")
    return (
        docs.where(id_hash <= math.ceil(fraction * 2**64) - 2**63 - 1)
        .orderBy(id_hash, *docs.columns)
        .limit(n_rows)
    )


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared directory and read it back.

    Unlike a checkpoint, the result supports column pruning. The upstream shuffle files are not needed for
    recomputation, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = working_folder(spark, label)
    with overriding(spark, {_CLEANUP_SETTING: True}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
