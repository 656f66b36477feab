"""Downsampling for plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from etalage.operators.keys import join_on


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly from each stratum, keeping all rows of smaller strata.

    Adds ``draw_no`` (ordered by id), ``stratum_rows`` and the sampling ``weight``. Rows are selected by a hash of
    their id, so the sample is deterministic. Spark applies the rank limit in every task before the shuffle, so a
    large stratum is never shuffled in full to a single partition.
    """
    stratum_window = Window.partitionBy(*strata)
    hash_rank = row_number().over(
        stratum_window.orderBy(xxhash64(lit(seed), id_column), id_column)
    )
    sampled = df.withColumn("_lot", hash_rank).filter(col("_lot") <= size).drop("_lot")
    numbered = sampled.withColumn(
        "draw_no", row_number().over(stratum_window.orderBy(id_column)).cast("long")
    )
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return join_on(numbered, stratum_sizes, strata).withColumn("weight", weight)
