"""Previews and summaries of the stored tables and the run log."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from etalage.functions.dates import utc_day
from etalage.functions.numbers import is_finite
from etalage.operators.rankings import get_top_rows


def get_first_rows(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the ``limit`` rows with the lowest ids, or all rows if ``limit`` is 0 or None."""
    return df.orderBy("id").limit(limit) if limit else df


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table."""
    shapes = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).cast("long").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, shapes)


def get_recent_runs(run_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` entries by id. Unlike the logged timestamp, the id reflects write order."""
    return get_top_rows(run_log, limit, desc("id")).select(
        "place", *run_log.drop("id").columns
    )


def aggregate_daily_runs(run_log: DataFrame) -> DataFrame:
    """Aggregate runs, empty runs, rows written, throughput and a rolling 7-day row total per source and UTC day."""
    row_count = col("nb_lignes")
    duration_seconds = col("duree_s")
    has_throughput = (
        row_count.isNotNull() & is_finite(duration_seconds) & (duration_seconds > 0)
    )
    # Each window partition has one row per day, regardless of how many runs the source has.
    seven_day_window = (
        Window.partitionBy("source").orderBy(unix_date("run_day")).rangeBetween(-6, 0)
    )
    return (
        run_log.groupBy(
            coalesce("source", lit("unknown")).alias("source"),
            utc_day(col("execute_le")).alias("run_day"),
        )
        .agg(
            count("*").alias("n_runs"),
            count_if(row_count == 0).alias("empty_runs"),
            F.sum(zeroifnull(row_count)).alias("rows_written"),
            (
                F.sum(when(has_throughput, row_count))
                / F.sum(when(has_throughput, duration_seconds))
            ).alias("rows_per_second"),
        )
        .withColumn("rows_7_days", F.sum("rows_written").over(seven_day_window))
    )
