"""Train/test splitting and model evaluation on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, when

from etalage.sources.store import publish

_log = logging.getLogger(__name__)

_ONE_TEST_ROW_IN = 5


def with_train_test_split(df: DataFrame, is_labelled: Column) -> DataFrame:
    """Add ``subset``: 'test' for labelled rows with an id divisible by 5, 'train' for other labelled rows.

    Rows without a label are marked 'unlabelled'.
    """
    split = when(col("id") % _ONE_TEST_ROW_IN == 0, "test").otherwise("train")
    return df.withColumn("subset", when(is_labelled, split).otherwise("unlabelled"))


def subset(df: DataFrame, name: str) -> DataFrame:
    """Return the rows in the named subset."""
    return df.filter(col("subset") == name)


def accuracy(predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return a single row with the test set's size and accuracy."""
    is_correct = col(label_col).eqNullSafe(col(prediction_col)).cast("double")
    return subset(predictions, "test").agg(
        count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    )


def report_metrics(metrics: DataFrame, location: str) -> None:
    """Publish a model's single row of evaluation metrics as a table at ``location``, and log it."""
    _log.info("%s: %s", location, publish(metrics, location).first().asDict())
