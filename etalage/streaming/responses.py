"""Streaming jobs for questionnaire responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import DataStreamWriter

from etalage import schemas
from etalage.functions.dates import utc_day
from etalage.operators.questionnaire import BAND_COLUMN, with_satisfaction_band
from etalage.sources.store import Table
from etalage.streaming.job import AppendOnlyJob, StreamJob


class SatisfactionBandsJob(AppendOnlyJob):
    """Appends deduplicated responses with all their answers and a satisfaction band. Does not validate them."""

    input_schema = schemas.RESPONSES

    def transform(self, df: DataFrame) -> DataFrame:
        return with_satisfaction_band(df.dropDuplicates(["response_id"]))


class DailySatisfactionJob(StreamJob):
    """Maintains the response count and mean rating per UTC day and satisfaction band."""

    input_schema = schemas.RESPONSES

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = Table(spark, self._output, schemas.DAILY_SATISFACTION)

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        daily_stats = (
            with_satisfaction_band(
                df.select("response_id", "submitted_at", "rating").dropDuplicates(
                    ["response_id"]
                )
            )
            .groupBy(utc_day(col("submitted_at")).alias("response_day"), BAND_COLUMN)
            .agg(count("*").alias("n_responses"), avg("rating").alias("mean_rating"))
        )
        # With only five rows per day, overwriting the table is cheap and makes batch replays idempotent.
        return daily_stats.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self._table.overwrite(batch_df)
        )
