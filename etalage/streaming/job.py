"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from etalage.operators.columns import empty_dataframe
from etalage.session import overriding

# Deduplication sends all duplicates of a row to one task, so only the micro-batch size bounds that task's input.
MAX_BYTES_PER_BATCH = 8 << 30

# Deduplication state holds every ID seen so far, which outgrows the default on-heap state store.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A job that streams into a table. The table and checkpoint are under ``location``, so restarts resume there."""

    input_schema: StructType

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._output = f"{location}/table"
        self._checkpoint = f"{location}/checkpoint"

    def read(
        self, input_dir: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Recursively read the Parquet files under ``input_dir`` as a stream with the job's input schema."""
        # By default, Spark ignores files that are more than a week older than the newest file it has seen.
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": max_bytes_per_batch,
            "maxFileAge": "36500d",
        }
        return (
            self.spark.readStream.schema(self.input_schema)
            .options(**options)
            .parquet(input_dir)
        )

    def start(
        self,
        df: DataFrame,
        keep_running: bool = False,
        num_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query that processes the available data and then stops, unless ``keep_running`` is set.

        The first run permanently sets the number of state partitions to ``num_partitions``, which defaults to the
        session's shuffle partition count. State is stored in RocksDB unless the session configures another provider.
        """
        writer = self._writer(df).option("checkpointLocation", self._checkpoint)
        config = {
            key: self.spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONFIG.items()
        }
        if num_partitions:
            config["spark.sql.shuffle.partitions"] = num_partitions
        # The query copies the session config when it starts, so a temporary override is enough.
        with overriding(self.spark, config):
            return (
                writer if keep_running else writer.trigger(availableNow=True)
            ).start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformation and configure its sink."""


class AppendOnlyJob(StreamJob):
    """A streaming job whose output rows are never updated. Spark's file sink writes each row exactly once."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Transform a streaming or batch DataFrame into the job's output rows."""

    def result(self) -> DataFrame:
        schema = self.transform(empty_dataframe(self.spark, self.input_schema)).schema
        return self.spark.read.schema(schema).parquet(self._output)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(df)
            .writeStream.format("parquet")
            .option("path", self._output)
        )
