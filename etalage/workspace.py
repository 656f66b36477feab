"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from etalage.session import overriding

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster the setting is required,
    because no other machine could read such a folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="etalage-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_preserving_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` like ``materialize``, preserving partitioning and sort order metadata for downstream joins.

    AQE is disabled because a checkpoint takes this metadata from the physical plan, and adaptive plans don't expose it.
    """
    with overriding(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df)
