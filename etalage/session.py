"""Spark session configuration for CLI jobs, and support for shipping code to executors.

Results never depend on these settings: the library produces the same output in any session.
"""

import sys
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext, cloudpickle
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HTML compresses 20x and is expensive to parse, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20

_override_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` override spark-submit options, which override the defaults."""
    overrides = list((settings or {}).items())
    # spark-submit options are only visible after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings. If threads override the same key, the last to exit restores it."""
    with _override_lock:
        for key, value in settings.items():
            _original_settings.setdefault((spark, key), spark.conf.get(key, None))
            _override_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _override_lock:
            for key in settings:
                _override_ref_counts[spark, key] -= 1
                if _override_ref_counts[spark, key]:
                    continue
                del _override_ref_counts[spark, key]
                if (original_value := _original_settings.pop((spark, key))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory use, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, _ARROW_BATCH_BYTES)


def register_pickle_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
