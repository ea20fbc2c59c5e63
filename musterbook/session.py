"""SparkSession setup with defaults tuned for these jobs.

Results do not depend on these settings; every function also accepts an externally created session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These jobs run many short stages; the default of 100 entries causes repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Streaming jobs never evict keys, so store their state on disk rather than on the heap.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("musterbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if it is not numeric."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )
