"""Spark session setup and the recommended configuration for this package."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Java serialization retains half a gigabyte per task while cached rows spill to disk.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}

# These apply unless overridden by the cluster, spark-submit or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # The default of 4,096 rows per batch uses gigabytes when every row is a JSON document.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Whole-stage codegen over all 81 columns generates methods too large for the JVM to compile.
    "spark.sql.codegen.maxFields": "60",
    # The indicator stream's state grows with the number of services, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the package defaults applied."""
    builder = SparkSession.builder.appName("emberline")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_defaults(spark)
    return spark


@contextmanager
def default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the package defaults to an externally created session."""
    applied_keys = _apply_defaults(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def scan_tasks(spark: SparkSession, at_least: int) -> Iterator[None]:
    """Temporarily target a minimum number of file scan partitions, as far as row groups allow."""
    key = "spark.sql.files.minPartitionNum"
    previous = spark.conf.get(key, None)
    configured = previous or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    )
    spark.conf.set(
        key, max(at_least, int(configured or spark.sparkContext.defaultParallelism))
    )
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _apply_defaults(spark: SparkSession) -> list[str]:
    unset_keys = [key for key in DEFAULT_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return unset_keys
