"""SparkSession setup with settings tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Defaults that the cluster configuration or the caller can override.
TUNING_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # A task writes to only a few season partitions, so it can skip sorting its rows first.
    _MAX_CONCURRENT_WRITERS_KEY: "8",
    # The JVM does not JIT-compile methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override all other configuration."""
    builder = SparkSession.builder.appName("helpside")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in TUNING_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, (settings or {}).get(name, value))
    return spark


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures a limit.

    Otherwise, in an externally created session, each task would sort all its rows by partition
    column, in memory or on disk.
    """
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(
            _MAX_CONCURRENT_WRITERS_KEY, TUNING_SETTINGS[_MAX_CONCURRENT_WRITERS_KEY]
        )
