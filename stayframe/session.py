"""SparkSession setup for the CLI. The library returns the same results in any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let jobs and micro-batches reuse generated code, which the JVM has already optimized.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the cluster or the caller has set them.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A calendar row compresses to a few bytes, so the default 4 MB minimum split leaves cores idle.
    "spark.sql.files.openCostInBytes": "256k",
    # For the same reason, file sizes underestimate the in-memory size of a broadcast.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # One sketch per neighborhood and month fits in a task; above this threshold Spark falls back
    # to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("stayframe")
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    for name, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def local_session(
    cores: int | None = None,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    cores = cores or os.cpu_count()
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        # Batch jobs need throughput, which the default garbage collector trades for short pauses.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local folders on the driver is faster than starting a job to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return get_session({**local_config, **(settings or {})})
