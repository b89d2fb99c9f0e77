"""Materialize intermediate DataFrames to shared storage so that they survive executor loss."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from stayframe.workspace import scratch_folder

# With a few numeric columns, this limit keeps a broadcast table to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class MaterializedFrame:
    """A DataFrame written to a new scratch directory. ``rows`` reads it back without lineage."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._path = scratch_folder(spark)
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(self._path)
        self.rows = spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete this object's scratch directory. ``rows`` must not be read afterwards."""
        spark = self.rows.sparkSession
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self._path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame once and keep it for the lifetime of the application."""
    return MaterializedFrame(df).rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete a write's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
