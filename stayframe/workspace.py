"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_folder(spark: SparkSession) -> str:
    """A new path in this application's folder below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the
    process. A cluster must name one, since its machines share no disk.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file://{_get_local_temp_dir().name}"
    return f"{base_dir.rstrip('/')}/stayframe-{sc.applicationId}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage, makes generated IDs stable, and gives the planner accurate size stats.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    with releasing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it.

    By default, cleanup waits for driver garbage collection, so files accumulate across steps.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="stayframe-", ignore_cleanup_errors=True)
