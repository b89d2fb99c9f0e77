"""Global ordering without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from stayframe.llm.scratch import store

# monotonically_increasing_id() stores the row number within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def with_global_position(df: DataFrame, order_by: Column) -> DataFrame:
    """Add ``position``, the zero-based global row number when sorted by ``order_by``."""
    sorted_df = store(
        df.orderBy(order_by).withColumns(
            {
                "_range": spark_partition_id(),
                "position": monotonically_increasing_id() % _ROWS_PER_PARTITION,
            }
        )
    )
    # The unpartitioned window sees one row per shuffle partition, regardless of input size.
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        sorted_df.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    return (
        sorted_df.join(broadcast(offsets), "_range")
        .withColumn("position", col("position") + col("_before"))
        .drop("_range", "_before")
    )


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of the ``max_rows`` rows with the lowest ``key`` hashes.

    A pre-filter on the hash keeps about twice that many rows, so the final sort does not
    receive ``max_rows`` rows from every task.
    """
    hash_fraction = xxhash64(key) / 2.0**64 + 0.5
    candidates = df.filter(hash_fraction <= (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(xxhash64(key), key).limit(max_rows)
