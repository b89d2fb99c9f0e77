"""Single-pass table profiling. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14

_MERGE_BUCKETS = 256


def value_hash(column: str) -> Column:
    """Hash a column for :func:`profile_columns`, preserving nulls."""
    return when(col(column).isNotNull(), xxhash64(column))


def profile_columns(df: DataFrame, hashed_cols: Sequence[str] = ()) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column.

    The columns in ``hashed_cols`` have already been hashed with :func:`value_hash`.
    """
    columns = df.columns
    hashes = {
        name: col(name) if name in hashed_cols else value_hash(name) for name in columns
    }
    partials_df = _group_by_merge_bucket(df).agg(
        count("*").alias("rows"),
        *[count(name).alias(f"filled_{name}") for name in columns],
        *[
            hll_sketch_agg(hashes[name], HLL_PRECISION).alias(f"seen_{name}")
            for name in columns
        ],
    )
    profiles = [
        struct(
            lit(name).alias("column_name"),
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum(f"filled_{name}")).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(f"seen_{name}")).alias("distinct_values"),
        )
        for name in columns
    ]
    return (
        partials_df.agg(array(*profiles).alias("columns"))
        .select(inline("columns"))
        .fillna(0)
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.005) -> DataFrame:
    """Find keys with at least ``min_share`` of the non-null rows, using a frequent-items sketch.

    ``estimated_rows`` never underestimates, and overestimates by at most a tenth of that share of
    ``source_rows``. There are no false negatives, and false positives are close to the threshold.
    """
    # The sketch's error is less than 3.5 / max_items_tracked of the total row count.
    max_items_tracked = math.ceil(35 / min_share)
    top_k = math.ceil(1 / (0.9 * min_share))
    partials_df = _group_by_merge_bucket(df.filter(col(key).isNotNull())).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate({key}, {max_items_tracked})").alias("sketch"),
    )
    # Without a grouping key, an empty partition would emit a blank sketch that Spark cannot write.
    merged_df = partials_df.groupBy(lit("all")).agg(
        F.sum("rows").alias("source_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged_df.selectExpr(
            "source_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") / col("source_rows") >= min_share)
        .select(
            col("item").alias(key), col("count").alias("estimated_rows"), "source_rows"
        )
    )


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group input partitions into buckets so that no single task has to merge every sketch."""
    return df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "_lane"
    )
