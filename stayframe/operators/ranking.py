"""Deduplication, top-k and global ranking that stay parallel under key skew."""

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    spark_partition_id,
)

from stayframe.frames import create_small_df
from stayframe.workspace import materialize

# Keys with fewer rows than this fit comfortably in one task and need no skew handling.
MIN_HOT_KEY_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 50
_HOT_KEYS_PER_PARTITION = 10


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit within each input partition, so a skewed group shuffles at most
    ``limit`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked_df = df.withColumn(rank_col, row_number().over(window))
    return ranked_df.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null keys compare equal."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_partitioned(
    df: DataFrame, partition_key: str, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``partition_key`` and ``key``, as in :func:`deduplicate_by_key`.

    The output is partitioned and sorted by ``partition_key``, so a join on it needs no further
    shuffle or sort. Hot keys are deduplicated first, so no task receives all their duplicates.
    """
    if hot_keys := _find_hot_keys(df, partition_key):
        in_hot_keys = col(partition_key).isin(
            [value for value in hot_keys if value is not None]
        )
        is_hot = (
            in_hot_keys | isnull(partition_key)
            if None in hot_keys
            else in_hot_keys & isnotnull(partition_key)
        )
        df = df.filter(~is_hot).union(
            deduplicate_by_key(df.filter(is_hot), [partition_key, key], order_by)
        )
    window = Window.partitionBy(partition_key).orderBy(key, *order_by)
    is_first_row = lag(lit(True)).over(window).isNull()
    is_first_for_key = is_first_row | ~lag(key).over(window).eqNullSafe(col(key))
    return (
        df.withColumn("_is_best", is_first_for_key).filter("_is_best").drop("_is_best")
    )


def _find_hot_keys(df: DataFrame, partition_key: str) -> list:
    """Find hot keys by sampling. Any other key is small, or at most about a tenth of a partition."""
    max_hot_keys = _HOT_KEYS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / MIN_HOT_KEY_ROWS)
    counts_df = (
        df.select(partition_key)
        .sample(sample_fraction, seed=0)
        .groupBy(partition_key)
        .count()
    )
    hot_keys_df = counts_df.filter(col("count") >= sample_fraction * MIN_HOT_KEY_ROWS)
    return [row[0] for row in hot_keys_df.orderBy(desc("count")).take(max_hot_keys)]


def with_global_rank(df: DataFrame, measure: str) -> DataFrame:
    """Rank all rows by a non-null ``measure``, descending, without a single-partition sort.

    Adds ``rank`` (1 plus the number of rows with a greater measure), ``running_total`` (the sum
    of all greater or equal measures) and ``grand_total``. Distinct values are range-partitioned;
    each partition is ranked independently and offset by the totals of the preceding partitions.
    """
    df = materialize(df)
    value_totals_df = materialize(
        df.groupBy(measure)
        .agg(count("*").alias("_rows"), F.sum(measure).alias("_sum"))
        .repartitionByRange(desc(measure))
        .withColumn("_slice", spark_partition_id())
    )
    partition_totals_df = value_totals_df.groupBy("_slice").agg(
        F.sum("_rows").alias("_rows_before"), F.sum("_sum").alias("_sum_before")
    )

    # Safe to collect: there is one row per shuffle partition, regardless of input size.
    offsets, rows_before, sum_before = [], 0, 0
    with decimal.localcontext(prec=38):
        for partition_id, partition_rows, partition_sum in sorted(
            partition_totals_df.collect()
        ):
            offsets.append((partition_id, rows_before, sum_before))
            rows_before += partition_rows
            sum_before += partition_sum

    offsets_df = broadcast(
        create_small_df(df.sparkSession, offsets, partition_totals_df.schema)
    )
    window = Window.partitionBy("_slice").orderBy(desc(measure))
    ranks_df = value_totals_df.join(offsets_df, "_slice").select(
        measure,
        (col("_rows_before") + F.sum("_rows").over(window) - col("_rows") + 1).alias(
            "rank"
        ),
        (col("_sum_before") + F.sum("_sum").over(window)).alias("running_total"),
        lit(sum_before).alias("grand_total"),
    )
    return df.join(ranks_df, measure)
