"""Range partitioning that avoids computing the input twice."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    from_json,
    get,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

_SAMPLES_PER_RANGE = 40
_SAMPLES_PER_SLICE = 1000
_MIN_ROWS_PER_RANGE = 50_000

# Each slice costs an extra scan, so limit their number and only slice large tables.
MIN_ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 10
_SLICE_DECAY_FACTOR = 0.8


def repartition_by_sampled_range(
    df: DataFrame,
    reference_df: DataFrame,
    columns: Sequence[str],
    min_rows: int = _MIN_ROWS_PER_RANGE,
) -> DataFrame:
    """Like ``df.repartitionByRange(*columns)``, with the bounds sampled from ``reference_df``.

    Spark samples the input itself, which runs its last stage an extra time. ``reference_df`` is
    cheaper to compute and has a similar distribution of ``columns``. If it is unrepresentative,
    the ranges are skewed but still disjoint and complete. Only a few dozen keys per partition
    are collected.
    """
    keys_df = reference_df.select(*columns)
    row_count = keys_df.count()
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(1, min(max_partitions, math.ceil(row_count / min_rows)))
    sample_df = keys_df.sample(
        min(1.0, num_partitions * _SAMPLES_PER_RANGE / max(row_count, 1)), seed=0
    )

    def is_bound(_: Column, index: Column) -> Column:
        return (index > 0) & (index % ceil(size("keys") / num_partitions) == 0)

    sorted_keys_df = sample_df.agg(
        sort_array(collect_set(struct(*columns))).alias("keys")
    )
    bounds_json = sorted_keys_df.select(to_json(F.filter("keys", is_bound))).first()[0]
    bounds = from_json(lit(bounds_json), ArrayType(keys_df.schema))

    # Binary search for the partition ID: the number of bounds at or below the row's key.
    assigned_df = df.withColumn("_range", lit(0))
    partition_id = col("_range")
    for step in (
        2**power for power in reversed(range((num_partitions - 1).bit_length()))
    ):
        should_advance = get(bounds, partition_id + step - 1) <= struct(*columns)
        assigned_df = assigned_df.withColumn(
            "_range", partition_id + when(should_advance, step).otherwise(0)
        )
    return assigned_df.repartitionById(num_partitions, "_range").drop("_range")


def build_slice_predicates(reference_df: DataFrame, column: str) -> list[Column]:
    """Build range predicates on ``column`` that select decreasing fractions of ``reference_df``.

    When slices are written in order, later ones need less shuffle space as output fills the disk.
    Every value matches exactly one predicate, even if it is absent from ``reference_df``. Nulls
    match the first.
    """
    row_count = reference_df.count()
    value = col(column)
    num_slices = min(MAX_SLICES, row_count // MIN_ROWS_PER_SLICE)
    if num_slices < 2:
        return [lit(True)]
    sample_df = reference_df.select(column).sample(
        min(1.0, _SAMPLES_PER_SLICE * num_slices / row_count), seed=0
    )
    *cumulative_weights, total_weight = itertools.accumulate(
        _SLICE_DECAY_FACTOR**i for i in range(num_slices)
    )
    quantiles = percentile_approx(
        value, [weight / total_weight for weight in cumulative_weights]
    )
    bounds = sorted(set(sample_df.agg(quantiles).first()[0] or []))
    if not bounds:
        return [lit(True)]
    inner_predicates = [
        (value >= low) & (value < high) for low, high in itertools.pairwise(bounds)
    ]
    return [
        value.isNull() | (value < bounds[0]),
        *inner_predicates,
        value >= bounds[-1],
    ]
