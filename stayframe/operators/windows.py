"""Window computations optimized for wide window frames and skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    hour,
    lag,
    lit,
    max_by,
    minute,
    row_number,
    to_date,
    unix_date,
    when,
)


def with_offset_running_totals(
    df: DataFrame,
    key: str,
    date_col: str,
    measures: Mapping[str, Column],
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add ``<measure>_<offset>`` running totals per key, up to the row's date plus the offset in days.

    Subtracting two of these totals gives a moving sum. Spark aggregates an expanding frame
    incrementally, whereas it recomputes a sliding frame for every row.
    """
    date_window = Window.partitionBy(key).orderBy(unix_date(date_col))
    totals = {}
    for label, days in offsets.items():
        frame = date_window.rangeBetween(Window.unboundedPreceding, days)
        for measure, value in measures.items():
            totals[f"{measure}_{label}"] = coalesce(F.sum(value).over(frame), lit(0))
    return df.withColumns(totals)


def time_slot(time_col: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-long bucket containing a timestamp without time zone."""
    epoch_minute = (
        unix_date(to_date(time_col)).cast("long") * 1440
        + hour(time_col) * 60
        + minute(time_col)
    )
    return floor(epoch_minute / minutes)


def with_lag(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the previous ``value_col`` per key, ordered by ``time_col``.

    Equivalent to ``lag``, for keys too large for one task. Rows are sorted in one-minute buckets,
    and only each bucket's last value is carried forward. Keys and timestamps must not be null.
    """
    bucket_keys = [*keys, "_minute"]
    bucketed = df.withColumn("_minute", time_slot(time_col, 1))
    key_window = Window.partitionBy(*keys).orderBy("_minute")
    previous_bucket_values = (
        bucketed.groupBy(*bucket_keys)
        .agg(max_by(value_col, time_col).alias("_closing"))
        .select(*bucket_keys, lag("_closing").over(key_window).alias("_carried"))
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(time_col)
    previous_value = when(
        row_number().over(bucket_window) == 1, col("_carried")
    ).otherwise(lag(value_col).over(bucket_window))
    return bucketed.join(previous_bucket_values, bucket_keys).select(
        *df.columns, previous_value.alias(output_col)
    )
