"""Validity spans: rows effective from ``valid_from`` through ``valid_to``, both inclusive.

Versions are deduplicated upstream to one per key and day, so the row count per key is bounded by
the number of days, regardless of raw event volume.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
)

from stayframe.operators.copies import count_duplicates, expand_duplicates

OPEN_END_DATE = datetime.date(9999, 12, 31)


def span_window(*keys: str) -> WindowSpec:
    """Return a window over each key's spans, ordered by ``valid_from`` with nulls first."""
    return Window.partitionBy(*keys).orderBy(asc_nulls_first("valid_from"))


def close_spans(versions_df: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to``: the day before the key's next version, or ``OPEN_END_DATE`` if none."""
    next_start = lead("valid_from").over(span_window(key))
    return versions_df.withColumn(
        "valid_to", coalesce(date_sub(next_start, 1), lit(OPEN_END_DATE))
    )


def drop_unchanged(
    versions_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Drop versions whose ``value_cols`` match the previous version. Nulls compare equal."""
    state = struct(*value_cols)
    is_unchanged = state.eqNullSafe(lag(state).over(span_window(key)))
    return (
        versions_df.withColumn("_repeats", is_unchanged)
        .filter(~col("_repeats"))
        .drop("_repeats")
    )


def join_point_in_time(
    daily_df: DataFrame, spans_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each row to the span in effect on its date.

    A span with a null ``valid_from`` has no lower bound and also matches rows with a null date.
    """
    has_started = col("valid_from").isNull() | (col("valid_from") <= col(date_col))
    has_not_ended = col(date_col).isNull() | (col(date_col) <= col("valid_to"))
    join_condition = (col(key) == col("_span_key")) & has_started & has_not_ended
    return daily_df.join(
        spans_df.withColumnRenamed(key, "_span_key"), join_condition, "left"
    ).drop("_span_key")


def build_item_periods(
    spans_df: DataFrame, key: str, items_col: str, item_col: str
) -> DataFrame:
    """Explode the item sets of contiguous spans and merge them into continuous periods per item.

    Returns ``key``, ``item_col``, the period's bounds, and the number of ``versions`` it spans.
    """
    exploded_df = spans_df.withColumn(
        "_version", row_number().over(span_window(key))
    ).select(
        key, "_version", "valid_from", "valid_to", explode(items_col).alias(item_col)
    )
    item_row_number = row_number().over(
        Window.partitionBy(key, item_col).orderBy("_version")
    )
    return (
        exploded_df.withColumn("_versions_without", col("_version") - item_row_number)
        .groupBy(key, item_col, "_versions_without")
        .agg(
            min_by("valid_from", "_version").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            count("*").alias("versions"),
        )
        .drop("_versions_without")
    )


def find_span_conflicts(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return spans that have inverted bounds or overlap the immediately preceding span.

    Each row includes ``prev_valid_to``, the end of the preceding span. Duplicate spans are checked
    individually; an optional ``copies`` column gives each row's multiplicity. The window runs
    only over distinct spans, since every copy after the first is preceded by an identical span.
    """
    span_cols = [*keys, "valid_from", "valid_to"]
    if "copies" in spans_df.columns:
        distinct_df = (
            spans_df.groupBy(*span_cols)
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 0")
        )
    else:
        distinct_df = count_duplicates(spans_df.select(*span_cols))

    window = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    first_copy = struct(col("_previous").alias("prev_valid_to"), lit(1).alias("copies"))
    duplicates = struct(
        col("valid_to").alias("prev_valid_to"), expr("copies - 1 AS copies")
    )
    return expand_duplicates(
        distinct_df.withColumn("_previous", lag("valid_to").over(window))
        .select(*span_cols, inline(array(first_copy, duplicates)))
        .filter("valid_from > valid_to OR valid_from <= prev_valid_to")
    )
