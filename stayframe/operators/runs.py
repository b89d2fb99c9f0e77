"""Runs of consecutive days (gaps and islands). Input must have at most one row per key and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    getbit,
    lag,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftright,
    try_add,
    unix_date,
    when,
)

from stayframe.operators.bitmaps import bit_mask


def collapse_runs(
    df: DataFrame,
    key: str,
    date_col: str,
    value_cols: Sequence[str] = (),
    few_values: bool = False,
) -> DataFrame:
    """Collapse each key's consecutive days with equal ``value_cols`` into one row per maximal run.

    Returns ``key``, the run's ``first_day`` and ``last_day``, and its ``value_cols``. Nulls compare
    equal. Requires one shuffle and one sort. If dates are non-null and each key has few distinct
    values, set ``few_values`` to sort 64-day bitmaps instead of rows, which is faster.
    """
    if few_values:
        return _collapse_runs_with_bitmaps(df, key, date_col, value_cols)
    date_window = Window.partitionBy(key).orderBy(date_col)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_day = lag(date_col).over(date_window)
    continues_run = datediff(date_col, prev_day).eqNullSafe(1)
    for value_col in value_cols:
        continues_run &= col(value_col).eqNullSafe(lag(value_col).over(date_window))

    run_starts_df = df.select(
        key,
        date_col,
        *value_cols,
        continues_run.alias("_continues"),
        prev_day.alias("_day_before"),
        F.max(date_col).over(full_window).alias("_final_day"),
    ).filter(~col("_continues"))
    last_day = coalesce(lead("_day_before").over(date_window), "_final_day")
    return run_starts_df.select(
        key, col(date_col).alias("first_day"), last_day.alias("last_day"), *value_cols
    )


def with_run_end(df: DataFrame, key: str, start_col: str, end_col: str) -> DataFrame:
    """Add ``run_end``: the last day of the contiguous run that contains each row.

    Rows must be non-overlapping date ranges; pass the same column twice for single days.
    Sorting in descending order makes this a running minimum, linear in the length of the run.
    """
    desc_window = Window.partitionBy(key).orderBy(desc(start_col))
    is_adjacent_to_next = datediff(
        lag(start_col).over(desc_window), end_col
    ).eqNullSafe(1)
    run_ends_df = df.withColumn("run_end", when(~is_adjacent_to_next, col(end_col)))
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return run_ends_df.withColumn("run_end", F.min("run_end").over(running_window))


def _collapse_runs_with_bitmaps(
    df: DataFrame, key: str, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    epoch_day = unix_date(date_col)
    word_index = col("_word")
    bits = col("_bits")
    bit_index = col("_place")
    grouped = df.repartition(key).groupBy(
        key, *value_cols, shiftright(epoch_day, 6).alias("_word")
    )
    words_df = grouped.agg(bit_or(bit_mask(epoch_day)).alias("_bits"))

    # A run that crosses a word boundary ends in the first later word that is not all ones.
    desc_window = Window.partitionBy(key, *value_cols).orderBy(word_index.desc())
    later_words_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    has_next = lag(word_index).over(desc_window).eqNullSafe(word_index + 1)
    carry_bit = (
        lead(when(bits < 0, word_index))
        .over(desc_window)
        .eqNullSafe(word_index - 1)
        .cast("long")
    )
    start_bits = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1).bitwiseOR(carry_bit)))
    words_df = words_df.withColumns({"_next": has_next, "_starts": start_bits})
    first_gap = when(
        (bits != -1) | ~col("_next"), word_index * 64 + _count_trailing_ones(bits)
    )
    words_df = words_df.withColumn(
        "_later_stop", F.min(first_gap).over(later_words_window)
    )

    exploded_df = words_df.select(
        "*", explode(sequence(lit(0), lit(63))).alias("_place")
    )
    end_offset = bit_index + _count_trailing_ones(
        call_function("shiftrightunsigned", bits, bit_index)
    )
    reaches_next_word = (end_offset == 64) & col("_next")
    end_exclusive = when(reaches_next_word, col("_later_stop")).otherwise(
        word_index * 64 + end_offset
    )
    return exploded_df.filter(getbit("_starts", bit_index) == 1).select(
        key,
        date_from_unix_date(word_index * 64 + bit_index).alias("first_day"),
        date_from_unix_date(end_exclusive - 1).alias("last_day"),
        *value_cols,
    )


def _count_trailing_ones(bits: Column) -> Column:
    """Count the trailing one bits. Adding 1 overflows only if there are exactly 63."""
    trailing_mask = bits.bitwiseAND(bitwise_not(try_add(bits, lit(1))))
    return coalesce(bit_count(trailing_mask), lit(63))
