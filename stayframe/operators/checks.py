"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    shiftright,
    unix_date,
    when,
)

from stayframe.operators.bitmaps import bit_mask
from stayframe.operators.copies import count_duplicates
from stayframe.operators.joins import build_key_filter
from stayframe.workspace import materialize


def count_nulls(df: DataFrame, columns: Sequence[str], group_by: Column) -> DataFrame:
    """Count nulls per column and ``group_by`` value, as ``column_name`` and ``failing_rows``."""
    null_columns = array(*[when(col(name).isNull(), lit(name)) for name in columns])
    incomplete_df = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    nulls_df = incomplete_df.select(
        explode(array_compact(null_columns)).alias("column_name"), group_by
    )
    return nulls_df.groupBy(*nulls_df.columns).agg(count("*").alias("failing_rows"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Nulls compare equal.

    If the last key column is a date, dates are first aggregated into 64-day bitmaps. Only key
    prefixes with more rows than set bits then need an exact count per key.
    """
    df, (*prefix_keys, last_key) = df.select(*keys), keys
    if prefix_keys and df.dtypes[-1][1] == "date":
        epoch_day = unix_date(last_key)
        duplicate_count = count("*") - coalesce(
            bit_count(bit_or(bit_mask(epoch_day))), lit(1)
        )
        counts_df = df.groupBy(*prefix_keys, shiftright(epoch_day, 6)).agg(
            duplicate_count.alias("_surplus")
        )
        candidates_df = materialize(
            counts_df.filter("_surplus > 0").select(*prefix_keys)
        )
        df = build_key_filter(candidates_df, prefix_keys, exact=False)(df)
    return count_duplicates(df).filter("copies > 1")


def count_duplicate_variants(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Like :func:`find_duplicate_keys`, adding each key's distinct row count as ``variants``.

    ``extra_aggs`` are additional aggregates over those distinct rows.
    """
    count_aggs = (F.sum("copies").alias("copies"), count("*").alias("variants"))
    return (
        count_duplicates(df)
        .groupBy(*keys)
        .agg(*count_aggs, *extra_aggs)
        .filter("copies > 1")
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return non-null values not in ``accepted_values``, with their ``failing_rows`` count."""
    invalid_df = df.filter(~col(column).isin(*accepted_values))
    return invalid_df.groupBy(column).agg(count("*").alias("failing_rows"))


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return non-null foreign keys missing from ``parent_df``, with their ``failing_rows`` count.

    Child rows are aggregated first, so a hot key cannot skew the join.
    """
    non_null_df = child_df.filter(col(key).isNotNull())
    counts_df = non_null_df.groupBy(key).agg(count("*").alias("failing_rows"))
    return counts_df.join(parent_df.select(key), key, "left_anti")


def find_rule_violations(df: DataFrame, rule: str) -> DataFrame:
    """Return rows for which the SQL predicate ``rule`` is false. A null result passes."""
    return df.filter(~expr(rule))
