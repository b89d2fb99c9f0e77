"""Join helpers for nullable or skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_set,
    xxhash64,
)

from stayframe.operators.bitmaps import apply_bloom_filter
from stayframe.workspace import materialize

# This many fixed-width keys produce a broadcast table of about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Key columns with up to about this many distinct values are pushed down as an IN list.
MAX_LISTED_VALUES = 200


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. The key columns appear once, as in ``USING``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(aliases), join_conditions, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def matching(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key occurs in ``other_df``, using a null-safe semi-join."""
    return join_null_safe(df, other_df.select(*keys).distinct(), keys, "left_semi")


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its own aggregate on ``keys``, which may be heavily skewed.

    Spark cannot split a skewed partition while the other side is an aggregate that shares its
    shuffle. Materializing the aggregate lets Spark broadcast it if small, or split hot keys if not.
    """
    return df.join(materialize(aggregate_df), list(keys), how)


def fits_broadcast(count: int | None) -> bool:
    """Return whether the key count is known and within the broadcast limit."""
    return count is not None and count <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys_df: DataFrame, count: int | None) -> DataFrame:
    """Hint a broadcast join if ``count`` is within the limit, otherwise a sort-merge join.

    Keys compress so well that Spark's file-size estimate would broadcast many millions of them.
    """
    return keys_df.hint("broadcast" if fits_broadcast(count) else "merge")


def build_key_filter(
    keys_df: DataFrame, keys: Sequence[str], exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable :func:`matching` filter to look up a batch's keys in a much larger table.

    Each key column's range, or its values if there are few, is pushed down to the scan to skip
    files and row groups. A semi-join then selects the exact keys. If there are too many to
    broadcast, only rows that pass :func:`apply_bloom_filter` are shuffled. The result is the same
    either way, unless ``exact`` is false: then the Bloom filter is the last step, and false
    positives may remain.
    """
    keys_df = keys_df.select(*keys)
    agg_funcs = (F.min, F.max, F.count, approx_count_distinct)
    # Integers and dates round-trip through strings, so a long IN list is cheap to send as SQL.
    key_types = {
        key: dtype
        for key, dtype in keys_df.dtypes
        if dtype in ("int", "bigint", "date")
    }
    stats_exprs = [
        array(*[agg_func(key).cast("string") for agg_func in agg_funcs])
        for key in key_types
    ]
    distinct_expr = approx_count_distinct(xxhash64(*keys))
    row_count, approx_key_count, *column_stats = keys_df.agg(
        F.count("*"), distinct_expr, *stats_exprs
    ).first()

    predicates = ["true" if row_count else "false"]
    for (key, dtype), (low, high, non_null_count, distinct_count) in zip(
        key_types.items(), column_stats
    ):
        to_literal = f"CAST('{{}}' AS {dtype})".format
        if not int(non_null_count):
            predicate = "false"
        elif int(distinct_count) <= MAX_LISTED_VALUES:
            distinct_values = keys_df.agg(collect_set(col(key).cast("string"))).first()[
                0
            ]
            predicate = (
                f"`{key}` IN ({', '.join(map(to_literal, sorted(distinct_values)))})"
            )
        else:
            predicate = (
                f"`{key}` >= {to_literal(low)} AND `{key}` <= {to_literal(high)}"
            )
        predicates.append(
            predicate
            if int(non_null_count) == row_count
            else f"({predicate} OR `{key}` IS NULL)"
        )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        df = df.filter(" AND ".join(predicates))
        if not fits_broadcast(approx_key_count):
            df = apply_bloom_filter(df, keys_df, approx_key_count)
            if not exact:
                return df
        return join_null_safe(
            df,
            broadcast_if_small(keys_df.distinct(), approx_key_count),
            keys,
            "left_semi",
        )

    return filter_by_keys
