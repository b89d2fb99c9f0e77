"""Parsers for the money, flag and list values that the source feeds provide as strings.

Each parser is defined once, as a SQL expression, so that DataFrame code, published views and SQL
functions stay consistent. Malformed input returns null instead of raising an error. Money and
flags may also arrive as native numbers and booleans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    rint,
    signum,
    struct,
    when,
)

from stayframe.functions.money import MONEY

# The code points that have the Unicode White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

_MANTISSA = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_AMOUNT_PATTERN = rf"[+-]?{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?"
# Zeros and underflows that the cast cannot handle: it rejects 0e99 and takes minutes on 1e-99999999.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"[+-]?(?:{_MANTISSA}[eE]-[0-9]{{5,}}|(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]+)"
)
_DOLLARS_AND_CENTS_PATTERN = r"\A *+\$?[0-9]{1,9}+(?:\.[0-9][0-9]?)? *+\z"

# The columns added by :func:`with_money_parts`. Sorting by both is equivalent to sorting by amount.
MONEY_PARTS = ("_billionths", "_huge")


def _padded_regex_literal(pattern: str) -> str:
    """Build a SQL regex literal that captures ``pattern`` if only whitespace surrounds it."""
    return rf"r'^\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+$'"


def money_sql(value: str) -> str:
    """Return the SQL expression for :func:`parse_money`."""
    text = f"replace(replace(CAST({value} AS STRING), '$', ''), ',', '')"
    amount = f"nullif(regexp_extract({text}, {_padded_regex_literal(_AMOUNT_PATTERN)}, 1), '')"
    zero_fallback = f"CASE WHEN {text} RLIKE {_padded_regex_literal(_ZERO_OR_UNDERFLOW_PATTERN)} THEN 0 END"
    return f"coalesce(try_cast({amount} AS {MONEY}), {zero_fallback})"


def flag_sql(value: str) -> str:
    """Return the SQL expression for :func:`parse_flag`. The common ``t`` and ``f`` skip the regex."""
    text = f"CAST({value} AS STRING)"
    return (
        f"CASE WHEN {text} = 't' THEN true WHEN {text} = 'f' THEN false"
        f" WHEN {text} RLIKE {_padded_regex_literal('(?i)t|true|1')} THEN true"
        f" WHEN {text} RLIKE {_padded_regex_literal('(?i)f|false|0')} THEN false END"
    )


def tag_array_sql(value: str) -> str:
    """Return the SQL expression for :func:`parse_tag_array`."""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    items = f"from_json({value}, 'array<string>', {strict_options})"
    trim_chars = "".join(rf"\u{code_point:04x}" for code_point in _WHITE_SPACE)
    return f"filter(transform({items}, item -> btrim(item, '{trim_chars}')), item -> item != '')"


def parse_money(column: str) -> Column:
    """Parse a string such as ``$1,234.50`` as an exact decimal, ignoring every ``$`` and comma."""
    return expr(money_sql(column))


def with_money_parts(df: DataFrame, column: str) -> DataFrame:
    """Add the :func:`parse_money` result as ``MONEY_PARTS``, which sort faster than a wide decimal.

    Amounts below a billion in magnitude are stored as an integer number of billionths. Larger
    amounts stay decimal, with a sentinel billionths value that sorts them above or below the
    rest. Plain dollar amounts, with or without cents, take a fast path that skips decimal parsing.
    """
    text = f"CAST({column} AS STRING)"
    # Fast-path amounts have at most eleven digits, so rounding a double gives the exact cents.
    cents = rint(expr(f"CAST(substring_index({text}, '$', -1) AS double)") * 100).cast(
        "long"
    )
    plain_billionths = when(expr(text).rlike(_DOLLARS_AND_CENTS_PATTERN), cents * 10**7)
    parsed = df.withColumn("_plain", plain_billionths)
    parsed = parsed.withColumn("_amount", when(isnull("_plain"), parse_money(column)))
    amount = col("_amount")
    is_large = F.abs(amount) >= 10**9
    billionths = when(is_large, signum(amount).cast("long") * 10**18).otherwise(
        (amount * 10**9).try_cast("long")
    )
    parts = (coalesce("_plain", billionths), when(is_large, struct(amount)))
    return parsed.withColumns(dict(zip(MONEY_PARTS, parts))).drop("_plain", "_amount")


def money_from_parts() -> Column:
    """Reconstruct the exact decimal amount from the ``MONEY_PARTS`` columns."""
    return expr(
        f"coalesce(_huge._amount, CAST(_billionths * 0.000000001BD AS {MONEY}))"
    )


def preaggregate_money(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Pre-aggregate ``MONEY_PARTS`` into ``column``, preserving the exact sum per ``keys``.

    Billionths are summed as integers in six-digit chunks, which allows nine trillion rows per
    group without overflow. Amounts of a billion or more pass through as unaggregated decimals.
    """
    subtotal = expr(
        "sum(_billionths div 1000000000000) * 1000BD"
        " + sum(_billionths div 1000000 % 1000000) * 0.001BD"
        " + sum(_billionths % 1000000) * 0.000000001BD"
    )
    large_amount = col("_huge._amount")
    subtotals = (
        df.filter(large_amount.isNull())
        .groupBy(*keys)
        .agg(subtotal.cast(MONEY).alias(column))
    )
    return subtotals.union(
        df.filter(large_amount.isNotNull()).select(*keys, large_amount)
    )


def parse_flag(column: str) -> Column:
    """Parse ``t``, ``true``, ``1`` as true and ``f``, ``false``, ``0`` as false, ignoring case."""
    return expr(flag_sql(column))


def parse_tag_array(column: str) -> Column:
    """Parse a JSON array into trimmed, non-blank items, preserving order, case and duplicates.

    Any other input returns null, which means unknown and is distinct from an empty array.
    """
    return expr(tag_array_sql(column))


def register_sql_functions(spark: SparkSession) -> None:
    """Register the three parsers as temporary SQL functions under their Python names."""
    parsers = {
        "parse_money": money_sql,
        "parse_flag": flag_sql,
        "parse_tag_array": tag_array_sql,
    }
    for name, build_sql in parsers.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(raw STRING) RETURN {build_sql('raw')}"
        )
