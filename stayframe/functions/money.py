"""Decimal arithmetic for monetary amounts.

Amounts use the maximum decimal precision of 38, so Spark reduces the scale of a sum or product to
make it fit. These helpers first cast their operands to a lower precision, which preserves all nine
decimal places for amounts below 10^24, and fall back to the reduced-scale result beyond that.
Results of 10^29 or more overflow to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    try_avg,
    try_divide,
    try_multiply,
    when,
)

MONEY = "decimal(38,9)"


def _narrow_precision(amount: Column) -> Column:
    return amount.try_cast("decimal(33,9)")


def _coalesce_precision(exact: Column, fallback: Column) -> Column:
    return coalesce(exact.cast(MONEY), fallback.try_cast(MONEY))


def difference(left: Column, right: Column) -> Column:
    """Return ``left - right``."""
    return _coalesce_precision(
        _narrow_precision(left) - _narrow_precision(right), left - right
    )


def add_money(left: Column, right: Column) -> Column:
    """Return ``left + right``."""
    return _coalesce_precision(
        _narrow_precision(left) + _narrow_precision(right), left + right
    )


def multiply_money(amount: Column, factor: int) -> Column:
    """Return ``amount * factor`` for an integer factor of up to four digits."""
    multiplier = lit(factor).cast("decimal(4,0)")
    return _coalesce_precision(
        _narrow_precision(amount) * multiplier, try_multiply(amount, multiplier)
    )


def sum_money(amount: Column) -> Column:
    """Sum the amounts in a group, returning 0 if all are null."""
    return coalesce(F.sum(amount), lit(0))


def mean(amount: Column) -> Column:
    """Average the non-null amounts in a group, rounded to nine decimal places."""
    return _coalesce_precision(
        F.round(try_avg(amount), 9), try_divide(F.sum(amount), count(amount))
    )


def safe_ratio(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0."""
    return try_divide(part.cast("double"), whole.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` to one decimal place, or null if ``whole`` is 0.

    Ties round away from zero. Decimal division already rounds, so double rounding would turn
    21.24996 into 21.3. Integer division instead truncates the percentage to a multiple of 0.05,
    which never crosses a rounding boundary.
    """
    ratio = safe_ratio(part, whole)
    scaled_percent = call_function("div", multiply_money(part, 2000), whole).cast(
        "decimal(19,0)"
    )
    exact = when(F.abs(ratio) < 1e15, F.round(scaled_percent / 20, 1).cast("double"))
    return coalesce(exact, F.round(ratio * 100, 1))
