"""Business definitions shared by all reports on calendar nights, as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, trunc, when

from stayframe.functions import money

NIGHT_KEY = ("listing_id", "date")


def has_date() -> Column:
    """Return whether ``date`` is non-null."""
    return col("date").isNotNull()


def is_booked() -> Column:
    """Return whether the night has a reservation. Blocked nights without one earn no revenue."""
    return col("reservation_id").isNotNull()


def booked_price() -> Column:
    """Return the night's price if it is booked, otherwise null."""
    return when(is_booked(), col("price"))


def month() -> Column:
    """Truncate ``date`` to the first day of the month."""
    return trunc("date", "month").alias("month")


def count_nights() -> Column:
    """Count the nights in a group."""
    return count("*").alias("nights")


def count_booked_nights() -> Column:
    """Count the booked nights in a group."""
    return count("reservation_id").alias("booked_nights")


def revenue() -> Column:
    """Sum the prices of the booked nights in a group, returning 0 if there are none."""
    return money.sum_money(booked_price()).alias("revenue")
