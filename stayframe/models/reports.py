"""The three business reports. All read the daily fact table, so they share its definitions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    least,
    lit,
    when,
)

from stayframe.functions import money
from stayframe.functions.nights import is_booked, month
from stayframe.functions.parsing import MONEY_PARTS, preaggregate_money
from stayframe.operators.runs import with_run_end

PAST_DATE = datetime.date(2021, 7, 12)
RECENT_DATE = datetime.date(2022, 7, 11)

# Amenity flags that the stay reports require by default.
REQUIRED_AMENITY_FLAGS = ("has_lockbox", "has_first_aid_kit")


def monthly_revenue_by_amenity(fact: DataFrame, flag: str = "has_ac") -> DataFrame:
    """Aggregate booked revenue by month and amenity flag."""
    revenue_df = filter_revenue_nights(fact, flag).withColumn("month", month())
    if set(MONEY_PARTS) <= set(fact.columns):
        revenue_df = preaggregate_money(revenue_df, ["month", flag], "price")
    grouped = revenue_df.groupBy("month", flag)
    return with_monthly_share(grouped.agg(F.sum("price").alias("total_revenue")))


def filter_revenue_nights(fact: DataFrame, flag: str) -> DataFrame:
    """Return booked nights with a non-null flag. Nulls are excluded, not treated as false."""
    return fact.filter(is_booked() & col(flag).isNotNull())


def with_monthly_share(revenue: DataFrame) -> DataFrame:
    """Add the monthly sum of ``total_revenue`` and each row's percentage of it."""
    month_total = F.sum("total_revenue").over(Window.partitionBy("month"))
    share = money.percent(col("total_revenue"), col("monthly_total_revenue"))
    totals = revenue.withColumn("monthly_total_revenue", month_total)
    return totals.withColumn("pct_of_monthly_revenue", share)


def neighborhood_price_change(
    fact: DataFrame,
    past_date: datetime.date = PAST_DATE,
    recent_date: datetime.date = RECENT_DATE,
) -> DataFrame:
    """Compute the change in mean price per neighborhood, for listings present on both dates."""
    neighborhood_nights = fact.filter("neighborhood IS NOT NULL")
    price_pairs = prices_on_dates(
        neighborhood_nights, ["listing_id", "neighborhood"], past_date, recent_date
    )
    return mean_price_change(
        price_pairs.filter("in_past AND in_recent"), ["neighborhood"]
    )


def prices_on_dates(
    nights: DataFrame,
    key_cols: Sequence[str],
    past_date: datetime.date,
    recent_date: datetime.date,
) -> DataFrame:
    """Return a presence flag and price per key for each of the two dates, in a single scan."""
    is_past_date = col("date") == past_date
    is_recent_date = col("date") == recent_date
    return (
        nights.filter(is_past_date | is_recent_date)
        .groupBy(*key_cols)
        .agg(
            bool_or(is_past_date).alias("in_past"),
            bool_or(is_recent_date).alias("in_recent"),
            F.max(when(is_past_date, col("price"))).alias("price_past"),
            F.max(when(is_recent_date, col("price"))).alias("price_recent"),
        )
    )


def mean_price_change(price_pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare the means of ``price_past`` and ``price_recent`` within each group.

    The percentage is the change of the means, not the mean of the changes.
    """
    means = price_pairs.groupBy(*group_cols).agg(
        count("*").alias("total_listings"),
        money.mean(col("price_past")).alias("avg_price_past"),
        money.mean(col("price_recent")).alias("avg_price_recent"),
    )
    increase = money.difference(col("avg_price_recent"), col("avg_price_past"))
    pct_change = money.percent(col("avg_price_increase"), col("avg_price_past"))
    increases = means.withColumn("avg_price_increase", increase)
    return increases.withColumn("avg_pct_price_change", pct_change)


def longest_stay(
    fact: DataFrame, required_flags: Sequence[str] = REQUIRED_AMENITY_FLAGS
) -> DataFrame:
    """Return each listing's longest bookable stay with all ``required_flags`` true every night."""
    bookable_stays = compute_possible_stays(
        filter_eligible_nights(fact, required_flags)
    ).filter("bookable")
    max_stay_length = F.max("possible_stay_length").alias("longest_possible_stay")
    return bookable_stays.groupBy("listing_id").agg(max_stay_length)


def filter_eligible_nights(fact: DataFrame, required_flags: Sequence[str]) -> DataFrame:
    """Return available nights with a non-null date on which all ``required_flags`` are true."""
    return fact.filter(
        " AND ".join(["date IS NOT NULL", "is_available", *required_flags])
    )


def compute_possible_stays(nights: DataFrame) -> DataFrame:
    """Compute the longest possible stay for a check-in on each night.

    ``remaining_nights`` counts consecutive nights up to the next gap in the input. Only the
    check-in night's limits apply: its maximum caps ``possible_stay_length``, and its minimum
    (1 if null) determines whether the stay is ``bookable``.
    """
    remaining_nights = (datediff("run_end", "date") + 1).cast("long")
    stays = with_run_end(nights, "listing_id", "date", "date").withColumns(
        {
            "remaining_nights": remaining_nights,
            "possible_stay_length": least(remaining_nights, "maximum_nights"),
            "minimum_nights": coalesce("minimum_nights", lit(1)),
        }
    )
    return stays.withColumn(
        "bookable", col("possible_stay_length") >= col("minimum_nights")
    )
