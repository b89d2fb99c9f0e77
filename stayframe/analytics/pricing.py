"""Pricing analytics. Price changes are always measured within the same listing."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    dayofmonth,
    lag,
    lead,
    lit,
    percentile_approx,
    when,
)

from stayframe.functions import money
from stayframe.functions.nights import is_booked, has_date, month, count_nights
from stayframe.models.core import daily_fact, get_listing_neighborhoods
from stayframe.models.reports import (
    PAST_DATE,
    RECENT_DATE,
    mean_price_change,
    prices_on_dates,
)
from stayframe.operators.runs import collapse_runs
from stayframe.operators.spans import span_window
from stayframe.operators.windows import with_offset_running_totals


def price_spans(nights: DataFrame) -> DataFrame:
    """Collapse the calendar into spans of constant price and limits, with the previous price."""
    tracked_cols = ["price", "minimum_nights", "maximum_nights"]
    runs = collapse_runs(nights.filter(has_date()), "listing_id", "date", tracked_cols)
    spans = runs.withColumnsRenamed({"first_day": "valid_from", "last_day": "valid_to"})
    return spans.withColumn(
        "previous_price", lag("price").over(span_window("listing_id"))
    )


def price_cohorts(
    nights: DataFrame,
    listings: DataFrame,
    past_date: datetime.date = PAST_DATE,
    recent_date: datetime.date = RECENT_DATE,
) -> DataFrame:
    """Classify price report listings as ``matched`` (on both dates), ``left`` or ``entered``."""
    cohort = (
        when(~col("in_recent"), "left")
        .when(~col("in_past"), "entered")
        .otherwise("matched")
    )
    prices = prices_on_dates(nights, ["listing_id"], past_date, recent_date)
    return prices.join(get_listing_neighborhoods(listings), "listing_id").select(
        "listing_id",
        "neighborhood",
        cohort.alias("cohort"),
        "price_past",
        "price_recent",
        money.difference(col("price_recent"), col("price_past")).alias("price_change"),
    )


def monthly_price_change(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each neighborhood's mean price change between the first days of consecutive months."""
    listing_window = Window.partitionBy("listing_id").orderBy("date")
    pairs = nights.filter(dayofmonth("date") == 1).select(
        "listing_id",
        col("date").alias("past_date"),
        col("price").alias("price_past"),
        lead("date").over(listing_window).alias("recent_date"),
        lead("price").over(listing_window).alias("price_recent"),
    )
    matched = pairs.filter(col("recent_date") == add_months("past_date", 1))
    with_neighborhood = matched.join(get_listing_neighborhoods(listings), "listing_id")
    return mean_price_change(with_neighborhood, ["past_date", "neighborhood"])


def compare_around_flag_change(
    nights: DataFrame, timeline: DataFrame, flag_col: str = "has_ac", days: int = 28
) -> DataFrame:
    """Compare nights, bookings and mean price in the ``days`` before and after each flag change."""
    changed_listings = (
        timeline.groupBy("listing_id")
        .agg((F.min(flag_col) != F.max(flag_col)).alias("switches"))
        .filter("switches")
        .select("listing_id")
    )
    fact = daily_fact(
        nights.filter(has_date()).join(changed_listings, "listing_id"), timeline
    )

    measures = {
        "nights": lit(1),
        "booked": is_booked().cast("long"),
        "priced": col("price").isNotNull().cast("long"),
        "prices": col("price"),
    }
    offsets = {"start": -days - 1, "eve": -1, "end": days - 1}
    listing_window = Window.partitionBy("listing_id").orderBy("date")
    is_consecutive = datediff("date", lag("date").over(listing_window)) == 1
    flag_changes = (
        with_offset_running_totals(fact, "listing_id", "date", measures, offsets)
        .withColumn(
            "switched",
            is_consecutive & (lag(flag_col).over(listing_window) != col(flag_col)),
        )
        .filter("switched")
    )

    def count_between(measure: str, start: str, end: str) -> Column:
        return col(f"{measure}_{end}") - col(f"{measure}_{start}")

    def mean_price_between(start: str, end: str) -> Column:
        price_sum = money.difference(col(f"prices_{end}"), col(f"prices_{start}"))
        return money.safe_ratio(price_sum, count_between("priced", start, end))

    periods = {"before": ("start", "eve"), "after": ("eve", "end")}
    return flag_changes.select(
        "listing_id",
        col("date").alias("switch_date"),
        flag_col,
        *[
            count_between("nights", *bounds).alias(f"nights_{period}")
            for period, bounds in periods.items()
        ],
        *[
            count_between("booked", *bounds).alias(f"booked_{period}")
            for period, bounds in periods.items()
        ],
        *[
            mean_price_between(*bounds).alias(f"avg_price_{period}")
            for period, bounds in periods.items()
        ],
    )


def price_quantiles(
    nights: DataFrame, listings: DataFrame, rank_error: float = 0.004
) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per neighborhood and month."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(
        "price", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        nights.filter(has_date() & col("price").isNotNull())
        .join(get_listing_neighborhoods(listings), "listing_id", "left")
        .select("neighborhood", month(), col("price").cast("double"))
        .groupBy("neighborhood", "month")
        .agg(
            count_nights(),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
