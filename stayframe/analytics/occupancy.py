"""Occupancy and revenue by listing, host and market.

Nights are pre-aggregated per listing before joining to the listing records to keep joins small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stayframe.functions import money
from stayframe.functions.nights import (
    NIGHT_KEY,
    count_booked_nights,
    booked_price,
    is_booked,
    has_date,
    month,
    count_nights,
    revenue,
)
from stayframe.models.core import get_listing_neighborhoods
from stayframe.operators.ranking import top_n_per_group, with_global_rank
from stayframe.operators.sketches import HLL_PRECISION
from stayframe.operators.windows import with_offset_running_totals
from stayframe.workspace import materialize

_ACTIVITY_METRICS = ("nights", "booked_nights", "revenue")


def occupancy_rollup(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate occupancy and revenue by month, neighborhood and room type.

    Subtotal rows are identified by ``level``.
    """
    is_blocked = ~is_booked() & ~col("is_available")
    listing_months = (
        nights.filter(has_date())
        .groupBy("listing_id", month())
        .agg(
            count_nights(),
            count_booked_nights(),
            count_if(is_blocked).alias("blocked_nights"),
            count(booked_price()).alias("priced_nights"),
            revenue(),
        )
        .join(
            listings.select("listing_id", "neighborhood", "room_type"),
            "listing_id",
            "left",
        )
    )
    grouping_sets = {
        "room_type": ["month", "neighborhood", "room_type"],
        "neighborhood": ["month", "neighborhood"],
        "month": ["month"],
        "all": [],
    }
    return _aggregate_grouping_sets(
        listing_months,
        grouping_sets,
        *[
            F.sum(name).alias(name)
            for name in ("nights", "booked_nights", "blocked_nights")
        ],
        money.safe_ratio(F.sum("booked_nights"), F.sum("nights")).alias("occupancy"),
        F.sum("revenue").alias("revenue"),
        money.safe_ratio(F.sum("revenue"), F.sum("priced_nights")).alias(
            "avg_booked_price"
        ),
    )


def rolling_occupancy(nights: DataFrame, days: int = 28) -> DataFrame:
    """Return occupancy and revenue per listing and night over the trailing ``days``, inclusive."""
    measures = {
        "nights": lit(1),
        "booked": is_booked().cast("long"),
        "earned": booked_price(),
    }
    running_totals = with_offset_running_totals(
        nights.filter(has_date()),
        "listing_id",
        "date",
        measures,
        {"now": 0, "before": -days},
    )
    night_count = col("nights_now") - col("nights_before")
    booked_count = col("booked_now") - col("booked_before")
    return running_totals.select(
        *NIGHT_KEY,
        night_count.alias("nights"),
        booked_count.alias("booked_nights"),
        (booked_count / night_count).alias("occupancy"),
        money.difference(col("earned_now"), col("earned_before")).alias("revenue"),
    )


def top_listings(nights: DataFrame, listings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top listings by revenue per neighborhood and month, with their revenue share."""
    market_keys = ["neighborhood", "month"]
    listing_revenue = materialize(
        nights.filter(has_date() & booked_price().isNotNull())
        .groupBy("listing_id", month())
        .agg(count_booked_nights(), revenue())
        .join(get_listing_neighborhoods(listings), "listing_id")
    )
    totals = listing_revenue.groupBy(*market_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    top_n = top_n_per_group(
        listing_revenue, market_keys, [desc("revenue"), asc("listing_id")], limit
    )
    share = money.safe_ratio(col("revenue"), col("market_revenue"))
    return top_n.join(totals, market_keys).select(
        *market_keys,
        "place",
        "listing_id",
        "booked_nights",
        "revenue",
        share.alias("revenue_share"),
    )


def host_portfolios(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate listings and revenue per host.

    ``cumulative_share`` is the combined market share of all hosts with equal or higher revenue.
    """
    by_listing = nights.filter(has_date()).groupBy("listing_id")
    hosts = (
        listings.filter("host_id IS NOT NULL")
        .join(
            by_listing.agg(count_nights(), count_booked_nights(), revenue()),
            "listing_id",
            "left",
        )
        .groupBy("host_id")
        .agg(
            count("*").alias("listing_count"),
            count_distinct("neighborhood").alias("neighborhood_count"),
            *[money.sum_money(col(name)).alias(name) for name in _ACTIVITY_METRICS],
        )
    )
    return with_global_rank(hosts, "revenue").select(
        *hosts.columns,
        col("rank").alias("revenue_rank"),
        money.safe_ratio(col("running_total"), col("grand_total")).alias(
            "cumulative_share"
        ),
    )


def revenue_bridge(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Decompose each neighborhood's month-over-month revenue change.

    Revenue is nights * occupancy * revenue per booked night. Substituting each factor's new value
    in turn gives supply, occupancy and rate effects that sum to the change. Every month after the
    first is fully attributed: the entire change goes to supply if a neighborhood enters or leaves
    the data, and to occupancy if it had no bookings in the previous month.
    """
    monthly = (
        nights.filter(has_date())
        .groupBy("listing_id", month())
        .agg(count_nights(), count_booked_nights(), revenue())
        .join(get_listing_neighborhoods(listings), "listing_id")
        .groupBy("neighborhood", "month")
        .agg(*[F.sum(name).cast("double").alias(name) for name in _ACTIVITY_METRICS])
    )
    monthly = materialize(monthly)
    next_month = add_months("month", 1).alias("month")
    previous = monthly.select(
        "neighborhood", next_month, struct(*_ACTIVITY_METRICS).alias("before")
    )
    first_month, last_month = (
        monthly.agg(agg_fn("month")).scalar() for agg_fn in (F.min, F.max)
    )
    month_pairs = monthly.join(previous, ["neighborhood", "month"], "full").fillna(
        0, list(_ACTIVITY_METRICS)
    )

    previous_revenue = zeroifnull("before.revenue")
    current_revenue = col("revenue")
    with_new_supply = coalesce(
        previous_revenue * col("nights") / col("before.nights"), current_revenue
    )
    at_previous_rate = try_divide(
        previous_revenue * col("booked_nights"), col("before.booked_nights")
    )
    with_new_occupancy = coalesce(at_previous_rate, current_revenue)
    return month_pairs.filter(
        (col("month") > first_month) & (col("month") <= last_month)
    ).select(
        "neighborhood",
        "month",
        previous_revenue.alias("revenue_before"),
        (with_new_supply - previous_revenue).alias("supply_effect"),
        (with_new_occupancy - with_new_supply).alias("occupancy_effect"),
        (current_revenue - with_new_occupancy).alias("rate_effect"),
        "revenue",
    )


def build_reservation_sketches(nights: DataFrame, listings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of reservations and booked listings per neighborhood and month.

    Each sketch takes a few kilobytes.
    """
    return (
        nights.filter(has_date() & is_booked())
        .join(get_listing_neighborhoods(listings), "listing_id", "left")
        .groupBy("neighborhood", month())
        .agg(
            count_booked_nights(),
            hll_sketch_agg("reservation_id", HLL_PRECISION).alias("reservations"),
            hll_sketch_agg("listing_id", HLL_PRECISION).alias("booked_listings"),
        )
    )


def estimate_distinct_reservations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reservations and booked listings at every level by merging sketches."""
    grouping_sets = {
        "cell": ["neighborhood", "month"],
        "neighborhood": ["neighborhood"],
        "month": ["month"],
        "all": [],
    }
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("reservations", "booked_listings")
    ]
    return _aggregate_grouping_sets(
        sketches,
        grouping_sets,
        F.sum("booked_nights").alias("booked_nights"),
        *estimates,
    )


def _aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate over named grouping sets, with the finest grain listed first.

    The ``level`` column distinguishes subtotal rows from rows with null grouping keys.
    """
    columns = next(iter(grouping_sets.values()))
    level_labels = []
    for name, level_cols in grouping_sets.items():
        bitmask = "".join("0" if column in level_cols else "1" for column in columns)
        level_labels.append(when(grouping_id() == int(bitmask, 2), name))
    grouped = df.groupingSets(list(grouping_sets.values()), *columns)
    totals = grouped.agg(coalesce(*level_labels).alias("level"), *measures)
    return totals.select("level", *totals.drop("level").columns)
