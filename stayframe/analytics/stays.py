"""Analytics for booked stays and stays that are still bookable.

Inputs have one row per listing and night, so a window partitioned by listing is bounded by the
length of the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from stayframe.analytics.amenities import amenity_periods
from stayframe.functions import money
from stayframe.functions.nights import is_booked, has_date, month, count_nights, revenue
from stayframe.models.reports import (
    REQUIRED_AMENITY_FLAGS,
    compute_possible_stays,
    filter_eligible_nights,
)
from stayframe.operators.ranking import deduplicate_by_key, top_n_per_group
from stayframe.operators.runs import collapse_runs, with_run_end


def state_runs(nights: DataFrame) -> DataFrame:
    """Collapse each listing's calendar into runs of booked, open, blocked or unknown nights."""
    state = (
        when(is_booked(), "booked")
        .when(col("is_available"), "open")
        .when(~col("is_available"), "blocked")
        .otherwise("unknown")
    )
    states = nights.filter(has_date()).withColumn("state", state)
    return collapse_runs(
        states, "listing_id", "date", ["state"], few_values=True
    ).select(
        "listing_id",
        col("first_day").alias("first_night"),
        col("last_day").alias("last_night"),
        "state",
        (datediff("last_day", "first_day") + 1).cast("long").alias("nights"),
    )


def reconstruct_reservations(nights: DataFrame) -> DataFrame:
    """Aggregate booked nights into reservations. ``unbroken`` flags those with no date gaps."""
    stays = (
        nights.filter(has_date() & is_booked())
        .groupBy("listing_id", "reservation_id")
        .agg(
            F.min("date").alias("check_in"),
            date_add(F.max("date"), 1).alias("check_out"),
            count_nights(),
            count_if(col("price").isNull()).alias("unpriced_nights"),
            revenue(),
        )
    )
    return stays.withColumn(
        "unbroken", col("nights") == datediff("check_out", "check_in")
    )


def stay_options(
    fact: DataFrame, required_flags: Sequence[str] = REQUIRED_AMENITY_FLAGS
) -> DataFrame:
    """Return the maximum stay length starting from each eligible night."""
    return compute_possible_stays(filter_eligible_nights(fact, required_flags)).select(
        "listing_id",
        col("date").alias("start_date"),
        "remaining_nights",
        "possible_stay_length",
        "minimum_nights",
        "bookable",
    )


def longest_stay_by_amenity(nights: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the longest bookable stay per listing and amenity, with the amenity on every night.

    To avoid exploding nights by amenity, open nights are collapsed into spans of constant
    stay-length limits and joined to amenity validity periods. The best check-in date within each
    overlap is its first night.
    """
    limit_cols = ["minimum_nights", "maximum_nights"]
    spans = collapse_runs(
        filter_eligible_nights(nights, ()), "listing_id", "date", limit_cols
    )
    check_in = greatest("first_day", "valid_from")
    stay_length = least(
        datediff(least("run_end", "valid_to"), check_in) + 1, "maximum_nights"
    )
    return (
        with_run_end(spans, "listing_id", "first_day", "last_day")
        .join(amenity_periods(timeline), "listing_id")
        .filter(check_in <= least("last_day", "valid_to"))
        .filter(stay_length >= coalesce("minimum_nights", lit(1)))
        .groupBy("listing_id", "amenity")
        .agg(F.max(stay_length).alias("longest_possible_stay"))
    )


def cheapest_stays(
    fact: DataFrame,
    stay_length: int = 7,
    limit: int = 5,
    required_flags: Sequence[str] = REQUIRED_AMENITY_FLAGS,
) -> DataFrame:
    """Return each neighborhood's ``limit`` cheapest listings for ``stay_length`` nights."""
    listing_window = Window.partitionBy("listing_id").orderBy("date")
    nights = filter_eligible_nights(fact, required_flags).filter(
        "price > 0 AND neighborhood IS NOT NULL"
    )
    stays = (
        nights.withColumns(
            {
                "last_night": lead("date", stay_length - 1).over(listing_window),
                "total_price": F.sum("price").over(
                    listing_window.rowsBetween(0, stay_length - 1)
                ),
            }
        )
        .filter(datediff("last_night", "date") == stay_length - 1)
        .filter(coalesce("minimum_nights", lit(stay_length)) <= stay_length)
        .filter(coalesce("maximum_nights", lit(stay_length)) >= stay_length)
    )
    cheapest = deduplicate_by_key(
        stays, ["listing_id"], [asc("total_price"), asc("date")]
    )
    order_by = [asc("total_price"), asc("listing_id")]
    return top_n_per_group(cheapest, ["neighborhood"], order_by, limit).select(
        "neighborhood",
        "place",
        "listing_id",
        col("date").alias("check_in"),
        "total_price",
    )


def unbookable_nights(nights: DataFrame) -> DataFrame:
    """Summarize open nights not covered by any bookable stay, per listing and month."""
    running_window = Window.partitionBy("listing_id").orderBy("date")
    check_out = when(col("bookable"), unix_date("date") + col("possible_stay_length"))
    is_covered = F.max(check_out).over(running_window) > unix_date("date")
    return (
        compute_possible_stays(filter_eligible_nights(nights, ()))
        .withColumn("stranded", ~is_covered.eqNullSafe(True))
        .groupBy("listing_id", month())
        .agg(
            count("*").alias("open_nights"),
            count_if("stranded").alias("unbookable_nights"),
            money.sum_money(when(col("stranded"), col("price"))).alias(
                "unbookable_value"
            ),
        )
    )


def chained_stays(
    fact: DataFrame, required_flags: Sequence[str] = REQUIRED_AMENITY_FLAGS
) -> DataFrame:
    """Return each listing's longest stay, allowing back-to-back bookings.

    Ties are broken by earliest check-in, then fewest bookings. Greedily taking the longest booking
    can end on a date whose minimum stay is too high to continue, so each run of eligible nights is
    solved backwards with dynamic programming. Runs shorter than the listing's longest single
    booking cannot be optimal and are pruned.
    """
    start = struct(
        col("remaining_nights").alias("remaining"),
        greatest("minimum_nights", lit(1)).alias("shortest"),
        col("possible_stay_length").alias("longest"),
    )
    longest_booking = F.max(when(col("bookable"), col("possible_stay_length")))
    runs = (
        compute_possible_stays(filter_eligible_nights(fact, required_flags))
        .groupBy("listing_id", "run_end")
        .agg(
            sort_array(collect_list(start)).alias("starts"),
            longest_booking.alias("single"),
        )
        .withColumn("to_beat", F.max("single").over(Window.partitionBy("listing_id")))
        .filter(size("starts") >= col("to_beat"))
    )
    base_case = array(_chain_cost(lit(0), lit(0)))
    best_chains = aggregate("starts", base_case, _extend_best_chains)
    chains = (
        runs.select(
            "listing_id", "run_end", posexplode(best_chains).alias("remaining", "chain")
        )
        .filter("chain.bookings > 0")
        .select(
            "listing_id",
            (col("remaining") - col("chain.unused")).alias("chained_nights"),
            date_sub("run_end", col("remaining") - 1).alias("check_in"),
            "chain.bookings",
        )
    )
    return deduplicate_by_key(
        chains, ["listing_id"], [desc("chained_nights"), asc("check_in")]
    )


def _chain_cost(unused_nights: Column, booking_count: Column) -> Column:
    """Build the cost struct to minimize: unused nights at the end of the run, then bookings."""
    return struct(
        unused_nights.cast("long").alias("unused"),
        booking_count.cast("long").alias("bookings"),
    )


def _extend_best_chains(best: Column, start: Column) -> Column:
    """Append the entry for ``start``. ``best[n]`` is the lowest cost with n nights remaining."""
    candidate_count = start.longest - start.shortest + 1
    best_suffix = array_min(
        F.slice(best, start.remaining - start.longest + 1, candidate_count)
    )
    # Bind ``best_suffix`` through a single-element array so it is evaluated once for both fields.
    booked_cost = transform(
        array(best_suffix),
        lambda suffix: _chain_cost(suffix.unused, suffix.bookings + 1),
    )
    unbookable_cost = array(_chain_cost(start.remaining, lit(0)))
    return concat(
        best,
        when(start.longest >= start.shortest, booked_cost).otherwise(unbookable_cost),
    )
