"""Audits for data issues that pass the checks, or only raise warnings, but distort the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    min_by,
    regexp_replace,
    row_number,
    struct,
    to_date,
    unix_date,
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
from stayframe.functions.parsing import parse_tag_array
from stayframe.functions.tags import has_tag, normalize_tags
from stayframe.models.amenities import FLAGGED_AMENITIES, with_timeline
from stayframe.models.core import get_listing_neighborhoods
from stayframe.models.rentals import Rentals
from stayframe.models.staging import parse_calendar, staged_calendar
from stayframe.operators.checks import find_orphan_keys
from stayframe.operators.copies import count_duplicates
from stayframe.operators.graph import connected_components
from stayframe.operators.joins import join_null_safe, join_skewed_aggregate
from stayframe.operators.ranking import deduplicate_by_key
from stayframe.operators.spans import close_spans
from stayframe.workspace import materialize


def stage_orphans_only(rentals: Rentals) -> None:
    """Filter the raw calendar to orphan listings if it has not been staged yet."""
    if rentals.is_derived("staged_calendar"):
        orphans = find_orphan_keys(
            rentals.calendar, rentals.staged_listings, "listing_id"
        )
        rentals.use(
            "calendar",
            rentals.calendar.join(materialize(orphans), "listing_id", "semi"),
        )


def find_orphan_listings(
    nights: DataFrame, events: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return activity and revenue for listings with nights or amenity changes but no record."""
    known_ids = listings.select("listing_id")
    activity = nights.groupBy("listing_id").agg(
        count_nights(),
        count_booked_nights(),
        count_distinct("reservation_id").alias("reservations"),
        revenue(),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    event_counts = events.groupBy("listing_id").agg(count("*").alias("change_events"))
    return (
        activity.join(known_ids, "listing_id", "left_anti")
        .join(
            event_counts.join(known_ids, "listing_id", "left_anti"),
            "listing_id",
            "full",
        )
        .fillna(
            0, ["nights", "booked_nights", "reservations", "revenue", "change_events"]
        )
    )


def find_reused_reservations(nights: DataFrame) -> DataFrame:
    """Find reservation ids shared by listings, a sign of copied calendars and double-counted revenue."""
    booked = nights.filter(is_booked())
    reservation_stats = booked.groupBy("reservation_id").agg(
        count_distinct("listing_id").alias("listing_count"),
        F.min("listing_id").alias("first_listing_id"),
        count_nights(),
        revenue(),
    )
    # Two distinct counts in one aggregate would make Spark triple the rows.
    date_counts = booked.groupBy("reservation_id").agg(
        count_distinct("date").alias("distinct_dates")
    )
    shared_reservations = reservation_stats.filter("listing_count > 1").join(
        date_counts, "reservation_id"
    )
    return shared_reservations.select(
        "reservation_id",
        "listing_count",
        "first_listing_id",
        "nights",
        "distinct_dates",
        "revenue",
    )


def group_copied_listings(nights: DataFrame, listing_ids: DataFrame) -> DataFrame:
    """Group the given listings into connected components linked by shared reservation ids.

    Each listing gets an edge only to the reservation's lowest listing id, which yields the same
    components as linking all pairs.
    """
    reservation_listings = materialize(
        nights.filter(is_booked()).select("reservation_id", "listing_id").distinct()
    )
    shared_reservations = (
        reservation_listings.groupBy("reservation_id")
        .agg(F.min("listing_id").alias("target"), count("*").alias("listing_count"))
        .filter("listing_count > 1")
    )
    edges = join_skewed_aggregate(
        reservation_listings, shared_reservations, ["reservation_id"]
    ).withColumnRenamed("listing_id", "source")
    components = connected_components(edges)
    return listing_ids.join(
        components, col("listing_id") == col("node"), "left"
    ).select(
        "listing_id",
        coalesce("component", "listing_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def stay_rule_violations(nights: DataFrame) -> DataFrame:
    """Find reservations that violate the minimum or maximum stay set for their check-in date.

    ``maybe_incomplete`` flags a calendar gap within or adjacent to the reservation,
    in which case its actual length may differ.
    """
    date_window = Window.partitionBy("listing_id").orderBy("date")
    neighbor_date_diff = datediff(
        lead("date").over(date_window), lag("date").over(date_window)
    )
    flagged_nights = nights.filter(has_date()).withColumns(
        {
            "next_to_hole": ~neighbor_date_diff.eqNullSafe(2),
            "stretch": unix_date("date") - row_number().over(date_window),
        }
    )
    reservations = (
        flagged_nights.filter(is_booked())
        .groupBy("listing_id", "reservation_id")
        .agg(
            F.min("date").alias("check_in"),
            count_nights(),
            min_by("minimum_nights", "date").alias("minimum_nights"),
            min_by("maximum_nights", "date").alias("maximum_nights"),
            (bool_or("next_to_hole") | (F.min("stretch") < F.max("stretch"))).alias(
                "has_hole"
            ),
        )
    )
    too_short = col("nights") < col("minimum_nights")
    too_long = col("nights") > col("maximum_nights")
    return (
        reservations.filter(too_short | too_long)
        .withColumn("kind", when(too_short, "too_short").otherwise("too_long"))
        .withColumn("maybe_incomplete", col("has_hole"))
        .drop("has_hole")
    )


def find_tied_amenity_versions(events: DataFrame) -> DataFrame:
    """Find days whose latest change events share a timestamp but have different amenity sets.

    All unparseable lists count as one additional variant. ``ac_differs`` flags the ties that
    determine which ``has_ac`` group subsequent nights fall into in the revenue report.
    """
    event_counts = count_duplicates(events.filter("change_ts IS NOT NULL"))
    variants = event_counts.groupBy(
        "listing_id",
        "change_ts",
        normalize_tags(parse_tag_array("amenities")).alias("tags"),
    ).agg(F.sum("copies").alias("copies"))
    ac_status = coalesce(
        has_tag("tags", FLAGGED_AMENITIES["has_ac"]).cast("int"), lit(-1)
    )
    timestamp_stats = variants.groupBy("listing_id", "change_ts").agg(
        F.sum("copies").alias("tied_events"),
        count("*").alias("variants"),
        (F.min(ac_status) < F.max(ac_status)).alias("ac_differs"),
    )
    stats_with_day = timestamp_stats.withColumn("day", to_date("change_ts"))
    latest_per_day = deduplicate_by_key(
        stats_with_day, ["listing_id", "day"], [desc("change_ts")]
    )
    return latest_per_day.filter("variants > 1").drop("day")


def summarize_amenity_provenance(nights: DataFrame, timeline: DataFrame) -> DataFrame:
    """Aggregate nights and revenue by month and amenity list origin."""
    return (
        with_timeline(nights.filter(has_date()), timeline)
        .groupBy(month(), coalesce("origin", lit("unknown")).alias("origin"))
        .agg(
            count_nights(),
            count_distinct("listing_id").alias("listing_count"),
            count_booked_nights(),
            revenue(),
        )
    )


def find_calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Find missing date ranges between each listing's first and last night."""
    listing_dates = calendar.select(*NIGHT_KEY).dropna().distinct()
    previous_date = lag("date").over(Window.partitionBy("listing_id").orderBy("date"))
    gaps = listing_dates.withColumn("previous", previous_date).select(
        "listing_id",
        date_add("previous", 1).alias("gap_from"),
        date_sub("date", 1).alias("gap_to"),
        (datediff("date", "previous") - 1).cast("long").alias("missing_nights"),
    )
    return gaps.filter("missing_nights > 0")


def price_outliers(nights: DataFrame, factor: int = 5) -> DataFrame:
    """Find nights priced more than ``factor`` times above or below their listing's median."""
    # Doubles compare much faster than wide decimals, so use decimals only for ties and borderline cases.
    price = col("price")
    approx_price = col("rough")
    relaxed_factor = 0.999 * factor
    listing_window = Window.partitionBy("listing_id")
    price_window = listing_window.orderBy(approx_price, price)
    full_frame = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Zero at the middle row of an odd count; -1 and 1 at the middle two of an even count.
    median_offset = (
        2 * row_number().over(price_window) - count("*").over(full_frame) - 1
    )
    # The median lies between a listing's min and max, so most listings can be pruned before sorting.
    candidates = (
        nights.filter(has_date() & (price > 0))
        .withColumn("rough", price.cast("double"))
        .withColumn(
            "is_spread",
            F.max(approx_price).over(listing_window)
            > relaxed_factor * F.min(approx_price).over(listing_window),
        )
        .filter("is_spread")
        .withColumn("from_middle", median_offset)
    )

    middle_price = when(F.abs("from_middle") <= 1, price)
    # Twice the median is exact, whereas the median itself may need a tenth decimal place.
    twice_median = money.add_money(col("lower"), col("upper"))
    too_high = money.multiply_money(price, 2) > money.multiply_money(
        twice_median, factor
    )
    too_low = money.multiply_money(price, 2 * factor) < twice_median
    median = (
        coalesce(twice_median.cast("double"), expr("double(lower) + double(upper)")) / 2
    )
    ratio = money.safe_ratio(price, median)
    # Fall back to the ratio only when the decimal arithmetic overflows on very large prices.
    is_outlier = coalesce(too_high | too_low, ~ratio.between(1 / factor, factor))
    median_bounds = {
        "lower": F.min(middle_price).over(listing_window),
        "upper": F.max(middle_price).over(listing_window),
    }
    lower, upper = (col(name).cast("double") for name in median_bounds)
    is_possible_outlier = (approx_price > relaxed_factor * lower) | (
        relaxed_factor * approx_price < upper
    )
    outliers = candidates.withColumns(median_bounds).filter(
        is_possible_outlier & is_outlier
    )
    return outliers.select(
        *NIGHT_KEY, price, median.alias("median_price"), ratio.alias("ratio")
    )


def measure_deduplication_impact(calendar: DataFrame) -> DataFrame:
    """Measure how much monthly revenue depends on keeping the highest-priced duplicate.

    ``revenue_low`` and ``revenue_high`` bound the revenue under any other deduplication rule.
    ``disputed_nights`` counts nights with conflicting revenue, ``double_booked_nights`` those with
    different reservations, and ``dropped_bookings`` those where an unbooked row displaced a booking.
    """
    nightly_revenue = zeroifnull(booked_price())
    nightly_bounds = (
        parse_calendar(calendar.filter("listing_id IS NOT NULL"))
        .groupBy(*NIGHT_KEY)
        .agg(
            F.min(nightly_revenue).alias("low"),
            F.max(nightly_revenue).alias("high"),
            (F.min("reservation_id") < F.max("reservation_id")).alias("double_booked"),
        )
    )
    monthly_bounds = nightly_bounds.groupBy(month()).agg(
        count_if(col("low") < col("high")).alias("disputed_nights"),
        count_if("double_booked").alias("double_booked_nights"),
        count("double_booked").alias("ever_booked"),
        F.sum("low").alias("revenue_low"),
        F.sum("high").alias("revenue_high"),
    )
    staged_totals = (
        staged_calendar(calendar).groupBy(month()).agg(count_booked_nights(), revenue())
    )
    return join_null_safe(monthly_bounds, staged_totals, ["month"], "inner").select(
        "month",
        "disputed_nights",
        "double_booked_nights",
        (col("ever_booked") - col("booked_nights")).alias("dropped_bookings"),
        "revenue_low",
        "revenue",
        "revenue_high",
    )


def find_neighborhood_misspellings(listings: DataFrame) -> DataFrame:
    """Find neighborhood names that differ from a more common one only in case or whitespace.

    Reports group by exact name, so each variant appears as a separate small neighborhood.
    """
    normalized_name = F.lower(regexp_replace("neighborhood", r"\p{IsWhite_Space}", ""))
    spelling_counts = (
        get_listing_neighborhoods(listings)
        .groupBy("neighborhood")
        .agg(count("*").alias("listing_count"))
    )
    frequency_window = Window.partitionBy(normalized_name).orderBy(
        desc("listing_count"), "neighborhood"
    )
    return spelling_counts.withColumns(
        {
            "usual_spelling": first("neighborhood").over(frequency_window),
            "usual_listing_count": first("listing_count").over(frequency_window),
        }
    ).filter("neighborhood != usual_spelling")


def build_event_spans(events: DataFrame) -> DataFrame:
    """Build validity spans for all change events, not just the last one of each day.

    All but a day's last event yield a span ending the day before it starts. These are counted in
    ``copies`` rather than sorted, so a listing with many events cannot skew a window partition.
    """
    daily_counts = count_duplicates(
        events.select("listing_id", to_date("change_ts").alias("valid_from")).dropna()
    )
    latest_span = struct("valid_to", lit(1).alias("copies"))
    superseded_span = struct(
        date_sub("valid_from", 1).alias("valid_to"), (col("copies") - 1).alias("copies")
    )
    spans = close_spans(daily_counts, "listing_id")
    return spans.select(
        "listing_id", "valid_from", inline(array(latest_span, superseded_span))
    )


def build_reservation_spans(calendar: DataFrame) -> DataFrame:
    """Return the span from first to last night for each listing and reservation."""
    booked = calendar.select("listing_id", "reservation_id", "date").dropna()
    bounds = (F.min("date").alias("valid_from"), F.max("date").alias("valid_to"))
    return (
        booked.groupBy("listing_id", "reservation_id")
        .agg(*bounds)
        .drop("reservation_id")
    )
