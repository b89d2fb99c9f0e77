"""Analytics jobs that each run one query on the feeds or built warehouse in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from stayframe.analytics import amenities, occupancy, pace, pricing, stays
from stayframe.analytics.price_index import matched_price_index
from stayframe.frames import format_result
from stayframe.models.staging import staged_calendar
from stayframe.models.warehouse import Warehouse, open_rentals


def date_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's runs of consecutive booked, open, blocked or unknown nights."""
    return stays.state_runs(open_rentals(spark, data_dir).staged_calendar)


def reservation_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations with their check-in, check-out, length and revenue."""
    return format_result(
        stays.reconstruct_reservations(open_rentals(spark, data_dir).staged_calendar)
    )


def stay_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum stay length with a lockbox and a first aid kit, per check-in date."""
    return stays.stay_options(open_rentals(spark, data_dir).daily_fact)


def longest_stay_by_amenity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest bookable stay per listing and required amenity."""
    rentals = open_rentals(spark, data_dir)
    return stays.longest_stay_by_amenity(
        rentals.staged_calendar, rentals.amenity_timeline
    )


def cheapest_week_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's five cheapest listings for a one-week stay.

    Stays must include a lockbox and a first aid kit.
    """
    return format_result(stays.cheapest_stays(open_rentals(spark, data_dir).daily_fact))


def unbookable_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open nights made unbookable by stay-length limits, per listing and month."""
    return format_result(
        stays.unbookable_nights(open_rentals(spark, data_dir).staged_calendar)
    )


def chained_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest stay with a lockbox and a first aid kit across back-to-back bookings."""
    return stays.chained_stays(open_rentals(spark, data_dir).daily_fact)


def amenity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amenities added or removed per listing and date."""
    return amenities.amenity_changes(open_rentals(spark, data_dir).amenity_timeline)


def amenity_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous validity periods of each listing's amenities from the change log."""
    history = open_rentals(spark, data_dir).amenity_history
    return amenities.amenity_periods(history.filter("valid_from IS NOT NULL"))


def revenue_by_every_amenity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of monthly revenue earned on nights with each amenity."""
    rentals = open_rentals(spark, data_dir)
    nights = rentals.staged_calendar
    timeline = rentals.amenity_timeline
    return format_result(amenities.revenue_by_amenity(nights, timeline))


def amenity_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adoption of each amenity per neighborhood and month."""
    return amenities.amenity_adoption(open_rentals(spark, data_dir).daily_fact)


def frequent_amenity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four amenities offered by at least 10% of listings."""
    return amenities.frequent_amenity_sets(
        open_rentals(spark, data_dir).staged_listings
    )


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar listings for each listing, based on shared amenities."""
    return amenities.similar_listings(open_rentals(spark, data_dir).staged_listings)


def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occupancy and revenue by month, neighborhood and room type, with subtotals."""
    return format_result(
        occupancy.occupancy_rollup(*_load_nights_and_listings(spark, data_dir))
    )


def rolling_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 28-day occupancy and revenue per listing and night."""
    nights = open_rentals(spark, data_dir).staged_calendar
    return format_result(occupancy.rolling_occupancy(nights))


def top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten listings by revenue per neighborhood and month."""
    return format_result(
        occupancy.top_listings(*_load_nights_and_listings(spark, data_dir))
    )


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's listing count, nights, revenue and cumulative market share."""
    return format_result(
        occupancy.host_portfolios(*_load_nights_and_listings(spark, data_dir))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each neighborhood's monthly revenue change into supply, occupancy and rate."""
    return occupancy.revenue_bridge(*_load_nights_and_listings(spark, data_dir))


def approx_distinct_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reservations and booked listings by neighborhood and month, with totals."""
    sketches = Warehouse.scratch(spark).table_at("reporting/reservation_sketches")
    sketches.replace(
        occupancy.build_reservation_sketches(
            *_load_nights_and_listings(spark, data_dir)
        )
    )
    return occupancy.estimate_distinct_reservations(sketches.read())


def price_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the calendar into spans of constant price and stay-length limits."""
    return format_result(
        pricing.price_spans(open_rentals(spark, data_dir).staged_calendar)
    )


def join_matched_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listings as matched, left or entered between the price report's two dates."""
    return format_result(
        pricing.price_cohorts(*_load_nights_and_listings(spark, data_dir))
    )


def monthly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in mean price per neighborhood."""
    return format_result(
        pricing.monthly_price_change(*_load_nights_and_listings(spark, data_dir))
    )


def ac_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price and bookings in the four weeks before and after an air conditioning change."""
    rentals = open_rentals(spark, data_dir)
    return pricing.compare_around_flag_change(
        rentals.staged_calendar, rentals.amenity_timeline
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 nightly prices per neighborhood and month."""
    return pricing.price_quantiles(*_load_nights_and_listings(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly like-for-like price index per neighborhood."""
    return matched_price_index(*_load_nights_and_listings(spark, data_dir))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay date's bookings and revenue as of the end of every load day."""
    rentals = open_rentals(spark, data_dir)
    # Stage the raw extract, since the warehouse's staged calendar may already include the updates.
    baseline = staged_calendar(rentals.calendar)
    return format_result(
        pace.booking_pace(baseline, rentals.feeds.read("calendar_updates"))
    )


def _load_nights_and_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    rentals = open_rentals(spark, data_dir)
    return rentals.staged_calendar, rentals.staged_listings
