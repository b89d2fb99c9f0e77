"""Tests that data quality checks pass on valid data and each check type detects its target defect."""

from stayframe.quality.audits import (
    measure_deduplication_impact,
    find_neighborhood_misspellings,
    price_outliers,
)
from stayframe.quality.reconciliation import get_quarantined_rows
from stayframe.quality.suite import CHECKS, run_checks
from tests.comparing import collect_sorted_rows
from tests.datasets import listing, night, make_example_feeds


def collect_failed_checks(rentals, *relations) -> list[tuple]:
    failed_df = run_checks(rentals, *relations).filter("failures > 0")
    return collect_sorted_rows(
        failed_df, "relation", "kind", "subject", "failures", "status"
    )


def test_suite_has_54_checks_including_three_warnings():
    severities = [check.severity for checks in CHECKS.values() for check in checks]
    assert (len(severities), severities.count("warn")) == (54, 3)


def test_quarantine_keeps_raw_values_and_one_reason_per_row(rentals_of):
    calendar = [
        night(1, "2022-01-01", price="1"),
        *[night(None, "2022-01-01", price="2")] * 2,
        *[night(1, "2022-01-02", price="$4")] * 2,
        *[night(1, "2022-01-02", price="3")] * 2,
        night(1, "2022-01-02", price="4"),
        night(1, "2022-01-03", price="-5"),
        night(1, None, price="6"),
    ]
    assert collect_sorted_rows(
        get_quarantined_rows(rentals_of(calendar=calendar).calendar), "price", "reason"
    ) == [
        ("$4", "repeat"),
        ("-5", "failing"),
        ("2", "no_listing"),
        ("2", "no_listing"),
        ("3", "outranked"),
        ("3", "repeat"),
        ("4", "outranked"),
        ("6", "failing"),
    ]


def test_outliers_differ_from_median_by_more_than_a_factor_of_five(rentals_of):
    prices = ["0.7"] * 5 + ["3.5", "3.500000001", "0.14", "0.139999999", "9" * 29]
    calendar = [
        night(1, f"2022-01-{10 + n}", price=price) for n, price in enumerate(prices)
    ]
    outliers_df = price_outliers(rentals_of(calendar=calendar).staged_calendar)
    assert [date.day for (date,) in collect_sorted_rows(outliers_df, "date")] == [
        16,
        18,
        19,
    ]


def test_deduplication_impact_reports_conflicts_and_revenue_bounds(rentals_of):
    rows_by_date = {
        "2022-01-01": [(1, "100"), (2, "80")],
        "2022-01-02": [(3, "50"), (None, "70")],
        "2022-01-03": [(4, "30"), (4, "30")],
        "2022-01-04": [(None, "10"), (None, "20")],
    }
    calendar = [
        night(1, date, "f", *row) for date, rows in rows_by_date.items() for row in rows
    ]
    (impact,) = measure_deduplication_impact(
        rentals_of(calendar=calendar).calendar
    ).collect()
    assert impact.disputed_nights == 2
    assert impact.double_booked_nights == impact.dropped_bookings == 1
    assert (impact.revenue_low, impact.revenue, impact.revenue_high) == (110, 130, 180)


def test_maps_neighborhood_variants_to_most_common_spelling(rentals_of):
    neighborhoods = [
        "Old Town",
        "Old Town",
        "OLD TOWN",
        "OldTown ",
        "Old Towne",
        None,
        "bay",
        "Bay",
    ]
    listings_df = rentals_of(
        listings=list(map(listing, range(8), neighborhoods))
    ).staged_listings
    assert collect_sorted_rows(
        find_neighborhood_misspellings(listings_df), "neighborhood", "usual_spelling"
    ) == [
        ("OLD TOWN", "Old Town"),
        ("OldTown ", "Old Town"),
        ("bay", "Bay"),
    ]
