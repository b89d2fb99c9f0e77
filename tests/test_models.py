"""Test the ten data models against a hand-computed example."""

from stayframe.frames import format_result
from stayframe.models import reports
from stayframe.operators.spans import OPEN_END_DATE
from tests.comparing import collect_sorted_rows
from tests.datasets import day, make_amenity_edit, listing, night


def test_deduplication_keeps_full_row_with_highest_numeric_price(worked):
    nights = collect_sorted_rows(worked.staged_calendar)
    assert len(nights) == 19
    assert nights[0] == (1, day("2022-06-29"), False, 100, 1000, 1, 30)


def test_latest_edit_per_day_starts_span_even_if_malformed(worked):
    spans = collect_sorted_rows(
        worked.amenity_history, "listing_id", "valid_from", "valid_to", "amenities"
    )
    assert spans == [
        (2, day("2022-06-30"), day("2022-06-30"), ["LOCKBOX", "first aid kit"]),
        (
            2,
            day("2022-07-01"),
            day("2022-07-02"),
            ["Lockbox", "First aid kit", "Air conditioning"],
        ),
        (2, day("2022-07-03"), OPEN_END_DATE, None),
        (9, day("2022-07-01"), OPEN_END_DATE, ["Air conditioning"]),
    ]


def test_flags_reflect_point_in_time_amenities(worked):
    fact_rows = collect_sorted_rows(
        worked.daily_fact, "listing_id", "date", "has_ac", "has_lockbox"
    )
    flags = {
        (key, str(date)[5:]): (ac, lockbox) for key, date, ac, lockbox in fact_rows
    }
    assert len(fact_rows) == 19
    assert flags[2, "06-29"] == (
        False,
        False,
    ), "the baseline holds before the first edit"
    assert flags[2, "06-30"] == (False, True), "an evening edit holds for its whole day"
    assert flags[2, "07-02"] == (True, True), "a span includes its last day"
    assert flags[2, "07-03"] == (
        False,
        False,
    ), "an unreadable edit falls back to the baseline"
    assert (
        flags[3, "06-29"] == flags[9, "06-29"] == (None, None)
    ), "unknown is not false"
    assert flags[4, "06-29"] == (False, False), "empty is not unknown"
    assert flags[5, "06-29"] == (False, True), "part of an item is no match"
    assert flags[9, "07-03"] == (
        True,
        False,
    ), "a listing without a record still has its edits"


def test_null_date_gets_baseline_amenities_but_null_flags(rentals_of):
    rentals = rentals_of(
        listings=[listing(1, amenities='["Wifi"]')],
        calendar=[night(1, None)],
        amenities_changelog=[
            make_amenity_edit(1, None, '["Sauna"]'),
            make_amenity_edit(1, "2022-01-01", '["Pool"]'),
        ],
    )
    assert collect_sorted_rows(rentals.daily_amenities) == [(1, None, ["Wifi"])]
    assert collect_sorted_rows(
        rentals.daily_fact, "neighborhood", "amenities", "has_ac"
    ) == [("North", None, None)]


def test_revenue_excludes_blocked_nights_and_unknown_amenities(worked):
    assert collect_sorted_rows(format_result(worked.monthly_revenue_by_amenity)) == [
        (day("2022-06-01"), False, 80, 1080, 7.4),
        (day("2022-06-01"), True, 1000, 1080, 92.6),
        (day("2022-07-01"), False, 170, 470, 36.2),
        (day("2022-07-01"), True, 300, 470, 63.8),
    ]


def test_price_change_counts_listings_present_on_both_dates(worked):
    dates = day("2022-06-29"), day("2022-07-03")
    assert collect_sorted_rows(
        format_result(reports.neighborhood_price_change(worked.daily_fact, *dates))
    ) == [
        ("East", 1, 0, 60, 60, None),
        ("North", 2, 540, 600, 60, 11.1),
        ("South", 1, 50, 40, -10, -20.0),
    ]


def test_longest_stay_applies_only_first_night_limits(worked):
    assert collect_sorted_rows(worked.longest_stay) == [(1, 3), (2, 2)]
    assert collect_sorted_rows(reports.longest_stay(worked.daily_fact, ["has_ac"])) == [
        (1, 3),
        (2, 1),
    ]
