"""Tests for analytics with no SQL equivalent, using brute-force references and error bounds."""

import json
import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from stayframe.analytics import jobs, occupancy, pace, stays
from stayframe.analytics.price_index import matched_price_index
from stayframe.quality import jobs as quality_jobs
from tests.comparing import collect_sorted_rows, run_sql, run_reference_sql
from tests.datasets import day, listing, night, night_update


def brute_force_best_booking_chain(limits_by_date: dict) -> tuple | None:
    """Find the longest booking chain by exhaustive search, given each eligible night's stay limits."""
    chains = []
    for check_in in limits_by_date:
        min_bookings = {check_in: 0}
        for start in sorted(limits_by_date):
            min_nights, max_nights = limits_by_date[start]
            length = 0
            while start in min_bookings and start + timedelta(length) in limits_by_date:
                length += 1
                if length >= (min_nights or 0) and (
                    max_nights is None or length <= max_nights
                ):
                    end = start + timedelta(length)
                    min_bookings[end] = min(
                        min_bookings.get(end, math.inf), min_bookings[start] + 1
                    )
        chains.append(
            (
                (max(min_bookings) - check_in).days,
                check_in,
                min_bookings[max(min_bookings)],
            )
        )
    best_chain = min(chains, key=lambda chain: (-chain[0], chain[1]))
    return best_chain if best_chain[0] else None


def test_longest_chain_can_require_short_first_booking(rentals_of):
    limits = [(1, 3), (5, 5), (9, 9), (9, 9), (9, 9), (9, 9)]
    calendar = [
        night(1, f"2022-01-0{n}", limits=pair) for n, pair in enumerate(limits, start=1)
    ]
    fact_df = rentals_of(listings=[listing(1)], calendar=calendar).daily_fact
    assert collect_sorted_rows(stays.chained_stays(fact_df)) == [
        (1, 6, day("2022-01-01"), 2)
    ]


def test_price_index_matches_full_least_squares_fit(spark, sample_dir):
    nights = (
        run_reference_sql("placed_nights", sample_dir)
        .to_pandas()
        .dropna(subset="price")
    )
    nights = nights[nights.price > 0].assign(
        log_price=lambda x: np.log(x.price.astype(float))
    )
    mean_log_prices = nights.groupby(
        ["neighborhood", "listing_id", "month"]
    ).log_price.mean()
    expected = {}
    for neighborhood, rows in mean_log_prices.reset_index().groupby("neighborhood"):
        months = sorted(set(rows.month))
        dummies = [rows.month == month for month in months]
        dummies += [
            rows.listing_id == listing_id for listing_id in set(rows.listing_id)
        ]
        effects = np.linalg.lstsq(np.array(dummies, float).T, rows.log_price)[0][
            : len(months)
        ]
        for month, effect in zip(months, effects, strict=True):
            expected[neighborhood, month] = 100 * math.exp(effect - effects[0])

    actual = {
        row[:2]: row[3]
        for row in collect_sorted_rows(jobs.price_index(spark, sample_dir))
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_price_index_is_unaffected_by_new_listings_and_null_for_unlinked_months(
    rentals_of,
):
    prices = [
        (1, 1, "10"),
        (1, 2, "11"),
        (2, 2, "1000"),
        (2, 3, "2000"),
        (3, 4, "5"),
        (1, 3, "0"),
    ]
    rentals = rentals_of(
        listings=[listing(1), listing(2), listing(3), listing(4, "South")],
        calendar=[
            night(listing_id, f"2022-0{month}-15", price=price)
            for listing_id, month, price in prices
        ]
        + [night(4, "2022-05-01"), night(4, None), night(5, "2022-01-01")],
    )
    index_df = matched_price_index(rentals.staged_calendar, rentals.staged_listings)
    assert [row[2:] for row in collect_sorted_rows(index_df)] == [
        (1, 100),
        (2, pytest.approx(110)),
        (1, pytest.approx(220)),
        (1, None),
        (1, 100),
    ]


@pytest.mark.parametrize("feeds", ["sample_dir", "messy_dir"])
def test_similar_listings_have_no_false_positives_and_high_recall(
    spark, request, feeds
):
    data_dir = request.getfixturevalue(feeds)
    baselines = collect_sorted_rows(
        run_reference_sql("baselines", data_dir), "listing_id", "item_set"
    )
    item_sets = {listing_id: set(items) for listing_id, items in baselines if items}
    actual = defaultdict(list)
    for listing_id, rank, other_id, similarity in collect_sorted_rows(
        jobs.similar_listings(spark, data_dir)
    ):
        actual[listing_id].append((-similarity, other_id))
        assert rank == len(actual[listing_id]) <= 5

    num_expected = num_hits = 0
    for listing_id, query_items in item_sets.items():
        ranked = sorted(
            (-len(query_items & items) / len(query_items | items), x)
            for x, items in item_sets.items()
        )
        similar = [pair for pair in ranked if pair[0] <= -0.7 and pair[1] != listing_id]
        assert actual[listing_id] == [
            pair for pair in similar if pair in actual[listing_id]
        ]
        num_expected += len(similar[:5])
        num_hits += len(set(similar[:5]) & set(actual[listing_id]))
    assert num_hits >= 0.95 * num_expected > 0


def test_price_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    prices = defaultdict(list)
    nights = run_reference_sql("placed_nights", sample_dir)
    for row in nights.select(["neighborhood", "month", "price"]).to_pylist():
        if row["price"] is not None:
            prices[row["neighborhood"], row["month"]].append(float(row["price"]))

    actual = collect_sorted_rows(jobs.approx_price_quantiles(spark, sample_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(x) for key, x in prices.items()
    }
    for neighborhood, month, count, *estimates in actual:
        values = np.array(prices[neighborhood, month])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_approx_distinct_reservations_are_within_tolerance_at_every_grouping_level(
    spark, sample_dir
):
    groups = defaultdict(list)
    for row in run_reference_sql("placed_nights", sample_dir).to_pylist():
        if row["reservation_id"] is not None:
            neighborhood = row["neighborhood"]
            month = row["month"]
            group_keys = [
                ("cell", neighborhood, month),
                ("neighborhood", neighborhood, None),
                ("month", None, month),
            ]
            for group_key in [*group_keys, ("all", None, None)]:
                groups[group_key].append((row["reservation_id"], row["listing_id"]))

    actual = collect_sorted_rows(jobs.approx_distinct_reservations(spark, sample_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(x) for key, x in groups.items()
    }
    for row in actual:
        exact_counts = tuple(
            len(set(ids)) for ids in zip(*groups[row[:3]], strict=True)
        )
        assert row[4:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_source_profile_covers_every_column(spark, messy_dir):
    actual = collect_sorted_rows(quality_jobs.approx_source_profile(spark, messy_dir))
    assert len(actual) == 30
    for source, column, row_count, null_count, distinct_count in actual:
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        (exact_counts,) = collect_sorted_rows(
            run_sql(f"SELECT {count_exprs} FROM {source}", messy_dir)
        )
        assert (
            row_count,
            null_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        ) == exact_counts


def test_detects_heavy_hitter_listings_in_each_feed(spark, sample_dir):
    actual = collect_sorted_rows(quality_jobs.approx_heavy_listings(spark, sample_dir))
    for feed in (
        "calendar",
        "amenities_changelog",
        "calendar_updates",
        "amenity_updates",
    ):
        query = f"""
            SELECT '{feed}', listing_id, count(*) AS held, (sum(count(*)) OVER ())::BIGINT AS total
            FROM {feed} WHERE listing_id IS NOT NULL GROUP BY listing_id QUALIFY held * 200 >= total
        """
        assert [row for row in actual if row[0] == feed] == collect_sorted_rows(
            run_sql(query, sample_dir)
        )


def test_revenue_bridge_handles_entries_exits_and_unbooked_months(rentals_of):
    prices = {
        ("Steady", 1): [100, None],
        ("Steady", 2): [120, 120, 120, None],
        ("Leaves", 1): [70],
        ("Enters", 2): [50],
        ("Wakes", 1): [None],
        ("Wakes", 2): [40, None],
    }
    neighborhoods = sorted({name for name, _ in prices})
    calendar = [
        night(
            neighborhoods.index(name),
            f"2022-0{month}-0{day_of_month}",
            "f",
            price,
            str(price),
        )
        for (name, month), nightly_prices in prices.items()
        for day_of_month, price in enumerate(nightly_prices, 1)
    ]
    rentals = rentals_of(
        listings=list(map(listing, range(4), neighborhoods)), calendar=calendar
    )
    bridge_df = occupancy.revenue_bridge(
        rentals.staged_calendar, rentals.staged_listings
    )
    assert collect_sorted_rows(bridge_df.drop("month")) == [
        ("Enters", 0, 50, 0, 0, 50),
        ("Leaves", 70, -70, 0, 0, 0),
        ("Steady", 100, 100, 100, 60, 360),
        ("Wakes", 0, 0, 40, 0, 40),
    ]


def test_booking_pace_tracks_incremental_updates(rentals_of):
    updates = [
        night_update("2022-07-12T08:00", 1, "2022-08-01", reservation=None),
        night_update("2022-07-12T09:00", 1, "2022-08-01", reservation=8, price=90),
        night_update("2022-07-13", None, "2022-08-01"),
        night_update("2022-07-15", 1, "2022-08-01", reservation=None),
        night_update("2022-07-15", 2, "2022-08-02", reservation=9, price=30),
    ]
    rentals = rentals_of(
        calendar=[night(1, "2022-08-01", "f", 7)], calendar_updates=updates
    )
    pace_df = pace.booking_pace(
        rentals.staged_calendar, rentals.feeds.read("calendar_updates")
    )
    assert [
        (load_date.day, date.day, *metrics)
        for load_date, date, *metrics in collect_sorted_rows(pace_df)
    ] == [
        (12, 1, 1, 1, 90, -10, 0, 0),
        (13, 1, 1, 1, 90, 0, 0, 0),
        (15, 1, 1, 0, 0, -90, 0, 1),
        (15, 2, 1, 1, 30, 30, 1, 0),
    ]
