"""Evaluate models on held-out rows and estimators on data with known ground truth."""

import json
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from stayframe.frames import create_small_df
from stayframe.learning import jobs
from stayframe.learning.amenity_effect import amenity_revenue_effect
from stayframe.learning.bookings import BookingModel
from stayframe.learning.orphan_match import match_orphans
from stayframe.learning.prices import predict_prices, train_price_model
from stayframe.learning.regression import fit_first_differences
from stayframe.models.rentals import Rentals
from tests.comparing import collect_sorted_rows, run_reference_sql
from tests.datasets import (
    day,
    make_amenity_edit,
    listing,
    make_messy_feeds,
    night,
    write_feeds,
)


def test_saved_price_model_beats_mean_baseline_and_scores_edge_cases(
    spark, sample_dir, tmp_path, rentals_of
):
    pdf = (
        jobs.price_model(spark, sample_dir, str(tmp_path / "model"))
        .toArrow()
        .to_pandas()
    )
    actual = np.log(pdf.listing_price)
    held_out = pdf.split == "test"
    error = np.linalg.norm((np.log(pdf.predicted_price) - actual)[held_out])
    assert error < 0.7 * np.linalg.norm(actual[held_out] - actual[~held_out].mean())

    malformed = listing(
        2, "Atlantis", "{", beds=-4, accommodates=10**15, review_scores_rating=np.nan
    )
    unseen_df = rentals_of(listings=[{"id": 1}, malformed]).staged_listings
    scored_df = predict_prices(PipelineModel.load(str(tmp_path / "model")), unseen_df)
    assert [
        20 < price < 2000
        for (price,) in collect_sorted_rows(scored_df, "predicted_price")
    ] == [True, True]


def test_price_model_learns_rare_feature_in_large_vocabulary(rentals_of):
    rng = random.Random(1)
    amenity_lists = [
        json.dumps([f"extra {n}" for n in rng.sample(range(4500), 5)])
        for _ in range(9000)
    ]
    listings = [
        listing(key, amenities=items) for key, items in enumerate(amenity_lists)
    ]
    listings += [
        listing(-key, amenities='["Helipad"]', price="900") for key in range(1, 5)
    ]
    staged_df = rentals_of(listings=listings).staged_listings
    model = train_price_model(staged_df)
    assert model.stages[0].vocabulary.index("helipad") > 4096
    scored_df = predict_prices(model, staged_df.where("listing_id IN (-1, 1)"))
    (_, premium_price), (_, typical_price) = collect_sorted_rows(
        scored_df, "listing_id", "predicted_price"
    )
    assert premium_price > 350 and typical_price == pytest.approx(100, rel=0.05)


def test_saved_booking_model_ranks_booked_nights_higher(spark, sample_dir, tmp_path):
    pdf = (
        jobs.booking_model(spark, sample_dir, str(tmp_path / "model"))
        .toArrow()
        .to_pandas()
    )
    n_booked = pdf.booked.sum()
    n_unbooked = (~pdf.booked).sum()
    u_statistic = (
        pdf.booking_probability.rank()[pdf.booked].sum() - n_booked * (n_booked + 1) / 2
    )
    assert pdf.date.nunique() == 56
    assert u_statistic / (n_booked * n_unbooked) > 0.72
    assert ((pdf.booking_probability - pdf.booked) ** 2).mean() < pdf.booked.var()

    unseen_df = create_small_df(
        spark, [(-1, day("2023-01-01"))], "listing_id long, date date"
    )
    scored_df = BookingModel.load(spark, str(tmp_path / "model")).score(unseen_df)
    assert 0.2 < scored_df.first().booking_probability < 0.5


def test_occupancy_forecast_beats_mean_baseline(spark, sample_dir):
    pdf = jobs.occupancy_forecast(spark, sample_dir).toArrow().to_pandas()
    nights_pdf = (
        run_reference_sql("placed_nights", sample_dir)
        .to_pandas()
        .dropna(subset="neighborhood")
    )
    mean = nights_pdf[nights_pdf.date < pdf.date.min()].reservation_id.notna().mean()
    assert pdf.date.nunique() == 28
    assert pdf.nights.sum() == (nights_pdf.date >= pdf.date.min()).sum()
    error = (pdf.forecast_occupancy - pdf.occupancy).abs() @ pdf.nights
    assert error < 0.75 * (mean - pdf.occupancy).abs() @ pdf.nights


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.price_model, ["listing_id", "predicted_price"]),
        (jobs.booking_model, ["listing_id", "date", "booking_probability"]),
        (jobs.occupancy_forecast, ["neighborhood", "date", "forecast_occupancy"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, messy_dir, tmp_path, job, columns
):
    feeds = make_messy_feeds()
    for row in feeds["listings"]:
        if row["id"] in (0, 5, 10, 40) and row["price"] in (
            "$100.00",
            "100",
            "$95.50",
            "120",
        ):
            row["price"] = "$9,999"
    for row in feeds["calendar"]:
        if row["date"] and row["date"] >= day("2022-07-01"):
            row |= {"reservation_id": 1, "available": "f"}

    before, after = (
        [row[-1] for row in collect_sorted_rows(job(spark, folder), *columns)]
        for folder in (messy_dir, write_feeds(tmp_path, **feeds))
    )
    assert before
    assert after == pytest.approx(before, rel=1e-6)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.price_model, 100),
        (jobs.booking_model, 0.5),
        (jobs.occupancy_forecast, 0.5),
        (jobs.listing_segments, 0),
    ],
)
def test_models_return_defaults_without_training_data(spark, tmp_path, job, expected):
    listings = [listing(5, amenities="[]", price="7")]
    folder = write_feeds(tmp_path, listings=listings, calendar=[night(5, "2022-01-01")])
    assert [row[-1] for row in collect_sorted_rows(job(spark, folder))] == [
        pytest.approx(expected)
    ]


def test_segments_are_compact_and_report_squared_distance_to_centroid(
    spark, sample_dir
):
    amenity_sets = dict(
        collect_sorted_rows(
            run_reference_sql("baselines", sample_dir), "listing_id", "item_set"
        )
    )
    keys, segments, distances = np.array(
        collect_sorted_rows(jobs.listing_segments(spark, sample_dir))
    ).T
    assert list(keys) == [
        key for key, items in amenity_sets.items() if items is not None
    ]
    amenities = sorted({item for key in keys for item in amenity_sets[key]})
    vectors = np.array(
        [[item in amenity_sets[key] for item in amenities] for key in keys], float
    )
    vectors = vectors[:, vectors.mean(axis=0) >= 0.05]

    assert set(segments) == set(range(6))
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in segments]
    )
    assert distances == pytest.approx(((vectors - centroids) ** 2).sum(axis=1))
    assert distances.sum() < 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_amenity_effect_controls_for_price_level_and_trend(rentals_of):
    """A sauna adds 20 a night and a piano 0, confounded by high base prices and a rising trend."""
    rng = random.Random(3)
    feeds = {"listings": [], "calendar": [], "amenities_changelog": []}
    changes = {0: ("[]", '["Sauna"]'), 1: ('["sauna"]', "[]"), 2: ("[]", '["Piano"]')}
    for key in range(90):
        before, after = changes.get(key % 9, ("[]", "[]"))
        feeds["listings"].append(listing(key, f"District {key % 2}", before))
        feeds["amenities_changelog"].append(make_amenity_edit(key, "2022-02-10", after))
        for offset in range(90):
            has_sauna = "auna" in (before if offset < 40 else after)
            base_price = 300 if before != after else 100
            price = base_price + offset * (key % 2) + 20 * has_sauna + rng.gauss(0, 5)
            date = day("2022-01-01") + timedelta(offset)
            feeds["calendar"].append(night(key, date, "f", 1, f"{price:.2f}"))
    feeds["calendar"] += [
        night(0, None, "f", 1),
        night(500, "2022-01-01", "f", 1, "ask"),
    ]

    rentals = rentals_of(**feeds)
    effects_df = amenity_revenue_effect(
        rentals.staged_calendar, rentals.amenity_timeline
    )
    piano, sauna = sorted(effects_df.collect())
    assert (piano.switches, sauna.switches) == (10, 20)
    assert -3 < piano.effect_low < 0 < piano.effect_high < 3
    assert 17 < sauna.effect_low < 20 < sauna.effect_high < 23


def test_amenity_effect_separates_simultaneous_changes_with_short_history(rentals_of):
    """Half of the nights are booked, so the revenue effect is half of the price markup."""
    markups = {"sauna": 40, "pool": 20, "piano": 0, "left": 9, "right": 9, "rare": 50}
    changes = [
        ([], ["sauna", "pool"]),
        (["pool"], ["piano"]),
        ([], ["pool", "piano"]),
        ([], []),
    ]
    changes = [*changes, ([], ["left", "right"])] * 6 + [([], ["sauna", "rare"])] * 2
    feeds = {"listings": [], "calendar": [], "amenities_changelog": []}
    for key, (before, after) in enumerate(changes):
        feeds["listings"].append(listing(key, amenities=json.dumps(before)))
        feeds["amenities_changelog"].append(
            make_amenity_edit(key, "2022-03-05", json.dumps(after))
        )
        for day_num in range(1, 9):
            markup = sum(markups[name] for name in (before if day_num < 5 else after))
            price = str(100 + 3 * day_num + markup)
            reservation_id = (day_num // 2 + key) % 2 or None
            feeds["calendar"].append(
                night(key, f"2022-03-0{day_num}", "f", reservation_id, price)
            )
    feeds["amenities_changelog"].append(make_amenity_edit(3, "2023-01-01", '["late"]'))

    rentals = rentals_of(**feeds)
    effects_df = amenity_revenue_effect(
        rentals.staged_calendar, rentals.amenity_timeline
    )
    assert collect_sorted_rows(effects_df, "amenity", "status", "effect_per_night") == [
        ("late", "no_comparison", None),
        ("left", "always_changed_with_others", None),
        ("piano", "estimated", pytest.approx(0, abs=1e-6)),
        ("pool", "estimated", pytest.approx(10)),
        ("rare", "too_few_listings", None),
        ("right", "always_changed_with_others", None),
        ("sauna", "estimated", pytest.approx(20)),
    ]


def test_blockwise_fit_matches_full_least_squares(spark):
    rng = np.random.default_rng(2)
    names = np.array(list("abcd"))
    design = rng.integers(-1, 2, (300, 4))
    changes = rng.normal(size=300)
    rows = [
        (key // 3, list(names[signs > 0]), list(names[signs < 0]), change, 1.0)
        for key, (signs, change) in enumerate(zip(design, changes))
    ]
    schema = "key int, gained array<string>, lost array<string>, change double, weight double"
    effects, _ = fit_first_differences(
        create_small_df(spark, rows, schema), "key", list("abcd"), block_size=3
    )
    assert effects == pytest.approx(np.linalg.lstsq(design, changes)[0], abs=1e-5)


def test_joint_fit_detects_collinearity_and_computes_clustered_standard_errors(spark):
    """The first and last of 520 features are perfectly collinear."""
    rng = np.random.default_rng(3)
    names = np.array([f"trait {i}" for i in range(520)])
    design = rng.choice([-1, 0, 1], (1800, 520), p=[0.005, 0.99, 0.005])
    design[:, -1] = design[:, 0]
    changes = rng.normal(size=1800)
    weights = rng.uniform(1, 5, 1800)
    rows = [
        (key // 3, list(names[signs > 0]), list(names[signs < 0]), change, weight)
        for key, (signs, change, weight) in enumerate(zip(design, changes, weights))
    ]
    schema = "key int, gained array<string>, lost array<string>, change double, weight double"
    effects, std_errors = fit_first_differences(
        create_small_df(spark, rows, schema), "key", names.tolist()
    )

    weighted = design[:, :-1] * weights[:, None]
    inverse = np.linalg.inv(weighted.T @ design[:, :-1])
    expected = inverse @ weighted.T @ changes
    residuals = changes - design[:, :-1] @ expected
    cluster_scores = (weighted * residuals[:, None]).reshape(600, 3, -1).sum(axis=1)
    assert np.flatnonzero(np.isnan(effects)).tolist() == [0, 519]
    assert effects[1:-1] == pytest.approx(expected[1:])
    assert std_errors[1:-1] == pytest.approx(
        np.linalg.norm(cluster_scores @ inverse, axis=0)[1:]
    )


def test_match_orphans_recovers_masked_listing_ids(spark, sample_dir):
    rentals = Rentals.from_folder(spark, sample_dir)
    is_masked = col("id") % 4 == 0
    listings_df = rentals.listings.where("id IS NOT NULL").withColumns(
        {"name": col("id").cast("string"), "id": when(~is_masked, col("id"))}
    )
    orphans = match_orphans(
        rentals.staged_calendar, rentals.amenity_history, listings_df
    ).collect()
    matched = [row for row in orphans if row.status == "matched"]
    correct = [row for row in matched if row.listing_name == str(row.listing_id)]
    assert len(correct) >= 0.97 * len(matched)
    assert (
        len(correct) >= 0.85 * sum(row.status != "no_evidence" for row in orphans) > 40
    )


def test_low_confidence_orphans_are_not_matched(spark, tmp_path):
    amenity_lists = {
        name: json.dumps([f"{name} {i}" for i in range(10)]) for name in "abcd"
    }
    candidates = [("a", "North", "100"), ("b", "North", "100"), ("b", "South", "100")]
    candidates += [("c", "North", "900"), ("d", "North", "100")]
    folder = write_feeds(
        tmp_path,
        listings=[
            listing(None, neighborhood, amenity_lists[name], price=price)
            for name, neighborhood, price in candidates
        ],
        listing_updates=[listing(2, "South")],
        calendar=[night(key, "2022-01-01", "f", key) for key in range(1, 7)],
        amenities_changelog=[
            make_amenity_edit(key, "2022-01-01", amenity_lists[x])
            for key, x in enumerate("abcdd", 1)
        ],
    )
    orphans_df = jobs.orphan_record_match(spark, folder)
    assert collect_sorted_rows(
        orphans_df, "listing_id", "status", "neighborhood", "revenue"
    ) == [
        (1, "matched", "North", 100),
        (2, "ambiguous", None, 100),
        (3, "no_candidate", None, 100),
        (4, "ambiguous", None, 100),
        (5, "ambiguous", None, 100),
        (6, "no_evidence", None, 100),
    ]
    assert collect_sorted_rows(
        orphans_df.where("delivered_neighborhood = 'South'"), "listing_id"
    ) == [(2,)]
