"""The data quality checks for each source and relation."""

from pyspark.sql import DataFrame

from stayframe.frames import union_with_label
from stayframe.models.rentals import Rentals
from stayframe.quality.rules import (
    accepted_values,
    expression,
    evaluate_checks,
    no_overlap,
    not_null,
    relationships,
    unique,
)

# Accepted values for a listing's room type.
ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")

PRICE_RULE = "price >= 0"

# Activity without a listing record is kept on purpose, so it only warns. It is an error in the
# stay report, which would otherwise point renters to a listing that cannot be looked up.
CHECKS = {
    "listings": [
        *not_null("host_id", "neighborhood"),
        unique("id", where="id IS NOT NULL"),
    ],
    "calendar": not_null("date"),
    "amenities_changelog": not_null("listing_id", "change_at", "amenities"),
    "staged_listings": [
        *not_null("listing_id", "host_id", "neighborhood", "room_type"),
        unique("listing_id"),
        accepted_values("room_type", ROOM_TYPES),
    ],
    "staged_calendar": [
        *not_null("listing_id", "date", "is_available", "price"),
        unique("listing_id", "date"),
        accepted_values("is_available", (True, False)),
        relationships("listing_id", "staged_listings", severity="warn"),
        expression("price", PRICE_RULE),
    ],
    "staged_changelog": [
        *not_null("listing_id", "change_ts"),
        relationships("listing_id", "staged_listings", severity="warn"),
    ],
    "amenity_history": [
        *not_null("listing_id", "valid_from", "valid_to"),
        unique("listing_id", "valid_from"),
        no_overlap("listing_id"),
    ],
    "daily_amenities": [*not_null("listing_id", "date"), unique("listing_id", "date")],
    "listing_dimension": [
        *not_null("listing_id", "neighborhood", "room_type"),
        unique("listing_id"),
        accepted_values("room_type", ROOM_TYPES),
    ],
    "daily_fact": [
        *not_null("listing_id", "date", "is_available", "price"),
        unique("listing_id", "date"),
        accepted_values("is_available", (True, False)),
        relationships("listing_id", "listing_dimension", severity="warn"),
        expression("price", PRICE_RULE),
    ],
    "monthly_revenue_by_amenity": [
        *not_null("month", "has_ac"),
        unique("month", "has_ac"),
    ],
    "neighborhood_price_change": [*not_null("neighborhood"), unique("neighborhood")],
    "longest_stay": [
        *not_null("listing_id", "longest_possible_stay"),
        unique("listing_id"),
        relationships("listing_id", "listing_dimension"),
    ],
}


def run_checks(rentals: Rentals, *relations: str) -> DataFrame:
    """Run the checks for the given relations (default: all). Failures are reported, not raised."""
    results = {
        name: evaluate_checks(rentals[name], CHECKS[name], rentals)
        for name in relations or CHECKS
    }
    return union_with_label("relation", results)
