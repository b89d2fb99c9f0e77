"""Descriptions of the published columns, stored as column comments in the catalog."""

from collections.abc import Iterable

_COLUMN_DESCRIPTIONS = {
    "listing_id": "Identifies the listing.",
    "listing_name": "Title shown to guests.",
    "host_id": "Identifies the owner.",
    "host_name": "Name under which the host appears.",
    "host_since_ts": "When the host joined.",
    "host_location": "Home town, as the host states it.",
    "host_verifications": "Completed identity checks, as unparsed JSON text.",
    "neighborhood": "District, spelled as in the listing record; null without a record.",
    "property_type": "Kind of building.",
    "room_type": "How much of the property guests get.",
    "capacity_accommodated": "Most guests allowed.",
    "bathrooms": "Bathrooms, as free text.",
    "bedrooms": "How many bedrooms there are.",
    "beds": "How many beds there are.",
    "listing_price": "Nightly rate in the listing record; null if unreadable.",
    "baseline_price": "Nightly rate in the listing record; null if unreadable.",
    "review_count": "Reviews received so far.",
    "first_review_date": "Day of the oldest review.",
    "last_review_date": "Day of the newest review.",
    "listing_ratings": "Mean rating from 1 to 5; null without reviews.",
    "date": "The night.",
    "is_available": "Whether the night can be booked; null if the flag was unreadable.",
    "reservation_id": "The booking that holds the night; null if there is none.",
    "price": "Rate for the night, the highest if several were sent; null if unreadable.",
    "minimum_nights": "Shortest stay that may start on this night.",
    "maximum_nights": "Longest stay that may start on this night.",
    "loaded_at": "When the update that supplied the row was loaded; null for the first extract.",
    "action": "Whether updates inserted or updated the row; null if none has touched it.",
    "change_ts": "When the edit took effect, without time zone.",
    "amenities": "Amenities in force. Null means unknown; an empty list means none.",
    "valid_from": "First day on which the list holds.",
    "valid_to": "Last day on which the list holds; 9999-12-31 while it is current.",
    "has_ac": "Whether air conditioning was offered; null if the amenities are unknown.",
    "has_lockbox": "Whether a lockbox was offered; null if the amenities are unknown.",
    "has_first_aid_kit": "Whether a first aid kit was offered; null if the amenities are unknown.",
    "month": "First day of the month.",
    "total_revenue": "Sum of the prices of the segment's booked nights.",
    "monthly_total_revenue": "Revenue of both segments together.",
    "pct_of_monthly_revenue": "The segment's percentage of the month, to one decimal.",
    "total_listings": "Listings that have a calendar row on both comparison dates.",
    "avg_price_past": "Their mean price on the earlier date.",
    "avg_price_recent": "Their mean price on the later date.",
    "avg_price_increase": "The later mean minus the earlier.",
    "avg_pct_price_change": "The increase as a percentage of the earlier mean, to one decimal.",
    "longest_possible_stay": "Most nights in one booking that the listing's limits permit.",
}

_DESCRIPTION_OVERRIDES = {
    ("staged_listings", "amenities"): "Baseline amenities, as unparsed JSON text.",
    (
        "staged_changelog",
        "amenities",
    ): "The whole list after the edit, as unparsed JSON text.",
    (
        "monthly_revenue_by_amenity",
        "has_ac",
    ): "The segment: with or without air conditioning.",
}


def describe_columns(relation: str, columns: Iterable[str]) -> dict[str, str]:
    """Return the description of each column. Raise ``KeyError`` if a column has none."""
    return {
        column: _DESCRIPTION_OVERRIDES.get(
            (relation, column), _COLUMN_DESCRIPTIONS[column]
        )
        for column in columns
    }
