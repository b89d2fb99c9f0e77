"""The declared columns of every feed. All are nullable; the data checks find the nulls."""

LISTINGS = {
    "id": "bigint",
    "name": "string",
    "host_id": "bigint",
    "host_name": "string",
    "host_since": "timestamp_ntz",
    "host_location": "string",
    "host_verifications": "string",
    "neighborhood": "string",
    "property_type": "string",
    "room_type": "string",
    "accommodates": "bigint",
    "bathrooms_text": "string",
    "bedrooms": "bigint",
    "beds": "bigint",
    "amenities": "string",
    "price": "string",
    "number_of_reviews": "bigint",
    "first_review": "date",
    "last_review": "date",
    "review_scores_rating": "double",
}

CALENDAR = {
    "listing_id": "bigint",
    "date": "date",
    "available": "string",
    "reservation_id": "bigint",
    "price": "string",
    "minimum_nights": "bigint",
    "maximum_nights": "bigint",
}

AMENITIES_CHANGELOG = {
    "listing_id": "bigint",
    "change_at": "timestamp_ntz",
    "amenities": "string",
}

_LOAD_METADATA_COLUMNS = {"loaded_at": "timestamp_ntz"}

SCHEMAS = {
    "listings": LISTINGS,
    "calendar": CALENDAR,
    "amenities_changelog": AMENITIES_CHANGELOG,
    "listing_updates": LISTINGS | _LOAD_METADATA_COLUMNS,
    "calendar_updates": CALENDAR
    | {"available": "boolean", "price": "decimal(12,2)"}
    | _LOAD_METADATA_COLUMNS,
    "amenity_updates": AMENITIES_CHANGELOG | _LOAD_METADATA_COLUMNS,
}

# The feeds of a full build; the others are later deliveries.
SOURCES = ("listings", "calendar", "amenities_changelog")

# The later deliveries, each with the source that it continues.
SOURCE_OF_UPDATE = {
    "listing_updates": "listings",
    "calendar_updates": "calendar",
    "amenity_updates": "amenities_changelog",
}

# The columns that a feed may deliver either as text or in a native type.
STRING_OR_NATIVE_COLUMNS = ("available", "price")


def to_ddl(columns: dict[str, str]) -> str:
    """The columns as a schema string for a reader."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
