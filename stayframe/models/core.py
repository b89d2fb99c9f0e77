"""The star schema: the listing dimension and the daily fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stayframe.functions.nights import NIGHT_KEY, has_date
from stayframe.models.amenities import FLAGGED_AMENITIES, with_timeline
from stayframe.models.staging import NIGHT_VALUE_COLUMNS, Projection

# Maps each dimension column to its staged source column.
listing_dimension = Projection(
    {
        "listing_id": "listing_id",
        "listing_name": "listing_name",
        "host_id": "host_id",
        "host_name": "host_name",
        "host_since_ts": "host_since_ts",
        "host_location": "host_location",
        "neighborhood": "neighborhood",
        "property_type": "property_type",
        "room_type": "room_type",
        "capacity_accommodated": "capacity_accommodated",
        "bedrooms": "bedrooms",
        "beds": "beds",
        "baseline_price": "listing_price",
        "review_count": "review_count",
        "listing_ratings": "listing_ratings",
    }
)


def get_listing_neighborhoods(listings: DataFrame) -> DataFrame:
    """Return ``listing_id`` and ``neighborhood`` for listings with a non-null neighborhood."""
    return listings.filter("neighborhood IS NOT NULL").select(
        "listing_id", "neighborhood"
    )


def daily_fact(nights: DataFrame, timeline: DataFrame) -> DataFrame:
    """Enrich each staged night with its neighborhood, effective amenities and amenity flags.

    Nights of unknown listings are retained so that revenue is complete. Where the amenities are
    unknown, as on nights with a null date, the flags are null rather than false. Extra columns of
    ``nights`` pass through.
    """
    amenity_columns = ["amenities", *FLAGGED_AMENITIES]
    return with_timeline(nights, timeline).select(
        "date",
        "listing_id",
        "neighborhood",
        "reservation_id",
        "is_available",
        "price",
        "minimum_nights",
        "maximum_nights",
        *[when(has_date(), col(name)).alias(name) for name in amenity_columns],
        *[
            name
            for name in nights.columns
            if name not in NIGHT_KEY + NIGHT_VALUE_COLUMNS
        ],
    )
