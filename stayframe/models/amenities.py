"""Amenity history and point-in-time amenity lookups for listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    first,
    struct,
    to_date,
    when,
)

from stayframe.functions.nights import NIGHT_KEY
from stayframe.functions.parsing import parse_tag_array
from stayframe.functions.tags import has_tag
from stayframe.operators.ranking import deduplicate_by_key
from stayframe.operators.spans import close_spans, span_window, join_point_in_time

# Amenities that have their own flag column in the fact table.
FLAGGED_AMENITIES = {
    "has_ac": "air conditioning",
    "has_lockbox": "lockbox",
    "has_first_aid_kit": "first aid kit",
}


def amenity_history(events: DataFrame) -> DataFrame:
    """Build contiguous validity spans (SCD Type 2) from the latest event per listing and day.

    An unparseable event still starts a span, with a null list. Events without a timestamp form
    one span with a null start. ``_event`` stores the selected event, so that a later merge can
    tell whether an incoming event supersedes it.
    """
    latest_first = [desc("change_ts"), asc_nulls_last("amenities")]
    dated_events = events.withColumn("valid_from", to_date("change_ts"))
    versions = deduplicate_by_key(
        dated_events, ["listing_id", "valid_from"], latest_first
    )
    return close_spans(versions, "listing_id").select(
        "listing_id",
        parse_tag_array("amenities").alias("amenities"),
        "valid_from",
        "valid_to",
        struct("change_ts", "amenities").alias("_event"),
    )


def amenity_timeline(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Build validity spans of each listing's neighborhood and amenities, covering all dates.

    The listing record provides the initial span, which has a null start. A change with an
    unparseable list falls back to that baseline, never to the previous change; ``origin`` records
    which list applies. Listings without a record have only their change spans.

    Lists are parsed and flagged here, once per span, so enriching the calendar takes one join
    and no per-night array operations.
    """
    baselines = listings.select(
        "listing_id", "neighborhood", parse_tag_array("amenities").alias("baseline")
    )
    changes = history.filter("valid_from IS NOT NULL").select(
        "listing_id", "valid_from", col("amenities").alias("changed")
    )
    versions = baselines.unionByName(changes, allowMissingColumns=True)
    spans = close_spans(versions, "listing_id").withColumns(
        {
            name: first(name).over(span_window("listing_id"))
            for name in ("neighborhood", "baseline")
        }
    )
    amenities = coalesce("changed", "baseline")
    origin = (
        when(col("changed").isNotNull(), "change")
        .when(col("baseline").isNull(), "unknown")
        .when(col("valid_from").isNull(), "baseline")
        .otherwise("fallback")
    )
    return spans.select(
        "listing_id",
        "valid_from",
        "valid_to",
        "neighborhood",
        amenities.alias("amenities"),
        origin.alias("origin"),
        *[
            has_tag(amenities, tag).alias(flag)
            for flag, tag in FLAGGED_AMENITIES.items()
        ],
    )


def with_timeline(nights: DataFrame, timeline: DataFrame) -> DataFrame:
    """Join each night to the span valid on its date. Null dates match the initial span."""
    return join_point_in_time(nights, timeline, "listing_id", "date")


def daily_amenities(nights: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the amenities in effect on each night, or null where they are unknown."""
    return with_timeline(nights.select(*NIGHT_KEY), timeline).select(
        *NIGHT_KEY, "amenities"
    )
