"""Precedence rules for applying incremental updates to the initial extract.

Every ordering here is total, so deduplication selects the same row regardless of how the rows
were batched or how often they were redelivered.
"""

import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    to_date,
)

from stayframe.functions.nights import NIGHT_KEY
from stayframe.functions.parsing import parse_money
from stayframe.models import staging
from stayframe.models.rentals import Rentals
from stayframe.operators.ranking import deduplicate_by_key
from stayframe.operators.spans import close_spans, drop_unchanged
from stayframe.sources.schemas import LISTINGS

# The initial extract has no load timestamp. It is a listing snapshot as of the calendar's first day.
EXTRACT_DATE = datetime.date(2021, 7, 12)


def parse_calendar_updates(calendar_updates: DataFrame) -> DataFrame:
    """Parse calendar updates, dropping rows with a null listing id or date."""
    return staging.parse_calendar(calendar_updates.dropna(subset=NIGHT_KEY))


def latest_night_first() -> list[Column]:
    """Return the sort order for versions of a night: latest load first, even at a lower price."""
    return [desc_nulls_last("loaded_at"), *staging.night_dedup_order()]


def latest_record_first(prefix: str = "") -> list[Column]:
    """Return the latest-first sort order for listing records. ``prefix`` qualifies the raw columns."""
    tiebreakers = [asc_nulls_last(f"{prefix}{name}") for name in LISTINGS]
    return [desc_nulls_last("loaded_at"), *tiebreakers]


class UpdatedRentals(Rentals):
    """The relations fully recomputed from the initial extract and all incremental updates."""

    @cached_property
    def staged_listings(self) -> DataFrame:
        updates = self.feeds.read("listing_updates")
        versions = self.listings.unionByName(updates, allowMissingColumns=True)
        return staging.staged_listings(
            deduplicate_by_key(versions, ["id"], latest_record_first())
        )

    @cached_property
    def night_versions(self) -> DataFrame:
        extract = staging.parse_calendar(self.calendar.filter("listing_id IS NOT NULL"))
        updates = parse_calendar_updates(self.feeds.read("calendar_updates"))
        return extract.unionByName(updates, allowMissingColumns=True)

    @cached_property
    def staged_calendar(self) -> DataFrame:
        return deduplicate_by_key(
            self.night_versions, NIGHT_KEY, latest_night_first()
        ).drop("loaded_at")

    @cached_property
    def staged_changelog(self) -> DataFrame:
        updates = self.feeds.read("amenity_updates").drop("loaded_at")
        return staging.staged_changelog(self.amenities_changelog.unionByName(updates))


def build_listing_history(
    listings: DataFrame,
    listing_updates: DataFrame,
    extract_date: datetime.date = EXTRACT_DATE,
) -> DataFrame:
    """Build the SCD Type 2 history of each listing's neighborhood and baseline price.

    The last record loaded each day starts a new version that day, unless both values are unchanged.
    """
    extract = listings.withColumn("loaded_at", lit(extract_date).cast("timestamp_ntz"))
    versions = (
        extract.unionByName(listing_updates)
        .filter("id IS NOT NULL")
        .select(
            col("id").alias("listing_id"),
            "neighborhood",
            parse_money("price").alias("baseline_price"),
            to_date("loaded_at").alias("valid_from"),
            "loaded_at",
        )
    )
    tracked_cols = ["neighborhood", "baseline_price"]
    latest_first = [desc("loaded_at"), *map(asc_nulls_last, tracked_cols)]
    daily_versions = deduplicate_by_key(
        versions, ["listing_id", "valid_from"], latest_first
    ).drop("loaded_at")
    return close_spans(
        drop_unchanged(daily_versions, "listing_id", tracked_cols), "listing_id"
    )
