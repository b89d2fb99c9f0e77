"""The dependency graph that connects each relation to its inputs."""

import datetime
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stayframe.models import amenities, core, reports, staging
from stayframe.sources.feeds import Feeds
from stayframe.workspace import materialize


class Rentals:
    """The sources and their derived relations, as lazy DataFrames.

    Nothing is stored or computed until it is accessed. :meth:`use` overrides a relation with a
    stored copy, which is then read by downstream relations first accessed after the call.
    """

    def __init__(
        self,
        feeds: Feeds,
        past_date: datetime.date = reports.PAST_DATE,
        recent_date: datetime.date = reports.RECENT_DATE,
    ):
        self.feeds = feeds
        self.past_date = past_date
        self.recent_date = recent_date
        self._given: set[str] = set()

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Build from the feeds in ``data_dir``, with no screening and default comparison dates."""
        return cls(Feeds(spark, data_dir))

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: dict) -> Self:
        """Build from the output of :meth:`settings`."""
        feeds = Feeds(spark, settings["feeds"], settings["screen"])
        return cls(feeds, *map(datetime.date.fromisoformat, settings["dates"]))

    def settings(self) -> dict:
        """Return the feed path, screening rules and comparison dates as a JSON-compatible dict."""
        return {
            "feeds": self.feeds.folder.root,
            "screen": {feed: dict(rules) for feed, rules in self.feeds.screen.items()},
            "dates": [self.past_date.isoformat(), self.recent_date.isoformat()],
        }

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> None:
        """Override the named relation with ``df``."""
        setattr(self, name, df)
        self._given.add(name)

    def derive(self, *names: str) -> Self:
        """Undo :meth:`use`, so that these relations are recomputed from their inputs."""
        for name in names:
            vars(self).pop(name, None)
            self._given.discard(name)
        return self

    def is_derived(self, name: str) -> bool:
        """Return whether the relation is computed from its inputs rather than overridden."""
        return name not in self._given

    def keep(self, *names: str, without: Sequence[str] = ()) -> None:
        """Materialize these relations once, in order, dropping the columns in ``without``."""
        for name in filter(self.is_derived, names):
            self.use(name, materialize(self[name].drop(*without)))

    @cached_property
    def listings(self) -> DataFrame:
        return self.feeds.read("listings")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.feeds.read("calendar")

    @cached_property
    def amenities_changelog(self) -> DataFrame:
        return self.feeds.read("amenities_changelog")

    @cached_property
    def staged_listings(self) -> DataFrame:
        return staging.staged_listings(self.listings)

    @cached_property
    def staged_calendar(self) -> DataFrame:
        return staging.staged_calendar(self.calendar)

    @cached_property
    def staged_changelog(self) -> DataFrame:
        return staging.staged_changelog(self.amenities_changelog)

    @cached_property
    def amenity_history(self) -> DataFrame:
        return amenities.amenity_history(self.staged_changelog)

    @cached_property
    def amenity_timeline(self) -> DataFrame:
        return amenities.amenity_timeline(self.staged_listings, self.amenity_history)

    @cached_property
    def daily_amenities(self) -> DataFrame:
        return amenities.daily_amenities(self.staged_calendar, self.amenity_timeline)

    @cached_property
    def listing_dimension(self) -> DataFrame:
        return core.listing_dimension(self.staged_listings)

    @cached_property
    def daily_fact(self) -> DataFrame:
        return core.daily_fact(self.staged_calendar, self.amenity_timeline)

    @cached_property
    def monthly_revenue_by_amenity(self) -> DataFrame:
        return reports.monthly_revenue_by_amenity(self.daily_fact)

    @cached_property
    def neighborhood_price_change(self) -> DataFrame:
        return reports.neighborhood_price_change(
            self.daily_fact, self.past_date, self.recent_date
        )

    @cached_property
    def longest_stay(self) -> DataFrame:
        return reports.longest_stay(self.daily_fact)
