"""Staging layer: rename raw feed columns, parse values and deduplicate the calendar."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from stayframe.functions.nights import NIGHT_KEY
from stayframe.functions.parsing import (
    MONEY_PARTS,
    money_from_parts,
    money_sql,
    parse_flag,
    parse_money,
    with_money_parts,
)
from stayframe.operators.ranking import deduplicate_by_key, deduplicate_partitioned
from stayframe.sources.schemas import CALENDAR

NIGHT_VALUE_COLUMNS = (
    "is_available",
    "reservation_id",
    "price",
    "minimum_nights",
    "maximum_nights",
)


@dataclass(frozen=True)
class Projection:
    """A relation that only filters, renames and parses, usable on DataFrames and as a view."""

    columns: Mapping[str, str]
    condition: str = "true"

    def __call__(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.filter(self.condition).selectExpr(*self._select_list(), *extra_cols)

    def sql(self, source: str) -> str:
        """Build the SELECT statement over a table name or subquery."""
        return f"SELECT {', '.join(self._select_list())} FROM {source} WHERE {self.condition}"

    def _select_list(self) -> list[str]:
        return [f"{expr} AS {name}" for name, expr in self.columns.items()]


# Maps each staged listing column to its raw source column.
staged_listings = Projection(
    {
        "listing_id": "id",
        "listing_name": "name",
        "host_id": "host_id",
        "host_name": "host_name",
        "host_since_ts": "host_since",
        "host_location": "host_location",
        "host_verifications": "host_verifications",
        "neighborhood": "neighborhood",
        "property_type": "property_type",
        "room_type": "room_type",
        "capacity_accommodated": "accommodates",
        "bathrooms": "bathrooms_text",
        "bedrooms": "bedrooms",
        "beds": "beds",
        "amenities": "amenities",
        "listing_price": money_sql("price"),
        "review_count": "number_of_reviews",
        "first_review_date": "first_review",
        "last_review_date": "last_review",
        "listing_ratings": "review_scores_rating",
    },
    condition="id IS NOT NULL",
)

staged_changelog = Projection(
    {"listing_id": "listing_id", "change_ts": "change_at", "amenities": "amenities"},
    condition="listing_id IS NOT NULL",
)


def parse_calendar(calendar: DataFrame) -> DataFrame:
    """Parse the availability flag and price of raw calendar rows. Extra columns pass through."""
    return calendar.select(
        "listing_id",
        "date",
        parse_flag("available").alias("is_available"),
        "reservation_id",
        parse_money("price").alias("price"),
        "minimum_nights",
        "maximum_nights",
        *[name for name in calendar.columns if name not in CALENDAR],
    )


def night_dedup_order(price_cols: Sequence[str] = ("price",)) -> list[Column]:
    """Return the sort order for deduplicating a night's rows, highest price first.

    The other value columns break ties, so the result never depends on input order.
    """
    tiebreakers = [
        asc_nulls_last(name) for name in NIGHT_VALUE_COLUMNS if name != "price"
    ]
    return [*map(desc_nulls_last, price_cols), *tiebreakers]


def staged_calendar(
    calendar: DataFrame,
    include_money_parts: bool = False,
    partition_by_listing: bool = False,
) -> DataFrame:
    """Deduplicate to the highest-priced row per listing and night, dropping null listing ids.

    ``include_money_parts`` adds the ``MONEY_PARTS`` of the price. ``partition_by_listing``
    co-locates each listing's nights, which requires inspecting the ids but avoids a shuffle in a
    later join on them.
    """
    valid_df = calendar.filter("listing_id IS NOT NULL").select(*CALENDAR)
    nights = parse_calendar(with_money_parts(valid_df, "price")).drop("price")
    order = night_dedup_order(MONEY_PARTS)
    if partition_by_listing:
        deduplicated_df = deduplicate_partitioned(nights, *NIGHT_KEY, order)
    else:
        deduplicated_df = deduplicate_by_key(nights, NIGHT_KEY, order)
    money_part_cols = MONEY_PARTS if include_money_parts else ()
    return deduplicated_df.withColumn("price", money_from_parts()).select(
        *NIGHT_KEY, *NIGHT_VALUE_COLUMNS, *money_part_cols
    )
