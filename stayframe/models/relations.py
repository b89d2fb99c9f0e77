"""Catalog names, storage settings and dependencies of the published relations."""

from dataclasses import dataclass

from stayframe.functions.nights import NIGHT_KEY
from stayframe.models import core, staging


@dataclass(frozen=True)
class Relation:
    """A published relation, stored as a table unless ``view`` is set.

    ``depends_on`` lists the upstream sources and relations that must be valid for it to be trusted.
    """

    layer: str
    table_name: str
    description: str
    depends_on: tuple[str, ...]
    key: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    view: staging.Projection | None = None

    @property
    def catalog_name(self) -> str:
        return f"{self.layer}.{self.table_name}"

    @property
    def stored_as(self) -> str:
        return "view" if self.view else "table"


RELATIONS = {
    "staged_listings": Relation(
        "staging",
        "stg_listings",
        "The listing records that have an id, with plain column names and a numeric price.",
        depends_on=("listings",),
        key=("listing_id",),
        view=staging.staged_listings,
    ),
    "staged_calendar": Relation(
        "staging",
        "stg_calendar",
        "The highest-priced calendar row of each listing and night, with flag and price parsed.",
        depends_on=("calendar",),
        key=NIGHT_KEY,
        cluster_by=("listing_id", "date"),
    ),
    "staged_changelog": Relation(
        "staging",
        "stg_amenities_changelog",
        "The amenity edits that name a listing, repeats included.",
        depends_on=("amenities_changelog",),
        view=staging.staged_changelog,
    ),
    "amenity_history": Relation(
        "intermediate",
        "int_amenities_changelog_spanned",
        "Each listing's amenity lists as gapless spans of days, one per day with an edit.",
        depends_on=("staged_changelog",),
        key=("listing_id", "valid_from"),
    ),
    "daily_amenities": Relation(
        "intermediate",
        "int_daily_listing_amenities",
        "The amenities in force on each listing night: the latest edit, else the baseline.",
        depends_on=("staged_calendar", "staged_listings", "amenity_history"),
        key=NIGHT_KEY,
    ),
    "listing_dimension": Relation(
        "core",
        "dim_listings",
        "The property, host and capacity of each listing, with its baseline price.",
        depends_on=("staged_listings",),
        key=("listing_id",),
        view=core.listing_dimension,
    ),
    "daily_fact": Relation(
        "core",
        "fct_daily_listing_performance",
        "Every listing night with its price, booking, neighborhood and amenities.",
        depends_on=("staged_calendar", "listing_dimension", "daily_amenities"),
        key=NIGHT_KEY,
        cluster_by=("date", "listing_id"),
    ),
    "monthly_revenue_by_amenity": Relation(
        "reporting",
        "rpt_amenity_revenue_monthly",
        "Booked revenue per month, split between nights with and without air conditioning.",
        depends_on=("daily_fact",),
        key=("month", "has_ac"),
    ),
    "neighborhood_price_change": Relation(
        "reporting",
        "rpt_neighborhood_pricing_change",
        "How each neighborhood's mean price moved between two dates, for listings on both.",
        depends_on=("daily_fact",),
        key=("neighborhood",),
    ),
    "longest_stay": Relation(
        "reporting",
        "rpt_picky_renter_longest_stay",
        "Each listing's longest bookable stay with a lockbox and a first aid kit every night.",
        depends_on=("daily_fact",),
        key=("listing_id",),
    ),
}

TABLES = tuple(name for name, relation in RELATIONS.items() if not relation.view)
REPORTS = tuple(
    name for name, relation in RELATIONS.items() if relation.layer == "reporting"
)
