"""Warehouse storage layout and catalog registration for relations."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from stayframe.frames import drop_internal_columns
from stayframe.models.core import daily_fact
from stayframe.models.descriptions import describe_columns
from stayframe.models.relations import RELATIONS, TABLES, Relation
from stayframe.models.rentals import Rentals
from stayframe.operators.packing import ListDictionaryEncoder
from stayframe.sources import catalog, journal
from stayframe.sources.feeds import Feeds
from stayframe.sources.files import Folder
from stayframe.sources.schemas import SCHEMAS
from stayframe.sources.tables import StoredTable, Unpack, TableVersion
from stayframe.workspace import materialize, scratch_folder

# Maps each view that reads a source directly to the key of the warehouse's copy of that source.
# Changelog rows have no natural key, so load time and copy number distinguish ingested rows.
SOURCE_VIEWS = {
    "staged_listings": ("id",),
    "staged_changelog": ("listing_id", "change_at", "amenities", "loaded_at", "_copy"),
}

# Audit columns that merges add to the nightly rows they write. Not part of any relation's schema.
_MERGE_METADATA_COLUMNS = ("loaded_at", "action")


class Warehouse:
    """Stores tables under ``<root>/<layer>/<table>`` and publishes them as ``<layer>.<table>``.

    If a ``build`` number is given, table versions written by later builds are hidden.
    """

    def __init__(self, spark: SparkSession, root: str, build: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.build = build

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the session's scratch space."""
        return cls(spark, scratch_folder(spark))

    @classmethod
    def built(cls, spark: SparkSession, root: str) -> Self:
        """Open the warehouse at the last build that published the fact table, plus later updates.

        A build that stopped or failed its quality gate before that step may have refreshed some
        tables. Those versions are ignored to keep the tables consistent with each other.
        """
        build = cls(spark, root).last_build()
        if not build:
            raise FileNotFoundError(f"no warehouse has been built at {root}")
        return cls(spark, root, build)

    def table(self, name: str, by_day: bool | None = None) -> StoredTable:
        """Return a relation's stored table, keeping its existing partitioning by default."""
        relation = RELATIONS[name]
        folder = f"{relation.layer}/{relation.table_name}"
        table = self.table_at(
            folder, relation.key, relation.cluster_by, "date" if by_day else None
        )
        if by_day is None and table.exists():
            table.partition_by = table.at(table.version()).partition_by
        return table

    def table_at(
        self,
        folder: str,
        key: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> StoredTable:
        """Return the table at a path relative to the root, such as a streaming sink."""
        path = self.folder.path(folder)
        return StoredTable(
            self.spark, path, key, cluster_by, partition_by, counts=self._counts
        )

    def source_copy(self, view: str) -> StoredTable:
        """Return the raw table behind one of ``SOURCE_VIEWS``: build input plus later batches."""
        return self.table_at(f"state/{_get_parent_relation(view)}", SOURCE_VIEWS[view])

    def quarantine(self, feed: str) -> StoredTable:
        """Return the table of a feed's rows that failed validation, each with its ``reason``."""
        return self.table_at(f"quarantine/{feed}", [*SCHEMAS[feed], "_copy"])

    def last_build(self) -> int:
        """Return the number of the run that built the current fact table, or 0 if there is none."""
        return journal.get_last_published_run(self.folder, "daily_fact")

    def as_built(self) -> Rentals:
        """Return ``Rentals`` with the feeds, validation settings and dates of the last build."""
        return Rentals.from_settings(
            self.spark, journal.read_run_inputs(self.folder, self.last_build())
        )

    def reopen(self) -> Rentals:
        """Load the relations from :meth:`built` with that build's settings. No feed is read."""
        warehouse = self.built(self.spark, self.folder.root)
        settings = journal.read_run_inputs(self.folder, warehouse.build)
        tables = {name: warehouse.table(name) for name in TABLES}
        tables = {name: table for name, table in tables.items() if table.exists()}
        if "neighborhood_price_change" in tables:
            settings |= tables["neighborhood_price_change"].current().labels
        rentals = Rentals.from_settings(self.spark, settings)
        for view in SOURCE_VIEWS:
            rentals.use(view, RELATIONS[view].view(warehouse.source_copy(view).read()))
        for name, table in tables.items():
            rentals.use(name, table.read().drop(*_MERGE_METADATA_COLUMNS))
        return rentals

    def store(self, rentals: Rentals, *names: str) -> None:
        """Overwrite the named relations' tables in order. Each reads those written before it."""
        for name in names:
            table = self.table(name)
            table.adopt(draft_relation(table, rentals, name, self.build or 0))
            rentals.use(name, table.read())

    def publish(self, name: str, feeds: Feeds | None = None) -> DataFrame:
        """Register a relation in the catalog as a table or view, as declared, and read it back.

        A source view reads from ``feeds`` if given, otherwise from the warehouse's own copy.
        """
        relation = RELATIONS[name]
        catalog.create_schema(
            self.spark, relation.layer, self.folder.path(relation.layer)
        )
        if name in SOURCE_VIEWS:
            source = _get_parent_relation(name)
            source_table = self.source_copy(name)
            subquery = (
                feeds.subquery(source)
                if feeds
                else f"({source_table.query(list(SCHEMAS[source]))})"
            )
            return define_view(self.spark, name, subquery, temporary=False)
        if relation.view:
            return define_view(self.spark, name, temporary=False)
        table = self.table(name)
        columns = describe_columns(
            name,
            drop_internal_columns(table.read().drop(*_MERGE_METADATA_COLUMNS)).columns,
        )
        catalog.publish_table(
            relation.catalog_name, table, relation.description, columns
        )
        return self.spark.table(relation.catalog_name)

    def _counts(self, version: TableVersion) -> bool:
        return self.build is None or version.labels.get("build", 0) <= self.build


class WriteSpec(NamedTuple):
    """Arguments passed to :meth:`StoredTable.draft` to write a relation."""

    rows: DataFrame
    guide: DataFrame | None = None
    unpack: Unpack | None = None


def build_write_spec(rentals: Rentals, name: str) -> WriteSpec:
    """Build the spec that writes a relation most efficiently.

    Amenity lists make up most of a fact row. They are dictionary-encoded once per timeline span
    and decoded only after the fact rows have been clustered.
    """
    if name == "staged_calendar" and rentals.is_derived(name):
        return WriteSpec(rentals[name], rentals.feeds.scan("calendar"))
    if name in ("daily_amenities", "daily_fact"):
        # Materialize the timeline so both relations reuse it and its size is known before the
        # calendar is shuffled.
        rentals.keep("amenity_timeline")
    if name != "daily_fact":
        return WriteSpec(rentals[name])
    reference_df = (
        rentals.calendar
        if rentals.is_derived("staged_calendar")
        else rentals.staged_calendar
    )
    if not rentals.is_derived(name):
        return WriteSpec(rentals[name], reference_df)
    return build_packed_fact(
        rentals.staged_calendar, rentals.amenity_timeline, reference_df
    )


def build_packed_fact(
    calendar_df: DataFrame, timeline_df: DataFrame, reference_df: DataFrame
) -> WriteSpec:
    """Build the daily fact's write spec, keeping amenity lists encoded until write time."""
    encoder = ListDictionaryEncoder(timeline_df, "amenities")
    return WriteSpec(
        daily_fact(calendar_df, materialize(encoder.pack(timeline_df))),
        reference_df,
        encoder.unpack,
    )


def draft_relation(
    table: StoredTable, rentals: Rentals, name: str, build: int
) -> TableVersion:
    """Write a draft version of a relation, labelled with its build and report comparison dates."""
    return table.draft(
        *build_write_spec(rentals, name), build=build, dates=rentals.settings()["dates"]
    )


def open_rentals(spark: SparkSession, data_dir: str) -> Rentals:
    """Load stored relations if ``data_dir`` is a built warehouse, else derive them from its feeds."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.reopen()
        if warehouse.last_build()
        else Rentals.from_folder(spark, data_dir)
    )


def define_view(
    spark: SparkSession, name: str, source: str | None = None, temporary: bool = True
) -> DataFrame:
    """Define a relation as a view over the SQL ``source``, by default its parent's view.

    A temporary view is session-scoped and not schema-qualified.
    """

    def get_view_name(relation: Relation) -> str:
        return relation.table_name if temporary else relation.catalog_name

    relation = RELATIONS[name]
    view = get_view_name(relation)
    query = relation.view.sql(
        source or get_view_name(RELATIONS[relation.depends_on[0]])
    )
    columns = describe_columns(name, relation.view.columns)
    catalog.publish_view(spark, view, query, relation.description, columns, temporary)
    return spark.table(view)


def _get_parent_relation(view: str) -> str:
    return RELATIONS[view].depends_on[0]
